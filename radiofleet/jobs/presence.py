"""Job that upserts device presence into the registry table."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.operators.presence import merge_presence
from radiofleet.protocol import PRESENCE_TTL_S
from radiofleet.sources import schemas
from radiofleet.sources.results import SnapshotTable
from radiofleet.sources.scratch import materialize
from radiofleet.sources.tables import empty_dataframe, read_files


def upsert_presence_registry(
    spark: SparkSession,
    archive: str,
    registry: str,
    seed: str | None = None,
    ttl_s: int = PRESENCE_TTL_S,
) -> DataFrame:
    """Merge frames into the registry: insert new devices, update existing ones and evict those past the TTL.

    A missing registry is initialized from the table at ``seed``, or created empty. Each merge writes a new
    snapshot, so an interrupted run leaves the previous one current. Returns the merge outcome for each device.
    """
    registry_table = SnapshotTable(spark, registry)
    if not registry_table.batches():
        schema = schemas.PRESENCE_REGISTRY
        registry_table.write(
            read_files(spark, seed, schema) if seed else empty_dataframe(spark, schema)
        )
    current_df = registry_table.read()
    changes_df = materialize(
        merge_presence(
            current_df, read_files(spark, archive, schemas.UPLINK_FRAMES), ttl_s
        )
    )
    registry_table.write(changes_df.filter("NOT evicted").select(*current_df.columns))
    return changes_df
