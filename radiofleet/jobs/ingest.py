"""Jobs that ingest broker messages from the landing directory and publish downlink frames."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.operators import commands, records
from radiofleet.sources import schemas
from radiofleet.sources.landing import read_landed_records
from radiofleet.sources.results import AppendTable, write_tables_concurrently
from radiofleet.sources.scratch import materialize
from radiofleet.sources.tables import read_files


def ingest_uplinks(
    spark: SparkSession, landing: str, output: str, file_format: str = "json"
) -> DataFrame:
    """Decode new records into ``output/uplinks``, sending invalid ones to ``output/quarantine`` with a reason.

    Returns the uplinks table.
    """
    uplinks_table = AppendTable(spark, f"{output}/uplinks")
    quarantine_table = AppendTable(spark, f"{output}/quarantine")
    raw_df = read_landed_records(spark, landing, file_format)
    if uplinks_table.batches():
        # Parsing dominates the cost, so filter out previously accepted records first.
        raw_df = raw_df.join(uplinks_table.read(), "seq", "left_anti")
    validated_df = materialize(records.validate_records(raw_df))
    new_rejected_df = quarantine_table.lacking(
        records.rejected(validated_df), ["seq", "envelope"]
    )
    write_tables_concurrently(
        {
            uplinks_table: records.accepted(validated_df),
            quarantine_table: new_rejected_df,
        }
    )
    return uplinks_table.read()


def publish_downlinks(spark: SparkSession, downlinks: str, outbox: str) -> DataFrame:
    """Append a broker message to ``outbox`` for each downlink frame that has not been published yet.

    Returns the full outbox table.
    """
    outbox_table = AppendTable(spark, outbox)
    outbox_table.write_new(
        commands.downlink_outbox(read_files(spark, downlinks, schemas.DOWNLINK_FRAMES)),
        ["downlink_id"],
    )
    return outbox_table.read()
