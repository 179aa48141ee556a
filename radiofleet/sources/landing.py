"""Readers for the landing zone: broker messages as ``(seq, network_id, ts, envelope)``, in JSON Lines or Parquet.

A malformed JSON line is kept verbatim as the envelope of a record with a null ``seq``, so that it is
quarantined downstream. The jobs also accept any other source with these four columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.sources.schemas import UPLINK_RECORDS
from radiofleet.sources.tables import FILES_PER_BATCH, read_files, stream_files

FORMATS = ("json", "parquet")

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_SCHEMA = f"{UPLINK_RECORDS}, {_CORRUPT_RECORD_COLUMN} STRING"


def _preserve_corrupt_records(records_df: DataFrame) -> DataFrame:
    is_valid = F.col(_CORRUPT_RECORD_COLUMN).isNull()
    overrides = {
        "seq": F.when(is_valid, F.col("seq")),
        "envelope": F.coalesce(_CORRUPT_RECORD_COLUMN, "envelope"),
    }
    return records_df.withColumns(overrides).drop(_CORRUPT_RECORD_COLUMN)


def read_landed_records(
    spark: SparkSession, landing_path: str, file_format: str = "json"
) -> DataFrame:
    """Read all records currently in the landing zone."""
    return _preserve_corrupt_records(
        read_files(spark, landing_path, _SCHEMA, file_format)
    )


def read_uplink_stream(
    spark: SparkSession,
    landing_path: str,
    file_format: str = "json",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream records from files as they arrive in the landing zone."""
    return _preserve_corrupt_records(
        stream_files(spark, landing_path, _SCHEMA, file_format, files_per_batch)
    )
