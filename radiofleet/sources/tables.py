"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from radiofleet.sources.location import Location
from radiofleet.sources.schemas import TABLES

# Cap the files per micro-batch so that a failure reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 1000
# Files copied or renamed into place keep their modification time, so never skip a file because of its age.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return read_files(spark, table_path(data_dir, table), TABLES[table])


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory as a stream, with its declared schema."""
    return stream_files(spark, table_path(data_dir, table), TABLES[table])


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that and prune unions and joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory with an explicit schema."""
    return spark.read.schema(schema).format(file_format).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": UNLIMITED_FILE_AGE}
    reader = spark.readStream.schema(schema).format(file_format).options(**options)
    location = Location(spark, path)
    if location.is_file():
        # The file stream source accepts only directories and globs, so wrap the file name in a glob.
        parent_dir, _, file_name = location.qualified().rpartition("/")
        return reader.load(f"{parent_dir}/{{{file_name}}}")
    return reader.load(path)


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger if an interval such as ``"1 minute"`` is given, or ``availableNow`` otherwise."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
