"""Readers for directories of CSV captures. Files are read as text lines, so large ones can be split across tasks.

A file is identified by its ``file_path`` relative to the root directory. As usual in Spark, files whose names
start with a dot or an underscore are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.session import many_small_files
from radiofleet.sources.location import Location
from radiofleet.sources.tables import UNLIMITED_FILE_AGE

# Captures range from a few lines to many megabytes, so file count is a poor measure of micro-batch size.
BYTES_PER_BATCH = 1 << 27

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_TEXT_SCHEMA = "value STRING"


class CaptureFolder:
    """A directory tree of captures, using the file listing taken at construction time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._depth = _require_location(spark, path).depth()
        self._text = spark.read.schema(_TEXT_SCHEMA).options(**_TEXT_OPTIONS).text(path)

    def lines(self) -> DataFrame:
        """Return every ``line`` with its ``file_path`` and the ``offset`` of the file block it was read from."""
        return _select_lines(self._text, self._depth)

    def files(self) -> DataFrame:
        """Return every ``file_path``. A scan skips empty files, so this reuses Spark's file listing in the JVM."""
        spark = self._text.sparkSession
        input_files = spark._jvm.scala.Predef.genericWrapArray(
            self._text._jdf.inputFiles()
        ).toSeq()
        uris = spark._jsparkSession.createDataset(
            input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(uris.toDF(), spark).select(
            _relative_file_path(F.col("value"), self._depth)
        )

    def empty_files(self) -> DataFrame:
        """Return the ``file_path`` of each zero-byte file, without opening any files."""
        non_empty_df = (
            self._text.sparkSession.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._path)
        )
        return self.files().subtract(
            non_empty_df.select(
                _relative_file_path(F.col("_metadata.file_path"), self._depth)
            )
        )


def stream_capture_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the streaming equivalent of ``CaptureFolder.lines``. New files must appear atomically.

    A backlog is processed in micro-batches of ``BYTES_PER_BATCH`` bytes, or of ``files_per_batch`` files if given.
    """
    depth = _require_location(spark, path).depth()
    reader = spark.readStream.schema(_TEXT_SCHEMA).options(
        **_TEXT_OPTIONS, maxFileAge=UNLIMITED_FILE_AGE
    )
    trigger_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    )
    with many_small_files(spark):
        return _select_lines(reader.option(*trigger_limit).text(path), depth)


def _require_location(spark: SparkSession, path: str) -> Location:
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"the capture folder {path} does not exist")
    return location


def _relative_file_path(uri: Column, depth: int) -> Column:
    relative_path = F.regexp_replace(
        uri, rf"\A[^:/]+:(?://[^/]*)?+(?:/[^/]+){{0,{depth}}}/", ""
    )
    # Escape "+": it is literal in a URI, but url_decode uses form encoding and would turn it into a space.
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_path"
    )


def _select_lines(text_df: DataFrame, depth: int) -> DataFrame:
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        _relative_file_path(F.col("_metadata.file_path"), depth),
        F.col("_metadata.file_block_start").alias("offset"),
        stripped_line.alias("line"),
    )
