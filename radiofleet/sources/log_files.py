"""Read and write the message log in the server's 12-field exchange format, as CSV or Parquet partitioned by run."""

import re
import uuid
from functools import partial
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from radiofleet.operators.messages import nullify_empty_log_fields
from radiofleet.sources.line_files import write_line_files
from radiofleet.sources.location import Location
from radiofleet.sources.schemas import (
    CSV_HEADER,
    CSV_TIME_PATTERN,
    LOG_FIELDS,
    LOG_LINE,
)
from radiofleet.sources.scratch import materialize
from radiofleet.sources.tables import with_trigger

FORMATS = ("csv", "parquet")
ROWS_PER_FILE = 250_000
LINE_END = "\r\n"
HEADER_LINE = ",".join(CSV_HEADER) + LINE_END

# Override Spark's defaults to escape quotes by doubling them and to preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = _CSV_OPTIONS | {"lineSep": LINE_END, "emptyValue": ""}
# Partition directory names percent-encode these characters and use the default name for missing values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")


def _format_plain_decimal(value: Column) -> Column:
    """Format a double as a plain decimal when lossless, avoiding Spark's scientific notation for epoch seconds."""
    decimal_str = F.regexp_replace(
        value.try_cast("decimal(38, 6)").cast("string"), r"\.?0+\z", ""
    )
    return F.when(decimal_str.try_cast("double") == value, decimal_str).otherwise(
        value.cast("string")
    )


def _format_csv_columns(log: DataFrame) -> DataFrame:
    # Cast the TIMESTAMP_NTZ directly, since date_format would convert it through the session time zone.
    timestamp_str = F.col("logged_at").cast("string")
    millis = F.rpad(F.substring(timestamp_str, 21, 3), 3, "0")
    return log.withColumns(
        {
            "logged_at": F.concat(
                F.substring(timestamp_str, 1, 19), F.lit("."), millis
            ),
            "success": F.initcap(F.col("success").cast("string")),
            **{
                name: _format_plain_decimal(F.col(name))
                for name, dtype in LOG_FIELDS.items()
                if dtype == "DOUBLE"
            },
        }
    ).withColumnRenamed("logged_at", CSV_HEADER[0])


def create_csv_writer(log: DataFrame) -> DataFrameWriter:
    """Return a writer that outputs the log in the server's CSV format."""
    return _format_csv_columns(log).write.format("csv").options(**_CSV_WRITE_OPTIONS)


def to_csv_lines(log: DataFrame, key_col: str) -> DataFrame:
    """Serialize each row to a ``line`` as ``create_csv_writer`` would, with ``key_col`` split out as a string ``key``."""
    options = {
        name: str(value)
        for name, value in _CSV_WRITE_OPTIONS.items()
        if name != "header"
    }
    formatted_df = _format_csv_columns(log)
    line = F.concat(
        F.to_csv(F.struct(*formatted_df.drop(key_col).columns), options),
        F.lit(LINE_END),
    )
    return formatted_df.select(
        F.col(key_col).cast("string").alias("key"), line.alias("line")
    )


def _partition_for_export(log: DataFrame, by: str, rows_per_file: int) -> DataFrame:
    """Range-partition and sort the log, splitting a group by time only if it is too large for one file."""
    large_groups_df = materialize(
        log.groupBy(by).count().filter(F.col("count") > rows_per_file)
    )
    split_key = F.when(F.col("count").isNotNull(), F.col("server_timestamp"))
    # File creation dominates the cost, so set the partition count explicitly to keep small logs from being coalesced.
    num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiebreak_cols = [name for name in ("log_id", "seq", "step") if name in log.columns]
    return (
        log.join(large_groups_df, by, "left")
        .repartitionByRange(num_partitions, by, split_key)
        .sortWithinPartitions(by, "server_timestamp", *tiebreak_cols)
    )


def _build_export_path(by: str, export: str, value: str | None, piece: int) -> str:
    """Build a file path that is unique across exports. Within a group, paths sort in row order."""
    escaped_parts = (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in (by, value or _DEFAULT_PARTITION_NAME)
    )
    return f"{'='.join(escaped_parts)}/part-{TaskContext.get().partitionId():05d}-{export}.c{piece:05d}.csv"


def append_log_stream(
    log: DataFrame,
    path: str,
    checkpoint_path: str,
    file_format: str = "csv",
    by: str | None = None,
    every: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> StreamingQuery:
    """Start a streaming query that appends log rows to ``path``, optionally partitioned by the ``by`` column.

    Rows are written exactly once, without a shuffle. Restarting with the same ``checkpoint_path`` resumes the query.
    A batch only adds files, each with its own header. Spark's file sink lists committed files in
    ``path/_spark_metadata``, so Spark ignores files left by failed attempts; other readers should use that list too.
    """
    _validate_format(file_format)
    partition_cols = [by] if by else []
    df = nullify_empty_log_fields(log).select(*partition_cols, *LOG_FIELDS)
    writer = (
        _format_csv_columns(df).writeStream.options(**_CSV_WRITE_OPTIONS)
        if file_format == "csv"
        else df.writeStream
    )
    sink = with_trigger(writer, every).options(
        maxRecordsPerFile=rows_per_file, checkpointLocation=checkpoint_path
    )
    return sink.start(path, file_format, partitionBy=partition_cols)


def write_message_log(
    log: DataFrame,
    path: str,
    file_format: str = "csv",
    by: str = "run_id",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Append log rows under ``path/<by>=<value>`` in log order, with one file per group or several for large groups.

    A replayed log has no runs, so apply ``with_log_timestamps`` and export it by ``network_id``. For a streaming
    DataFrame, rows received since the last call are appended in arrival order; see ``append_log_stream``.
    """
    _validate_format(file_format)
    if log.isStreaming:
        query = append_log_stream(
            log,
            path,
            f"{path}/_checkpoint",
            file_format,
            by,
            rows_per_file=rows_per_file,
        )
        query.awaitTermination()
        return
    df = _partition_for_export(nullify_empty_log_fields(log), by, rows_per_file).select(
        by, *LOG_FIELDS
    )
    if file_format == "csv" and (
        mounted_path := Location(log.sparkSession, path).mounted_path()
    ):
        build_path = partial(_build_export_path, by, uuid.uuid4().hex)
        write_line_files(
            to_csv_lines(df, by), mounted_path, HEADER_LINE, build_path, rows_per_file
        )
        Path(mounted_path, "_SUCCESS").touch()
        return
    writer = create_csv_writer(df) if file_format == "csv" else df.write
    writer.option("maxRecordsPerFile", rows_per_file).save(
        path, file_format, mode="append", partitionBy=by
    )


def read_log_text(spark: SparkSession, path: str, by_run: bool = True) -> DataFrame:
    """Read a CSV log, keeping the timestamp and success flag as raw strings."""
    raw_fields = {
        "logged_at": "timestamp_text STRING",
        "success": "success_text STRING",
    }
    fields = [
        raw_fields.get(name, f"{name} {dtype}") for name, dtype in LOG_FIELDS.items()
    ]
    schema = ", ".join(fields + ["run_id BIGINT"] * by_run)
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path, multiLine=True)
    return df.select("run_id", *df.columns[:-1]) if by_run else df


def read_message_log(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read an export partitioned by run as ``run_id`` plus the 12 typed fields. For other CSV logs, see ``captures``."""
    _validate_format(file_format)
    if file_format == "parquet":
        df = spark.read.schema(f"{LOG_LINE}, run_id BIGINT").parquet(path)
    else:
        df = read_log_text(spark, path).withColumns(
            {
                "logged_at": F.to_timestamp_ntz(
                    "timestamp_text", F.lit(CSV_TIME_PATTERN)
                ),
                "success": F.col("success_text") == "True",
            }
        )
    return df.select("run_id", *LOG_FIELDS)
