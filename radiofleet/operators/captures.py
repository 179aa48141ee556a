"""Parse CSV capture lines into a typed message log.

A line is *valid* if it has as many fields as its file's header and a parseable timestamp. Columns are resolved
by header name, and columns missing from a file are null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.csv_text import field_at, split_fields, to_number, cast_field
from radiofleet.functions.numeric import null_if_empty
from radiofleet.scale.joins import null_safe_join
from radiofleet.sources.schemas import CSV_HEADER, LOG_FIELDS

# Matches file names that encode a test condition: spreading factor, then polling interval in seconds.
_CONDITION_FILENAME_PATTERN = r"(?:\A|/)(SF[0-9]{1,9})_([0-9]{1,9})\.csv\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into the twelve log fields, all strings except ``logged_at``.

    Invalid lines, including headers and blank lines, get a rejection ``reason`` and keep their raw text.
    """
    first_line = F.min_by("line", "number")
    header_names = F.transform(split_fields(first_line), lambda name: F.trim(name))
    headers = (
        lines.filter("offset = 0")
        .withColumn("number", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(first_line.alias("header"), header_names.alias("names"))
        .select(
            "file_path",
            "header",
            F.size("names").alias("width"),
            F.transform(
                F.lit(list(CSV_HEADER)),
                lambda name: F.array_position("names", name) - 1,
            ).alias("places"),
            F.array_contains("names", "spreading_factor").alias("has_sf_column"),
        )
    )
    fields = {
        name: field_at(F.col("fields"), F.col("places")[index])
        for index, name in enumerate(LOG_FIELDS)
    }
    reason = (
        F.when(F.trim("line") == "", "blank")
        .when(F.col("line") == F.col("header"), "header")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(F.col("logged_at").isNull(), "bad_timestamp")
    )
    return (
        null_safe_join(lines, headers, ["file_path"])
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns(fields)
        .withColumn(
            "logged_at", cast_field(F.col("logged_at"), LOG_FIELDS["logged_at"])
        )
        .withColumn("reason", reason)
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .select("file_path", "has_sf_column", "reason", "line", *LOG_FIELDS)
    )


def to_typed_log(parsed_lines: DataFrame) -> DataFrame:
    """Cast valid lines to the log schema and add the test condition from the file name, if present."""
    sf_label, interval = (
        null_if_empty(F.regexp_extract("file_path", _CONDITION_FILENAME_PATTERN, group))
        for group in (1, 2)
    )
    return parsed_lines.filter("reason IS NULL").select(
        "file_path",
        sf_label.alias("run_sf"),
        interval.cast("int").alias("run_interval_s"),
        "logged_at",
        *(
            cast_field(F.col(name), data_type).alias(name)
            for name, data_type in LOG_FIELDS.items()
            if name != "logged_at"
        ),
    )


def to_analysis_log(parsed_lines: DataFrame) -> DataFrame:
    """Cast valid lines to the types used for analysis.

    Unlike in ``to_typed_log``, delays may be fractional, and a present but non-numeric reading becomes NaN
    rather than null, so that the other reading on the same line is not excluded.
    """
    readings = [
        F.when(
            F.col(name).isNotNull(),
            F.coalesce(to_number(F.col(name)), F.lit(float("nan"))),
        ).alias(name)
        for name in ("rssi", "snr")
    ]
    return parsed_lines.filter("reason IS NULL").select(
        "file_path",
        "message_type",
        "source_device_id",
        "spreading_factor",
        cast_field(F.col("success"), "BOOLEAN").alias("success"),
        to_number(F.col("end_to_end_delay_ms")).alias("end_to_end_delay_ms"),
        *readings,
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return invalid lines with their ``reason`` and number of ``copies``, excluding blanks and each file's first line."""
    return (
        parsed_lines.filter("reason != 'blank'")
        .groupBy("file_path", "line", "reason")
        .agg((F.count("*") - (F.col("reason") == "header").cast("int")).alias("copies"))
        .filter("copies > 0")
    )


def manifest(parsed_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Summarise each file: loaded and rejected row counts, presence of a spreading factor column, and time range."""
    reason = F.col("reason")
    valid_logged_at = F.when(reason.isNull(), F.col("logged_at"))
    return (
        parsed_lines.unionByName(files, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count(valid_logged_at).alias("loaded_rows"),
            (
                F.count_if(reason != "blank")
                - F.least(F.count_if(reason == "header"), F.lit(1))
            ).alias("rejected_rows"),
            (F.count_if("has_sf_column") > 0).alias("has_sf_column"),
            F.min(valid_logged_at).alias("first_logged_at"),
            F.max(valid_logged_at).alias("last_logged_at"),
        )
    )
