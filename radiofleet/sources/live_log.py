"""The live server log as CSV files, one directory per network, always containing each current line exactly once.

Each file holds the lines for a bounded number of uplinks from one network and day that were first logged in the
same step. A step therefore adds new files, and rewrites an existing one only if a late frame changed one of its lines.
"""

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import utc_day
from radiofleet.functions.numeric import floor_div
from radiofleet.scale.running import NETWORK_SLICE_US, running, event_time_order, total
from radiofleet.sources.line_files import write_line_files
from radiofleet.sources.location import Location, TemporaryFolder
from radiofleet.sources.log_files import (
    HEADER_LINE,
    ROWS_PER_FILE,
    to_csv_lines,
    create_csv_writer,
)
from radiofleet.sources.schemas import LOG_FIELDS

_FOLDER_PREFIX = "network-"
_MAX_CONCURRENT_RENAMES = 8


def assign_file_names(uplinks_df: DataFrame, step: int) -> DataFrame:
    """Return the ``seq`` and assigned ``file_name`` of each uplink first logged in ``step``."""
    numbered_df = running(
        uplinks_df,
        event_time_order(["network_id"], slice_us=NETWORK_SLICE_US),
        {"number": total(F.lit(1))},
    )
    day = utc_day(F.col("us")).cast("string")
    file_index = floor_div(F.col("number"), ROWS_PER_FILE)
    return numbered_df.select(
        "seq",
        F.format_string("%s_%06d_%04d.csv", day, F.lit(step), file_index).alias(
            "file_name"
        ),
    )


def extract_step(file_name: Column) -> Column:
    """Extract the step that created a file from its name."""
    return F.split(file_name, "_")[1].cast("long")


def extract_network_id(file_path: Column) -> Column:
    """Extract the network ID from a file path relative to the log directory."""
    return F.url_decode(F.regexp_extract(file_path, f"^{_FOLDER_PREFIX}([^/]*)/", 1))


def publish_files(lines_df: DataFrame, folder: str) -> None:
    """Write one complete file per network and ``file_name``, in log order, and publish each atomically."""
    spark = lines_df.sparkSession
    # Captures are read line by line, so fields must not contain line breaks.
    sanitized_columns = {
        name: F.translate(name, "\r\n", "  ")
        for name, data_type in LOG_FIELDS.items()
        if data_type == "STRING"
    }
    target = F.concat(
        F.lit(_FOLDER_PREFIX), F.url_encode("network_id"), F.lit("/"), "file_name"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = lines_df.withColumns(
        {"target": target, **sanitized_columns}
    ).repartition(num_partitions, "target")
    sorted_df = partitioned_df.sortWithinPartitions(
        "target", "ts", "seq", "step"
    ).select("target", *LOG_FIELDS)
    if mounted_path := Location(spark, folder).mounted_path():
        write_line_files(
            to_csv_lines(sorted_df, "target"),
            mounted_path,
            HEADER_LINE,
            lambda target, _: target,
        )
    else:
        _publish_through_hadoop(sorted_df, folder)


def _publish_through_hadoop(sorted_df: DataFrame, folder: str) -> None:
    spark = sorted_df.sparkSession
    staging = TemporaryFolder(spark, f"{folder}/_writing")
    create_csv_writer(sorted_df).save(f"{staging.path}/files", partitionBy="target")

    def publish_partition(partition: str) -> None:
        partition_path = f"{staging.path}/files/{partition}"
        (part_file,) = Location(spark, partition_path).children()
        relative_path = unquote(partition.removeprefix("target="))
        Location(spark, f"{partition_path}/{part_file}").publish_as(
            Location(spark, f"{folder}/{relative_path}")
        )

    names = Location(spark, f"{staging.path}/files").children()
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                publish_partition,
                (name for name in names if name.startswith("target=")),
            )
        )
    staging.remove()
