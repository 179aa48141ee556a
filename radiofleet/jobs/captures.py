"""Jobs that load and analyze a directory of CSV captures."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.operators import captures, distributions
from radiofleet.operators.delays import delay_by_sf
from radiofleet.operators.messages import message_type_counts
from radiofleet.operators.rates import delivery_rate_by_sf
from radiofleet.operators.reports import run_report
from radiofleet.sources.captures import CaptureFolder
from radiofleet.sources.results import SnapshotTable, write_tables_concurrently
from radiofleet.sources.scratch import materialize

_LOG_TABLE_BUILDERS = {
    "delay_by_sf": delay_by_sf,
    "delay_histogram": distributions.delay_histogram,
    "rssi_histogram": distributions.rssi_histogram,
    "type_counts": message_type_counts,
    "delay_boxes": distributions.delay_box_stats,
}
# Tables that `analyze_captures` writes alongside the report.
DETAIL_TABLES = (*_LOG_TABLE_BUILDERS, "delivery_by_sf")

_COUNT_COLUMNS = ["log_rows", "successful_rosters", "delay_n", "rssi_n", "snr_n"]
_RATE_COLUMNS = ["roster_rate_pct", "delivery_rate_pct"]


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read a capture file or directory as a typed log, dropping malformed lines. Nothing is written."""
    return captures.to_typed_log(
        captures.parse_lines(CaptureFolder(spark, path).lines())
    )


def load_captures(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load all captures into the snapshot table ``output/log``, and malformed lines into ``output/quarantine``.

    Returns the typed log.
    """
    parsed_df = materialize(captures.parse_lines(CaptureFolder(spark, folder).lines()))
    SnapshotTable(spark, f"{output}/quarantine").write(
        captures.get_rejected_lines(parsed_df)
    )
    return SnapshotTable(spark, f"{output}/log").write(captures.to_typed_log(parsed_df))


def analyze_captures(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Analyze all captures, writing the snapshot table ``output/report`` and the detail tables used for charts.

    Returns the report, which has one row per file, including empty files.
    """
    source = CaptureFolder(spark, folder)
    log_df = materialize(captures.to_analysis_log(captures.parse_lines(source.lines())))
    report_df = (
        source.files()
        .join(run_report(log_df, ["file_path"]), "file_path", "left")
        .fillna(0, _COUNT_COLUMNS + _RATE_COLUMNS)
    )
    dfs_by_name = {"report": report_df} | {
        name: build(log_df, ["file_path"])
        for name, build in _LOG_TABLE_BUILDERS.items()
    }
    dfs_by_table = {
        SnapshotTable(spark, f"{output}/{name}"): df for name, df in dfs_by_name.items()
    }
    written_dfs = dict(zip(dfs_by_name, write_tables_concurrently(dfs_by_table)))
    delivery_df = delivery_rate_by_sf(
        log_df, ["file_path"], medians=written_dfs["delay_boxes"]
    )
    SnapshotTable(spark, f"{output}/delivery_by_sf").write(delivery_df)
    return written_dfs["report"]
