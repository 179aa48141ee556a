"""End-to-end job that runs the streaming server on landed broker messages and analyzes the resulting log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.operators.captures import to_analysis_log, parse_lines
from radiofleet.operators.reports import run_report
from radiofleet.session import many_small_files
from radiofleet.sources.captures import CaptureFolder
from radiofleet.sources.landing import read_uplink_stream
from radiofleet.sources.live_log import extract_network_id
from radiofleet.sources.location import Location
from radiofleet.sources.results import SnapshotTable
from radiofleet.sources.scratch import materialize
from radiofleet.sources.tables import FILES_PER_BATCH
from radiofleet.streaming.server import MessageServer


def serve_and_analyze(
    spark: SparkSession,
    landing: str,
    csv_log: str,
    state: str,
    report: str,
    file_format: str = "json",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process available uplinks, write the log as CSV files, and analyze them into the snapshot table ``report``.

    The log table, outbox and quarantine are also written under ``state``. Returns the report, one row per network.
    """
    Location(spark, csv_log).make_folder()
    server = MessageServer(
        spark, state, f"{state}/log", f"{state}/outbox", csv_log=csv_log
    )
    server.start(
        read_uplink_stream(spark, landing, file_format, files_per_batch)
    ).awaitTermination()
    with many_small_files(spark):
        parsed_df = to_analysis_log(parse_lines(CaptureFolder(spark, csv_log).lines()))
        log_df = materialize(
            parsed_df.withColumn(
                "network_id", extract_network_id(F.col("file_path"))
            ).drop("file_path")
        )
    return SnapshotTable(spark, report).write(run_report(log_df, ["network_id"]))
