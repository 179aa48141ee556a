"""Queries that run each streaming job over its full input tables and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.replay.server import LOG_COLUMNS
from radiofleet.sources.scratch import create_scratch_folder
from radiofleet.sources.tables import stream_table
from radiofleet.streaming.ack_timeouts import AckTimeouts
from radiofleet.streaming.backlogs import CommandBacklogs
from radiofleet.streaming.monitors import RunReports, SignalWindows, TrafficWindows
from radiofleet.streaming.presence import PresenceTracker
from radiofleet.streaming.server import MessageServer


def stream_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the messaging server over the ingested uplink records and return its log."""
    scratch_dir = create_scratch_folder(spark)
    server = MessageServer(
        spark,
        f"{scratch_dir}/server",
        log=f"{scratch_dir}/log",
        outbox=f"{scratch_dir}/outbox",
    )
    return server.catch_up(stream_table(spark, data_dir, "uplink_records")).select(
        *LOG_COLUMNS
    )


def track_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device transition between active and inactive."""
    frames = stream_table(spark, data_dir, "uplink_frames")
    return PresenceTracker(spark, create_scratch_folder(spark)).catch_up(frames)


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic per network in five-minute windows."""
    frames = stream_table(spark, data_dir, "uplink_frames")
    return TrafficWindows(spark, create_scratch_folder(spark)).catch_up(frames)


def stream_signal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate RSSI per network and spreading factor over a one-hour sliding window."""
    frames = stream_table(spark, data_dir, "uplink_frames")
    return SignalWindows(spark, create_scratch_folder(spark)).catch_up(frames)


def stream_ack_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sent command to its ACK, or mark it as timed out."""
    log = stream_table(spark, data_dir, "message_log")
    return AckTimeouts(spark, create_scratch_folder(spark)).catch_up(log)


def refresh_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the stored report for every run."""
    log = stream_table(spark, data_dir, "message_log")
    return RunReports(spark, create_scratch_folder(spark)).catch_up(log)


def stream_command_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the command backlog for every target device."""
    queued_commands = stream_table(spark, data_dir, "queued_commands")
    frames = stream_table(spark, data_dir, "uplink_frames")
    return CommandBacklogs(spark, create_scratch_folder(spark)).catch_up(
        queued_commands, frames
    )
