"""Batch queries that reproduce the messaging server's behaviour from the uplink archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.functions.frames import to_base64
from radiofleet.jobs import replay as replay_jobs
from radiofleet.operators import commands, uplinks
from radiofleet.replay import reconcile
from radiofleet.replay.server import replay
from radiofleet.replay.state import device_states
from radiofleet.sources.scratch import create_scratch_folder
from radiofleet.sources.tables import read_table, table_path


def resolve_command_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each command's address to a registered device, assuming every DISCOVER sweeps the registry."""
    return commands.resolve_command_targets(
        read_table(spark, data_dir, "uplink_frames")
    )


def deliver_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each queued command to the uplink that releases it, if any."""
    queued_commands = read_table(spark, data_dir, "queued_commands")
    frames = read_table(spark, data_dir, "uplink_frames")
    return commands.deliver_commands(queued_commands, frames)


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session opened by each DISCOVER."""
    return uplinks.open_sessions(read_table(spark, data_dir, "uplink_frames"))


def bind_command_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each command's target and the session it is bound to."""
    return replay(read_table(spark, data_dir, "uplink_frames")).commands()


def match_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ACK to the session it closes and compute the end-to-end delay."""
    return replay(read_table(spark, data_dir, "uplink_frames")).acks()


def session_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's lifecycle: its DISCOVER, commands and ACK."""
    return replay(read_table(spark, data_dir, "uplink_frames")).sessions()


def trace_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each command from its sender through the queue to its ACK, including the session matched to that ACK."""
    return replay(read_table(spark, data_dir, "uplink_frames")).traces()


def derive_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the full message log for every network."""
    return replay_jobs.derive_message_log(
        spark, table_path(data_dir, "uplink_frames"), create_scratch_folder(spark)
    )


def derive_downlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every roster and command downlink the server should send, with its topic and base64-encoded frame."""
    outbox = replay_jobs.derive_downlinks(
        spark, table_path(data_dir, "uplink_frames"), create_scratch_folder(spark)
    )
    payload = to_base64(F.col("payload")).alias("frm_payload")
    return outbox.select(
        "seq", "network_id", "ts", "device_id", "message_type", "topic", payload
    )


def uplinks_to_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery and delay metrics for each network."""
    return replay_jobs.report_networks(
        spark, table_path(data_dir, "uplink_frames"), create_scratch_folder(spark)
    )


def resume_server_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's final state after replaying the archive in passes, saving and restoring state between them."""
    archive_path = table_path(data_dir, "uplink_frames")
    return device_states(
        replay_jobs.replay_in_passes(spark, archive_path, create_scratch_folder(spark))
    )


def reconcile_log_with_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the discrepancies between each run's log and a replay of the server's rules."""
    return reconcile.reconcile_log_with_replay(
        read_table(spark, data_dir, "message_log")
    )
