"""Command target resolution, queueing and downlink delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import MAX_TIME_US, whole_ms
from radiofleet.functions.frames import build_command_frame, device_address, to_base64
from radiofleet.operators.presence import frame_periods
from radiofleet.operators.registry import registered_periods
from radiofleet.operators.uplinks import valid_uplinks
from radiofleet.protocol import (
    COMMAND,
    DEVICE_KEY,
    DISCOVER,
    DOWNLINK_BODY,
    DOWNLINK_TOPIC,
    PRESENCE_TTL_S,
)
from radiofleet.scale.queues import match_fifo
from radiofleet.scale.running import (
    as_of_join,
    running_max,
    running_min,
    event_time_order,
)
from radiofleet.sources.scratch import materialize

TARGET_KEY = ("network_id", "target_device_id")


def lookup_targets(commands: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``target_device_id``: the earliest-registered device in the registry with the command's target address.

    Among the registrations that end after a command, only the earliest can be its target, and only if it
    had started by the time of the command. This is computed as a running minimum in reverse time order over
    the last ``registered_periods`` row of each registration.
    """
    registrations = (
        periods.withColumn("target_address", device_address(F.col("device_id")))
        .filter("ends_stay AND target_address IS NOT NULL")
        .withColumns(
            {"us": F.coalesce("evicted.us", F.lit(MAX_TIME_US)), "at": F.col("evicted")}
        )
    )
    reverse_order = event_time_order(["network_id", "target_address"]).backwards()
    return (
        as_of_join(
            commands,
            registrations,
            reverse_order,
            {"stay": running_min(F.struct("registered", "device_id"))},
        )
        .withColumn(
            "target_device_id",
            F.when(F.col("stay.registered") <= F.col("at"), F.col("stay.device_id")),
        )
        .drop("stay")
    )


def resolve_command_targets(
    frames: DataFrame, ttl_s: int = PRESENCE_TTL_S
) -> DataFrame:
    """Resolve each COMMAND's target and the time since it was last seen, treating every DISCOVER as an eviction sweep."""
    commands = valid_uplinks(frames, "target_address", type_code=COMMAND)
    periods = registered_periods(
        frame_periods(frames, ttl_s), valid_uplinks(frames, type_code=DISCOVER)
    )
    resolved = materialize(lookup_targets(commands, periods))
    target_uplinks = valid_uplinks(frames).withColumnRenamed(
        "device_id", "target_device_id"
    )
    return as_of_join(
        resolved,
        target_uplinks,
        event_time_order(TARGET_KEY),
        {"heard_us": running_max(F.col("us"))},
    ).select(
        "seq",
        *DEVICE_KEY,
        "target_address",
        "target_device_id",
        F.col("target_device_id").isNotNull().alias("success"),
        whole_ms(F.col("us") - F.col("heard_us")).alias("target_silent_ms"),
    )


def deliver_commands(commands: DataFrame, frames: DataFrame) -> DataFrame:
    """Deliver queued commands in FIFO order, one per subsequent uplink from the target device.

    The delivery columns are null for a command that is still pending.
    """
    frame_hex = F.hex(build_command_frame(F.col("body"))).alias("frame_hex")
    queued = (
        commands.filter("target_device_id IS NOT NULL")
        .select(
            "command_id", *TARGET_KEY, frame_hex, F.unix_micros("queued_at").alias("us")
        )
        .distinct()
    )
    enqueue_events = queued.withColumn(
        "at", F.struct("us", F.col("command_id").alias("seq"))
    )
    target_uplinks = valid_uplinks(frames).withColumnRenamed(
        "device_id", "target_device_id"
    )
    deliveries = match_fifo(
        enqueue_events, target_uplinks, event_time_order(TARGET_KEY, ["change", "at"])
    )
    return queued.join(
        deliveries.select(F.col("at.seq").alias("command_id"), "served_at"),
        "command_id",
    ).select(
        "command_id",
        *TARGET_KEY,
        "frame_hex",
        F.col("served_at.seq").alias("delivered_seq"),
        F.timestamp_micros("served_at.us").alias("delivered_at"),
        whole_ms(F.col("served_at.us") - F.col("us")).alias("wait_ms"),
    )


def with_broker_message(downlinks: DataFrame) -> DataFrame:
    """Add the ``topic`` and JSON ``value`` of the broker message that sends ``payload`` to a device."""
    return downlinks.withColumns(
        {
            "topic": F.format_string(DOWNLINK_TOPIC, *DEVICE_KEY),
            "value": F.format_string(DOWNLINK_BODY, to_base64(F.col("payload"))),
        }
    )


def downlink_outbox(downlinks: DataFrame) -> DataFrame:
    """Build one broker message per distinct downlink that has a payload."""
    frames = (
        downlinks.filter("payload IS NOT NULL")
        .select("downlink_id", *DEVICE_KEY, "payload")
        .distinct()
    )
    return with_broker_message(frames).select("downlink_id", "topic", "value")
