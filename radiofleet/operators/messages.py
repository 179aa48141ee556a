"""Helpers for building, filtering and counting message log rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND, to_local_time, log_order_key, log_time_us
from radiofleet.functions.numeric import null_if_empty, nonzero
from radiofleet.operators.uplinks import valid_uplinks, with_frame_fields
from radiofleet.protocol import CONDITION_KEY, SERVER
from radiofleet.sources.schemas import LOG_FIELDS

_NULL_IF_EMPTY = ("target_device_id", "spreading_factor", "session_id")
_NULL_IF_ZERO = ("rssi", "snr", "end_to_end_delay_ms", "payload_size_bytes")


def is_type(message_type: str) -> Column:
    """Return whether a log row has exactly the given message type."""
    return F.col("message_type") == message_type


def is_uplink(message_type: str | None = None) -> Column:
    """Return whether a log row is an uplink, optionally of the given message type."""
    is_from_device = F.col("source_device_id") != SERVER
    return is_from_device & is_type(message_type) if message_type else is_from_device


def is_downlink(message_type: str) -> Column:
    """Return whether a log row is a downlink of the given message type."""
    return (F.col("source_device_id") == SERVER) & is_type(message_type)


def is_sent_command() -> Column:
    """Return whether a log row is a command that the server successfully sent to a device."""
    return (
        is_downlink("COMMAND")
        & F.col("success")
        & F.col("target_device_id").isNotNull()
    )


def is_queued_command() -> Column:
    """Return whether a log row is an uplink command whose target was resolved."""
    return (
        is_uplink("COMMAND") & F.col("success") & F.col("target_device_id").isNotNull()
    )


def logged_device_id() -> Column:
    """Return a log row's device ID: the sender of an uplink or the receiver of a downlink."""
    return F.when(is_uplink(), F.col("source_device_id")).otherwise(
        F.col("target_device_id")
    )


def has_spreading_factor() -> Column:
    """Return whether a row has a non-empty spreading factor."""
    return F.col("spreading_factor") != ""


def to_log_events(log: DataFrame) -> DataFrame:
    """Add the event time in microseconds, ``us``, and the ordering key, ``at``, to each log row."""
    return log.withColumns({"us": log_time_us(), "at": log_order_key()})


def with_condition(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the planned ``run_sf`` and ``run_interval_s`` of each row's run, or nulls if the run is not in ``runs``.

    The run table grows with the fleet, so there is no broadcast hint; Spark decides based on its size.
    """
    return df.join(runs.select("run_id", *CONDITION_KEY), "run_id", "left")


def nullify_empty_log_fields(df: DataFrame) -> DataFrame:
    """Replace zeros and empty strings with nulls in the log columns present in ``df``, as the server's log does."""
    replacements = {name: null_if_empty(F.col(name)) for name in _NULL_IF_EMPTY}
    replacements |= {name: nonzero(F.col(name)) for name in _NULL_IF_ZERO}
    return df.withColumns(
        {name: expr for name, expr in replacements.items() if name in df.columns}
    )


def with_log_timestamps(df: DataFrame, timezone: str) -> DataFrame:
    """Derive ``logged_at`` and ``server_timestamp`` from ``ts``.

    ``timezone`` is the server's local time zone, given as a name or an offset.
    """
    epoch_us = F.unix_micros("ts")
    return df.withColumns(
        {
            "logged_at": to_local_time(epoch_us, timezone),
            "server_timestamp": epoch_us / SECOND,
        }
    )


def to_log_records(frames: DataFrame, downlinks: DataFrame, timezone: str) -> DataFrame:
    """Project uplink and downlink frames to the log columns that do not depend on protocol state."""
    common_cols = ("message_type", "payload_size_bytes")
    uplink_rows = (
        valid_uplinks(frames, *common_cols, "spreading_factor", "rssi", "snr")
        .withColumnsRenamed({"seq": "record_id", "device_id": "source_device_id"})
        .withColumn("direction", F.lit("up"))
    )
    downlink_rows = (
        with_frame_fields(downlinks.filter(F.octet_length("payload") > 0))
        .select(
            "downlink_id", "network_id", "device_id", "ts", "session_id", *common_cols
        )
        .distinct()
        .withColumnsRenamed(
            {"downlink_id": "record_id", "device_id": "target_device_id"}
        )
        .withColumns({"direction": F.lit("down"), "source_device_id": F.lit(SERVER)})
    )
    records = with_log_timestamps(
        nullify_empty_log_fields(
            uplink_rows.unionByName(downlink_rows, allowMissingColumns=True)
        ),
        timezone,
    )
    log_cols = [name for name in LOG_FIELDS if name in records.columns]
    return records.select("direction", "record_id", "network_id", *log_cols)


def select_messages(
    log: DataFrame, message_types: Sequence[str], success: bool | None = None
) -> DataFrame:
    """Filter the log by message type and, optionally, by ``success``."""
    filtered = log.filter(F.col("message_type").isin(*message_types))
    return filtered if success is None else filtered.filter(F.col("success") == success)


def message_type_counts(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per message type, with ``position`` ranking the types in each group by descending count."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc("messages"), "message_type")
    return (
        log.filter("message_type IS NOT NULL")
        .groupBy(*by, "message_type")
        .agg(F.count("*").alias("messages"))
        .withColumn("position", F.row_number().over(rank_window))
    )
