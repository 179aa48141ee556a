"""Reconciliation of the server's expected downlink frames with the sends recorded in its log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.operators.messages import is_uplink, is_downlink, to_log_events
from radiofleet.scale.running import (
    NETWORK_SLICE_US,
    last_non_null,
    running,
    event_time_order,
)

_SEND_KEY = ["run_id", "device_id", "us"]


def logged_sends(log: DataFrame) -> DataFrame:
    """Return the SERVER rows as events, dropping the duplicate entry logged directly after each roster."""
    is_roster = is_downlink("ROSTER")
    dedup_key = F.struct(
        is_roster.alias("is_roster"),
        F.when(is_roster, F.struct("target_device_id", "session_id")),
    )
    log_order = event_time_order(["run_id"], slice_us=NETWORK_SLICE_US)
    with_previous = running(
        to_log_events(log), log_order, {"previous": last_non_null(dedup_key).before()}
    )
    return with_previous.filter(
        ~is_uplink() & ~(is_roster & dedup_key.eqNullSafe(F.col("previous")))
    )


def _with_send_rank(df: DataFrame, order_col: str) -> DataFrame:
    return df.withColumn(
        "turn", F.row_number().over(Window.partitionBy(*_SEND_KEY).orderBy(order_col))
    )


def audit_downlink_sends(downlinks: DataFrame, log: DataFrame) -> DataFrame:
    """Match frames to logged sends one to one by run, receiver and time, keeping unmatched rows from both sides.

    ``status`` is ``sent`` or ``failed`` for a match, ``unlogged`` for an unmatched frame and ``no_frame`` for an
    unmatched send. ``size_matches`` compares the frame's length with the logged payload size.
    """
    ts_us = F.unix_micros("ts").alias("us")
    length = F.octet_length("payload").alias("length")
    frames = downlinks.select(
        "downlink_id", "run_id", "device_id", ts_us, length
    ).distinct()
    sends = logged_sends(log).withColumnRenamed("target_device_id", "device_id")
    status = (
        F.when(F.col("log_id").isNull(), "unlogged")
        .when(F.col("downlink_id").isNull(), "no_frame")
        .when(F.col("success"), "sent")
        .otherwise("failed")
    )
    return (
        _with_send_rank(frames, "downlink_id")
        .join(_with_send_rank(sends, "log_id"), [*_SEND_KEY, "turn"], "full")
        .select(
            "downlink_id",
            "log_id",
            "run_id",
            "device_id",
            F.timestamp_micros("us").alias("ts"),
            status.alias("status"),
            (F.col("length") == F.col("payload_size_bytes")).alias("size_matches"),
        )
    )
