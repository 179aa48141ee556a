"""Device presence tracking. A device is active until the time to live (TTL) has elapsed since its last frame."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND, utc_day
from radiofleet.functions.frames import type_code, type_name
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.messages import is_uplink, to_log_events
from radiofleet.operators.uplinks import as_events, valid_frames, valid_uplinks
from radiofleet.protocol import DEVICE_KEY, PRESENCE_TTL_S
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.running import (
    NETWORK_SLICE_US,
    as_of_join,
    event_time_order,
    total,
)
from radiofleet.sources.scratch import materialize


def presence_periods(
    events: DataFrame,
    device_key: Sequence[str] = DEVICE_KEY,
    ttl_s: int = PRESENCE_TTL_S,
) -> DataFrame:
    """Sessionize each device's events into presence periods.

    A period has ``since`` (its minimum ordering key), ``first_us``, ``last_us``, ``until_us`` (exclusive) and
    ``frames``. A gap within a TTL-sized time bucket cannot end a period, so events are pre-aggregated per
    bucket. The window then processes at most one row per device and bucket, regardless of event volume.
    """
    ttl_us = ttl_s * SECOND
    buckets = events.groupBy(
        *device_key, floor_div(F.col("us"), ttl_us).alias("slot")
    ).agg(
        F.min("at").alias("since"),
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.count("*").alias("frames"),
    )
    device_window = Window.partitionBy(*device_key).orderBy("slot")
    is_new_period = F.col("first_us") - F.lag("last_us").over(device_window) >= ttl_us
    return (
        buckets.withColumn("begins", is_new_period)
        .withColumn("period", F.count_if("begins").over(device_window))
        .groupBy(*device_key, "period")
        .agg(
            F.min("since").alias("since"),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            (F.max("last_us") + ttl_us).alias("until_us"),
            F.sum("frames").alias("frames"),
        )
        .drop("period")
    )


def frame_periods(frames: DataFrame, ttl_s: int = PRESENCE_TTL_S) -> DataFrame:
    """Return the presence periods of archived frames, without frame counts.

    The result is materialized because it is small and every caller reads it more than once. Duplicates do not
    affect period boundaries, so deduplication is skipped to avoid a shuffle.
    """
    return materialize(
        presence_periods(as_events(valid_frames(frames)), ttl_s=ttl_s).drop("frames")
    )


def log_periods(log: DataFrame, ttl_s: int = PRESENCE_TTL_S) -> DataFrame:
    """Return the materialized presence periods for each ``run_id`` and ``device_id`` in a message log."""
    uplink_events = to_log_events(log.filter(is_uplink())).withColumnRenamed(
        "source_device_id", "device_id"
    )
    return materialize(presence_periods(uplink_events, ["run_id", "device_id"], ttl_s))


def count_active(
    probes: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """For each probe row and named condition, count the matching periods with the same key active at that time.

    Probes with an ordering key ``at`` include periods started at or before that key; probes with only ``us``
    include all periods started in that microsecond. The counts are running sums over period starts and ends,
    which avoids a range join.
    """
    start_event = F.struct(
        F.col("first_us").alias("us"),
        F.col("since").alias("at"),
        F.lit(1).alias("step"),
    )
    end_event = F.struct(
        F.col("until_us").alias("us"), F.lit(None).alias("at"), F.lit(-1).alias("step")
    )
    boundaries = periods.select("*", F.inline(F.array(start_event, end_event)))
    order = event_time_order(
        keys, ["at"] if "at" in probes.columns else [], NETWORK_SLICE_US
    )
    aggregates = {
        name: total(F.when(condition, F.col("step")))
        for name, condition in conditions.items()
    }
    return as_of_join(probes, boundaries, order, aggregates).fillna(0, list(conditions))


def presence_intervals(frames: DataFrame, ttl_s: int = PRESENCE_TTL_S) -> DataFrame:
    """Return the periods in which each device was active, with the number of frames in each."""
    return presence_periods(valid_uplinks(frames), ttl_s=ttl_s).select(
        *DEVICE_KEY,
        F.timestamp_micros("first_us").alias("active_from"),
        F.timestamp_micros("last_us").alias("last_seen"),
        F.timestamp_micros("until_us").alias("active_until"),
        "frames",
    )


def _with_activity(
    devices: DataFrame, ttl_s: int, now: datetime | None = None
) -> DataFrame:
    """Add ``as_of``, which defaults to the network's latest ``last_seen``, and an ``active`` flag."""
    if now is None:
        latest_per_network = devices.groupBy("network_id").agg(
            F.max("last_seen").alias("as_of")
        )
        with_as_of = null_safe_join(devices, latest_per_network, ["network_id"])
    else:
        with_as_of = devices.withColumn("as_of", F.lit(now))
    return with_as_of.withColumn(
        "active", F.unix_micros("as_of") - F.unix_micros("last_seen") < ttl_s * SECOND
    )


def device_last_seen(
    frames: DataFrame, now: datetime | None = None, ttl_s: int = PRESENCE_TTL_S
) -> DataFrame:
    """Return each device's latest valid frame and whether it is active as of ``now`` or its network's last frame."""
    eligible_frames = valid_frames(
        frames if now is None else frames.filter(F.col("ts") <= now)
    )
    latest_frame = F.max(
        F.struct("ts", "seq", F.substring("payload", 1, 1).alias("first_byte"))
    )
    devices = eligible_frames.groupBy(*DEVICE_KEY).agg(
        latest_frame["ts"].alias("last_seen"),
        latest_frame["seq"].alias("last_seq"),
        type_name(type_code(latest_frame["first_byte"])).alias("last_type"),
    )
    return _with_activity(devices, ttl_s, now)


def merge_presence(
    registry: DataFrame, frames: DataFrame, ttl_s: int = PRESENCE_TTL_S
) -> DataFrame:
    """Upsert frames into a saved registry and flag expired devices as of each network's latest ``last_seen``.

    Returns each device's ``last_seen``, which never decreases, its ``change`` type (inserted, updated or
    kept) and an ``evicted`` flag.
    """
    combined = registry.select(
        *DEVICE_KEY, F.col("last_seen").alias("saved")
    ).unionByName(
        valid_frames(frames).select(*DEVICE_KEY, F.col("ts").alias("heard")),
        allowMissingColumns=True,
    )
    change_type = F.when(F.col("saved").isNull(), "inserted").when(
        F.col("heard") > F.col("saved"), "updated"
    )
    merged = (
        combined.groupBy(*DEVICE_KEY)
        .agg(F.max("saved").alias("saved"), F.max("heard").alias("heard"))
        .withColumns(
            {
                "last_seen": F.greatest("saved", "heard"),
                "change": change_type.otherwise("kept"),
            }
        )
    )
    return _with_activity(merged, ttl_s).select(
        *DEVICE_KEY, "last_seen", "change", (~F.col("active")).alias("evicted")
    )


def peak_active_devices(frames: DataFrame, ttl_s: int = PRESENCE_TTL_S) -> DataFrame:
    """Return the peak active device count, its first occurrence and the distinct devices seen per network and UTC day.

    Concurrency is measured at frame times. It only increases when a period starts, so the peak is at a period
    start or at the day's first frame.
    """
    periods = frame_periods(frames, ttl_s)
    day = utc_day(F.col("us")).alias("day")
    daily_stats = (
        as_events(valid_frames(frames))
        .groupBy("network_id", day)
        .agg(
            F.min("us").alias("us"),
            F.count_distinct("device_id").alias("devices_heard"),
        )
        .drop("day")
    )
    period_starts = periods.select("network_id", F.col("first_us").alias("us"))
    probes = daily_stats.unionByName(period_starts, allowMissingColumns=True)
    return (
        count_active(probes, periods, ["network_id"], {"active": F.lit(True)})
        .groupBy("network_id", day)
        .agg(
            F.max("active").alias("peak_devices"),
            F.timestamp_micros(F.max_by("us", F.struct("active", -F.col("us")))).alias(
                "peak_at"
            ),
            F.max("devices_heard").alias("devices_heard"),
        )
    )
