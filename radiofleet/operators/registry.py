"""The server's device registry and the addresses used to look devices up in it.

A device is registered on its first frame and stays registered, even while inactive, until an eviction
*sweep* finds that its TTL has expired. The server runs a sweep whenever it builds a roster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND
from radiofleet.functions.frames import device_address
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.messages import is_downlink, to_log_events
from radiofleet.operators.presence import log_periods
from radiofleet.operators.uplinks import as_events, valid_frames, valid_uplinks
from radiofleet.protocol import COMMAND, DEVICE_KEY, PRESENCE_TTL_S
from radiofleet.scale.running import (
    NETWORK_SLICE_US,
    as_of_join,
    running_min,
    event_time_order,
)

ADDRESS_KEY = ("network_id", "address")


def registered_periods(
    periods: DataFrame, sweeps: DataFrame, partition_col: str = "network_id"
) -> DataFrame:
    """Add the ordering keys of the ``registered`` and ``evicted`` events to each presence period.

    ``evicted`` is the first sweep after the period, provided it ran before the device became active again.
    A period inherits ``registered`` from the previous period if no sweep ran between them.
    """
    period_ends = periods.withColumn("us", F.col("until_us"))
    desc_order = event_time_order([partition_col], [], NETWORK_SLICE_US).backwards()
    return with_registration(
        as_of_join(period_ends, sweeps, desc_order, {"next_sweep": running_min("at")}),
        [partition_col, "device_id"],
    )


def with_registration(periods: DataFrame, device_key: Sequence[str]) -> DataFrame:
    """Add ``registered`` and ``evicted`` to periods that already have a ``next_sweep`` column.

    ``ends_stay`` flags the last period of each continuous registration.
    """
    # Periods are at least one TTL apart, which bounds the size of each device's window partition.
    device_window = Window.partitionBy(*device_key).orderBy("first_us")
    resumes_before_sweep = F.lead("since").over(device_window) <= F.col("next_sweep")
    is_new_registration = F.lag(F.col("evicted").isNotNull(), default=True).over(
        device_window
    )
    return (
        periods.withColumn(
            "evicted", F.when(resumes_before_sweep, None).otherwise(F.col("next_sweep"))
        )
        .withColumn("registered", F.when(is_new_registration, F.col("since")))
        .withColumn(
            "registered", F.last("registered", ignorenulls=True).over(device_window)
        )
        .withColumn(
            "ends_stay",
            F.col("evicted").isNotNull()
            | F.lead("first_us").over(device_window).isNull(),
        )
        .drop("us", "next_sweep")
    )


def registry_spells(log: DataFrame, ttl_s: int = PRESENCE_TTL_S) -> DataFrame:
    """Return one row per device registration in a run, with its registration and eviction log IDs and uplink count."""
    return (
        registered_periods(
            log_periods(log, ttl_s),
            to_log_events(log.filter(is_downlink("ROSTER"))),
            "run_id",
        )
        .groupBy(
            F.col("registered.seq").alias("registered_log_id"), "run_id", "device_id"
        )
        .agg(
            F.max("evicted.seq").alias("evicted_log_id"),
            F.sum("frames").alias("uplinks"),
        )
    )


def device_addresses(frames: DataFrame) -> DataFrame:
    """Return each device that sent a valid frame, with its two-byte address if it has one."""
    return (
        valid_frames(frames)
        .select(*DEVICE_KEY)
        .distinct()
        .withColumn("address", device_address(F.col("device_id")))
    )


def address_collisions(frames: DataFrame, ttl_s: int = PRESENCE_TTL_S) -> DataFrame:
    """Find addresses shared by multiple devices in a network, which can cause commands to be misrouted.

    ``active_together`` is true if two of the devices were seen less than one TTL apart, either within the
    same TTL-sized time bucket or across adjacent buckets.
    """
    ttl_us = ttl_s * SECOND
    device_buckets = (
        as_events(valid_frames(frames))
        .groupBy(*DEVICE_KEY, floor_div(F.col("us"), ttl_us).alias("slot"))
        .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))
        .withColumn("address", device_address(F.col("device_id")))
        .filter("address IS NOT NULL")
    )
    address_window = Window.partitionBy(*ADDRESS_KEY).orderBy("slot")
    overlaps_prev_bucket = (
        F.col("device_id") != F.lag("device_id").over(address_window)
    ) & (F.col("first_us") - F.lag("last_us").over(address_window) < ttl_us)
    overlaps = (
        device_buckets.groupBy(*ADDRESS_KEY, "slot")
        .agg(
            F.count("*").alias("devices"),
            F.min("device_id").alias("device_id"),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
        )
        .withColumn("together", (F.col("devices") > 1) | overlaps_prev_bucket)
        .groupBy(*ADDRESS_KEY)
        .agg((F.count_if("together") > 0).alias("active_together"))
    )
    collisions = (
        device_addresses(frames)
        .filter("address IS NOT NULL")
        .groupBy(*ADDRESS_KEY)
        .agg(F.sort_array(F.collect_list("device_id")).alias("device_ids"))
        .filter(F.size("device_ids") > 1)
    )
    command_counts = (
        valid_uplinks(frames, "target_address", type_code=COMMAND)
        .groupBy("network_id", F.col("target_address").alias("address"))
        .agg(F.count("*").alias("commands"))
    )
    return (
        collisions.join(overlaps, list(ADDRESS_KEY))
        .join(command_counts, list(ADDRESS_KEY), "left")
        .fillna(0, ["commands"])
    )
