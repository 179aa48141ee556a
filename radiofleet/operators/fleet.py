"""Metrics that compare the fleet's observed behavior with its configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND, utc_day
from radiofleet.functions.numeric import floor_div, percent
from radiofleet.operators.messages import is_uplink, is_queued_command
from radiofleet.operators.uplinks import valid_frames, valid_uplinks
from radiofleet.protocol import DEVICE_KEY, KEEPALIVE, SERVER
from radiofleet.scale.components import component_roots
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.quantiles import median
from radiofleet.scale.running import running_max, running, event_time_order

OUTAGE_INTERVALS = 5
INTERVAL_TOLERANCE = 0.25


def keepalive_gaps(frames: DataFrame) -> DataFrame:
    """Return the gap in microseconds, ``gap_us``, between each device's consecutive KEEPALIVEs."""
    keepalives = valid_uplinks(frames, type_code=KEEPALIVE)
    return (
        running(
            keepalives,
            event_time_order(DEVICE_KEY, []),
            {"previous_us": running_max(F.col("us")).before()},
        )
        .filter("previous_us IS NOT NULL")
        .select(*DEVICE_KEY, (F.col("us") - F.col("previous_us")).alias("gap_us"))
    )


def observed_intervals(frames: DataFrame) -> DataFrame:
    """Return each device's observed polling interval: the median gap between its KEEPALIVEs, in seconds."""
    medians = median(keepalive_gaps(frames), DEVICE_KEY, "gap_us", "median_us")
    return medians.select(
        *DEVICE_KEY, (F.col("median_us") / SECOND).alias("observed_interval_s")
    )


def keepalive_loss(frames: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate each device's lost KEEPALIVEs from gaps that span several of its configured intervals.

    A gap of more than five intervals counts as one outage instead of as losses.
    """
    # Intervals are whole seconds, so half-second buckets are enough to round a gap, and they have low cardinality.
    histogram = (
        keepalive_gaps(frames)
        .groupBy(*DEVICE_KEY, floor_div(F.col("gap_us"), SECOND // 2).alias("halves"))
        .count()
    )
    interval_s = F.col("poll_interval_s").cast("long")
    spanned = F.col("spanned")
    gap_count = F.col("count")
    return (
        histogram.join(devices.filter("poll_interval_s > 0"), list(DEVICE_KEY))
        .withColumn("spanned", floor_div(F.col("halves") + interval_s, 2 * interval_s))
        .groupBy(*DEVICE_KEY)
        .agg(
            (F.sum(gap_count) + 1).alias("keepalives"),
            F.sum(
                F.when(
                    spanned.between(1, OUTAGE_INTERVALS), (spanned - 1) * gap_count
                ).otherwise(0)
            ).alias("missed"),
            F.sum(F.when(spanned > OUTAGE_INTERVALS, gap_count).otherwise(0)).alias(
                "outages"
            ),
        )
        .withColumn(
            "loss_pct", percent(F.col("missed"), F.col("missed") + F.col("keepalives"))
        )
    )


def fleet_config_drift(frames: DataFrame, devices: DataFrame) -> DataFrame:
    """Flag devices that are unlisted, silent, or deviate from their configured spreading factor or interval."""
    sf = F.col("spreading_factor")
    most_frequent_sf = F.min_by(
        sf, F.when(sf.isNotNull(), F.struct(-F.col("count"), sf))
    )
    observed = (
        valid_uplinks(frames, "spreading_factor")
        .groupBy(*DEVICE_KEY, sf)
        .count()
        .groupBy(*DEVICE_KEY)
        .agg(most_frequent_sf.alias("observed_sf"), F.lit(True).alias("heard"))
        .join(observed_intervals(frames), list(DEVICE_KEY), "left")
    )
    status = F.when(F.col("listed").isNull(), "unlisted").when(
        F.col("heard").isNull(), "silent"
    )
    interval_s = F.col("poll_interval_s")
    exceeds_tolerance = (
        F.abs(F.col("observed_interval_s") - interval_s)
        > INTERVAL_TOLERANCE * interval_s
    )
    return observed.join(
        devices.withColumn("listed", F.lit(True)), list(DEVICE_KEY), "full"
    ).select(
        *DEVICE_KEY,
        status.otherwise("heard").alias("status"),
        "observed_sf",
        "observed_interval_s",
        (F.col("observed_sf") != sf).alias("sf_drift"),
        F.when(interval_s > 0, exceeds_tolerance).alias("interval_drift"),
    )


def approx_active_devices(frames: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate the number of distinct devices seen on each UTC day and in its trailing seven-day window.

    The frames are scanned once to build one HyperLogLog sketch per day; weekly counts union the daily sketches.
    The relative standard error is about ``2 ** (-precision_bits / 2)``, or 0.6% by default.
    """
    # The length prefix prevents different ID pairs from concatenating to the same string.
    composite_key = F.concat_ws(":", F.length("network_id"), *DEVICE_KEY)
    is_same_day = F.col("day") == F.col("heard_on")
    return (
        valid_frames(frames)
        .groupBy(utc_day(F.unix_micros("ts")).alias("heard_on"))
        .agg(F.hll_sketch_agg(composite_key, precision_bits).alias("sketch"))
        .withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .withColumn("day", F.date_add("heard_on", "days_later"))
        .groupBy("day")
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "daily_devices"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_devices"),
        )
        .filter("daily_devices IS NOT NULL")
    )


def messaging_groups(log: DataFrame) -> DataFrame:
    """Group each network's devices into connected components, using successful commands as edges.

    Each group is identified by its smallest device ID.
    """
    is_edge = is_queued_command() & (F.col("target_device_id") != SERVER)
    endpoints = F.array_compact(
        F.array("source_device_id", F.when(is_edge, F.col("target_device_id")))
    )
    devices = (
        log.filter(is_uplink())
        .select("network_id", F.explode(endpoints).alias("device_id"))
        .distinct()
    )
    roots = component_roots(
        log.filter(is_edge), ["network_id"], "source_device_id", "target_device_id"
    )
    members = devices.join(
        roots.withColumnRenamed("node", "device_id"), list(DEVICE_KEY), "left"
    ).select(*DEVICE_KEY, F.coalesce("root", "device_id").alias("group_id"))
    group_sizes = members.groupBy("network_id", "group_id").agg(
        F.count("*").alias("group_size")
    )
    return null_safe_join(members, group_sizes, ["network_id", "group_id"])
