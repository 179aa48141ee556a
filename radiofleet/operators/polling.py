"""What-if analysis of polling intervals, based on the commands actually queued for each device."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions import power
from radiofleet.functions.clock import SECOND
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.commands import TARGET_KEY
from radiofleet.scale.quantiles import median
from radiofleet.scale.running import running_max, running, event_time_order, total
from radiofleet.sources.scratch import materialize

_PLAN_KEY = [*TARGET_KEY, "interval_s"]


def simulate_polling_waits(
    commands: DataFrame, intervals_s: Sequence[int]
) -> DataFrame:
    """Return ``wait_us`` and the queue ``depth`` on arrival, including the command itself, per command and interval.

    A command is released at the first poll after both its arrival and the previous command's release. Unrolling
    this recurrence, the k-th command is released at poll ``k + max(first_poll(j) - j)`` over all ``j <= k``, which
    can be computed as a running maximum.
    """
    queued = commands.dropna(subset=TARGET_KEY).select(
        "command_id", *TARGET_KEY, F.unix_micros("queued_at").alias("us")
    )
    numbered = materialize(
        running(
            queued.distinct(),
            event_time_order(TARGET_KEY, ["command_id"]),
            {"turn": total(F.lit(1))},
        )
    )
    interval_us = F.col("interval_s").cast("long") * SECOND
    prev_poll = floor_div(F.col("us"), interval_us)
    scenarios = numbered.withColumn("interval_s", F.explode(F.lit(list(intervals_s))))
    with_lag = running(
        scenarios,
        event_time_order(_PLAN_KEY, ["command_id"]),
        {"lag": running_max(prev_poll + 1 - F.col("turn"))},
    )
    release_poll = F.col("turn") + F.col("lag")
    return with_lag.select(
        *_PLAN_KEY,
        (release_poll * interval_us - F.col("us")).alias("wait_us"),
        (release_poll - prev_poll).alias("depth"),
    )


def plan_polling_intervals(
    commands: DataFrame,
    devices: DataFrame,
    profiles: DataFrame,
    intervals_s: Sequence[int] = (60, 120, 180),
) -> DataFrame:
    """Return command wait statistics, peak queue depth and battery life per target device and interval.

    The target is assumed to transmit at every multiple of the interval since the epoch. Battery life is null if
    the target is not in ``devices`` or its spreading factor has no profile.
    """
    waits = materialize(simulate_polling_waits(commands, intervals_s))
    wait_stats = waits.groupBy(*_PLAN_KEY).agg(
        F.count("*").alias("commands"),
        F.avg("wait_us").alias("mean"),
        F.max("wait_us").alias("max"),
        F.max("depth").alias("peak_depth"),
    )
    device_profiles = devices.join(profiles, "spreading_factor").withColumnRenamed(
        "device_id", "target_device_id"
    )
    avg_current_ma = power.average_current_ma(
        F.col("tx_ma"), F.col("tx_s"), F.col("interval_s")
    )
    return (
        wait_stats.join(median(waits, _PLAN_KEY, "wait_us", "median"), _PLAN_KEY)
        .join(device_profiles, list(TARGET_KEY), "left")
        .select(
            *_PLAN_KEY,
            "commands",
            *(
                (F.col(name) / SECOND).alias(f"{name}_wait_s")
                for name in ("mean", "median", "max")
            ),
            "peak_depth",
            power.battery_days(avg_current_ma).alias("battery_days"),
        )
    )
