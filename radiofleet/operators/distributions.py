"""Histogram and box plot statistics for charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.numeric import is_finite
from radiofleet.operators.delays import completed_delays, seconds
from radiofleet.operators.messages import has_spreading_factor, with_condition
from radiofleet.protocol import CONDITION_KEY
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.quantiles import quantiles

DELAY_BINS = 10
RSSI_BINS = 15
WHISKER_IQR_MULTIPLIER = 1.5


def _histogram(
    value_counts: DataFrame, by: Sequence[str], bins: int, constant_margin: float
) -> DataFrame:
    """Aggregate each group's ``(value, count)`` rows into equal-width bins between its minimum and maximum.

    Bins include their lower edge; the last bin also includes its upper edge. Empty bins are kept.
    """
    margin = F.when(F.min("value") == F.max("value"), constant_margin).otherwise(0.0)
    # Referencing the count stops Spark from pruning it and running a second aggregation without it.
    ranges = (
        value_counts.filter("count > 0")
        .groupBy(*by)
        .agg(
            (F.min("value") - margin).alias("start"),
            (F.max("value") - F.min("value").cast("double") + 2 * margin).alias(
                "width"
            ),
        )
    )
    # Multiply before dividing so that rounding error cannot move a value off a bin edge.
    bin_index = F.least(
        F.floor((F.col("value") - F.col("start")) * bins / F.col("width")),
        F.lit(bins - 1),
    )
    bin_counts = [
        F.sum(F.when(F.col("index") == i, F.col("count")).otherwise(0))
        for i in range(bins)
    ]
    return (
        null_safe_join(value_counts, ranges, by)
        .withColumn("index", bin_index)
        .groupBy(*by, "start", "width")
        .agg(F.array(*bin_counts).alias("counts"))
        .select("*", F.posexplode("counts").alias("index", "n"))
        .select(
            *by,
            (F.col("index") + 1).alias("bin"),
            (F.col("start") + F.col("width") * F.col("index") / bins).alias("low"),
            (F.col("start") + F.col("width") * (F.col("index") + 1) / bins).alias(
                "high"
            ),
            "n",
        )
    )


def delay_histogram(
    log: DataFrame, by: Sequence[str] = (), bins: int = DELAY_BINS
) -> DataFrame:
    """Count each group's delays in equal-width bins. If all are equal, the bins span one second centred on that value."""
    value_counts = (
        completed_delays(log).groupBy(*by, F.col("delay_ms").alias("value")).count()
    )
    return _histogram(value_counts, by, bins, constant_margin=500.0).select(
        *by, "bin", seconds("low").alias("low_s"), seconds("high").alias("high_s"), "n"
    )


def _count_rssi_values(log: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        log.filter(is_finite(F.col("rssi")))
        .groupBy(*by, F.col("rssi").alias("value"))
        .count()
    )


def _bin_rssi_counts(
    value_counts: DataFrame, by: Sequence[str], bins: int
) -> DataFrame:
    return _histogram(value_counts, by, bins, constant_margin=0.5).withColumnsRenamed(
        {"low": "low_dbm", "high": "high_dbm"}
    )


def rssi_histogram(
    log: DataFrame, by: Sequence[str] = (), bins: int = RSSI_BINS
) -> DataFrame:
    """Count each group's finite RSSI readings in equal-width bins, including readings without an SNR."""
    return _bin_rssi_counts(_count_rssi_values(log, by), by, bins)


def rssi_histogram_by_condition(
    log: DataFrame, runs: DataFrame, bins: int = RSSI_BINS
) -> DataFrame:
    """Compute ``rssi_histogram`` per test condition. Readings are pre-aggregated per run before joining to ``runs``."""
    return _bin_rssi_counts(
        with_condition(_count_rssi_values(log, ["run_id"]), runs), CONDITION_KEY, bins
    )


def delay_box_stats(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the delay quartiles, whiskers and outlier count per spreading factor.

    Each whisker extends to the furthest delay within 1.5 interquartile ranges of the box, and never ends inside the box.
    """
    keys = [*by, "spreading_factor"]
    delays = (
        completed_delays(log).filter(has_spreading_factor()).select(*keys, "delay_ms")
    )
    quartiles = quantiles(
        delays, keys, "delay_ms", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    inlier_delay = F.when(
        F.col("delay_ms").between(
            F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
        ),
        F.col("delay_ms"),
    )
    return (
        null_safe_join(delays, quartiles, keys)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(inlier_delay).alias("least"),
            F.max(inlier_delay).alias("greatest"),
            F.count(inlier_delay).alias("inside"),
        )
        .select(
            *keys,
            "n",
            seconds(F.least("least", "q1")).alias("whisker_low_s"),
            *(
                seconds(quartile).alias(f"{quartile}_s")
                for quartile in ("q1", "median", "q3")
            ),
            seconds(F.greatest("greatest", "q3")).alias("whisker_high_s"),
            (F.col("n") - F.col("inside")).alias("outliers"),
        )
    )
