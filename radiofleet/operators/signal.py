"""Signal strength (RSSI, dBm) and signal-to-noise ratio (SNR, dB) metrics for the log and the archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.numeric import (
    summary_aggregates,
    finite_or_null,
    is_finite,
    is_valid_reading,
    pearson,
)
from radiofleet.functions.student_t import mean_confidence_interval
from radiofleet.operators.delays import MIN_SAMPLE_SIZE, delay_ms
from radiofleet.operators.messages import (
    is_uplink,
    has_spreading_factor,
    with_condition,
)
from radiofleet.operators.uplinks import valid_uplinks
from radiofleet.protocol import CONDITION_KEY, DEVICE_KEY
from radiofleet.scale.quantiles import median
from radiofleet.scale.running import event_time_order, trailing_sum

MEASURES = ("rssi", "snr")


def _has_both_readings() -> Column:
    return F.col("rssi").isNotNull() & F.col("snr").isNotNull()


def signal_samples(log: DataFrame) -> DataFrame:
    """Filter to log rows with both readings, then replace each non-finite reading with null independently."""
    return log.filter(_has_both_readings()).withColumns(
        {name: finite_or_null(F.col(name)) for name in MEASURES}
    )


def signal_aggregates() -> list[Column]:
    """Return summary aggregates for RSSI and SNR over the rows that ``signal_samples`` keeps."""
    valid_readings = {
        name: F.when(_has_both_readings(), finite_or_null(F.col(name)))
        for name in MEASURES
    }
    return [
        statistic
        for name, value in valid_readings.items()
        for statistic in summary_aggregates(value, name)
    ]


def signal_quality(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation and range of RSSI and SNR. The two counts can differ."""
    stats = (
        log.filter(_has_both_readings())
        .groupBy(*by)
        .agg(*signal_aggregates(), F.count("*").alias("samples"))
    )
    return stats.filter("samples > 0").drop("samples")


def rssi_uncertainty(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute mean RSSI, its 95% CI, and within- and between-device standard deviations per test condition."""
    sender_key = ("network_id", "source_device_id")
    per_run = (
        log.filter(is_uplink() & is_finite(F.col("rssi")))
        .groupBy("run_id", *sender_key)
        .agg(
            F.count("*").alias("n"),
            F.avg("rssi").alias("mean"),
            F.regr_sxx("rssi", "rssi").alias("squares"),
        )
    )
    n, mean = F.col("n"), F.col("mean")
    device_window = Window.partitionBy(*CONDITION_KEY, *sender_key)
    per_device = (
        with_condition(per_run, runs)
        .withColumn(
            "level", F.sum(n * mean).over(device_window) / F.sum(n).over(device_window)
        )
        .groupBy(*CONDITION_KEY, *sender_key, "level")
        .agg(
            F.sum(n).alias("n"),
            F.sum(F.col("squares") + n * (mean - F.col("level")) ** 2).alias("squares"),
        )
    )
    per_condition = per_device.groupBy(*CONDITION_KEY).agg(
        F.sum(n).alias("n"),
        F.count("*").alias("devices"),
        (F.sum(n * F.col("level")) / F.sum(n)).alias("mean"),
        F.sum("squares").alias("within"),
        F.sum(n * F.col("level") ** 2).alias("level_squares"),
        F.stddev_samp("level").alias("between_sd_db"),
    )
    ss_between = F.greatest(F.col("level_squares") - n * mean**2, F.lit(0.0))
    ci_low, ci_high = mean_confidence_interval(
        n, mean, F.sqrt(F.try_divide(F.col("within") + ss_between, n - 1))
    )
    return per_condition.select(
        *CONDITION_KEY,
        "n",
        "devices",
        mean.alias("mean_dbm"),
        ci_low.alias("ci_low_dbm"),
        ci_high.alias("ci_high_dbm"),
        F.sqrt(F.try_divide("within", n - F.col("devices"))).alias("within_sd_db"),
        "between_sd_db",
    )


def metric_correlations(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute Pearson correlations between RSSI, SNR and delay for each spreading factor, one row per pair."""
    rssi = finite_or_null(F.col("rssi"))
    snr = finite_or_null(F.col("snr"))
    delay = delay_ms()
    pairs = {
        "rssi_snr": (rssi, snr),
        "rssi_delay": (rssi, delay),
        "snr_delay": (snr, delay),
    }
    correlations = [
        F.struct(
            F.lit(name).alias("pair"),
            F.count_if(x.isNotNull() & y.isNotNull()).alias("n"),
            pearson(x, y).alias("pearson_r"),
        )
        for name, (x, y) in pairs.items()
    ]
    keys = [*by, "spreading_factor"]
    return (
        log.filter(has_spreading_factor())
        .groupBy(*keys)
        .agg(F.array(*correlations).alias("pairs"))
        .select(*keys, F.inline("pairs"))
    )


def _rssi_readings(frames: DataFrame) -> DataFrame:
    return valid_uplinks(frames.filter(is_valid_reading(F.col("rssi"))), "rssi")


def weakest_links(
    frames: DataFrame, per_network: int = 3, min_readings: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return each network's devices with the lowest median RSSI, among those with at least ``min_readings``."""
    # Filtering on the rank lets Spark keep only the top N rows of each partition before the shuffle.
    rank_window = Window.partitionBy("network_id").orderBy("median_rssi", "device_id")
    return (
        median(_rssi_readings(frames), DEVICE_KEY, "rssi", "median_rssi")
        .filter(F.col("n") >= min_readings)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= per_network)
        .select(
            "network_id",
            "position",
            "device_id",
            F.col("n").alias("readings"),
            "median_rssi",
        )
    )


def signal_drop_alerts(
    frames: DataFrame, drop_db: float = 10.0, baseline_frames: int = 30
) -> DataFrame:
    """Return frames with RSSI at least ``drop_db`` below the mean of the device's previous ``baseline_frames``."""
    rolling_sums = trailing_sum(
        _rssi_readings(frames),
        event_time_order(DEVICE_KEY, ["seq"]),
        "rssi",
        baseline_frames,
        "recent",
    )
    return (
        rolling_sums.filter(
            (F.col("rssi") + drop_db) * baseline_frames <= F.col("recent")
        )
        .withColumn("baseline_rssi", F.col("recent") / baseline_frames)
        .select("seq", *DEVICE_KEY, "ts", "rssi", "baseline_rssi")
    )
