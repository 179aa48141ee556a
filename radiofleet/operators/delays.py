"""Statistics on end-to-end delay, the time from a session's DISCOVER to the ACK that closes it.

Statistics are computed on the logged milliseconds, where ties and zero variance are exact, and then
converted to seconds. Negative delays, caused by the clock being set back, are kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import log_time_us, utc_day
from radiofleet.functions.numeric import Z_95
from radiofleet.functions.student_t import mean_confidence_interval, two_sided_p_value
from radiofleet.operators.messages import has_spreading_factor, is_type
from radiofleet.protocol import CONDITION_KEY
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.quantiles import median, quantiles, summary_statistics

MIN_SAMPLE_SIZE = 30


def delay_ms() -> Column:
    """Return the logged delay for ACK rows and null for all others."""
    return F.when(is_type("ACK"), F.col("end_to_end_delay_ms"))


def seconds(milliseconds: Column | str) -> Column:
    """Convert milliseconds to seconds without rounding."""
    return F.try_divide(milliseconds, F.lit(1000))


def completed_delays(log: DataFrame) -> DataFrame:
    """Filter to ACK rows with a non-null delay and add it as ``delay_ms`` and ``delay_s``."""
    logged_ms = F.col("end_to_end_delay_ms")
    return log.filter(is_type("ACK") & logged_ms.isNotNull()).withColumns(
        {"delay_ms": logged_ms, "delay_s": seconds(logged_ms)}
    )


def delay_aggregates(milliseconds: Column | str, prefix: str = "") -> list[Column]:
    """Build the ``mean_s``, ``sd_s`` (sample), ``min_s`` and ``max_s`` aggregates, with ``prefix`` on each name."""
    agg_functions = {
        "mean_s": F.avg,
        "sd_s": F.stddev_samp,
        "min_s": F.min,
        "max_s": F.max,
    }
    return [
        seconds(agg_fn(milliseconds)).alias(prefix + name)
        for name, agg_fn in agg_functions.items()
    ]


def delay_moments(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation and range of delays per non-empty group."""
    return (
        completed_delays(log)
        .groupBy(*by)
        .agg(F.count("*").alias("n"), *delay_aggregates("delay_ms"))
        .filter("n > 0")
    )


def median_delay(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count and exact, interpolated median of delays per non-empty group."""
    medians = median(completed_delays(log), by, "delay_ms", "median_ms")
    return medians.select(*by, "n", seconds("median_ms").alias("median_s"))


def with_median_delay(
    groups: DataFrame, log: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``delay_median_s`` to a table with one row per group of the log; null for a group without delays."""
    medians = median_delay(log, by).select(
        *by, F.col("median_s").alias("delay_median_s")
    )
    return null_safe_join(groups, medians, by, "left")


def delay_summary(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, median, sample standard deviation and range of delays per non-empty group."""
    stats_in_seconds = (
        seconds(name).alias(f"{name}_s")
        for name in ("mean", "median", "sd", "min", "max")
    )
    return summary_statistics(completed_delays(log), by, "delay_ms").select(
        *by, "n", *stats_in_seconds
    )


def delay_confidence_interval(
    log: DataFrame, by: Sequence[str] = (), confidence_level: float = 0.95
) -> DataFrame:
    """Extend ``delay_summary`` with a Student-t confidence interval for the mean and a minimum sample size flag."""
    low, high = mean_confidence_interval(
        F.col("n"), F.col("mean_s"), F.col("sd_s"), confidence_level
    )
    return delay_summary(log, by).withColumns(
        {
            "ci_low_s": low,
            "ci_high_s": high,
            "enough_samples": F.col("n") >= MIN_SAMPLE_SIZE,
        }
    )


def delay_by_sf(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean and sample standard deviation of delays per spreading factor."""
    return delay_moments(
        log.filter(has_spreading_factor()), [*by, "spreading_factor"]
    ).drop("min_s", "max_s")


def approx_delay_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 delays per UTC day and overall (``day`` is null) using mergeable sketches.

    Each estimate is an observed delay with a rank error of at most ``n / accuracy``.
    """
    estimates = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        completed_delays(log)
        .withColumn("day", utc_day(log_time_us()))
        .rollup("day")
        .agg(
            F.count("*").alias("n"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
            ),
        )
    )


def _bootstrap_rank(n: Column) -> Column:
    return F.ceil(n * (0.5 - Z_95 / (2 * F.sqrt(n + Z_95**2))))


def bootstrap_median_delay(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the median delay and its 95% bootstrap percentile interval, in the limit of infinitely many resamples.

    A resample's median is at most the k-th smallest delay when at least half its draws are, which is a tail
    probability of Binomial(n, k / n) (Efron, "Bootstrap methods: another look at the jackknife", 1979). Solving its
    normal approximation for 2.5% gives the rank of each bound, without sampling noise or replicating the data.
    """
    bound_ranks = {"low": _bootstrap_rank, "high": lambda n: n + 1 - _bootstrap_rank(n)}
    return quantiles(
        completed_delays(log), by, "delay_ms", {"median": 0.5}, bound_ranks
    ).select(
        *by,
        "n",
        seconds("median").alias("median_s"),
        seconds("low").alias("ci_low_s"),
        seconds("high").alias("ci_high_s"),
    )


def compare_conditions(log: DataFrame, significance: float = 0.05) -> DataFrame:
    """Run Welch's t-test on the mean delay for each pair of conditions that differ in exactly one setting.

    ``log`` must include the condition columns. Pairs are formed after aggregating to one row per condition.
    """
    conditions = delay_moments(log.dropna(subset=CONDITION_KEY), CONDITION_KEY).filter(
        "n >= 2"
    )

    def select_with_suffix(suffix: str) -> DataFrame:
        variance_of_mean = F.col("sd_s") ** 2 / F.col("n")
        return conditions.select(*CONDITION_KEY, "n", "mean_s", variance_of_mean).toDF(
            *(
                f"{column}_{suffix}"
                for column in ("sf", "interval", "n", "mean", "error")
            )
        )

    left = select_with_suffix("a")
    right = select_with_suffix("b")
    pairs = left.join(
        right, F.expr("sf_a = sf_b AND interval_a < interval_b")
    ).unionByName(left.join(right, F.expr("interval_a = interval_b AND sf_a < sf_b")))
    mean_diff = F.col("mean_b") - F.col("mean_a")
    diff_variance = F.col("error_a") + F.col("error_b")
    dof_denominator = F.col("error_a") ** 2 / (F.col("n_a") - 1) + F.col(
        "error_b"
    ) ** 2 / (F.col("n_b") - 1)
    return pairs.select(
        "sf_a",
        "interval_a",
        "sf_b",
        "interval_b",
        "n_a",
        "n_b",
        mean_diff.alias("diff_s"),
        F.try_divide(mean_diff, F.sqrt(diff_variance)).alias("t_value"),
        F.try_divide(diff_variance**2, dof_denominator).alias("dof"),
    ).withColumn(
        "significant", two_sided_p_value(F.col("t_value"), F.col("dof")) < significance
    )
