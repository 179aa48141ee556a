"""Numeric helpers that return null or zero on invalid input instead of raising, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 0.975 quantile of the standard normal distribution.
Z_95 = 1.959964

BANDS_PER_LOG_UNIT = 64


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nonzero(value: Column) -> Column:
    """Replace zero with null."""
    return F.when(value != 0, value)


def null_if_empty(value: Column) -> Column:
    """Replace an empty string or binary value with null."""
    return F.when(F.octet_length(value) > 0, value)


def is_valid_reading(value: Column) -> Column:
    """Return whether a radio reading is finite and nonzero. Gateways report zero for a missing measurement."""
    return (value != 0) & is_finite(value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(100.0 * numerator, denominator), F.lit(0.0))


def band(value: Column) -> Column:
    """Map a value to an order-preserving log-scale bucket about 1.6% wide. Under 6,000 cover all 64-bit integers."""
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * BANDS_PER_LOG_UNIT
    )


def summary_aggregates(value: Column, prefix: str) -> list[Column]:
    """Return the aggregate expressions ``<prefix>_n``, ``_mean``, ``_sd`` (sample), ``_min`` and ``_max``."""
    agg_funcs = {
        "n": F.count,
        "mean": F.avg,
        "sd": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    return [
        agg_func(value).alias(f"{prefix}_{suffix}")
        for suffix, agg_func in agg_funcs.items()
    ]


def pearson(x: Column, y: Column) -> Column:
    """Aggregate Pearson's r over rows where both values are non-null. Returns null if either has zero variance."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def wilson_interval(successes: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval for a proportion. Both bounds are null if there are no trials."""
    z2 = Z_95**2
    center = successes + z2 / 2
    margin = Z_95 * F.sqrt(
        successes * F.try_divide(trials - successes, trials) + z2 / 4
    )
    lower = F.when(successes == 0, 0.0).otherwise((center - margin) / (trials + z2))
    upper = F.when(successes == trials, 1.0).otherwise(
        (center + margin) / (trials + z2)
    )
    return F.when(trials > 0, lower), F.when(trials > 0, upper)
