"""Student's t distribution for confidence intervals and hypothesis tests, which Spark SQL does not provide."""

import math
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom, the series in `critical_value` is accurate to about ten digits.
_MAX_TABULATED_DOF = 200
# Above this many, rounding error in the integral exceeds the difference from the normal distribution.
_NORMAL_APPROX_DOF = 1e7
_QUADRATURE_POINTS = 128
_BISECTION_STEPS = 60


def _central_probability(
    angle: np.ndarray, dof: np.ndarray, quadrature: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute P(|T| < sqrt(dof) * tan(angle)). With this substitution the integrand is a power of the cosine."""
    nodes, weights = quadrature
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    scale = np.exp(log_gamma((dof + 1) / 2) - log_gamma(dof / 2)) / math.sqrt(math.pi)
    # The mass beyond twelve standard deviations is negligible, so keep the quadrature nodes within that range.
    angle = np.minimum(angle, 12 / np.sqrt(dof))
    integrand = np.cos(np.outer(angle, (nodes + 1) / 2)) ** (dof - 1)[:, None]
    return scale * angle * (integrand @ weights)


@cache
def _critical_values(level: float) -> list[float]:
    dof = np.arange(1.0, _MAX_TABULATED_DOF + 1)
    quadrature = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    low = np.zeros_like(dof)
    high = np.full_like(dof, math.pi / 2)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        below_level = _central_probability(mid, dof, quadrature) < level
        low = np.where(below_level, mid, low)
        high = np.where(below_level, high, mid)
    return (np.sqrt(dof) * np.tan(low)).tolist()


def critical_value(dof: Column, level: float = 0.95) -> Column:
    """Return t such that P(|T| < t) = level for integer degrees of freedom, or null if ``dof`` is below one.

    Small samples use a precomputed lookup table and large ones use the series in Abramowitz and Stegun,
    26.7.5, so the expression is evaluated in the JVM without a Python UDF.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must lie strictly between 0 and 1, not {level}")
    lookup_table = F.expr(
        f"array({', '.join(f'{t!r}D' for t in _critical_values(level))})"
    )
    z = NormalDist().inv_cdf((1 + level) / 2)
    terms = [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    series = sum(term * F.pow(dof, -power) for power, term in enumerate(terms))
    return F.when(dof > _MAX_TABULATED_DOF, series).otherwise(
        F.get(lookup_table, (dof - 1).try_cast("int"))
    )


def mean_confidence_interval(
    n: Column, mean: Column, sd: Column, level: float = 0.95
) -> tuple[Column, Column]:
    """Return the unclamped confidence interval for a mean. Both bounds are null for a single observation."""
    margin = critical_value(n - 1, level) * F.try_divide(sd, F.sqrt(n))
    return mean - margin, mean + margin


def two_sided_p_value(t_value: Column, dof: Column) -> Column:
    """Return P(|T| > |t|), allowing fractional degrees of freedom. Uses a pandas UDF, so call it on aggregated rows."""

    @F.pandas_udf("double")
    def p_value_udf(t_values: pd.Series, dofs: pd.Series) -> pd.Series:
        capped_dof = np.minimum(dofs.to_numpy(float), _NORMAL_APPROX_DOF)
        angle = np.arctan(np.abs(t_values.to_numpy(float)) / np.sqrt(capped_dof))
        quadrature = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
        return pd.Series(
            np.clip(1 - _central_probability(angle, capped_dof, quadrature), 0, 1)
        )

    return p_value_udf(t_value, dof)
