"""Minimum covariance determinant (MCD) estimation for any number of groups, using DataFrame operations.

The MCD is the mean and covariance of the fixed-size subset of a group's points whose covariance has the smallest
determinant. It is found with concentration steps (Rousseeuw and Van Driessen, 1999): select the points nearest to
the current estimate, then re-estimate. A fixed ridge term keeps the covariance invertible when many points have the
same value in a coordinate (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020).

Each step is one aggregation over all points. Moments are summed per narrow distance band and the nearest bands
are combined, so the number of rows shuffled per group and task is bounded regardless of group size.

Estimates from only a few points are unreliable. Groups may therefore be nested, and each is then shrunk towards
its parent group using pseudo-observations. This prior dominates for a small group and weakens as the group grows.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.scale.joins import null_safe_join
from radiofleet.sources.scratch import materialize

_BANDS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975
# Iteration stops once no determinant decreases by more than this fraction.
_TOLERANCE = 0.01
# A group gets this many pseudo-observations from its parent, divided by its own point count.
PRIOR_POINTS = 200


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    terms = range(int(2 * half) + 100)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def consistency_factor(fraction: float, dof: int) -> float:
    """Return the factor that scales the covariance of a normal sample's central fraction to that of the full sample."""
    return fraction / chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Compute the ``inverse`` and ``log_determinant`` of a row-major positive definite matrix by Gauss-Jordan."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["inverse"]
        pivot = cells[k * (size + 1)]

        def update_cell(cell: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, cell / pivot)
                .when(column == k, -cell / pivot)
                .otherwise(
                    cell - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        log_determinant = state["log_determinant"] + F.log(pivot)
        return F.struct(
            F.transform(cells, update_cell).alias("inverse"),
            log_determinant.alias("log_determinant"),
        )

    initial_state = F.struct(
        matrix.alias("inverse"), F.lit(0.0).alias("log_determinant")
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), initial_state, eliminate)


def _reset_previous_estimate(estimates: DataFrame) -> DataFrame:
    return estimates.withColumn("before", F.lit(None).cast("double"))


class _McdEstimator:
    """MCD steps for a fixed number of dimensions. Column expressions are built once to reduce planning time."""

    def __init__(self, floors: Sequence[float]) -> None:
        self.floors, self.size = floors, len(floors)
        axes = range(self.size)
        pairs = list(combinations_with_replacement(axes, 2))
        point = [F.col("vector")[i] for i in axes]
        terms = [F.lit(1.0), *point, *(point[i] * point[j] for i, j in pairs)]
        sums = [F.col("moments")[index] for index in range(len(terms))]
        self.moments = F.array(*map(F.sum, terms)).alias("moments")
        self.taken_moments = F.array(
            *(F.sum(total * F.col("taken")) for total in sums)
        ).alias("moments")

        means = [sums[1 + i] / sums[0] for i in axes]
        covariances = {
            (i, j): total / sums[0] - means[i] * means[j]
            for (i, j), total in zip(pairs, sums[1 + self.size :])
        }
        self.center = F.array(*means)
        self.covariance = F.array(
            *(covariances[min(cell), max(cell)] for cell in product(axes, axes))
        )

        deviations = [point[i] - F.col("center")[i] for i in axes]
        inverse = F.col("scatter.inverse")
        distance_terms = (
            deviations[i]
            * deviations[j]
            * inverse[i * self.size + j]
            * (1 if i == j else 2)
            for i, j in pairs
        )
        self.squared_distance = F.abs(reduce(add, distance_terms))

    def estimate(self, moments: DataFrame, factor: Column | float) -> DataFrame:
        """Compute and materialize the ``center`` and inverted ``scatter`` matrix from the moments."""
        ridge = [
            floor**2 * (i == j)
            for i, floor in enumerate(self.floors)
            for j in range(self.size)
        ]
        scatter = F.zip_with(
            self.covariance,
            F.lit(ridge),
            lambda cell, ridge_term: cell * factor + ridge_term,
        )
        fitted = moments.withColumns(
            {"center": self.center, "scatter": _invert_matrix(scatter, self.size)}
        )
        return materialize(fitted.drop("moments"))

    def starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group: a sphere around the mean, and the sample covariance."""
        sample_moments = (
            points.groupBy("group")
            .agg(self.moments)
            .withColumn("start", F.explode(F.lit([0, 1])))
        )
        return self.estimate(_reset_previous_estimate(sample_moments), F.col("start"))

    def concentrate(
        self, points: DataFrame, estimates: DataFrame, support: float
    ) -> DataFrame:
        """Re-estimate from the nearest points, weighting the boundary band to fill the remaining support.

        ``before`` tracks the minimum log determinant of earlier steps, so that a cycle does not count as progress.
        """
        band = F.floor(F.log1p(self.squared_distance) * _BANDS_PER_LOG_UNIT).alias(
            "band"
        )
        min_log_det = F.least("before", "scatter.log_determinant").alias("before")
        bands = (
            null_safe_join(points, estimates, ["group"])
            .groupBy("group", "start", min_log_det, band)
            .agg(self.moments)
        )
        count = F.col("moments")[0]
        window = Window.partitionBy("group", "start")
        remaining = (
            F.ceil(support * F.sum(count).over(window))
            - F.sum(count).over(window.orderBy("band"))
            + count
        )
        nearest_bands = bands.withColumn(
            "taken", F.least(remaining / count, F.lit(1.0))
        ).filter("taken > 0")
        moments = nearest_bands.groupBy("group", "start", "before").agg(
            self.taken_moments
        )
        return self.estimate(moments, consistency_factor(support, self.size))

    def reweight(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Return the moments of all inliers under each group's best estimate. These are more precise than the raw MCD."""
        rank = F.row_number().over(
            Window.partitionBy("group").orderBy("scatter.log_determinant", "start")
        )
        best = materialize(estimates.withColumn("rank", rank).filter("rank = 1"))
        is_inlier = self.squared_distance <= chi_square_quantile(
            _REWEIGHTING_QUANTILE, self.size
        )
        return materialize(
            null_safe_join(points, best, ["group"])
            .filter(is_inlier)
            .groupBy("group")
            .agg(self.moments)
        )


def _group_prefix(level: int, nesting: Sequence[str]) -> Column:
    """Return the grouping key at a nesting level: the first ``level`` fields of ``group``, with the rest set to null."""
    fields = (
        F.when(F.lit(index < level), F.col("group")[name]).alias(name)
        for index, name in enumerate(nesting)
    )
    return (
        F.struct(*fields, F.lit(level).alias("_level")) if nesting else F.col("group")
    )


def _with_priors(moments: DataFrame, nesting: Sequence[str]) -> DataFrame:
    """Return the moments of the innermost groups after adding each parent's weighted moments as a prior, top down."""
    weight = PRIOR_POINTS / F.col("moments")[0] / F.col("prior")[0]
    smoothed = F.zip_with(
        "moments", "prior", lambda observed, prior: observed + weight * prior
    )
    parents = moments.filter("group._level = 0")
    for level in range(1, len(nesting) + 1):
        priors = parents.select(
            F.col("group").alias("outer"), F.col("moments").alias("prior")
        )
        children = moments.filter(f"group._level = {level}").withColumn(
            "outer", _group_prefix(level - 1, nesting)
        )
        parents = children.join(priors, "outer").select(
            "group", smoothed.alias("moments")
        )
    return parents


def with_robust_distances(
    df: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    nesting: Sequence[str] = (),
) -> DataFrame:
    """Add the Mahalanobis ``distance`` of each row's ``vector`` from the reweighted MCD of its ``group``.

    ``floors`` holds the minimum standard deviation of each coordinate, and ``support`` is the fraction of points
    used for the estimate. If ``group`` is a struct of nested groups, ``nesting`` lists its fields from outermost
    to innermost. Null vectors are excluded from the fit and get a null distance. ``df`` is scanned once per step,
    so it should be materialized.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0:
        raise ValueError(
            "the support must be from 0.5 to below 1, and the floors positive"
        )
    estimator = _McdEstimator(floors)
    group_keys = [_group_prefix(level, nesting) for level in range(len(nesting) + 1)]
    points = df.filter(F.col("vector").isNotNull()).select(
        F.explode(F.array(*group_keys)).alias("group"), "vector"
    )
    # Start with 50% support to exclude outlier clusters that would persist in a larger subset.
    half_estimates = estimator.concentrate(points, estimator.starts(points), 0.5)
    estimates = _reset_previous_estimate(
        estimator.concentrate(points, half_estimates, support)
    )
    while True:
        estimates = estimator.concentrate(points, estimates, support)
        if estimates.filter(
            F.col("before") - F.col("scatter.log_determinant") > _TOLERANCE
        ).isEmpty():
            break
    moments = estimator.reweight(points, estimates)
    factor = consistency_factor(_REWEIGHTING_QUANTILE, len(floors))
    final_estimates = estimator.estimate(
        _with_priors(moments, nesting) if nesting else moments, factor
    )
    joined = df.join(
        final_estimates.withColumnRenamed("group", "_own"),
        group_keys[-1] == F.col("_own"),
        "left",
    )
    return joined.select(
        *df.columns, F.sqrt(estimator.squared_distance).alias("distance")
    )
