"""Exact order statistics per group, without shuffling a whole group to a single task.

Values are counted in narrow histogram buckets (bands), a bounded number per group. The counts identify
the buckets that contain the target ranks, and only the distinct values in those buckets are sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.numeric import band
from radiofleet.scale.joins import null_safe_join

RankRule = Callable[[Column], Column]


def _contains_rank(rank: Column) -> Column:
    return (F.col("_below") < rank) & (rank <= F.col("_below") + F.col("_count"))


def _count_values(
    df: DataFrame, keys: Sequence[str], value_column: str, count: str | None = None
) -> DataFrame:
    if count:
        # Give nulls zero weight: a filter would be pushed below the caller's aggregate and prevent shuffle reuse.
        weight = F.when(F.col(value_column).isNotNull(), F.col(count)).otherwise(0)
        return df.select(
            *keys, F.col(value_column).alias("_value"), weight.alias("_count")
        )
    non_null_df = df.filter(F.col(value_column).isNotNull())
    return non_null_df.groupBy(*keys, F.col(value_column).alias("_value")).agg(
        F.count("*").alias("_count")
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, RankRule],
    count: str | None = None,
) -> DataFrame:
    """Return each group's non-null count ``n`` and, for each rule, the value at 1-based rank ``rule(n)``.

    Groups with only nulls are omitted. If the input is already aggregated to one row per group and value,
    ``count`` names its frequency column.
    """
    value_counts_df = _count_values(df, keys, value_column, count).withColumn(
        "_band", band(F.col("_value"))
    )
    rank_conditions = {
        name: _contains_rank(rule(F.col("n"))) for name, rule in ranks.items()
    }

    # A struct join key matches null fields too, and lets the window below reuse the join's shuffle.
    bucket_key = F.struct(*keys, "_band")
    group_window = Window.partitionBy(*keys)
    target_buckets_df = (
        value_counts_df.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumn(
            "_below",
            F.sum("_count").over(group_window.orderBy("_band")) - F.col("_count"),
        )
        .withColumn("n", F.sum("_count").over(group_window))
        .filter(reduce(or_, rank_conditions.values()))
        .select(bucket_key.alias("_wanted"), "_below", "n")
    )

    # Coalesce the keys from both sides. Otherwise a caller's filter on them would be pushed down to only
    # one side of the join, and Spark would compute the value counts twice.
    group_keys = [
        F.coalesce(F.col("_cell")[key], F.col("_wanted")[key]).alias(key)
        for key in keys
    ]
    bucket_window = Window.partitionBy("_cell").orderBy("_value")
    return (
        value_counts_df.select(bucket_key.alias("_cell"), "_value", "_count")
        .join(target_buckets_df, F.col("_cell") == F.col("_wanted"))
        .withColumn(
            "_below",
            F.col("_below") + F.sum("_count").over(bucket_window) - F.col("_count"),
        )
        .groupBy(*group_keys, "n")
        .agg(
            *(
                F.max(F.when(condition, F.col("_value"))).alias(name)
                for name, condition in rank_conditions.items()
            )
        )
    )


def _neighbour_rank(
    rounding: Callable[[Column], Column], probability: float, n: Column
) -> Column:
    return rounding(probability * (n - 1)) + 1


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    ranks: Mapping[str, RankRule] | None = None,
    count: str | None = None,
) -> DataFrame:
    """Return each group's non-null count ``n`` and quantiles, interpolated at 0-based position ``p * (n - 1)``.

    Groups with only nulls are omitted. ``ranks`` adds plain order statistics computed in the same pass.
    See ``order_statistics`` for ``count``.
    """
    ranks = dict(ranks or {})
    neighbour_ranks, quantile_columns = {}, []
    for name, probability in probabilities.items():
        lower, upper = f"_lower_{name}", f"_upper_{name}"
        neighbour_ranks[lower] = partial(_neighbour_rank, F.floor, probability)
        neighbour_ranks[upper] = partial(_neighbour_rank, F.ceil, probability)
        weight = (probability * (F.col("n") - 1)) % 1
        delta = F.col(upper).cast("double") - F.col(lower)
        quantile_columns.append((F.col(lower) + weight * delta).alias(name))
    return order_statistics(
        df, keys, value_column, neighbour_ranks | ranks, count
    ).select(*keys, "n", *quantile_columns, *ranks)


def median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    alias: str,
    count: str | None = None,
) -> DataFrame:
    """Return ``n`` and the interpolated median, named ``alias``, for each group with a non-null value."""
    return quantiles(df, keys, value_column, {alias: 0.5}, count=count)


def summary_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute ``n``, ``mean``, ``median``, sample ``sd``, ``min`` and ``max`` per group in a single scan.

    Groups with only nulls are omitted. The moments reuse the value counts needed for the median, and are
    centred on the median for numerical stability.
    """
    n = F.col("n")
    count = F.col("_count")
    deviation = F.col("_value") - F.col("median")
    sum_deviations = F.sum(count * deviation)
    sum_squares = F.sum(count * deviation**2)
    return (
        null_safe_join(
            _count_values(df, keys, value_column),
            median(df, keys, value_column, "median"),
            keys,
        )
        .groupBy(*keys, n, "median")
        .agg(
            (F.sum(count * F.col("_value").cast("double")) / n).alias("mean"),
            F.sqrt(F.try_divide(sum_squares - sum_deviations**2 / n, n - 1)).alias(
                "sd"
            ),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
        )
    )
