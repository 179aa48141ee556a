"""Skew-resistant running totals, previous values and as-of joins that split each key across tasks.

Each key's rows are split into slices along the sort order. A partial aggregate reduces each slice to one
row, and a window over those few rows computes the values carried into each slice. The main window then
runs per slice, seeded with the carry-in values. The result is the same as with a single window per key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import HOUR, MINUTE
from radiofleet.functions.numeric import floor_div

# Slice widths. A network or run has far more events than a single device, so it uses narrower slices.
DEVICE_SLICE_US = HOUR
NETWORK_SLICE_US = MINUTE


@dataclass(frozen=True)
class Order:
    """A window ordering: partition by ``keys``, sort by ``columns``. ``slice_by`` must be non-decreasing in it."""

    keys: Sequence[str]
    columns: Sequence[str]
    slice_by: Column
    descending: bool = False

    def backwards(self) -> "Order":
        """Return this ordering with the sort direction reversed."""
        return replace(self, descending=not self.descending)


def event_time_order(
    keys: Sequence[str],
    tiebreakers: Sequence[str] = ("at",),
    slice_us: int = DEVICE_SLICE_US,
) -> Order:
    """Order each key's events by event time ``us``, then by ``tiebreakers`` with nulls first."""
    return Order(keys, ["us", *tiebreakers], floor_div(F.col("us"), slice_us))


def quantile_slices(
    df: DataFrame, column: str, num_buckets: int = 64, slices_per_bucket: int = 128
) -> Column:
    """Build a ``slice_by`` expression for a numeric column with an unknown distribution.

    Each quantile bucket is split into equal-width slices, which makes the slicing robust to outliers.
    """
    value = F.col(column).cast("double")
    approx_quantiles = df.agg(
        F.percentile_approx(
            value, [bucket / num_buckets for bucket in range(num_buckets + 1)]
        )
    ).first()[0]
    boundaries = sorted(set(approx_quantiles or []))
    position = F.when(value.isNull(), 0.0)
    for bucket, (low, high) in enumerate(pairwise(boundaries)):
        position = position.when(value < high, bucket + (value - low) / (high - low))
    return F.floor(position.otherwise(len(boundaries)) * slices_per_bucket)


@dataclass(frozen=True)
class Fold:
    """An associative aggregate of ``value`` over the rows up to the current one. Nulls are ignored."""

    value: Column
    combine: Callable[[str], Column]
    depends_on_order: bool = False
    last_row: int = Window.currentRow

    def before(self) -> "Fold":
        """Return the same aggregate, excluding the current row."""
        return replace(self, last_row=-1)


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def total(value: Column | str) -> Fold:
    """Return a fold for the running sum of a column or SQL expression."""
    return Fold(_to_column(value).cast("long"), F.sum)


def running_min(value: Column | str) -> Fold:
    """Return a fold for the running minimum."""
    return Fold(_to_column(value), F.min)


def running_max(value: Column | str) -> Fold:
    """Return a fold for the running maximum."""
    return Fold(_to_column(value), F.max)


def last_non_null(value: Column | str) -> Fold:
    """Return a fold that forward-fills the last non-null value."""
    return Fold(
        _to_column(value),
        lambda name: F.last(name, ignorenulls=True),
        depends_on_order=True,
    )


def _slice_aggregate(name: str, fold: Fold, order: Order) -> Column:
    if not fold.depends_on_order:
        return fold.combine(name)
    last_by = F.min_by if order.descending else F.max_by
    return last_by(name, F.when(F.col(name).isNotNull(), F.struct(*order.columns)))


def running(df: DataFrame, order: Order, folds: Mapping[str, Fold]) -> DataFrame:
    """Add one running aggregate column per fold. ``df`` is read twice, so it should be a scan or end in a shuffle."""
    direction = F.desc if order.descending else F.asc
    sliced_df = df.withColumns(
        {"_slice": order.slice_by, **{name: fold.value for name, fold in folds.items()}}
    )

    slice_aggregates_df = sliced_df.groupBy(*order.keys, "_slice").agg(
        *(
            _slice_aggregate(name, fold, order).alias(name)
            for name, fold in folds.items()
        )
    )
    key_window = Window.partitionBy(*order.keys).orderBy(direction("_slice"))
    prior_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_in_df = slice_aggregates_df.select(
        *order.keys,
        "_slice",
        F.lit(True).alias("_inherited"),
        *(
            fold.combine(name).over(prior_slices).alias(name)
            for name, fold in folds.items()
        ),
    )

    slice_window = Window.partitionBy(*order.keys, "_slice").orderBy(
        F.desc("_inherited"), *map(direction, order.columns)
    )
    running_columns = {
        name: fold.combine(name).over(
            slice_window.rowsBetween(Window.unboundedPreceding, fold.last_row)
        )
        for name, fold in folds.items()
    }
    return (
        sliced_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(running_columns)
        .filter(F.col("_inherited").isNull())
        .drop("_slice", "_inherited")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, order: Order, folds: Mapping[str, Fold]
) -> DataFrame:
    """Add to each ``left`` row the folds over the ``right`` rows at or before it in ``order``.

    This handles as-of and interval lookups with a union and a window instead of a range join. The folds'
    values are expressions over ``right``.
    """
    right_values_df = right.select(
        *order.keys,
        *order.columns,
        *(fold.value.alias(name) for name, fold in folds.items()),
    )
    right_side, left_side = (1, 0) if order.descending else (0, 1)
    combined_df = left.withColumn("_side", F.lit(left_side)).unionByName(
        right_values_df.withColumn("_side", F.lit(right_side)), allowMissingColumns=True
    )
    right_first_order = replace(order, columns=[*order.columns, "_side"])
    folded_df = running(
        combined_df,
        right_first_order,
        {name: replace(fold, value=F.col(name)) for name, fold in folds.items()},
    )
    return folded_df.filter(F.col("_side") == left_side).select(*left.columns, *folds)


def trailing_sum(
    df: DataFrame,
    order: Order,
    value_column: str,
    length: int,
    alias: str,
    block_rows: int = 20_000,
) -> DataFrame:
    """Add the rolling sum of ``value_column`` over the preceding ``length`` rows, or null if there are fewer.

    Rows are numbered and partitioned into blocks. Each block's last rows are replicated into the next as overlap.
    """
    block_rows = max(block_rows, length)
    numbered_df = running(df, order, {"_number": total(F.lit(1))})
    primary_block, overlap_block = (
        floor_div(F.col("_number") + offset, block_rows) for offset in (0, length)
    )
    blocks_df = numbered_df.withColumn(
        "_block", F.explode(F.sequence(primary_block, overlap_block))
    )
    window = (
        Window.partitionBy(*order.keys, "_block")
        .orderBy("_number")
        .rowsBetween(-length, -1)
    )
    return (
        blocks_df.withColumn(
            alias, F.when(F.col("_number") > length, F.sum(value_column).over(window))
        )
        .filter(F.col("_block") == primary_block)
        .drop("_number", "_block")
    )
