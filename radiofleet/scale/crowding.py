"""Chained running aggregations over skewed data: many small keys and possibly a few hot keys.

Consecutive windows over whole keys share one shuffle, whereas each sliced aggregation needs three. So, as with salting,
only rows in the same hash bucket as a hot key incur the cost of slicing. Both paths give the same results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.scale.running import Fold, Order, running
from radiofleet.sources.scratch import materialize

# Skewed scopes are tracked by hash bucket, which bounds the size of the collected list.
_NUM_BUCKETS = 4096


def _bucket(scope_col: str) -> Column:
    return F.pmod(F.xxhash64(scope_col), F.lit(_NUM_BUCKETS))


def _skip_slicing(
    df: DataFrame, order: Order, stages: Sequence[Mapping[str, Fold]]
) -> DataFrame:
    base_window = Window.partitionBy(*order.keys).orderBy(
        *map(F.desc if order.descending else F.asc, order.columns)
    )
    for folds in stages:
        windows = {
            name: base_window.rowsBetween(Window.unboundedPreceding, fold.last_row)
            for name, fold in folds.items()
        }
        df = df.withColumns(
            {
                name: fold.combine(fold.value).over(windows[name])
                for name, fold in folds.items()
            }
        )
    return df


@dataclass(frozen=True)
class Crowding:
    """Tracks which values of the ``scope`` column, such as networks, contain a hot key too large for one task."""

    scope: str
    buckets: Sequence[int]

    @classmethod
    def of(cls, keys: DataFrame, scope_col: str, rows_per_key: int) -> "Crowding":
        """Find the scopes in which some key occurs more than ``rows_per_key`` times."""
        hot_keys = (
            keys.groupBy(*keys.columns).count().filter(F.col("count") > rows_per_key)
        )
        return cls(
            scope_col, hot_keys.agg(F.collect_set(_bucket(scope_col))).first()[0]
        )

    def running(
        self, df: DataFrame, order: Order, *stages: Mapping[str, Fold]
    ) -> DataFrame:
        """Add one column per fold. The keys must include the scope, and each stage may use columns from earlier ones."""
        if not self.buckets:
            return _skip_slicing(df, order, stages)
        materialized = materialize(df)
        is_skewed = _bucket(self.scope).isin(self.buckets)
        skewed_rows = materialized.filter(is_skewed)
        for folds in stages:
            skewed_rows = materialize(running(skewed_rows, order, folds))
        return _skip_slicing(
            materialized.filter(~is_skewed), order, stages
        ).unionByName(skewed_rows)
