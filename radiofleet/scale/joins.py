"""Join and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as ``groupBy`` compares them, and keep the left key columns.

    Null-safe keys also force a separate shuffle of an aggregated right side. Adaptive query execution needs
    that shuffle to split a skewed key on the left side; with plain equality the key would stay in one task.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), conditions or F.lit(True), how
    ).drop(*right_aliases.values())


def only_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` on all columns of ``keys``. Return every row if ``keys`` is None."""
    return (
        rows
        if keys is None
        else rows.join(keys, keys.columns, "left_semi").select(*rows.columns)
    )


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``keys`` on all columns of ``keys``."""
    return rows.join(keys, keys.columns, "left_anti").select(*rows.columns)


def changed_rows(
    current: DataFrame, before: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the current rows of each key whose distinct rows changed, or a null-valued tombstone for a deleted key.

    Rows with a null key count as absent. Both inputs are scanned once and shuffled once by key, so each key should
    have few rows.
    """
    value_columns = [name for name in current.columns if name not in key_columns]
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
    combined_df = current.withColumn("_current", has_key).unionByName(
        before.withColumn("_current", F.lit(False))
    )
    key_window = Window.partitionBy(*key_columns).orderBy(*key_columns)
    return (
        combined_df.repartition(*key_columns)
        .withColumn(
            "_single",
            F.count("*").over(Window.partitionBy(*key_columns, *value_columns)) == 1,
        )
        .withColumns(
            {
                "_changed": F.bool_or("_single").over(key_window),
                "_gone": ~F.bool_or("_current").over(key_window)
                & (F.row_number().over(key_window) == 1),
            }
        )
        .filter("_changed AND (_current OR _gone)")
        .withColumns(
            {name: F.when(F.col("_current"), F.col(name)) for name in value_columns}
        )
        .select(*current.columns)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )
