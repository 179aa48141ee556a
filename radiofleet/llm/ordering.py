"""Positions and running totals along a total order of a table, without a window over the whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from radiofleet.sources.scratch import materialize, scratch_scope

# Number of low bits in which ``monotonically_increasing_id`` stores the row number within a partition.
_ROW_BITS = 33


def bucket_index(value: Column, boundaries: Column, max_boundaries: int) -> Column:
    """Count the elements of the sorted ``boundaries`` array that are <= ``value``, by binary search. Null gives 0."""
    strides = F.lit(
        [1 << power for power in reversed(range(max_boundaries.bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            value >= F.get(boundaries, index + stride - 1), index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _number_rows_in_partitions(
    partitioned_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and number the rows within each partition.

    Materializing pins the range boundaries, which Spark would otherwise resample for each consumer.
    """
    row_number = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": row_number}
        )
    )


def _range_partition_by_weight(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Range-partition using boundaries from the cumulative weight of all keys. Collects one key per partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.struct(*order_by)
    with scratch_scope():
        key_weights = materialize(
            df.groupBy(sort_key.alias("key")).agg(F.sum(weight).alias("weight"))
        )
        partition_weight = (
            key_weights.agg(F.sum("weight")).first()[0] or 1
        ) / n_partitions
        cumulative_weights = with_prefix_sums(
            key_weights, ["key"], {"before": F.col("weight")}
        )
        lower_bounds = cumulative_weights.groupBy(
            F.floor(F.col("before") / partition_weight).alias("range")
        ).agg(F.min("key").alias("key"))
        inner_bounds = lower_bounds.filter(F.col("range").between(1, n_partitions - 1))
        boundaries_json = inner_bounds.agg(
            F.to_json(F.sort_array(F.collect_list("key")))
        ).first()[0]
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(key_weights.schema["key"].dataType)
    )
    return df.withColumn(
        "_range", bucket_index(sort_key, boundaries, n_partitions)
    ).repartitionById(n_partitions, "_range")


def _with_partition_offsets(
    partitioned_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add the sum of each value over all preceding partitions. The broadcast table has one row per partition."""
    partition_sums = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_sums.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in values
        }
    )
    return partitioned_df.join(F.broadcast(offsets), "_range")


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based ``position`` column with one shuffle. Return the DataFrame and its row count.

    Partitions are balanced by row count, or by a positive ``weight``, which requires an ascending sort order.
    The positions are the same either way.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by)
        if weight is None
        else _range_partition_by_weight(df, order_by, weight)
    )
    numbered_df = _number_rows_in_partitions(partitioned_df, order_by)
    offset_df = _with_partition_offsets(numbered_df, {"position": F.lit(1)})
    return (
        offset_df.withColumn("position", F.col("position") + F.col("_row")).drop(
            "_range", "_row"
        ),
        numbered_df.count(),
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], values: Mapping[str, Column]
) -> DataFrame:
    """Add one column per entry of ``values``, holding its sum over all preceding rows (an exclusive prefix sum)."""
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col(name) + F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        for name, value in values.items()
    }
    numbered_df = _number_rows_in_partitions(df.repartitionByRange(*order_by), order_by)
    return (
        _with_partition_offsets(numbered_df, values)
        .withColumns(prefix_sums)
        .drop("_range", "_row")
    )
