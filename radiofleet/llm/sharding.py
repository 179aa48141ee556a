"""Shard along a Hilbert curve over several metadata columns, so that a filter on any of them can skip files."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.columns import bind_once
from radiofleet.llm.ordering import bucket_index, with_position, with_prefix_sums

# Per-row overhead in a sort task, in addition to the size of the text.
_ROW_OVERHEAD_BYTES = 128


def _bit_shift(direction: str, value: Column, n_bits: Column) -> Column:
    return F.call_function(f"shift{direction}", value, n_bits)


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def hilbert_index(coordinates: Column, n_dimensions: int, bits: int) -> Column:
    """Compute the Hilbert index of a point, given as an array of coordinates with ``bits`` bits each.

    Starting from the most significant bit, each level selects a sub-cube of the current cube. The curve visits them
    in Gray code order, relative to the cube's entry corner and axis (Hamilton, "Compact Hilbert indices", 2006).
    """
    n_corners = 1 << n_dimensions
    gray_codes = [step ^ (step >> 1) for step in range(n_corners)]
    inverse_gray_codes = sorted(range(n_corners), key=gray_codes.__getitem__)
    entry_corners = [0, *(gray_codes[(step - 1) & ~1] for step in range(1, n_corners))]
    odd_steps = ((step - 1) | 1 for step in range(1, n_corners))
    axis_increments = [1, *((odd ^ (odd + 1)).bit_length() for odd in odd_steps)]

    def rotate_left(corner: Column, shift: Column) -> Column:
        unmasked = _bit_shift("left", corner, shift).bitwiseOR(
            _bit_shift("right", corner, n_dimensions - shift)
        )
        return unmasked.bitwiseAND(n_corners - 1)

    def make_state(index: Column, entry: Column, axis: Column) -> Column:
        return F.struct(
            index.cast("long").alias("index"), entry.alias("entry"), axis.alias("axis")
        )

    def compute_index(point: Column) -> Column:
        def descend(state: Column, bit: Column) -> Column:
            axis_bits = (
                _bit_shift("right", point[i], bit).bitwiseAND(1) * (1 << i)
                for i in range(n_dimensions)
            )
            corner = rotate_left(
                reduce(add, axis_bits).bitwiseXOR(state["entry"]),
                n_dimensions - state["axis"],
            )
            return bind_once(
                F.lit(inverse_gray_codes)[corner],
                lambda step: make_state(
                    state["index"] * n_corners + step,
                    state["entry"].bitwiseXOR(
                        rotate_left(F.lit(entry_corners)[step], state["axis"])
                    ),
                    (state["axis"] + F.lit(axis_increments)[step]) % n_dimensions,
                ),
            )

        initial_state = make_state(F.lit(0), F.lit(0), F.lit(0))
        return F.aggregate(
            F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, descend
        )["index"]

    return bind_once(coordinates.cast("array<int>"), compute_index)


def _find_cell(value: Column, boundaries: Sequence, cells: Sequence[int]) -> Column:
    """Return the cell of the last boundary that is <= ``value``, by binary search. Null maps to cell 0."""
    if not boundaries:
        return F.lit(0)
    return F.lit([0, *cells])[
        bucket_index(value, F.lit(list(boundaries)), len(boundaries))
    ]


def _quantise_dimensions(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> Column:
    """Map each dimension to an order-preserving quantile cell, based on the value's rank among all rows.

    Counts are exact. Only the minimum value of each cell is collected, at most ``2 ** bits`` per dimension.
    """
    n_rows = max(docs.count(), 1)
    value_names = [f"value_{axis}" for axis in range(len(dimensions))]
    values_df = (
        docs.select(*dimensions)
        .toDF(*value_names)
        .withColumn("axis", F.explode(F.lit(list(range(len(value_names))))))
    )
    axis_values = [
        F.when(F.col("axis") == axis, F.col(name)).alias(name)
        for axis, name in enumerate(value_names)
    ]
    ranked_df = with_prefix_sums(
        values_df.groupBy("axis", *axis_values).count(),
        ["axis", *value_names],
        {"before": F.col("count")},
    )
    middle_rank = F.col("before") % n_rows + _int_div(F.col("count"), 2)
    cell = _int_div(middle_rank * (1 << bits), n_rows).alias("cell")
    boundaries = sorted(
        ranked_df.groupBy("axis", cell)
        .agg(*(F.min(name).alias(name) for name in value_names))
        .collect()
    )

    coordinates = []
    for dimension, name in zip(dimensions, value_names):
        axis_boundaries = [
            boundary for boundary in boundaries if boundary[name] is not None
        ]
        coordinates.append(
            _find_cell(
                F.col(dimension),
                [row[name] for row in axis_boundaries],
                [row["cell"] for row in axis_boundaries],
            )
        )
    return F.array(*coordinates)


def assign_hilbert_shards(
    docs: DataFrame,
    n_shards: int = 8,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's consecutive position within its shard.

    Each dimension, of any orderable type, is quantised to ``bits`` bits. Rows are range-sorted by the Hilbert index
    of their cell and split into contiguous shards whose row counts differ by at most one. Texts are shuffled once,
    into partitions of equal byte size, so a skewed cell, a large shard or a range of long texts spans many tasks.

    - Null sorts first in every dimension. Null, empty and long texts pass through unchanged.
    - Within a cell, identical texts are adjacent and ordered by ``doc_id``, nulls first. Each duplicate row gets a slot.
    - With fewer rows than shards, some shards are empty. Empty input gives an empty result.
    - Input columns with the same names as the three new columns are replaced.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be at least one shard, and from 1 to 63 bits in all"
        )
    curve_index = hilbert_index(
        _quantise_dimensions(docs, dimensions, bits), len(dimensions), bits
    )
    indexed_df = docs.select(
        F.struct("*").alias("row"),
        curve_index.alias("curve_index"),
        F.xxhash64("text").alias("content"),
    )
    row_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    positioned_df, n_rows = with_position(
        indexed_df, ["curve_index", "content", "row.doc_id"], row_bytes
    )
    shard = _int_div(F.col("position") * n_shards, max(n_rows, 1))
    slot = F.col("position") - _int_div(shard * n_rows + (n_shards - 1), n_shards)
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in docs.drop("curve_index", "shard", "slot").columns
    )
    return positioned_df.select(
        *passthrough_columns,
        "curve_index",
        shard.cast("int").alias("shard"),
        slot.alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file holds a contiguous range of the curve."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each dimension's ``min`` and ``max`` per shard, which readers can use for data skipping."""
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)
