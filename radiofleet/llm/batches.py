"""Helpers for running NumPy kernels over Arrow batches in bounded-size slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Soft limit that keeps working arrays close to CPU cache size. A slice includes the row that crosses the limit.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
_WORKING_MEMORY_BYTES = 48 * SLICE_BYTES

Kernel = Callable[[pa.RecordBatch], pa.RecordBatch]


def run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by ``len(keys)``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, for flattened lists of the given lengths."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(counts) - counts)[list_indices],
    )


def to_list_array(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_cloudpickle(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of a library class. A plain broadcast would require the library on the executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def _slice_batches(
    batches: Iterable[pa.RecordBatch], payload_cols: str | Sequence[str]
) -> Iterator[pa.RecordBatch]:
    # After freeing one block this large, glibc reuses memory for working arrays instead of faulting in new pages.
    np.empty(_WORKING_MEMORY_BYTES, np.uint8)
    columns = [payload_cols] if isinstance(payload_cols, str) else payload_cols
    for batch in batches:
        sizes = (
            sum(
                pc.binary_length(batch[name]).fill_null(0).to_numpy()
                for name in columns
            )
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(
            run_boundaries((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (buffered and buffered_key != keys[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
        buffered_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def map_text_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to each partition without a shuffle, in slices bounded by ``text`` size."""
    return df.mapInArrow(
        lambda batches: map(kernel, _slice_batches(batches, "text")), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    payload_cols: str | Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Apply a kernel to batches of complete groups, sorted by the long column ``key``. Callers must bound group size.

    Unlike ``applyInArrow``, this passes many small groups in one call.
    """
    grouped = df.repartition(key).sortWithinPartitions(key)
    return grouped.mapInArrow(
        lambda batches: map(
            kernel, _rebatch_by_key(_slice_batches(batches, payload_cols), key)
        ),
        schema,
    )


def apply_text_kernel(kernel: Kernel, schema: str, text: Column) -> Column:
    """Apply a kernel to batches of ``text`` as an Arrow UDF, returning one struct per input row."""

    def run_kernel(texts: pa.Array) -> pa.Array:
        slices = _slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([kernel(batch).to_struct_array() for batch in slices])

    return F.arrow_udf(run_kernel, schema)(F.make_valid_utf8(text))
