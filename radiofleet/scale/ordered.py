"""Sequential, stateful processing of sorted rows within independent groups."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def decide_in_order(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterable], Iterable],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows, as named tuples, through ``func``, which yields output tuples.

    Groups are never fully loaded into memory.
    """
    input_columns = df.columns
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Event", input_columns)
        events = (
            row
            for batch in batches
            for row in map(row_type, *(column.to_pylist() for column in batch.columns))
        )
        results = (
            result
            for _, group_rows in groupby(events, attrgetter(*group_by))
            for result in func(group_rows)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return (
        df.repartition(*group_by)
        .sortWithinPartitions(*group_by, *order_by)
        .mapInArrow(process_partition, output_schema)
    )
