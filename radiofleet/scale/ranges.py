"""Range partitioning with a bounded partition size."""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000


def range_partition(
    df: DataFrame,
    *columns: str,
    rows_per_task: int = ROWS_PER_TASK,
    count: int | None = None,
) -> DataFrame:
    """Range-partition by ``columns`` into partitions of at most about ``rows_per_task`` rows.

    Duplicates are co-located, so ``distinct`` needs no further shuffle. A small group stays in one partition and is
    aggregated before the next shuffle, while a large one is split on the trailing columns. The input is also read to
    sample the range boundaries, and to count its rows unless ``count`` is given, so it should be a plain scan.
    """
    min_partitions = ceil((df.count() if count is None else count) / rows_per_task)
    if min_partitions <= 1:
        # With so few rows, no partition can exceed the limit, however Spark splits or coalesces them.
        return df.repartitionByRange(*columns)
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(num_partitions, *columns)
