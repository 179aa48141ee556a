"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from radiofleet.sources.location import TemporaryFolder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
# Parquet skips data by page, and the default of 20,000 rows can span all rows of a rare value in a sorted file.
_ROWS_PER_PAGE = 4000

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_current_scope.reset, _current_scope.set(exit_stack))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted when its ``scratch_scope`` (or else the application) ends."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    if exit_stack := _current_scope.get():
        exit_stack.callback(folder.remove)
    return folder.path


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and accurate
    size statistics for choosing a join strategy.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


def materialize_sorted(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Materialize with each file sorted, so that filters on the first sort column skip most non-matching data."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.sortWithinPartitions(*sort_cols).write.option(
        "parquet.page.row.count.limit", _ROWS_PER_PAGE
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_outcome(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of an iterative computation and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(compute(), folder)


def materialize_lazily(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that runs ``materialize_outcome`` on first use, in the current scratch scope."""
    cached_materialize = cache(
        partial(copy_context().run, materialize_outcome, spark, compute)
    )
    lock = Lock()

    def get_result() -> DataFrame:
        with lock:
            return cached_materialize()

    return get_result


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the current scratch scope, so that stragglers do not idle the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
