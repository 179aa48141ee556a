"""Spark session configuration tuned for the jobs. The settings affect performance only, not results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Spark keeps several off-heap copies of each Arrow batch, which take hundreds of MB per task at the default size.
ARROW_BATCH_BYTES = 1 << 21
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A materialized table's shuffle files are never read again, but Spark would keep them until a garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default Spark adds a 4 MB open cost per file and lists each directory in its own task, up to 10,000 tasks.
OPEN_COST_BYTES = 1 << 15
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_SETTINGS = {
    ARROW_BATCH_SETTING: str(ARROW_BATCH_BYTES),
    SHUFFLE_CLEANUP_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression roughly doubles the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, which makes them slower than running without codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("radiofleet")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def entry_point(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to limit its memory and disk usage, even in a session not created by ``build_session``.

    Shuffle cleanup is enabled for the duration of the call. The Arrow batch limit stays set afterwards, because the
    result is evaluated lazily. Existing settings are not overridden. Only this decorator and ``many_small_files``
    modify a session's configuration.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
            spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        with ExitStack() as stack:
            if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
                stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_SETTING)
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily pack many directory listings and small files into each task. Existing settings are not overridden."""
    settings = {
        OPEN_COST_SETTING: OPEN_COST_BYTES,
        LISTING_TASKS_SETTING: 2 * spark.sparkContext.defaultParallelism,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield
