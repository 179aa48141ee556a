"""Base classes for streaming jobs, covering startup, checkpoint recovery and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from radiofleet.sources.results import UpsertTable
from radiofleet.sources.scratch import scratch_scope
from radiofleet.sources.tables import with_trigger


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder. Reusing the folder resumes the job."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``write_batch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, this is retried with the same rows and batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or with ``availableNow`` if unset."""
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        write_batch = scratch_scope()(self.write_batch)
        return (
            with_trigger(writer, every)
            .foreachBatch(write_batch)
            .start(checkpointLocation=self.checkpoint)
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """A stateful job whose ``prepare`` uses Spark's state store. Updated rows are upserted by ``key``."""

    output_mode = "update"
    key: Sequence[str]
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.key, self.schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
