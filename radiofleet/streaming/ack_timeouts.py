"""Streaming job that matches sent commands to their ACKs in the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.exchanges import (
    ACK_TIMEOUT_S,
    RECEIVER_KEY,
    match_commands_to_acks,
    commands_and_acks,
)
from radiofleet.scale.joins import only_keys
from radiofleet.sources.journal import Journal
from radiofleet.sources.results import UpsertTable
from radiofleet.streaming.job import StreamJob

_COMMAND_ACKS_SCHEMA = """
    log_id BIGINT, run_id BIGINT, target_device_id STRING, ack_log_id BIGINT, ack_after_us BIGINT, timed_out BOOLEAN"""


class AckTimeouts(StreamJob):
    """Match each sent command to its ACK, flagging it as ``timed_out`` while it has no match.

    A stream-stream outer join would require a watermark and drop late rows. Instead, commands and ACKs are
    persisted, and each micro-batch recomputes matches only for commands close enough in time to be affected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout_s: int = ACK_TIMEOUT_S
    ) -> None:
        super().__init__(spark, folder)
        self.timeout_s = timeout_s
        self.table = UpsertTable(
            spark, f"{folder}/table", ["log_id"], _COMMAND_ACKS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            commands_and_acks(stream_df)
            .drop("at")
            .withColumn("ts", F.timestamp_micros("us"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(self.spark, f"{self.folder}/events", batch_df.schema)
        new_events_df = journal.write(batch_df, batch_id)
        # With time slots as wide as the timeout, an event affects commands in its own slot and the
        # previous one, and their ACKs are at most one slot later.
        history_df = journal.read_around(
            new_events_df, 2 * self.timeout_s * SECOND, before=batch_id
        )
        candidates_df = new_events_df.union(
            self._in_slots_around(history_df, new_events_df, after=1)
        ).drop("ts")
        matches_df = self._in_slots_around(
            match_commands_to_acks(candidates_df, self.timeout_s),
            new_events_df,
            after=0,
        )
        self.table.write(matches_df.drop("us"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _in_slots_around(
        self, events_df: DataFrame, new_events_df: DataFrame, after: int
    ) -> DataFrame:
        slot = floor_div(F.col("us"), self.timeout_s * SECOND)
        slots_df = new_events_df.select(
            *RECEIVER_KEY, F.explode(F.sequence(slot - 1, slot + after)).alias("slot")
        ).distinct()
        return only_keys(events_df.withColumn("slot", slot), slots_df).drop("slot")
