"""Streaming job that deduplicates transmissions before they reach the server."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.operators import records
from radiofleet.operators.doubles import (
    DUPLICATE_MAX_GAP_US,
    compute_duplicate_rates,
    mark_duplicates,
)
from radiofleet.sources.journal import Journal
from radiofleet.sources.results import (
    AppendTable,
    SnapshotTable,
    write_tables_concurrently,
)
from radiofleet.sources.schemas import UPLINK_RECORDS
from radiofleet.sources.scratch import materialize
from radiofleet.streaming.intake import REJECTED_SCHEMA
from radiofleet.streaming.job import StreamJob

_FRAMES_SCHEMA = """
    seq BIGINT, network_id STRING, device_id STRING, ts TIMESTAMP, message_type STRING, double_of BIGINT,
    f_cnt BIGINT, payload BINARY"""
_DUPLICATE_RATES_SCHEMA = "network_id STRING, message_type STRING, frames BIGINT, doubles BIGINT, double_pct DOUBLE"


class DuplicateFilter(StreamJob):
    """Append valid records unchanged to ``output_path``, dropping duplicates of a record with a lower ``seq``.

    ``output_path`` is a Parquet landing folder for the servers to consume. ``folder`` holds the duplicates
    (``doubles``), the ``rejected`` records and duplicate rate snapshots (``shares``). A duplicate is close to its
    original in event time, so searching the surrounding hours finds it however late it arrives, without keeping
    frames in streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output_path: str,
        max_gap_us: int = DUPLICATE_MAX_GAP_US,
    ) -> None:
        super().__init__(spark, folder)
        self.pause_us = max_gap_us
        self.passed = AppendTable(spark, output_path, UPLINK_RECORDS)
        self.doubles = AppendTable(
            spark, f"{folder}/doubles", f"{UPLINK_RECORDS}, double_of BIGINT"
        )
        self.rejected = Journal(spark, f"{folder}/rejected", REJECTED_SCHEMA)
        self.shares = SnapshotTable(spark, f"{folder}/shares", _DUPLICATE_RATES_SCHEMA)
        self._frames = Journal(spark, f"{folder}/frames", _FRAMES_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(records.validate_records_with_envelopes(batch_df))
        new_frames_df = self._frames.unseen(
            validated_df.filter("reason IS NULL"), "seq", batch_id
        )
        history_df = self._frames.read_around(
            validated_df, self.pause_us, before=batch_id
        )
        marked_df = materialize(
            mark_duplicates(new_frames_df, history_df, self.pause_us)
        )

        raw_records_df = marked_df.select(*records.RECORD_KEY, "envelope", "double_of")
        outputs = {
            self.passed: raw_records_df.filter("double_of IS NULL").drop("double_of"),
            self.doubles: raw_records_df.filter("double_of IS NOT NULL"),
            self.rejected: self.rejected.unseen(
                records.rejected(validated_df), "seq", batch_id
            ),
            self.shares: compute_duplicate_rates(
                marked_df, self.shares.read_before(batch_id)
            ),
            self._frames: marked_df,
        }
        write_tables_concurrently(outputs, batch_id)

    def result(self) -> DataFrame:
        """Return one row per valid frame. For duplicates, ``double_of`` holds the ``seq`` of the original."""
        return self._frames.read().drop("f_cnt", "payload")
