"""Streaming metrics over uplink frames and the message log.

Frames are counted no matter how late they arrive, so a watermark could never evict a window from the state store. The
window monitors therefore do not use it. They persist the frames instead, and each micro-batch recomputes only the
affected windows from the frames stored for the surrounding hours.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiofleet.functions.clock import SECOND
from radiofleet.functions.numeric import is_valid_reading
from radiofleet.operators.reports import log_totals
from radiofleet.operators.uplinks import valid_frames, with_frame_fields
from radiofleet.protocol import ACK, COMMAND, DEVICE_KEY, DISCOVER, KEEPALIVE
from radiofleet.scale.ranges import ROWS_PER_TASK, range_partition
from radiofleet.sources.journal import Journal
from radiofleet.sources.results import UpsertTable
from radiofleet.streaming.job import AggregateJob, StreamJob


class WindowMonitor(StreamJob):
    """Base job that deduplicates the prepared frames and aggregates them per ``by`` key and time window."""

    by: Sequence[str]
    schema: str
    window_s: int
    slide_s: int
    frames_per_task = ROWS_PER_TASK

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{folder}/table", [*self.by, "window_start"], self.schema
        )

    @abstractmethod
    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions to compute for each window."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        frame_journal = Journal(self.spark, f"{self.folder}/frames", batch_df.schema)
        new_frames = frame_journal.write(batch_df, batch_id)
        previous_frames = frame_journal.read_around(
            new_frames, self.window_s * SECOND, before=batch_id
        )
        combined = new_frames.withColumn("touched", F.lit(True)).unionByName(
            previous_frames.withColumn("touched", F.lit(False))
        )
        is_affected = F.max("touched").alias("touched")
        # Deduplicate before expanding each frame into its windows; the expanded rows are aggregated in the same task.
        partitioned = range_partition(
            combined, *self.by, "ts", "seq", rows_per_task=self.frames_per_task
        )
        windowed_frames = self._in_windows(
            partitioned.groupBy(*batch_df.columns).agg(is_affected)
        )
        window_metrics = windowed_frames.groupBy(*self.table.key).agg(
            *self.aggregates(), is_affected
        )
        self.table.write(window_metrics.filter("touched").drop("touched"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _in_windows(self, frames: DataFrame) -> DataFrame:
        window = F.window("ts", f"{self.window_s} seconds", f"{self.slide_s} seconds")
        return frames.withColumn("window_start", window["start"])


class TrafficWindows(WindowMonitor):
    """Frame counts by type, distinct devices and payload bytes, per network and five-minute tumbling window."""

    by = ("network_id",)
    window_s = slide_s = 300
    schema = """
        network_id STRING, window_start TIMESTAMP, keepalives BIGINT, discovers BIGINT, commands BIGINT,
        acks BIGINT, devices BIGINT, payload_bytes BIGINT"""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_frame_fields(valid_frames(stream)).select(
            "seq", "ts", *DEVICE_KEY, "type_code", "payload_size_bytes"
        )

    def aggregates(self) -> list[Column]:
        type_codes = {
            "keepalives": KEEPALIVE,
            "discovers": DISCOVER,
            "commands": COMMAND,
            "acks": ACK,
        }
        return [
            *(
                F.count_if(F.col("type_code") == code).alias(name)
                for name, code in type_codes.items()
            ),
            F.count_distinct("device_id").alias("devices"),
            F.sum("payload_size_bytes").alias("payload_bytes"),
        ]


class SignalWindows(WindowMonitor):
    """RSSI statistics per network and spreading factor, over a one-hour window that slides every 15 minutes."""

    by = ("network_id", "spreading_factor")
    window_s, slide_s = 3600, 900
    schema = """
        network_id STRING, spreading_factor STRING, window_start TIMESTAMP, readings BIGINT,
        rssi_mean DOUBLE, rssi_min DOUBLE, rssi_max DOUBLE"""

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_readings = valid_frames(stream).filter(
            is_valid_reading(F.col("rssi")) & F.col("spreading_factor").isNotNull()
        )
        return valid_readings.select("seq", "ts", *self.by, "rssi")

    def aggregates(self) -> list[Column]:
        agg_funcs = {
            "readings": F.count,
            "rssi_mean": F.avg,
            "rssi_min": F.min,
            "rssi_max": F.max,
        }
        return [agg_func("rssi").alias(name) for name, agg_func in agg_funcs.items()]


class RunReports(AggregateJob):
    """Per-run report, updated incrementally as the message log grows. The state holds one row per run."""

    key = ("run_id",)
    schema = """
        run_id BIGINT, log_rows BIGINT, discovers BIGINT, rosters BIGINT, commands BIGINT, acks BIGINT,
        roster_rate_pct DOUBLE, delivery_rate_pct DOUBLE, delay_n BIGINT, delay_mean_s DOUBLE,
        delay_sd_s DOUBLE, rssi_mean DOUBLE"""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return log_totals(stream, self.key).select(
            *StructType.fromDDL(self.schema).names
        )
