"""Respond to each uplink in the micro-batch in which it arrives, without later corrections.

A live server cannot wait for late frames or retract a response. It processes frames in arrival order using a monotonic
clock: the maximum event time seen on the network. Once frames are restamped with that clock, arrival order matches
event-time order, so a batch can be routed like any other frames that follow a saved state. Earlier frames are never
reprocessed, sessions are not tracked, and a large network is still distributed across the cluster.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.functions.frames import to_base64
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.uplinks import as_events, with_frame_fields
from radiofleet.protocol import DEVICE_KEY
from radiofleet.replay.saved import load_network_states
from radiofleet.replay.server import FRAME_KEY, Replay
from radiofleet.replay.state import STATE_SCHEMA, without_evicted_devices
from radiofleet.scale.running import Order, running_max, running, total
from radiofleet.sources.results import (
    AppendTable,
    SnapshotTable,
    write_tables_concurrently,
)
from radiofleet.sources.scratch import materialize
from radiofleet.streaming.intake import UplinkIntake
from radiofleet.streaming.job import StreamJob

# Arrival sequence numbers are unique, so this range also caps the number of frames in a slice.
_SLICE_ID_RANGE = 1 << 16
# Per network: its clock, the number of frames processed, and the ID of the batch that saved its registry and queues.
_CLOCKS_SCHEMA = "network_id STRING, clock_us BIGINT, served BIGINT, batch BIGINT"
_OUTBOX_SCHEMA = """
    seq BIGINT, network_id STRING, device_id STRING, answered_at TIMESTAMP, message_type STRING, frm_payload STRING,
    topic STRING, value STRING"""


def resequence_by_arrival(frames: DataFrame, clocks: DataFrame) -> DataFrame:
    """Set ``ts`` to the network's clock and ``seq`` to the frame's arrival position within its network.

    The original ``seq`` is preserved as ``landing_seq``.
    """
    order = Order(["network_id"], ["seq"], floor_div(F.col("seq"), _SLICE_ID_RANGE))
    running_aggs = {"turn": total("1"), "latest_us": running_max("unix_micros(ts)")}
    numbered = running(
        frames.select("seq", *DEVICE_KEY, "ts", "payload"), order, running_aggs
    )
    return numbered.join(clocks, "network_id", "left").selectExpr(
        "seq AS landing_seq",
        "coalesce(served, 0) + turn AS seq",
        *DEVICE_KEY,
        "timestamp_micros(greatest(clock_us, latest_us)) AS ts",
        "payload",
    )


class UplinkResponder(StreamJob):
    """Append the response to each incoming frame (a roster or queued command) to ``outbox`` as a broker message.

    ``folder`` holds each network's clock, registry and queues, the checkpoint, and the intake tables, including the
    ``rejected`` quarantine table. Within a micro-batch, frames are processed in ``seq`` order. Duplicates are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str, outbox: str) -> None:
        super().__init__(spark, folder)
        self.intake = UplinkIntake(spark, folder)
        self.outbox = AppendTable(spark, outbox, _OUTBOX_SCHEMA)
        self.clocks = SnapshotTable(spark, f"{folder}/clocks", _CLOCKS_SCHEMA)
        self.states = AppendTable(spark, f"{folder}/states", STATE_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted = self.intake.store(batch_df, batch_id)
        previous_clocks = self.clocks.read_before(batch_id)
        if accepted.isEmpty():
            return
        frames = materialize(resequence_by_arrival(accepted, previous_clocks))
        state = load_network_states(
            previous_clocks.join(frames, "network_id", "left_semi"), self.states.scan
        )
        replay = Replay(
            as_events(with_frame_fields(frames)),
            materialize(state) if batch_id else state,
        )

        updated_clocks = frames.groupBy("network_id").agg(
            F.unix_micros(F.max("ts")), F.max("seq"), F.lit(batch_id)
        )
        outputs_by_table = {
            self.outbox: partial(_build_responses, replay, frames),
            self.states: lambda: without_evicted_devices(
                replay.state(with_sessions=False)
            ),
            self.clocks: previous_clocks.join(frames, "network_id", "left_anti").union(
                updated_clocks
            ),
        }
        write_tables_concurrently(outputs_by_table, batch_id)

    def result(self) -> DataFrame:
        """Return all responses, each with the ``seq`` of the frame that triggered it."""
        return self.outbox.read().drop("topic", "value")


def _build_responses(served: Replay, frames: DataFrame) -> DataFrame:
    responses = served.outbox().join(
        frames.select(*FRAME_KEY, "landing_seq"), FRAME_KEY
    )
    return responses.select(
        F.col("landing_seq").alias("seq"),
        *DEVICE_KEY,
        F.col("ts").alias("answered_at"),
        "message_type",
        to_base64(F.col("payload")).alias("frm_payload"),
        "topic",
        "value",
    )
