"""Streaming messaging server that reads landed records and writes the message log and the downlink outbox.

Each micro-batch runs a ``replay`` of the networks that received a frame, starting from their saved history. This
distributes a large network across the cluster as in a batch job, which one state-store entry per network would prevent.

Late frames are never dropped. An inert frame (one that changes no state) is only logged. For any other frame, the
devices it can affect are replayed from that frame onward, and corrections are logged only for uplinks whose rows
change. The outbox is append-only because its messages may already have been sent. Each roster and each released
command is written to it exactly once, even if a correction reassigns the command to another uplink.

To respond to frames in arrival order, see ``radiofleet.streaming.responder``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.functions.clock import DAY, SECOND
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.messages import with_log_timestamps
from radiofleet.replay.saved import IncrementalReplay, HistoryStore, summarise_arrivals
from radiofleet.replay.server import decode_uplinks, build_uplink_log
from radiofleet.scale.joins import changed_rows, only_keys, union_by_name
from radiofleet.sources.journal import Journal
from radiofleet.sources.live_log import assign_file_names, publish_files, extract_step
from radiofleet.sources.schemas import LOG_FIELDS, LOG_LINE
from radiofleet.sources.scratch import run_concurrently, materialize, scratch_scope
from radiofleet.streaming.intake import UplinkIntake
from radiofleet.streaming.job import StreamJob

_LOG_SCHEMA = f"seq BIGINT, step INT, network_id STRING, ts TIMESTAMP, {LOG_LINE}, file_name STRING"
_OUTBOX_SCHEMA = """
    seq BIGINT, network_id STRING, ts TIMESTAMP, device_id STRING, message_type STRING, payload BINARY,
    cause_seq BIGINT, cause_ts TIMESTAMP, topic STRING, value STRING"""


class MessageServer(StreamJob):
    """Apply the server's rules to a stream of landed records.

    ``folder`` holds the history, the checkpoint and the intake tables, including the ``rejected`` quarantine table.
    A frame is buffered until its network has a frame that is ``hold_s`` seconds newer. This trades latency for fewer
    corrections and does not affect the final log. ``zone`` is the time zone of the log's local timestamps. If
    ``csv_log`` is set, the current log is also mirrored to that folder as CSV files; it must be set from the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: str,
        outbox: str,
        hold_s: int = 0,
        zone: str = "UTC",
        csv_log: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.hold_s = hold_s
        self.zone = zone
        self.csv_log = csv_log
        self.intake = UplinkIntake(spark, folder)
        self.log = Journal(spark, log, _LOG_SCHEMA, key=["seq"])
        self.outbox = Journal(spark, outbox, _OUTBOX_SCHEMA, us="unix_micros(cause_ts)")
        self.state = HistoryStore(spark, f"{folder}/state")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches use even step numbers, reserving the odd step after each one for a flush.
        step = 2 * batch_id
        new_frames = self.intake.store(batch_df, batch_id)
        if self.state.unfinished_step() == step - 1:
            self._flush(step - 1)
        if not self.state.items.has(step):
            inert = self.state.inert_frames(new_frames, step)
            effective_frames = new_frames.join(inert, "seq", "left_anti")
            self.state.plan(
                summarise_arrivals(effective_frames), step, self.hold_s * SECOND
            )
            self._carry_out(step, inert, effective_frames)

    @scratch_scope()
    def flush(self) -> None:
        """Process all buffered frames, as at the end of a stream. Call this only while the job is stopped."""
        if batch_ids := self.intake.accepted.batches():
            if not self.state.items.has(2 * batch_ids[-1]):
                raise RuntimeError(
                    "a micro-batch was interrupted; run the job to finish it before flushing"
                )
            if not self.state.items.has(2 * batch_ids[-1] + 1):
                self._flush(2 * batch_ids[-1] + 1)

    def result(self) -> DataFrame:
        """Return the message log: ``seq``, ``step``, ``network_id``, ``ts`` and the twelve log fields."""
        return self.log.read().drop("file_name")

    def _flush(self, step: int) -> None:
        pending_networks = self.state.networks.read_before(step).filter(
            "horizon_us < newest_us"
        )
        time_ranges = pending_networks.selectExpr(
            "network_id",
            "horizon_us + 1 AS earliest_us",
            "newest_us AS latest_us",
            "0 AS arrived",
        )
        self.state.plan(time_ranges, step)
        self._carry_out(step, inert=decode_uplinks(self.intake.accepted.read_before(0)))

    def _carry_out(
        self, step: int, inert: DataFrame, effective_frames: DataFrame | None = None
    ) -> None:
        read_frame_range = partial(
            self.intake.accepted.read_range, before=step // 2 + 1
        )
        replay = self.state.resume(read_frame_range, step, effective_frames, self.log)
        *_, new_items = run_concurrently(
            self.spark,
            partial(self._write_log, replay, inert, step),
            partial(self._send, replay, step),
            partial(self.state.prepare, replay, step),
        )
        self.state.save(new_items, step)

    def _write_log(
        self, replay: IncrementalReplay | None, inert: DataFrame, step: int
    ) -> None:
        """Append the log rows of new or changed uplinks. A corrected uplink stays in its original file."""
        uplinks = inert
        log_rows = build_uplink_log(inert)
        previous_log = None
        if replay:
            unreplayed = inert.join(replay.replayed.uplinks, "seq", "left_anti")
            unreplayed = materialize(unreplayed) if step else unreplayed
            uplinks = union_by_name(unreplayed, replay.replayed.uplinks)
            previous_log = replay.old_log
            log_rows = replay.replayed.message_log().union(build_uplink_log(unreplayed))

        updates = with_log_timestamps(log_rows, self.zone).select(
            "seq", "step", "network_id", "ts", *LOG_FIELDS
        )
        if previous_log:
            previous_log = materialize(previous_log)
            changed = changed_rows(updates, previous_log.drop("file_name"), ["seq"])
            updates = changed.join(
                previous_log.filter("step = 0").select("seq", "file_name"),
                "seq",
                "left",
            )
        else:
            updates = updates.withColumn("file_name", F.lit(None).cast("string"))
        if not self.csv_log:
            self.log.write(updates, step)
            return

        with_file_names = updates.join(
            assign_file_names(uplinks, step).withColumnRenamed("file_name", "new_name"),
            "seq",
        )
        rows_to_publish = self.log.write(
            with_file_names.withColumn(
                "file_name", F.coalesce("file_name", "new_name")
            ),
            step,
        )
        if previous_log:
            is_new_file = extract_step(F.col("file_name")) == step
            rows_to_publish = rows_to_publish.filter(is_new_file).union(
                self._whole_files(rows_to_publish.filter(~is_new_file))
            )
        publish_files(rows_to_publish, self.csv_log)

    def _whole_files(self, log_rows: DataFrame) -> DataFrame:
        """Return all current rows of the files that contain ``log_rows``, scanning only the days of those files."""
        file_key = ["network_id", "file_name"]
        noon = F.timestamp_micros(floor_div(F.unix_micros("ts"), DAY) * DAY + DAY // 2)
        files = materialize(log_rows.select(*file_key, noon.alias("ts")).distinct())
        # An uplink never changes file, so adding the file to the key lets Spark filter out other files before it
        # selects the latest rows.
        log_by_file = Journal(
            self.spark, self.log.path, _LOG_SCHEMA, key=["seq", *file_key]
        )
        return only_keys(
            log_by_file.read_around(files, reach_us=DAY // 2), files.select(*file_key)
        )

    def _send(self, replay: IncrementalReplay | None, step: int) -> None:
        if replay:
            downlinks = replay.replayed.outbox()
            self.outbox.write(
                (
                    self.outbox.unseen(materialize(downlinks), "cause_seq", step)
                    if step
                    else downlinks
                ),
                step,
            )
