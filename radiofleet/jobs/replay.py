"""Jobs that replay the uplink archive into message logs, outboxes, reports and server state."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.operators.reports import network_report
from radiofleet.operators.uplinks import invalid_frames, valid_frames
from radiofleet.replay.saved import HistoryStore, summarise_arrivals
from radiofleet.replay.server import replay
from radiofleet.sources import schemas
from radiofleet.sources.location import Location
from radiofleet.sources.results import (
    AppendTable,
    SnapshotTable,
    write_tables_concurrently,
)
from radiofleet.sources.scratch import materialize, scratch_scope
from radiofleet.sources.tables import read_files, stream_files

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return read_files(spark, archive, schemas.UPLINK_FRAMES)


def derive_message_log(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Rebuild every network's message log from the archive and write it to the snapshot ``output/log``.

    Downlinks are written to ``output/downlinks`` and invalid frames to ``output/quarantine``. All three are
    snapshots because a late-arriving frame can change subsequent results. Returns the message log.
    """
    frames = _read_archive(spark, archive)
    replayed = replay(frames)
    tables = {
        "log": replayed.message_log,
        "downlinks": replayed.outbox,
        "quarantine": invalid_frames(frames),
    }
    return write_tables_concurrently(
        {
            SnapshotTable(spark, f"{output}/{name}"): rows
            for name, rows in tables.items()
        }
    )[0]


def derive_downlinks(spark: SparkSession, archive: str, outbox: str) -> DataFrame:
    """Append the rosters and released commands that are not already in ``outbox``.

    Returns the downlinks of the current replay. After a late-arriving frame, a command in the result may respond
    to a different uplink than it does in the outbox, which records what was actually sent.
    """
    downlinks = materialize(replay(_read_archive(spark, archive)).outbox())
    AppendTable(spark, outbox).write_new(downlinks, ["cause_seq"])
    return downlinks


def report_networks(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Replay the archive into ``output/log`` and write the network report for that log to ``output/report``.

    Both tables are snapshots. Returns the report.
    """
    log = SnapshotTable(spark, f"{output}/log").write(
        replay(_read_archive(spark, archive)).message_log()
    )
    return SnapshotTable(spark, f"{output}/report").write(network_report(log))


class _ReplayPasses:
    """Incrementally replays an archive into a history store. ``finished`` holds one watermark snapshot per pass."""

    def __init__(self, spark: SparkSession, archive: str, state: str) -> None:
        self.spark, self.archive = spark, archive
        self.saved = HistoryStore(spark, state)
        self.finished = SnapshotTable(spark, state, "through_us BIGINT")
        # A file stream cannot change its source directory, so each archive gets its own checkpoint.
        self.checkpoint = f"{state}/files/{sha256(Location(spark, archive).qualified().encode()).hexdigest()}"

    def advance(self, *end_times_us: int) -> DataFrame:
        """Ingest late frames from new files, run a pass for each end time past the watermark, and return the state."""
        if (step := self.saved.unfinished_step()) is not None:
            self._carry_out(step)
        last_pass = self.finished.read().first()
        watermark_us = last_pass.through_us if last_pass else None

        @scratch_scope()
        def ingest_late_frames(batch_df: DataFrame, _: int) -> None:
            if watermark_us is not None:
                late_frames = batch_df.filter(
                    F.col("ts") <= _timestamp_literal(watermark_us)
                )
                self._take_in(
                    late_frames.join(
                        self.saved.inert_frames(late_frames, self._next_step()),
                        "seq",
                        "left_anti",
                    )
                )

        # Spark's file source tracks processed files, regardless of their names, timestamps and arrival order.
        writer = stream_files(
            self.spark, self.archive, schemas.UPLINK_FRAMES
        ).writeStream.trigger(availableNow=True)
        writer.foreachBatch(ingest_late_frames).start(
            checkpointLocation=self.checkpoint
        ).awaitTermination()

        for through_us in end_times_us:
            if watermark_us is None or watermark_us < through_us:
                self._take_in(
                    self._frames_between(
                        None if watermark_us is None else watermark_us + 1, through_us
                    )
                )
                self.finished.write(
                    self.spark.range(through_us, through_us + 1, numPartitions=1).toDF(
                        "through_us"
                    )
                )
                watermark_us = through_us
        return self.saved.read()

    def _frames_between(self, first_us: int | None, last_us: int) -> DataFrame:
        frames = _read_archive(self.spark, self.archive).filter(
            F.col("ts") <= _timestamp_literal(last_us)
        )
        return (
            frames
            if first_us is None
            else frames.filter(F.col("ts") >= _timestamp_literal(first_us))
        )

    def _next_step(self) -> int:
        return len(self.saved.networks.batches())

    def _take_in(self, frames: DataFrame) -> None:
        step = self._next_step()
        self.saved.plan(summarise_arrivals(valid_frames(frames)), step)
        self._carry_out(step)

    @scratch_scope()
    def _carry_out(self, step: int) -> None:
        self.saved.save(
            self.saved.prepare(self.saved.resume(self._frames_between, step), step),
            step,
        )


def advance_server_state(
    spark: SparkSession, archive: str, state: str, through: datetime
) -> DataFrame:
    """Advance the saved server state to include all frames up to ``through``.

    A pass resumes from the saved state and reads only later frames and unprocessed files. If a new file contains
    a late frame that can change a decision, only that network is rewound to the frame, so its frames from that
    point on must still be available. Archived files must be immutable. Rerunning a completed pass is a no-op.
    Returns the latest state.
    """
    return _ReplayPasses(spark, archive, state).advance(
        (through.astimezone(UTC) - _EPOCH) // _MICROSECOND
    )


def replay_in_passes(
    spark: SparkSession, archive: str, state: str, passes: int = 2
) -> DataFrame:
    """Replay the whole archive in passes over equal time ranges, saving the state after each.

    Returns the final state. Completed passes are skipped on restart.
    """
    if passes < 1:
        raise ValueError("there must be at least one pass")
    ts_us = F.unix_micros("ts")
    first_us, last_us = (
        us or 0
        for us in _read_archive(spark, archive).agg(F.min(ts_us), F.max(ts_us)).first()
    )
    end_times_us = (
        first_us + (last_us - first_us) * pass_number // passes
        for pass_number in range(1, passes + 1)
    )
    return _ReplayPasses(spark, archive, state).advance(*end_times_us)
