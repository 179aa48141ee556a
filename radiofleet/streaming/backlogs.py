"""Streaming job that computes each device's command backlog from queued commands and uplinks.

A late event affects every later event in its queue, so a running depth in the state store would not stay exact.
Instead, each queue is stored as compact hourly summaries that can be combined in order (see
``radiofleet.scale.queues``). A micro-batch reaggregates only the affected hours. Each summary also stores its
opening totals, so running totals are recomputed only from a queue's earliest affected hour onward.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import MAX_TIME_US, HOUR
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.commands import TARGET_KEY
from radiofleet.operators.uplinks import valid_frames
from radiofleet.scale.joins import only_keys, without_keys
from radiofleet.scale.queues import ENQUEUE, DEQUEUE_ATTEMPT
from radiofleet.scale.running import Order, running, total
from radiofleet.sources.journal import Journal
from radiofleet.sources.results import SnapshotTable, write_tables_concurrently
from radiofleet.sources.scratch import materialize
from radiofleet.streaming.job import StreamJob

_QUEUE_HOUR_KEY = [*TARGET_KEY, "hour"]
_BACKLOGS_SCHEMA = """
    network_id STRING, target_device_id STRING, queued BIGINT, delivered BIGINT, pending BIGINT,
    peak_depth BIGINT, oldest_pending_at TIMESTAMP, busy_since TIMESTAMP"""
# ``busy_since`` is the latest hour that began with an empty queue, so no pending command predates it.
_TOTAL_COLUMNS = ("queued", "pending", "peak_depth", "busy_since")
_HOURLY_SUMMARY_SCHEMA = """
    network_id STRING, target_device_id STRING, hour TIMESTAMP, arrivals BIGINT, net BIGINT, low BIGINT, high BIGINT,
    peak BIGINT, before STRUCT<queued: BIGINT, pending: BIGINT, peak_depth: BIGINT, busy_since: TIMESTAMP>"""
_EVENTS_SCHEMA = "network_id STRING, target_device_id STRING, ts TIMESTAMP, change INT, id BIGINT, hour TIMESTAMP"


def _min_timestamp_us(df: DataFrame, timestamp_col: str) -> int:
    return df.agg(
        F.coalesce(F.min(F.unix_micros(timestamp_col)), F.lit(MAX_TIME_US))
    ).first()[0]


def _aggregate_by_hour(events_df: DataFrame) -> DataFrame:
    """Compute arrivals, net change, min/max balance and peak depth (starting from empty) per queue and hour."""
    running_window = (
        Window.partitionBy(*_QUEUE_HOUR_KEY)
        .orderBy("ts", "change", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events_df.withColumn("balance", F.sum("change").over(running_window))
        .withColumn(
            "depth",
            F.col("balance") - F.least(F.min("balance").over(running_window), F.lit(0)),
        )
        .groupBy(*_QUEUE_HOUR_KEY)
        .agg(
            F.count_if(F.col("change") == ENQUEUE).alias("arrivals"),
            F.sum("change").alias("net"),
            F.min("balance").alias("low"),
            F.max("balance").alias("high"),
            F.max("depth").alias("peak"),
        )
    )


def _opening_totals_to_summary(opening_totals_df: DataFrame) -> DataFrame:
    """Convert each queue's opening totals (``before``) to a synthetic earlier hourly summary that reproduces them."""
    return opening_totals_df.filter("before IS NOT NULL").selectExpr(
        *TARGET_KEY,
        "before.busy_since AS hour",
        "before.queued AS arrivals",
        "before.pending AS net",
        "0 AS low",
        "0 AS high",
        "before.peak_depth AS peak",
        "true AS carried",
    )


def _add_running_totals(hourly_df: DataFrame) -> DataFrame:
    """Add the queue's running totals ``before`` and ``after`` each hour."""
    running_window = Window.partitionBy(*TARGET_KEY).orderBy("hour")
    balance = F.col("balance")
    opening_depth = F.col("opening_depth")
    closing_totals = F.struct(
        F.sum("arrivals").over(running_window).alias("queued"),
        "pending",
        F.max(F.greatest(opening_depth + F.col("high"), "peak"))
        .over(running_window)
        .alias("peak_depth"),
        F.max(F.when(opening_depth == 0, F.col("hour")))
        .over(running_window)
        .alias("busy_since"),
    )
    return (
        hourly_df.withColumn("balance", F.sum("net").over(running_window))
        .withColumn(
            "pending",
            balance
            - F.least(
                F.min(balance - F.col("net") + F.col("low")).over(running_window),
                F.lit(0),
            ),
        )
        .withColumn("opening_depth", F.lag("pending", default=0).over(running_window))
        .withColumn("after", closing_totals)
        .select(
            *hourly_df.columns,
            F.lag("after").over(running_window).alias("before"),
            "after",
        )
    )


class CommandBacklogs(StreamJob):
    """Track queued, delivered and pending counts, peak queue depth and the oldest pending command per target."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = SnapshotTable(spark, f"{folder}/table", _BACKLOGS_SCHEMA)
        self.hours = Journal(
            spark,
            f"{folder}/hours",
            _HOURLY_SUMMARY_SCHEMA,
            "unix_micros(hour)",
            _QUEUE_HOUR_KEY,
        )
        self._commands = Journal(spark, f"{folder}/commands", _EVENTS_SCHEMA)
        self._frames = Journal(spark, f"{folder}/frames", _EVENTS_SCHEMA)

    def prepare(self, commands_df: DataFrame, frames_df: DataFrame) -> DataFrame:
        enqueues_df = commands_df.dropna(subset=TARGET_KEY).select(
            *TARGET_KEY, "queued_at", F.lit(ENQUEUE), "command_id"
        )
        dequeue_attempts_df = valid_frames(frames_df).select(
            "network_id", "device_id", "ts", F.lit(DEQUEUE_ATTEMPT), "seq"
        )
        events_df = enqueues_df.union(dequeue_attempts_df).toDF(
            *TARGET_KEY, "ts", "change", "id"
        )
        return events_df.withColumn(
            "hour", F.timestamp_micros(floor_div(F.unix_micros("ts"), HOUR) * HOUR)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        journals = {self._commands: ENQUEUE, self._frames: DEQUEUE_ATTEMPT}
        commands_df, frames_df = (
            journal.write(batch_df.filter(F.col("change") == event_type), batch_id)
            for journal, event_type in journals.items()
        )
        events_df = new_events_df = commands_df.union(frames_df)
        affected_hours_df = new_events_df.select(*_QUEUE_HOUR_KEY).distinct()
        for journal in journals:
            events_df = events_df.union(
                only_keys(
                    journal.read_around(new_events_df, before=batch_id),
                    affected_hours_df,
                )
            )

        running_totals_df = materialize(
            _add_running_totals(
                self._with_context(
                    materialize(_aggregate_by_hour(events_df.distinct())), batch_id
                )
            )
        )
        totals_df = (
            running_totals_df.groupBy(*TARGET_KEY)
            .agg(F.max_by("after", "hour").alias("after"))
            .select(*TARGET_KEY, "after.*")
        )
        changed_df = materialize(totals_df.filter("queued > 0"))
        unchanged_df = without_keys(
            self.table.read_before(batch_id), changed_df.select(*TARGET_KEY)
        )
        outputs = {
            self.hours: running_totals_df.filter("carried IS NULL"),
            self.table: self._describe(changed_df).union(unchanged_df),
        }
        write_tables_concurrently(outputs, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("busy_since")

    def _with_context(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        """Add each queue's unchanged hours after its first changed hour, plus one summary of all earlier hours."""
        first_hours_df = changed_df.groupBy(*TARGET_KEY).agg(
            F.min("hour").alias("first_hour")
        )
        stored_df = self.hours.read_range(
            _min_timestamp_us(changed_df, "hour"), before=batch_id
        )
        later_hours_df = (
            stored_df.join(first_hours_df, list(TARGET_KEY))
            .filter("hour >= first_hour")
            .drop("first_hour")
        )
        # A queue with no later hours resumes from its current totals.
        current_totals_df = self.table.read_before(batch_id).join(
            first_hours_df, list(TARGET_KEY), "left_semi"
        )
        opening_totals_df = (
            later_hours_df.select(
                *TARGET_KEY, F.unix_micros("hour").alias("us"), "before"
            )
            .union(
                current_totals_df.select(
                    *TARGET_KEY, F.lit(MAX_TIME_US), F.struct(*_TOTAL_COLUMNS)
                )
            )
            .groupBy(*TARGET_KEY)
            .agg(F.min_by("before", "us").alias("before"))
        )
        unchanged_df = later_hours_df.drop("before").join(
            changed_df, _QUEUE_HOUR_KEY, "left_anti"
        )
        return changed_df.unionByName(unchanged_df).unionByName(
            _opening_totals_to_summary(opening_totals_df), allowMissingColumns=True
        )

    def _describe(self, totals_df: DataFrame) -> DataFrame:
        """Build the backlog rows. Queues are FIFO, so the oldest of N pending commands is the Nth most recent."""
        backlogged_df = totals_df.filter("pending > 0")
        commands_df = only_keys(
            self._commands.read_range(_min_timestamp_us(backlogged_df, "busy_since")),
            backlogged_df.select(*TARGET_KEY),
        )
        newest_first = Order(TARGET_KEY, ["ts", "id"], F.col("hour"), descending=True)
        ranked_df = running(
            commands_df.distinct(), newest_first, {"pending": total(F.lit(1))}
        )
        return totals_df.join(ranked_df, [*TARGET_KEY, "pending"], "left").select(
            *TARGET_KEY,
            "queued",
            (F.col("queued") - F.col("pending")).alias("delivered"),
            "pending",
            "peak_depth",
            F.col("ts").alias("oldest_pending_at"),
            "busy_since",
        )
