"""Persist server history as Parquet tables, so that a replay can resume any network from any microsecond.

Each history item has a validity interval, so the point-in-time state is a filter. A network can therefore be rewound
exactly to its earliest new frame without keeping older snapshots. Processing runs in numbered *steps*: ``plan`` records
what a step will replay, ``resume`` runs the replay, and ``prepare`` and ``save`` commit the step.

Two parts of the state grow without bound, so steps never copy them. Evicted devices are derived from ended registration
periods. A device's sessions close in FIFO order, so its open sessions are the oldest open one and all later ones: each
DISCOVER is stored on arrival, and a step loads the later sessions only for devices that may close one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.functions.clock import DAY, MAX_TIME_US
from radiofleet.operators.uplinks import valid_frames, with_frame_fields
from radiofleet.protocol import ACK, COMMAND, DEVICE_KEY, DISCOVER, KEEPALIVE
from radiofleet.replay.corrections import ReplayWindow, filter_affected_items
from radiofleet.replay.server import Replay, decode_uplinks, replay, materialize_uplinks
from radiofleet.replay.state import (
    STATE_FIELDS,
    STATE_SCHEMA,
    empty_state,
    final_state,
    registered_devices,
    session_items,
    active_session_targets,
    without_evicted_devices,
)
from radiofleet.scale.joins import (
    null_safe_join,
    only_keys,
    union_by_name,
    without_keys,
)
from radiofleet.scale.running import as_of_join, running_max, event_time_order
from radiofleet.sources.journal import Journal
from radiofleet.sources.results import SnapshotTable
from radiofleet.sources.scratch import materialize, materialize_all

# ``newest_us`` is a network's latest frame time, and frames up to ``horizon_us`` are processed. ``batch`` is the last
# step that replayed it, starting at ``start_us``; the previous one, ``earlier_batch``, processed up to ``earlier_us``.
# ``frames`` is the frame count, set only if the step replayed nothing but newly arrived frames.
_NETWORKS_SCHEMA = """
    network_id STRING, newest_us BIGINT, horizon_us BIGINT, batch BIGINT, start_us BIGINT, earlier_us BIGINT,
    earlier_batch BIGINT, frames BIGINT"""
_ITEM_COLUMNS = (*STATE_FIELDS, "until_us")
_DISCOVERS_SCHEMA = f"network_id STRING, device_id STRING, at {STATE_FIELDS['at']}"


def summarise_arrivals(frames: DataFrame) -> DataFrame:
    """Return the time range (``earliest_us``, ``latest_us``) and frame count (``arrived``) for each network."""
    us = F.unix_micros("ts")
    frame_count = F.count("*").alias("arrived")
    return frames.groupBy("network_id").agg(
        F.min(us).alias("earliest_us"), F.max(us).alias("latest_us"), frame_count
    )


def load_network_states(
    networks: DataFrame, scan_batches: Callable[[list[int]], DataFrame]
) -> DataFrame:
    """Load the state each ``network_id`` saved in its ``batch``. Only batch numbers are collected to the driver."""
    batch_keys = networks.select("network_id", "batch")
    if batches := batch_keys.agg(F.collect_set("batch")).first()[0]:
        return (
            scan_batches(batches)
            .join(batch_keys, batch_keys.columns, "left_semi")
            .select(*STATE_FIELDS)
        )
    return empty_state(networks.sparkSession)


def _filter_to_time_range(
    df: DataFrame, plan: DataFrame, end_col: str, time_expr: str = "unix_micros(ts)"
) -> DataFrame:
    with_bounds = df.join(plan.select("network_id", "start_us", end_col), "network_id")
    return with_bounds.filter(f"{time_expr} BETWEEN start_us AND {end_col}").select(
        *df.columns
    )


def _prune_history(history: DataFrame) -> DataFrame:
    """Drop evicted devices from a history, and keep only the oldest of each device's open sessions."""
    is_open_session = F.expr("kind = 'session' AND until_us IS NULL")
    oldest_sessions = (
        history.filter(is_open_session)
        .groupBy(*DEVICE_KEY)
        .agg(F.min("at").alias("at"))
    )
    return without_evicted_devices(history.filter(~is_open_session)).union(
        session_items(oldest_sessions)
    )


def _find_session_closing_candidates(uplinks: DataFrame, state: DataFrame) -> DataFrame:
    """Return the devices that send a COMMAND in ``uplinks``, or whose session targets a device that sends an ACK."""
    ack_senders = uplinks.filter(f"type_code = {ACK}").selectExpr(
        "network_id", "device_id AS target_device_id"
    )
    acked_sessions = only_keys(active_session_targets(state), ack_senders)
    return (
        uplinks.filter(f"type_code = {COMMAND}")
        .select(*DEVICE_KEY)
        .union(acked_sessions.select(*DEVICE_KEY))
    )


@dataclass(frozen=True)
class IncrementalReplay:
    """The replay of one step. If it reprocessed late frames, ``old_items`` and ``old_log`` are the superseded rows."""

    replayed: Replay
    old_items: DataFrame | None = None
    old_log: DataFrame | None = None


class HistoryStore:
    """Directory-backed store for the history of all networks.

    Each step appends to ``items`` the items that ended during it, plus those still active in the networks it replayed.
    An ended item invalidated by a late frame is retracted by writing it again as ``undone``. ``items`` holds only the
    oldest open session per device; ``discovers`` holds the DISCOVERs replayed by each step.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.networks = SnapshotTable(spark, f"{path}/networks", _NETWORKS_SCHEMA)
        schema = f"{STATE_SCHEMA}, until_us BIGINT, undone BOOLEAN"
        self.items = Journal(
            spark,
            f"{path}/items",
            schema,
            f"coalesce(until_us, {MAX_TIME_US})",
            _ITEM_COLUMNS,
        )
        self.discovers = Journal(spark, f"{path}/discovers", _DISCOVERS_SCHEMA, "at.us")

    def read(self) -> DataFrame:
        """Return the full state of every network as of the last committed step."""
        step = max(self.items.batches(), default=-1) + 1
        saved_state = self._holding(self.networks.read_before(step))
        return union_by_name(
            saved_state,
            self._later_sessions(saved_state, step),
            self._evicted_devices(saved_state, step),
        )

    def unfinished_step(self) -> int | None:
        """Return the step that was planned but not saved, if a job stopped in between."""
        last_planned = max(self.networks.batches(), default=None)
        return (
            None
            if last_planned is None or self.items.has(last_planned)
            else last_planned
        )

    def inert_frames(self, frames: DataFrame, step: int) -> DataFrame:
        """Return a step's new frames that are late but have no effect, in the ``decode_uplinks`` schema.

        Such a frame is a KEEPALIVE, or an ACK from a device that no session targets. It falls between two frames of
        the same presence period of its sender, while the sender's queue is empty.
        """
        horizons = self.networks.read_before(step).select(
            "network_id", "horizon_us", "batch"
        )
        uplinks = decode_uplinks(
            null_safe_join(frames, horizons, ["network_id"]).filter(
                "unix_micros(ts) <= horizon_us"
            )
        )
        if not step:
            return uplinks.limit(0)
        late_uplinks = materialize(
            uplinks.filter(F.col("type_code").isin(KEEPALIVE, ACK)).join(
                horizons, "network_id"
            )
        )
        first_us, last_us = late_uplinks.agg(F.min("us"), F.max("horizon_us")).first()
        if first_us is None:
            return uplinks.limit(0)

        ended_items = self.items.read_range(first_us, last_us, before=step).filter(
            "NOT undone"
        )
        # Break timestamp ties conservatively: assume the ordering in which the frame would have an effect.
        intervals = union_by_name(self._holding(late_uplinks), ended_items).selectExpr(
            "network_id",
            "kind",
            "IF(kind = 'device', device_id, target_device_id) AS device_id",
            "IF(kind = 'device', from_us + 1, from_us) AS us",
            f"IF(kind = 'device', us, coalesce(until_us, {MAX_TIME_US})) AS end_us",
        )
        max_ends = {
            kind: running_max(f"IF(kind = '{kind}', end_us, NULL)")
            for kind in ("device", "command", "aim")
        }
        probes = late_uplinks.select(*uplinks.columns)
        joined = as_of_join(
            probes,
            intervals.join(probes, list(DEVICE_KEY), "left_semi"),
            event_time_order(DEVICE_KEY, []),
            max_ends,
        )
        has_effect = f"command >= us OR (type_code = {ACK} AND aim >= us)"
        return materialize(
            joined.filter(f"device >= us AND ({has_effect}) IS NOT TRUE").drop(
                *max_ends
            )
        )

    def plan(self, arrivals: DataFrame, step: int, holdback_us: int = 0) -> None:
        """Record a step's replay plan from ``summarise_arrivals`` output, deferring each network's last ``holdback_us``."""
        update_exprs = {
            "newest_us": "greatest(newest_us, latest_us)",
            "horizon_us": f"greatest(horizon_us, greatest(newest_us, latest_us) - {holdback_us})",
            "batch": f"{step}",
            "start_us": "least(earliest_us, IF(horizon_us < newest_us, horizon_us + 1, NULL))",
            "earlier_us": "horizon_us",
            "earlier_batch": "batch",
            "frames": "IF(earliest_us <= horizon_us OR horizon_us < newest_us, NULL, arrived)",
        }
        networks = arrivals.join(self.networks.read_before(step), "network_id", "full")
        updated_cols = (
            f"IF(arrived IS NULL, {name}, {expr}) AS {name}"
            for name, expr in update_exprs.items()
        )
        self.networks.write(networks.selectExpr("network_id", *updated_cols), step)

    def resume(
        self,
        read_frames: Callable[[int, int], DataFrame],
        step: int,
        new_frames: DataFrame | None = None,
        log: Journal | None = None,
    ) -> IncrementalReplay | None:
        """Run the replay planned for a step, if any. ``read_frames`` takes a time range with inclusive bounds.

        If ``new_frames`` and the existing ``log`` are given, only devices that late frames can affect are reprocessed.
        """
        plan = self.networks.read_batch(step).filter(F.col("batch") == step)
        rewind_start, rewind_end = (
            F.when(F.expr("start_us <= earlier_us"), F.col(name))
            for name in ("start_us", "earlier_us")
        )
        total_frames = F.expr("IF(every(frames IS NOT NULL), sum(frames), NULL)")
        plan_stats = plan.agg(
            total_frames,
            F.min("start_us"),
            F.max("horizon_us"),
            F.min(rewind_start),
            F.max(rewind_end),
        )
        count, start_us, end_us, *rewind_range = plan_stats.first()
        if start_us is None:
            return None
        frames = _filter_to_time_range(
            read_frames(start_us, end_us), plan, "horizon_us"
        )
        if not step:
            return IncrementalReplay(replay(frames, count=count))
        is_full_replay = None in rewind_range or not (new_frames and log)
        uplinks = (
            materialize_uplinks(frames, count)
            if is_full_replay
            else with_frame_fields(valid_frames(frames))
        )
        saved_state = self._holding(
            plan.selectExpr("network_id", "earlier_batch AS batch")
        )
        end_state = saved_state.union(
            self._later_sessions(
                only_keys(
                    saved_state, _find_session_closing_candidates(uplinks, saved_state)
                ),
                step,
            )
        )
        if None in rewind_range:
            return IncrementalReplay(Replay(uplinks, materialize(end_state)))

        ended_items = self.items.read_range(*rewind_range, before=step).filter(
            "NOT undone"
        )
        end_state, old_items = materialize_all(
            end_state,
            _filter_to_time_range(ended_items, plan, "earlier_us", "until_us"),
        )
        active_at_start = (
            union_by_name(end_state, old_items)
            .join(plan, "network_id")
            .filter("from_us < start_us")
        )
        # A device whose presence period continues is seen again before it expires, so capping its last-seen time is safe.
        state = active_at_start.withColumn(
            "us", F.expr("least(us, start_us - 1)")
        ).select(*STATE_FIELDS)
        if is_full_replay:
            return IncrementalReplay(Replay(uplinks, materialize(state)), old_items)

        forward_plan = plan.withColumn(
            "start_us", F.expr("greatest(start_us, earlier_us + 1)")
        )
        new_uplinks = decode_uplinks(
            _filter_to_time_range(
                read_frames(start_us, end_us), forward_plan, "horizon_us"
            )
        )
        past_uplinks, state, old_log = materialize_all(
            decode_uplinks(
                _filter_to_time_range(read_frames(*rewind_range), plan, "earlier_us")
            ),
            state,
            _filter_to_time_range(
                log.read_range(*rewind_range, before=step), plan, "earlier_us"
            ),
        )
        replayed, affected_scope = ReplayWindow(
            past_uplinks, new_uplinks, state, end_state, old_log
        ).correct(new_frames)
        relogged_keys = replayed.logged_uplinks().select("seq")
        return IncrementalReplay(
            replayed,
            filter_affected_items(old_items, affected_scope),
            only_keys(old_log, relogged_keys),
        )

    def prepare(self, result: IncrementalReplay | None, step: int) -> DataFrame:
        """Write a step's DISCOVERs, which take effect once it commits, and return the items to pass to ``save``."""
        if not result:
            return self.items.read_before(0)
        self.discovers.write(
            result.replayed.uplinks.filter(f"type_code = {DISCOVER}"), step
        )
        items = _prune_history(result.replayed.history()).withColumn(
            "undone", F.lit(False)
        )
        if not result.old_items:
            return items
        combined = items.unionByName(result.old_items.withColumn("undone", F.lit(True)))
        return (
            combined.groupBy(*_ITEM_COLUMNS)
            .agg(F.max("undone").alias("undone"), F.count("*").alias("sides"))
            .filter("sides = 1")
        )

    def save(self, new_items: DataFrame, step: int) -> None:
        """Commit a step by writing its items."""
        self.items.write(new_items, step)

    def _later_sessions(self, saved_state: DataFrame, step: int) -> DataFrame:
        """Load the sessions queued behind those in a saved state. Hours before the oldest saved one are not read."""
        oldest_sessions = materialize(
            saved_state.filter("kind = 'session'").select(
                *DEVICE_KEY, F.col("at").alias("oldest")
            )
        )
        if (first_us := oldest_sessions.agg(F.min("oldest.us")).first()[0]) is None:
            return saved_state.limit(0)
        later_discovers = (
            self.discovers.read_range(first_us, before=step)
            .join(oldest_sessions, list(DEVICE_KEY))
            .filter("at > oldest")
        )
        # Deduplicate, since a DISCOVER is written again whenever a late frame causes it to be replayed.
        return final_state(session_items(later_discovers.drop("oldest").distinct()))

    def _evicted_devices(self, saved_state: DataFrame, step: int) -> DataFrame:
        ended_items = self.items.read_range(
            -MAX_TIME_US, MAX_TIME_US - DAY, before=step
        )
        periods_by_device = ended_items.filter(
            "kind = 'device' AND NOT undone"
        ).groupBy("kind", *DEVICE_KEY)
        latest_periods = periods_by_device.agg(
            F.max("us").alias("us"), F.max("until_us").alias("from_us")
        )
        return without_keys(
            latest_periods, registered_devices(saved_state).select(*DEVICE_KEY)
        )

    def _holding(self, networks: DataFrame) -> DataFrame:
        return load_network_states(
            networks,
            lambda batches: self.items.scan(batches).filter(
                F.col("day") == MAX_TIME_US // DAY
            ),
        )
