"""Run a replay and derive all of the server's outputs from its decisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND, whole_ms
from radiofleet.functions.frames import (
    build_command_frame,
    device_address,
    roster_size_bytes,
    session_id,
    type_name,
)
from radiofleet.operators.commands import with_broker_message
from radiofleet.operators.messages import nullify_empty_log_fields
from radiofleet.operators.presence import presence_periods
from radiofleet.operators.records import RADIO_COLUMNS
from radiofleet.operators.registry import registered_periods
from radiofleet.operators.rosters import with_roster_counts, build_roster_frames
from radiofleet.operators.uplinks import as_events, valid_uplinks
from radiofleet.protocol import (
    ACK,
    COMMAND,
    DEVICE_KEY,
    DISCOVER,
    PRESENCE_TTL_S,
    SERVER,
)
from radiofleet.replay.releases import replay_queues
from radiofleet.replay.routing import Routes, build_address_events, route_commands
from radiofleet.replay.sessions import link_sessions
from radiofleet.replay.state import (
    as_history,
    empty_state,
    evicted_devices,
    final_state,
    registered_devices,
    active_session_targets,
    unclosed_sessions,
)
from radiofleet.scale.crowding import Crowding
from radiofleet.scale.joins import union_by_name
from radiofleet.scale.ranges import range_partition
from radiofleet.scale.running import last_non_null, event_time_order
from radiofleet.sources.schemas import LOG_FIELDS
from radiofleet.sources.scratch import (
    run_concurrently,
    materialize_sorted,
    materialize_lazily,
)
from radiofleet.sources.tables import empty_dataframe

LOG_COLUMNS = ("seq", "step", "network_id", "ts", *list(LOG_FIELDS)[1:-1])
FRAME_KEY = ["network_id", "seq"]
# Events per device or address that one task can sort in a few seconds. Larger keys are split into time slices.
FRAMES_PER_SLICE = 2_000_000

_DECODED_FIELDS = (
    "type_code",
    "payload_size_bytes",
    "target_address",
    "body",
    *RADIO_COLUMNS,
)
_SESSION_LINKS_SCHEMA = "network_id STRING, seq BIGINT, target_device_id STRING, opener STRING, session STRUCT<us: BIGINT>"


def _has_type_code(*codes: int) -> Column:
    return F.col("type_code").isin(*codes)


def _session_id(opener_col: str) -> Column:
    return session_id(F.col(opener_col), F.col("session.us")).alias("session_id")


def _session_age_ms(time_col: str) -> Column:
    return whole_ms(F.col(time_col) - F.col("session.us"))


def decode_uplinks(frames: DataFrame) -> DataFrame:
    """Return the valid frames, deduplicated, with the fields that the server reads or logs."""
    return valid_uplinks(frames, *_DECODED_FIELDS)


def build_uplink_log(
    uplinks: DataFrame, session_links: DataFrame | None = None
) -> DataFrame:
    """Build one log row per decoded uplink, taking its target and session, if any, from ``session_links``."""
    session_links = (
        empty_dataframe(uplinks.sparkSession, _SESSION_LINKS_SCHEMA)
        if session_links is None
        else session_links
    )
    linked_uplinks = uplinks.filter(_has_type_code(COMMAND, ACK)).join(
        session_links, FRAME_KEY, "left"
    )
    discover_session_id = F.when(
        _has_type_code(DISCOVER), session_id(F.col("device_id"), F.col("us"))
    )
    log_rows = union_by_name(
        linked_uplinks, uplinks.filter(~_has_type_code(COMMAND, ACK))
    ).withColumns(
        {
            "step": F.lit(0),
            "message_type": type_name(F.col("type_code")),
            "source_device_id": F.col("device_id"),
            "success": ~_has_type_code(COMMAND) | F.col("target_device_id").isNotNull(),
            "end_to_end_delay_ms": F.when(_has_type_code(ACK), _session_age_ms("us")),
            "session_id": discover_session_id.otherwise(_session_id("opener")),
        }
    )
    return nullify_empty_log_fields(log_rows.select(*LOG_COLUMNS))


def _crowding(uplinks: DataFrame, state: DataFrame, slice_frames: int) -> Crowding:
    """Detect skew by counting frames and state items per device address (or id, if none) and per command target."""
    state_devices = state.select(
        "network_id", F.coalesce("device_id", "target_device_id").alias("device_id")
    )
    events = union_by_name(uplinks.select(*DEVICE_KEY, "target_address"), state_devices)
    # The row count is cheap to get from Parquet metadata, and is an upper bound on the size of any key.
    if events.count() <= slice_frames:
        return Crowding("network_id", [])
    address_or_hash = F.coalesce(
        device_address(F.col("device_id")), F.hash("device_id")
    )
    keys = events.select(
        "network_id",
        F.explode(F.array_distinct(F.array(address_or_hash, "target_address"))).alias(
            "key"
        ),
    )
    return Crowding.of(keys.filter("key IS NOT NULL"), "network_id", slice_frames)


class Replay:
    """The result of ``replay``. Targets are resolved eagerly; releases and sessions are computed on first use.

    ``uplinks`` is materialized ``decode_uplinks`` output, and ``state`` precedes each device's uplinks. ``bystanders``
    are additional frames whose decisions are unchanged; see ``radiofleet.replay.corrections``. ``registry()`` returns
    the ``registered_periods``.
    """

    def __init__(
        self,
        uplinks: DataFrame,
        state: DataFrame,
        ttl_s: int = PRESENCE_TTL_S,
        slice_frames: int = FRAMES_PER_SLICE,
        bystanders: DataFrame | None = None,
    ) -> None:
        spark = uplinks.sparkSession
        self.uplinks, self._state = uplinks, state
        bystander_dfs = [bystanders] if bystanders else []
        self._other_sweeps = [df.filter("swept") for df in bystander_dfs]
        presence_events = union_by_name(
            *(
                df.select(*DEVICE_KEY, "us", "at")
                for df in (uplinks, registered_devices(state), *bystander_dfs)
            )
        )
        self._periods = materialize_lazily(
            spark, lambda: presence_periods(presence_events, ttl_s=ttl_s).drop("frames")
        )

        def compute_routes() -> tuple[Crowding, Routes]:
            skew = _crowding(uplinks, state, slice_frames)
            return skew, route_commands(
                build_address_events(uplinks, state, bystanders),
                self._periods,
                skew,
                ttl_s * SECOND,
            )

        (self._crowding, self._routes), _ = run_concurrently(
            spark, compute_routes, self._periods
        )
        self._queues = materialize_lazily(
            spark, lambda: replay_queues(uplinks, self._routes, state, self._crowding)
        )
        self._links = materialize_lazily(spark, self._link_sessions)
        self.registry = materialize_lazily(
            spark, lambda: registered_periods(self._periods(), self._all_sweeps())
        )

    def logged_uplinks(self) -> DataFrame:
        """Return the frames covered by the log, including bystanders' roster requests, as roster sizes may have changed."""
        return union_by_name(
            self.uplinks,
            *(sweeps.select(*self.uplinks.columns) for sweeps in self._other_sweeps),
        )

    def message_log(self) -> DataFrame:
        """Build the log: step 0 for each frame, then step 1 for a released command or steps 1 and 2 for a roster."""
        session_links, downlink_log = run_concurrently(
            self.uplinks.sparkSession, self._touches, self._answer_log
        )
        return build_uplink_log(self.logged_uplinks(), session_links).unionByName(
            downlink_log, allowMissingColumns=True
        )

    def downlinks(self) -> DataFrame:
        """Return each uplink that got a response, with the response's ``message_type`` and ``payload``."""
        return self.outbox().select(
            "seq", "network_id", "ts", "device_id", "message_type", "payload"
        )

    def outbox(self) -> DataFrame:
        """Return the downlinks as broker messages, with the ``cause_seq`` and ``cause_ts`` of the originating frame.

        The originating frame is a roster's DISCOVER, or the COMMAND itself. It is a stable identifier for the downlink,
        whereas a late frame can change which uplink a command is sent in response to.
        """
        rosters = build_roster_frames(self._sweeps(), self.registry()).withColumns(
            {
                "message_type": F.lit("ROSTER"),
                "cause_seq": F.col("seq"),
                "cause_ts": F.col("ts"),
            }
        )
        return with_broker_message(
            self._released().drop("session_id").unionByName(rosters)
        )

    def commands(self) -> DataFrame:
        """Return each COMMAND with its target and bound session, if any."""
        session_cols = F.col("session.seq").alias("discover_seq"), _session_id("opener")
        return self._touching(COMMAND).select(
            "seq", *DEVICE_KEY, "target_address", "target_device_id", *session_cols
        )

    def acks(self) -> DataFrame:
        """Return each ACK with the session it closed and that session's age, or nulls if it closed none."""
        session_cols = F.col("session.seq").alias("discover_seq"), _session_id("opener")
        return self._touching(ACK).select(
            "seq", *DEVICE_KEY, *session_cols, _session_age_ms("us").alias("delay_ms")
        )

    def sessions(self) -> DataFrame:
        """Return each session open during this replay, with its bound command count, last target and closing ACK.

        Of the commands that precede a saved state, only the last one per session is counted.
        """
        return self._lifecycles().select(
            F.col("session.seq").alias("discover_seq"),
            *DEVICE_KEY,
            _session_id("device_id"),
            "bound_commands",
            "target_device_id",
            F.col("ack.seq").alias("ack_seq"),
            _session_age_ms("ack.us").alias("delay_ms"),
        )

    def traces(self) -> DataFrame:
        """Return each COMMAND with the frame that released it, the ACK its target sent next, and its ``outcome``.

        The outcome is the first match among ``unresolved``, ``pending``, ``unacknowledged``, ``uncredited``
        (the ACK closed no session), ``credited`` (it closed the command's own session) and ``miscredited``.
        """
        session_links, queues = run_concurrently(
            self.uplinks.sparkSession, self._touches, self._queues
        )
        events = self.uplinks.select(*DEVICE_KEY, "seq", "us", "type_code")
        with_previous_seq = self._crowding.running(
            events,
            event_time_order(DEVICE_KEY, ["seq"]),
            {"release_seq": last_non_null("seq").before()},
        )
        acks = (
            with_previous_seq.filter(_has_type_code(ACK))
            .join(session_links, FRAME_KEY, "left")
            .selectExpr(
                "network_id",
                "release_seq",
                "seq AS ack_seq",
                "us AS ack_us",
                "session.seq AS closed_seq",
            )
        )
        releases = (
            queues.filter("release IS NOT NULL")
            .selectExpr(*FRAME_KEY, "release.seq AS release_seq")
            .join(acks, ["network_id", "release_seq"], "left")
        )
        outcome = (
            F.when(F.col("target_device_id").isNull(), "unresolved")
            .when(F.col("release_seq").isNull(), "pending")
            .when(F.col("ack_seq").isNull(), "unacknowledged")
            .when(F.col("closed_seq").isNull(), "uncredited")
            .when(F.col("closed_seq") == F.col("session.seq"), "credited")
            .otherwise("miscredited")
        )
        ack_latency = whole_ms(F.col("ack_us") - F.col("us")).alias("command_to_ack_ms")
        return (
            self._touching(COMMAND)
            .join(releases, FRAME_KEY, "left")
            .select(
                "seq",
                *DEVICE_KEY,
                "target_device_id",
                "release_seq",
                "ack_seq",
                ack_latency,
                outcome.alias("outcome"),
            )
        )

    def history(self, with_sessions: bool = True) -> DataFrame:
        """Return every past and current state item with its ``until_us``. Downlinks do not depend on sessions."""
        builders = [
            self._device_history,
            self._queue_history,
            *([self._session_history] if with_sessions else []),
        ]
        return union_by_name(*run_concurrently(self.uplinks.sparkSession, *builders))

    def state(self, with_sessions: bool = True) -> DataFrame:
        """Return the state after the last frame, from which a replay of later frames can resume."""
        return final_state(self.history(with_sessions))

    def _link_sessions(self) -> DataFrame:
        discovers, acks = (
            self.uplinks.filter(_has_type_code(code)).select(*DEVICE_KEY, "us", "seq")
            for code in (DISCOVER, ACK)
        )
        commands = self._routes.commands.unionByName(
            active_session_targets(self._state)
        )
        return link_sessions(
            discovers.union(unclosed_sessions(self._state)),
            commands,
            acks,
            self._crowding,
        )

    def _touches(self) -> DataFrame:
        """Return the target, ``session`` and session ``opener`` for each COMMAND and each ACK that closed a session."""
        unpivot_expr = (
            "stack(2, seq, target_device_id, ack.seq, NULL) AS (seq, target_device_id)"
        )
        commands = self._links().filter("NOT opens")
        return commands.selectExpr(
            "network_id", "device_id AS opener", "session", unpivot_expr
        ).filter("seq IS NOT NULL")

    def _touching(self, type_code: int) -> DataFrame:
        return self.uplinks.filter(_has_type_code(type_code)).join(
            self._touches(), FRAME_KEY, "left"
        )

    def _lifecycles(self) -> DataFrame:
        latest_event = F.max(F.struct("us", "seq", "target_device_id", "ack"))
        return (
            self._links()
            .filter("session IS NOT NULL")
            .groupBy(*DEVICE_KEY, "session")
            .agg(
                F.expr("count_if(NOT opens) AS bound_commands"),
                latest_event.alias("last"),
            )
            .select(
                *DEVICE_KEY,
                "session",
                "bound_commands",
                "last.target_device_id",
                "last.ack",
            )
        )

    def _sweeps(self) -> DataFrame:
        sweeps = self._queues().filter("NOT queued")
        return sweeps.selectExpr(
            "seq",
            *DEVICE_KEY,
            "timestamp_micros(us) AS ts",
            "us",
            "struct(us, seq) AS at",
        )

    def _all_sweeps(self) -> DataFrame:
        replayed_sweeps = self._sweeps()
        return union_by_name(
            replayed_sweeps,
            *(sweeps.select(*replayed_sweeps.columns) for sweeps in self._other_sweeps),
        )

    def _released(self) -> DataFrame:
        release_session_id = F.when(
            F.col("release.type_code") == DISCOVER,
            session_id(F.col("device_id"), F.col("release.us")),
        )
        released_commands = self._queues().filter("queued AND release IS NOT NULL")
        return released_commands.select(
            "release.seq",
            "network_id",
            F.timestamp_micros("release.us").alias("ts"),
            "device_id",
            F.lit("COMMAND").alias("message_type"),
            build_command_frame(F.col("body")).alias("payload"),
            F.col("seq").alias("cause_seq"),
            F.timestamp_micros("us").alias("cause_ts"),
            release_session_id.alias("session_id"),
        )

    def _answer_log(self) -> DataFrame:
        commands = self._released().withColumns(
            {
                "step": F.lit(1),
                "success": F.lit(True),
                "payload_size_bytes": F.octet_length("payload"),
            }
        )
        # A roster is logged twice: when it is sent, and again with its outcome.
        rosters = (
            with_roster_counts(self._all_sweeps(), self._periods())
            .withColumn("step", F.explode(F.lit([1, 2])))
            .withColumns(
                {
                    "message_type": F.lit("ROSTER"),
                    "success": (F.col("step") == 1) | F.col("success"),
                    "payload_size_bytes": roster_size_bytes(F.col("found")),
                    "session_id": session_id(F.col("device_id"), F.col("us")),
                }
            )
        )
        endpoint_cols = {
            "source_device_id": F.lit(SERVER),
            "target_device_id": F.col("device_id"),
        }
        downlinks = union_by_name(commands, rosters).withColumns(endpoint_cols)
        return downlinks.select(
            *(name for name in LOG_COLUMNS if name in downlinks.columns)
        )

    def _device_history(self) -> DataFrame:
        """Build device history: registered from the start of each period, evicted from a sweep until the next period."""
        # For a device in the saved state, the first period started before this replay.
        saved_devices = registered_devices(self._state).selectExpr(
            *DEVICE_KEY, "us AS first_us", "from_us"
        )
        periods = self.registry().join(saved_devices, [*DEVICE_KEY, "first_us"], "left")
        start_expr = "coalesce(from_us, first_us) AS first_us"
        intervals = union_by_name(
            periods.selectExpr(
                *DEVICE_KEY,
                start_expr,
                "last_us AS us",
                "registered",
                "evicted.us AS out_us",
            ),
            evicted_devices(self._state).selectExpr(
                *DEVICE_KEY, "us", "from_us AS out_us"
            ),
        )
        next_start_us = F.lead("first_us").over(
            Window.partitionBy(*DEVICE_KEY).orderBy("first_us")
        )
        unpivot_expr = "stack(2, registered, first_us, coalesce(out_us, back_us), NULL, out_us, back_us)"
        items = intervals.withColumn("back_us", next_start_us).selectExpr(
            *DEVICE_KEY, "us", f"{unpivot_expr} AS (at, from_us, until_us)"
        )
        return as_history("device", items.filter("from_us IS NOT NULL"))

    def _queue_history(self) -> DataFrame:
        commands = (
            self._queues()
            .filter("queued")
            .withColumnRenamed("device_id", "target_device_id")
        )
        return as_history(
            "command", _with_validity_interval(commands, until="release.us")
        )

    def _session_history(self) -> DataFrame:
        sessions = _with_validity_interval(
            self._lifecycles().select(*DEVICE_KEY, "session.*", "ack"), until="ack.us"
        )
        bound_commands = self._links().filter("NOT opens AND session IS NOT NULL")
        session_targets = _with_validity_interval(
            bound_commands, until="coalesce(ack.us, replaced_us)"
        )
        return as_history("session", sessions).union(as_history("aim", session_targets))


def _with_validity_interval(items: DataFrame, until: str) -> DataFrame:
    return items.selectExpr(
        "*", "struct(us, seq) AS at", "us AS from_us", f"{until} AS until_us"
    )


def materialize_uplinks(frames: DataFrame, count: int | None = None) -> DataFrame:
    """Decode unvalidated frames and materialize the result. Passing the row ``count``, if known, saves a scan.

    Frames are decoded once and range-partitioned by device and time, so a device's frames are partially aggregated
    before a shuffle, and shuffled or stored data compresses well. Each file is sorted by type, since most stages
    read only one type.
    """
    sort_cols = (*DEVICE_KEY, "ts", "seq")
    decoded = decode_uplinks(range_partition(frames, *sort_cols, count=count)).drop(
        "us", "at"
    )
    return as_events(materialize_sorted(decoded, "type_code", *sort_cols))


def replay(
    frames: DataFrame,
    state: DataFrame | None = None,
    ttl_s: int = PRESENCE_TTL_S,
    slice_frames: int = FRAMES_PER_SLICE,
    count: int | None = None,
) -> Replay:
    """Replay unvalidated frames, optionally starting from a saved ``state`` that precedes all of them.

    ``slice_frames`` and ``count`` (see ``materialize_uplinks``) limit the work per task and never affect the result.
    """
    uplinks = materialize_uplinks(frames, count)
    return Replay(
        uplinks,
        empty_state(frames.sparkSession) if state is None else state,
        ttl_s,
        slice_frames,
    )
