"""Reconcile a real server's log against a replay of the uplinks it logged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND, frame_order_key, whole_ms
from radiofleet.functions.frames import address_to_hex, device_address
from radiofleet.operators.audits import DELAY_TOLERANCE_MS
from radiofleet.operators.messages import (
    is_uplink,
    is_type,
    to_log_events,
    logged_device_id,
)
from radiofleet.protocol import PRESENCE_TTL_S, TYPE_NAMES
from radiofleet.replay.server import replay
from radiofleet.scale.joins import null_safe_join, union_by_name
from radiofleet.scale.running import last_non_null, running, event_time_order
from radiofleet.sources.scratch import materialize, materialize_outcome

# The server responds while processing the uplink, because the device's receive window is short.
RESPONSE_WINDOW_US = SECOND


def rebuild_frames_from_log(log: DataFrame) -> DataFrame:
    """Rebuild frames from a log's uplink rows, treating each run as a separate network.

    The log does not store payloads. A command uses the address of its logged target, or no address if it
    has none, and its body is padded to the logged size.
    """
    type_byte = F.coalesce(
        *(
            F.when(is_type(name), F.lit(bytes([code])))
            for code, name in TYPE_NAMES.items()
        )
    )
    address = F.unhex(address_to_hex(device_address(F.col("target_device_id"))))
    body = F.unhex(
        F.repeat(F.lit("00"), F.coalesce(F.col("payload_size_bytes") - 3, F.lit(0)))
    )
    command_payload = F.when(is_type("COMMAND"), F.concat(type_byte, address, body))
    return to_log_events(log.filter(is_uplink())).select(
        F.col("log_id").alias("seq"),
        F.col("run_id").cast("string").alias("network_id"),
        F.timestamp_micros("us").alias("ts"),
        F.col("source_device_id").alias("device_id"),
        F.coalesce(command_payload, type_byte).alias("payload"),
        "rssi",
        "snr",
        "spreading_factor",
    )


def _summarise_handling(
    log_rows: DataFrame, struct_name: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the log rows for each uplink (``uplink_id``) and its response into one struct."""
    is_request = is_uplink()
    is_response = ~is_uplink()
    fields = {
        "device_id": logged_device_id(),
        "message_type": F.when(is_request, F.col("message_type")),
        "target": F.when(is_request, F.col("target_device_id")),
        "session": F.when(is_request, F.col("session_id")),
        "delay": F.when(is_request, F.col("end_to_end_delay_ms")),
        "answer": F.when(is_response, F.col("message_type")),
        "answer_size": F.when(is_response, F.col("payload_size_bytes")),
    }
    summary = F.struct(*(F.max(value).alias(field) for field, value in fields.items()))
    return log_rows.groupBy("run_id", F.col("uplink_id").alias("log_id")).agg(
        summary.alias(struct_name), *extra_aggs
    )


def _summarise_logged_handling(log: DataFrame) -> DataFrame:
    """Summarise the log per uplink, matching each SERVER row to its target's latest uplink.

    A SERVER row with no uplink within the response window gets its own summary row.
    """
    events = to_log_events(log).withColumn("device_id", logged_device_id())
    last_uplink = last_non_null(F.when(is_uplink(), F.col("at")))
    matched_uplink_id = F.when(
        F.col("us") - F.col("uplink.us") <= RESPONSE_WINDOW_US, F.col("uplink.seq")
    )
    with_last_uplink = running(
        events, event_time_order(["run_id", "device_id"]), {"uplink": last_uplink}
    )
    with_uplink_id = with_last_uplink.withColumn(
        "uplink_id", F.coalesce(matched_uplink_id, "log_id")
    )
    summaries = _summarise_handling(with_uplink_id, "log", F.min("us").alias("us"))
    return summaries.withColumn(
        "at", F.struct("us", F.col("log_id").alias("seq"))
    ).drop("us")


def _is_within_tolerance(logged: Column, replayed: Column) -> Column:
    in_range = logged.between(
        replayed - DELAY_TOLERANCE_MS, replayed + DELAY_TOLERANCE_MS
    )
    return F.coalesce(in_range, logged.eqNullSafe(replayed))


def _opened_ms(session_id: Column) -> Column:
    return F.substring_index(session_id, "_", -1).try_cast("long")


def _is_same_session(logged: Column, replayed: Column) -> Column:
    """Compare session IDs, allowing their timestamp suffixes to differ by up to the delay tolerance."""
    prefixes = [
        F.regexp_replace(session_id, r"-?\d+\z", "")
        for session_id in (logged, replayed)
    ]
    return prefixes[0].eqNullSafe(prefixes[1]) & _is_within_tolerance(
        _opened_ms(logged), _opened_ms(replayed)
    )


def _find_discrepancies(logged: DataFrame, frames: DataFrame) -> DataFrame:
    """Return one row per logged summary and ``aspect`` that differs from a replay of the frames."""
    replayed_log = replay(frames).message_log()
    replayed = _summarise_handling(
        replayed_log.withColumns(
            {"run_id": F.col("network_id").cast("long"), "uplink_id": F.col("seq")}
        ),
        "replay",
    )

    def column_pair(field: str) -> tuple[Column, Column]:
        return F.col(f"log.{field}"), F.col(f"replay.{field}")

    same_session = _is_same_session(*column_pair("session"))
    same_response = F.equal_null(*column_pair("answer"))
    mismatch_conditions = {
        "target": ~F.equal_null(*column_pair("target")),
        "session": ~same_session,
        "delay": same_session & ~_is_within_tolerance(*column_pair("delay")),
        "answer": ~same_response,
        "answer_size": same_response & ~F.equal_null(*column_pair("answer_size")),
    }
    discrepancies = [
        F.when(
            is_mismatch,
            F.struct(
                F.lit(aspect).alias("aspect"),
                *(
                    value.cast("string").alias(side)
                    for value, side in zip(column_pair(aspect), ("logged", "replayed"))
                ),
            ),
        )
        for aspect, is_mismatch in mismatch_conditions.items()
    ]
    return logged.join(replayed, ["run_id", "log_id"], "left").select(
        "run_id",
        "log_id",
        "log.device_id",
        "log.message_type",
        F.inline(F.array_compact(F.array(*discrepancies))),
        "at",
    )


def _is_log_missing_state() -> Column:
    """Check whether the real server was missing a session, queued command or peer that the replay has."""
    aspect = F.col("aspect")
    logged = F.col("logged")
    replayed = F.col("replayed")
    return (
        F.when(
            aspect == "session",
            logged.isNull() | (_opened_ms(logged) > _opened_ms(replayed)),
        )
        .when(aspect == "answer", replayed == "COMMAND")
        .when(
            aspect == "answer_size", logged.try_cast("int") < replayed.try_cast("int")
        )
    )


def _replay_from_restarts(
    discrepancies: DataFrame,
    candidates: DataFrame,
    logged: DataFrame,
    frames: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Replay each run with empty state from its candidate ``restart``.

    Return the restarts that reduce the number of discrepancies, and the discrepancies remaining after them.
    """

    def filter_since_restart(df: DataFrame) -> DataFrame:
        return df.join(candidates, "run_id").filter("at >= restart").drop("restart")

    keyed_frames = frames.withColumns(
        {"run_id": F.col("network_id").cast("long"), "at": frame_order_key()}
    )
    recomputed = materialize_outcome(
        frames.sparkSession,
        lambda: _find_discrepancies(*map(filter_since_restart, (logged, keyed_frames))),
    )
    votes = (
        filter_since_restart(discrepancies)
        .select("run_id", F.lit(1).alias("vote"))
        .union(recomputed.select("run_id", F.lit(-1)))
    )
    improved_runs = (
        votes.groupBy("run_id").agg(F.sum("vote").alias("vote")).filter("vote > 0")
    )
    restarts = materialize(candidates.join(improved_runs, "run_id", "left_semi"))
    return restarts, recomputed.join(restarts, "run_id").filter("at > restart").drop(
        "restart"
    )


def _detect_restarts(
    discrepancies: DataFrame, logged: DataFrame, frames: DataFrame
) -> DataFrame:
    """Test for a restart where each run's log is first missing state, repeating while that reduces the discrepancies."""
    finalized = []
    while True:
        candidates = materialize(
            discrepancies.filter(_is_log_missing_state())
            .groupBy("run_id")
            .agg(F.min("at").alias("restart"))
        )
        if candidates.isEmpty():
            return union_by_name(
                *finalized, discrepancies.join(candidates, "run_id", "left")
            )
        restarts, remaining = _replay_from_restarts(
            discrepancies, candidates, logged, frames
        )
        finalized.append(
            discrepancies.join(restarts, "run_id", "left").filter(
                "restart IS NULL OR at <= restart"
            )
        )
        discrepancies = remaining


def reconcile_log_with_replay(log: DataFrame) -> DataFrame:
    """List the discrepancies between a log and the server's rules, with likely causes. A consistent log yields no rows.

    There is one row per uplink and mismatched ``aspect``, with the ``logged`` and ``replayed`` values. The aspects are
    ``target``, ``session``, ``delay`` (if the sessions match), ``answer`` (the response type) and
    ``answer_size`` (if the response types match). A response whose uplink is missing is listed under its
    own ``log_id``. ``is_first`` marks each run's first discrepancy, and the likely ``cause`` is one of:

    - ``restart``: resetting the server's state here reduces the discrepancies, so later rows are compared with
      a replay from this point. A run may have any number of restarts.
    - ``clock_change``: the session matches but its delay does not.
    - ``late_start``: the log references a session or, in its first minutes, a peer or command that predates it.
    - ``lost_line``: an uplink or a DISCOVER's response is missing, or nothing else explains a first discrepancy.
    - null: a later discrepancy, which may be a consequence of an earlier one.
    """
    logged = materialize(_summarise_logged_handling(log))
    frames = rebuild_frames_from_log(log)
    initial_discrepancies = materialize_outcome(
        log.sparkSession, lambda: _find_discrepancies(logged, frames)
    )
    discrepancies = _detect_restarts(initial_discrepancies, logged, frames)
    aspect = F.col("aspect")
    sort_key = F.struct("at", "aspect")
    first_discrepancies = discrepancies.groupBy("run_id").agg(
        F.min(sort_key).alias("first")
    )
    runs = first_discrepancies.join(
        logged.groupBy("run_id").agg(F.min("at.us").alias("start_us")), "run_id"
    )

    is_first = sort_key == F.col("first")
    is_near_start = F.col("at.us") - F.col("start_us") < PRESENCE_TTL_S * SECOND
    session_predates_log = (
        _opened_ms(F.col("logged")) < whole_ms(F.col("start_us")) - DELAY_TOLERANCE_MS
    )
    predates_log = F.when(aspect == "session", session_predates_log).otherwise(
        is_near_start & F.col("logged").isNotNull()
    )
    is_response_missing = (
        is_type("DISCOVER") & (aspect == "answer") & F.col("logged").isNull()
    )
    cause = (
        F.when(F.col("at") == F.col("restart"), "restart")
        .when(aspect == "delay", "clock_change")
        .when(F.col("message_type").isNull() | is_response_missing, "lost_line")
        .when(predates_log, "late_start")
        .when(is_first, "lost_line")
    )
    labelled = null_safe_join(discrepancies, runs, ["run_id"]).withColumns(
        {"is_first": is_first, "cause": cause}
    )
    return labelled.drop("at", "restart", "first", "start_us")
