"""Metrics for logged exchanges, from the DISCOVER through the command queue to the ACK."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND, log_time_us
from radiofleet.functions.numeric import floor_div, wilson_interval
from radiofleet.operators.delays import delay_ms, seconds
from radiofleet.operators.messages import (
    is_uplink,
    is_downlink,
    is_queued_command,
    is_sent_command,
    is_type,
    to_log_events,
    with_condition,
)
from radiofleet.protocol import CONDITION_KEY
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.quantiles import quantiles
from radiofleet.scale.queues import match_fifo
from radiofleet.scale.running import (
    running_max,
    last_non_null,
    running,
    event_time_order,
)
from radiofleet.sources.scratch import materialize

ACK_TIMEOUT_S = 60
RECEIVER_KEY = ("run_id", "target_device_id")


def exchange_phase_delays(log: DataFrame) -> DataFrame:
    """Return each session's furthest stage and the delays in microseconds between the first rows of its phases."""
    phase_filters = {
        "opened": is_type("DISCOVER"),
        "listed": is_type("ROSTER"),
        "commanded": is_uplink("COMMAND"),
        "acknowledged": is_type("ACK"),
    }
    furthest_stage = F.coalesce(
        *(F.when(F.col(phase).isNotNull(), phase) for phase in reversed(phase_filters))
    )
    return (
        log.filter("session_id IS NOT NULL")
        .groupBy("run_id", "session_id")
        .agg(
            *(
                F.min(F.when(predicate, log_time_us())).alias(phase)
                for phase, predicate in phase_filters.items()
            )
        )
        .filter("opened IS NOT NULL")
        .select(
            "run_id",
            "session_id",
            furthest_stage.alias("stage"),
            (F.col("listed") - F.col("opened")).alias("discover_to_roster_us"),
            (F.col("commanded") - F.col("opened")).alias("discover_to_command_us"),
            (F.col("acknowledged") - F.col("commanded")).alias("command_to_ack_us"),
        )
    )


def queue_retention(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return queued, released and pending command counts and wait time statistics per test condition."""
    events = to_log_events(log)
    arrivals = events.filter(is_queued_command()).select(*RECEIVER_KEY, "us", "at")
    releases = (
        events.filter(is_downlink("COMMAND"))
        .dropna(subset=RECEIVER_KEY)
        .select(*RECEIVER_KEY, "us", "at")
    )
    matched = match_fifo(arrivals, releases, event_time_order(RECEIVER_KEY))
    waits = materialize(
        with_condition(matched, runs).select(
            *CONDITION_KEY, (F.col("served_at.us") - F.col("us")).alias("wait_us")
        )
    )
    wait_stats = waits.groupBy(*CONDITION_KEY).agg(
        F.count("*").alias("queued"),
        F.count("wait_us").alias("released"),
        F.avg("wait_us").alias("mean"),
        F.max("wait_us").alias("max"),
    )
    wait_quantiles = quantiles(
        waits, CONDITION_KEY, "wait_us", {"median": 0.5, "p95": 0.95}
    )
    return null_safe_join(wait_stats, wait_quantiles, CONDITION_KEY, "left").select(
        *CONDITION_KEY,
        "queued",
        "released",
        (F.col("queued") - F.col("released")).alias("pending"),
        *(
            (F.col(name) / SECOND).alias(f"{name}_s")
            for name in ("mean", "median", "p95", "max")
        ),
    )


def commands_and_acks(log: DataFrame) -> DataFrame:
    """Return each device's incoming commands and outgoing ACKs as events keyed by ``target_device_id``."""
    receiver_id = F.when(is_type("ACK"), F.col("source_device_id")).otherwise(
        F.col("target_device_id")
    )
    return to_log_events(log.filter(is_sent_command() | is_type("ACK"))).select(
        "log_id",
        "run_id",
        receiver_id.alias("target_device_id"),
        is_type("ACK").alias("is_ack"),
        "us",
        "at",
    )


def match_commands_to_acks(
    events: DataFrame, timeout_s: int = ACK_TIMEOUT_S
) -> DataFrame:
    """Match each command from ``commands_and_acks`` to its target's first strictly later ACK within the timeout.

    An ACK does not identify the command it acknowledges, so one ACK may match several commands.
    """
    # In descending order a command sorts before ACKs with the same timestamp, so it cannot match them.
    desc_order = event_time_order(RECEIVER_KEY, ["is_command", "log_id"]).backwards()
    ack = F.when(F.col("is_ack"), F.struct("us", "log_id"))
    with_next_ack = running(
        events.withColumn("is_command", ~F.col("is_ack")),
        desc_order,
        {"ack": last_non_null(ack)},
    )
    ack_delay_us = F.col("ack.us") - F.col("us")
    within_timeout = F.coalesce(ack_delay_us <= timeout_s * SECOND, F.lit(False))
    return with_next_ack.filter("is_command").select(
        "log_id",
        *RECEIVER_KEY,
        "us",
        F.when(within_timeout, F.col("ack.log_id")).alias("ack_log_id"),
        F.when(within_timeout, ack_delay_us).alias("ack_after_us"),
        (~within_timeout).alias("timed_out"),
    )


def command_loss_funnel(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Break down command loss per test condition by stage: unresolved, not sent, or sent but not acknowledged.

    A sent command is acknowledged if its target's next event is an ACK rather than another command.
    """
    follows_command = last_non_null(~F.col("is_ack")).before()
    acknowledged_counts = (
        running(
            commands_and_acks(log),
            event_time_order(RECEIVER_KEY),
            {"after_command": follows_command},
        )
        .groupBy("run_id")
        .agg(F.count_if(F.col("is_ack") & F.col("after_command")).alias("acknowledged"))
    )
    stages = {
        "commands": is_uplink("COMMAND"),
        "unresolved": is_uplink("COMMAND") & ~F.col("success"),
        "sent": is_sent_command(),
        "send_failed": is_downlink("COMMAND")
        & ~F.col("success")
        & F.col("target_device_id").isNotNull(),
        "acks": is_type("ACK"),
    }
    run_counts = (
        log.groupBy("run_id")
        .agg(
            *(F.count_if(predicate).alias(name) for name, predicate in stages.items()),
            F.lit(0).alias("acknowledged"),
        )
        .unionByName(acknowledged_counts, allowMissingColumns=True)
    )
    ci_low, ci_high = wilson_interval(F.col("acknowledged"), F.col("sent"))
    return (
        with_condition(run_counts, runs)
        .groupBy(*CONDITION_KEY)
        .agg(*(F.sum(name).alias(name) for name in [*stages, "acknowledged"]))
        .withColumns(
            {
                "stray_acks": F.col("acks") - F.col("acknowledged"),
                "ack_pct": F.try_divide(100.0 * F.col("acknowledged"), "sent"),
                "ci_low_pct": 100 * ci_low,
                "ci_high_pct": 100 * ci_high,
            }
        )
        .drop("acks")
    )


def stale_session_delays(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Measure how much of the logged delay is caused by commands being attributed to stale sessions.

    A closed session is *stale* if its sender had sent a newer DISCOVER before the session's last command.
    The exchange actually began with that DISCOVER, so the time between the two DISCOVERs is excess delay.
    Only sessions whose DISCOVER, command and delay are all in the log are counted. The ``by`` columns must
    be constant within a run.
    """
    requests = to_log_events(log.filter(is_uplink("DISCOVER") | is_uplink("COMMAND")))
    latest_discover_agg = {
        "newest_us": running_max(F.when(is_type("DISCOVER"), F.col("us")))
    }
    session_key = list(dict.fromkeys([*by, "run_id", "session_id"]))
    sessions = (
        running(
            requests,
            event_time_order(["run_id", "source_device_id"]),
            latest_discover_agg,
        )
        .unionByName(log.filter(is_type("ACK")), allowMissingColumns=True)
        .filter("session_id IS NOT NULL")
        .groupBy(*session_key)
        .agg(
            F.min(F.when(is_type("DISCOVER"), F.col("us"))).alias("opened_us"),
            F.max(F.when(is_type("COMMAND"), F.col("newest_us"))).alias("begun_us"),
            F.min(delay_ms()).alias("delay_ms"),
        )
        .dropna(subset=["opened_us", "begun_us", "delay_ms"])
    )
    excess_s = F.greatest(F.col("begun_us") - F.col("opened_us"), F.lit(0)) / SECOND
    return sessions.groupBy(*by).agg(
        F.count("*").alias("sessions"),
        F.count_if(excess_s > 0).alias("stale"),
        F.avg(seconds("delay_ms")).alias("logged_mean_s"),
        F.avg(seconds("delay_ms") - excess_s).alias("corrected_mean_s"),
        F.max(excess_s).alias("max_excess_s"),
    )


def _exchange_durations(log: DataFrame) -> DataFrame:
    """Return a ``completed`` flag and a duration in whole seconds for each session with a DISCOVER.

    The duration ends at the session's ACK, or at the run's last log row if there is no ACK.
    """
    events = to_log_events(log)
    session_key = ["run_id", "session_id"]
    discovers = events.filter(is_type("DISCOVER") & F.col("session_id").isNotNull())
    starts = materialize(
        discovers.groupBy(*session_key).agg(F.min("us").alias("start_us"))
    )
    acks = events.filter(is_type("ACK")).select(*session_key, "us")
    first_ack_us = F.min(F.when(F.col("us") >= F.col("start_us"), F.col("us"))).alias(
        "ack_us"
    )
    # Keep the ACKs on the left of the join so that a skewed session with many ACKs can be split across tasks.
    completions = (
        null_safe_join(acks, starts, session_key)
        .groupBy(*session_key)
        .agg(first_ack_us)
    )
    run_ends = events.groupBy("run_id").agg(F.max("us").alias("end_us"))
    elapsed_s = floor_div(F.coalesce("ack_us", "end_us") - F.col("start_us"), SECOND)
    exchanges = null_safe_join(
        starts.join(completions, session_key, "left"), run_ends, ["run_id"]
    )
    return exchanges.select(
        "run_id",
        F.col("ack_us").isNotNull().alias("completed"),
        elapsed_s.alias("elapsed_s"),
    )


def exchange_completion_curve(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of exchanges completed, per test condition and elapsed time.

    An exchange without an ACK is right-censored: it stays ``at_risk`` until its run's log ends, so it lowers the
    curve instead of being dropped. The windows process one row per condition and whole second, regardless of the
    number of exchanges.
    """
    condition_window = Window.partitionBy(*CONDITION_KEY)
    completed = F.col("completed")
    at_risk = F.sum(completed + F.col("unfinished")).over(
        condition_window.orderBy(F.desc("elapsed_s"))
    )
    survival_prob = F.product(1 - completed / F.col("at_risk")).over(
        condition_window.orderBy("elapsed_s")
    )
    return (
        with_condition(_exchange_durations(log), runs)
        .groupBy(*CONDITION_KEY, "elapsed_s")
        .agg(
            F.count_if(completed).alias("completed"),
            F.count_if(~completed).alias("unfinished"),
        )
        .select(
            *CONDITION_KEY,
            "elapsed_s",
            at_risk.alias("at_risk"),
            completed,
            "unfinished",
        )
        .withColumn("completed_share", 1 - survival_prob)
    )
