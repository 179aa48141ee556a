"""Summary reports of a log, with one row per run, capture file or network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.numeric import percent
from radiofleet.functions.student_t import mean_confidence_interval
from radiofleet.operators.delays import (
    delay_ms,
    delay_aggregates,
    seconds,
    with_median_delay,
)
from radiofleet.operators.messages import is_type
from radiofleet.operators.signal import MEASURES, signal_aggregates


def log_totals(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a report's counts, rates and summary statistics in one mergeable, streaming-compatible aggregation."""
    discover_count, roster_count, command_count, ack_count = (
        F.count_if(is_type(name)) for name in ("DISCOVER", "ROSTER", "COMMAND", "ACK")
    )
    return log.groupBy(*by).agg(
        F.count("*").alias("log_rows"),
        discover_count.alias("discovers"),
        roster_count.alias("rosters"),
        command_count.alias("commands"),
        ack_count.alias("acks"),
        percent(roster_count, discover_count).alias("roster_rate_pct"),
        F.count_if(is_type("ROSTER") & F.col("success")).alias("successful_rosters"),
        percent(ack_count, command_count).alias("delivery_rate_pct"),
        F.count(delay_ms()).alias("delay_n"),
        *delay_aggregates(delay_ms(), "delay_"),
        *signal_aggregates(),
    )


def run_report(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with rates from raw log row counts, delay statistics and signal statistics."""
    ci_low, ci_high = mean_confidence_interval(
        F.col("delay_n"), F.col("delay_mean_s"), F.col("delay_sd_s")
    )
    totals = log_totals(log, by)
    return with_median_delay(totals, log, by).select(
        *by,
        "log_rows",
        "roster_rate_pct",
        "successful_rosters",
        "delivery_rate_pct",
        "delay_n",
        *(
            f"delay_{statistic}_s"
            for statistic in ("mean", "median", "sd", "min", "max")
        ),
        ci_low.alias("ci_low_s"),
        ci_high.alias("ci_high_s"),
        *(name for name in totals.columns[len(by) :] if name.startswith(MEASURES)),
    )


def network_report(replayed_log: DataFrame) -> DataFrame:
    """Compute delivery and delay metrics for each network of a replayed log, counting every message once."""
    command_count = F.count_if((F.col("step") == 0) & is_type("COMMAND"))
    ack_count = F.count_if(is_type("ACK"))
    totals = replayed_log.groupBy("network_id").agg(
        F.count_if(is_type("DISCOVER")).alias("discovers"),
        F.count_if((F.col("step") == 1) & is_type("ROSTER")).alias("rosters"),
        command_count.alias("commands"),
        F.count_if((F.col("step") == 0) & is_type("COMMAND") & F.col("success")).alias(
            "resolved"
        ),
        F.count_if((F.col("step") == 1) & is_type("COMMAND")).alias("released"),
        ack_count.alias("acks"),
        F.count_if(is_type("ACK") & F.col("session_id").isNotNull()).alias(
            "closed_sessions"
        ),
        percent(ack_count, command_count).alias("delivery_pct"),
        seconds(F.avg(delay_ms())).alias("delay_mean_s"),
    )
    return with_median_delay(totals, replayed_log, ["network_id"])
