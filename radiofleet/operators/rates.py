"""Roster response rates and command delivery rates.

The server logs each roster twice, and each delivered command as both an uplink and a downlink. ``rate_pct``
uses raw row counts, for comparison with earlier reports; ``corrected_rate_pct`` counts each message once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.numeric import percent
from radiofleet.operators.delays import delay_ms, seconds
from radiofleet.operators.messages import (
    is_uplink,
    has_spreading_factor,
    is_type,
    with_condition,
)
from radiofleet.protocol import CONDITION_KEY
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.quantiles import median


def roster_response_rate(
    log: DataFrame, runs: DataFrame, by: Sequence[str] = CONDITION_KEY
) -> DataFrame:
    """Compute the rate of rosters per DISCOVER. ``by`` may include ``run_id`` and the test condition columns."""
    count_exprs = {
        "discovers": F.count_if(is_type("DISCOVER")),
        "roster_rows": F.count_if(is_type("ROSTER")),
        "successful_roster_rows": F.count_if(is_type("ROSTER") & F.col("success")),
        "rosters": F.count_distinct(F.when(is_type("ROSTER"), F.col("session_id"))),
    }
    run_counts = log.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return (
        with_condition(run_counts, runs)
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("rate_pct", percent(F.col("roster_rows"), F.col("discovers")))
        .withColumn("corrected_rate_pct", percent(F.col("rosters"), F.col("discovers")))
    )


def delivery_rate(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the rate of ACKs per command for each group, plus a grand total row with null ``by`` columns."""
    filters = {
        "command_rows": is_type("COMMAND"),
        "device_commands": is_uplink("COMMAND"),
        "acks": is_type("ACK"),
    }
    counts = log.groupBy(*by).agg(
        *(F.count_if(predicate).alias(name) for name, predicate in filters.items())
    )
    if by:
        grand_total = counts.agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in filters)
        )
        counts = counts.unionByName(grand_total, allowMissingColumns=True)
    return counts.withColumns(
        {
            "rate_pct": percent(F.col("acks"), F.col("command_rows")),
            "corrected_rate_pct": percent(F.col("acks"), F.col("device_commands")),
        }
    )


def delivery_rate_by_sf(
    log: DataFrame, by: Sequence[str] = (), medians: DataFrame | None = None
) -> DataFrame:
    """Compute the ACK rate and exchange delay for each spreading factor with at least one command.

    Downlinks have no spreading factor, so each command is counted once. All metrics derive from one histogram of
    the log. Pass ``medians`` to reuse each group's precomputed ``median_s``, as returned by ``delay_box_stats``.
    """
    group_keys = [*by, "spreading_factor"]
    count = F.col("count")
    delay = F.col("delay_ms")
    exchanges = log.filter(
        has_spreading_factor() & F.col("message_type").isin("COMMAND", "ACK")
    )
    histogram = exchanges.groupBy(
        *group_keys, "message_type", delay_ms().alias("delay_ms")
    ).count()
    if medians is None:
        medians = median(
            histogram, group_keys, "delay_ms", "median_ms", "count"
        ).withColumn("median_s", seconds("median_ms"))

    filters = (is_type("COMMAND"), is_type("ACK"), delay.isNotNull())
    command_count, ack_count, delay_count = (
        F.sum(F.when(predicate, count).otherwise(0)) for predicate in filters
    )
    rates = histogram.groupBy(*group_keys).agg(
        command_count.alias("commands"),
        ack_count.alias("acks"),
        percent(ack_count, command_count).alias("rate_pct"),
        delay_count.alias("delay_n"),
        seconds(F.try_divide(F.sum(count * delay.cast("double")), delay_count)).alias(
            "delay_mean_s"
        ),
    )
    delay_medians = medians.select(
        *group_keys, F.col("median_s").alias("delay_median_s")
    )
    return null_safe_join(
        rates.filter("commands > 0"), delay_medians, group_keys, "left"
    )
