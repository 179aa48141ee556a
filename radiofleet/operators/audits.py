"""Data quality checks for late arrivals, frame loss, clock anomalies and logged delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions import envelope
from radiofleet.functions.clock import (
    MINUTE,
    SECOND,
    log_time_us,
    wall_clock_us,
    whole_ms,
)
from radiofleet.functions.numeric import floor_div, percent
from radiofleet.operators.messages import is_type, to_log_events
from radiofleet.operators.records import RECORD_KEY, parse_envelopes
from radiofleet.operators.uplinks import as_events
from radiofleet.protocol import DEVICE_KEY, PRESENCE_TTL_S
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.running import (
    NETWORK_SLICE_US,
    Order,
    running_max,
    last_non_null,
    quantile_slices,
    running,
    event_time_order,
)

# The server reads its clock several times per message, so a correct delay can be off by this much.
DELAY_TOLERANCE_MS = 2


def late_uplink_audit(
    frames: DataFrame, very_late_s: int = PRESENCE_TTL_S
) -> DataFrame:
    """Report duplicate and late frames per network. The maximum lateness is the watermark delay a stream needs."""
    ingestion_order = Order(["network_id"], ["seq"], quantile_slices(frames, "seq"))
    frame_counts = frames.groupBy(
        "network_id", "seq", F.unix_micros("ts").alias("us")
    ).count()
    lateness = F.greatest(F.col("newest_us") - F.col("us"), F.lit(0))
    return (
        running(frame_counts, ingestion_order, {"newest_us": running_max(F.col("us"))})
        .groupBy("network_id")
        .agg(
            F.count("*").alias("frames"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if(lateness > 0).alias("late_frames"),
            F.count_if(lateness > very_late_s * SECOND).alias("very_late_frames"),
            F.max(lateness).alias("max_lateness_us"),
        )
    )


def frame_counter_loss(records: DataFrame) -> DataFrame:
    """Count lost frames, duplicates and counter resets per device, based on its frame counter."""
    frame_counters = (
        parse_envelopes(
            records,
            {"device_id": envelope.device_id, "counter": envelope.frame_counter},
        )
        .filter("device_id != '' AND counter IS NOT NULL")
        .select(*RECORD_KEY, "device_id", "counter")
        .distinct()
    )
    counter_delta = F.col("counter") - F.col("previous")
    return (
        running(
            as_events(frame_counters),
            event_time_order(DEVICE_KEY, ["seq"]),
            {"previous": last_non_null(F.col("counter")).before()},
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count("*").alias("received"),
            F.sum(F.greatest(counter_delta - 1, F.lit(0))).alias("lost"),
            F.count_if(counter_delta == 0).alias("duplicates"),
            F.count_if(counter_delta < 0).alias("resets"),
        )
        .withColumn(
            "loss_pct",
            percent(
                F.col("lost"), F.col("lost") + F.col("received") - F.col("duplicates")
            ),
        )
    )


def log_clock_audit(log: DataFrame) -> DataFrame:
    """Report each run's most common local clock offset, the rows that deviate from it, and backward or tied timestamps."""
    offset_minutes = floor_div(
        wall_clock_us(F.col("logged_at")) - log_time_us() + MINUTE // 2, MINUTE
    )
    offset_stats = (
        log.groupBy("run_id", offset_minutes.alias("offset"))
        .count()
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("log_rows"),
            F.min_by("offset", F.struct(-F.col("count"), "offset")).alias(
                "offset_minutes"
            ),
            (F.sum("count") - F.max("count")).alias("off_rows"),
        )
    )
    log_order = event_time_order(
        ["run_id"], ["server_timestamp", "log_id"], NETWORK_SLICE_US
    )
    step_counts = (
        running(
            to_log_events(log),
            log_order,
            {"previous": last_non_null(F.col("logged_at")).before()},
        )
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("logged_at") < F.col("previous")).alias("backward_steps"),
            F.count_if(F.col("logged_at") == F.col("previous")).alias("tied_steps"),
        )
    )
    return offset_stats.join(step_counts, "run_id")


def audit_logged_acks(log: DataFrame) -> DataFrame:
    """Validate each ACK's logged delay against the delay recomputed from its session's DISCOVER."""
    session_key = ["run_id", "session_id"]
    has_session = F.col("session_id").isNotNull()
    session_starts = (
        log.filter(is_type("DISCOVER") & has_session)
        .groupBy(*session_key)
        .agg(F.min(log_time_us()).alias("opened"))
    )
    acks = log.filter(is_type("ACK")).withColumnRenamed(
        "end_to_end_delay_ms", "logged_delay_ms"
    )
    # ACKs without a session bypass the join: they cannot match, and would skew it by sharing one key per run.
    joined = null_safe_join(
        acks.filter(has_session), session_starts, session_key, "left"
    ).unionByName(acks.filter(~has_session), allowMissingColumns=True)
    logged_ms = F.col("logged_delay_ms")
    recomputed_ms = whole_ms(log_time_us() - F.col("opened"))
    verdict = (
        F.when(~has_session, "unmatched")
        .when(F.col("opened").isNull(), "no_discover")
        .when(logged_ms.isNull(), "no_delay")
        .when(
            logged_ms.between(
                recomputed_ms - DELAY_TOLERANCE_MS, recomputed_ms + DELAY_TOLERANCE_MS
            ),
            "ok",
        )
        .otherwise("mismatch")
    )
    return joined.select(
        "log_id",
        *session_key,
        logged_ms,
        recomputed_ms.alias("recomputed_ms"),
        verdict.alias("verdict")
    )
