"""Detect transmissions ingested twice under different ``seq`` values. A duplicate would repeat a command or open a session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND
from radiofleet.functions.numeric import floor_div
from radiofleet.protocol import DEVICE_KEY
from radiofleet.scale.joins import null_safe_join, only_keys

# A device waits at least this long between two transmissions.
DUPLICATE_MAX_GAP_US = 2 * SECOND
TRANSMISSION_KEY = (*DEVICE_KEY, "f_cnt", "payload")


def mark_duplicates(
    frames: DataFrame,
    earlier: DataFrame | None = None,
    max_gap_us: int = DUPLICATE_MAX_GAP_US,
) -> DataFrame:
    """Add ``double_of``: the lowest matching ``seq`` in ``frames`` or ``earlier``, if it is below the frame's own.

    Frames match if they share ``TRANSMISSION_KEY`` and are less than ``max_gap_us`` apart; frames without ``f_cnt``
    never match. To avoid a pairwise self-join, time is split into buckets of ``max_gap_us``. A frame matches its whole
    bucket, frames at a later offset in the previous bucket, and frames at an earlier offset in the next bucket,
    so two running minima cover all matches.
    """
    candidates = frames.select(*TRANSMISSION_KEY, "ts", "seq")
    if earlier is not None:
        candidates = candidates.union(
            only_keys(
                earlier.select(*candidates.columns), frames.select(*TRANSMISSION_KEY)
            )
        )
    us = F.unix_micros("ts")
    seq = F.col("seq")
    shift = F.col("shift")
    exploded = (
        candidates.filter("f_cnt IS NOT NULL")
        .groupBy(*TRANSMISSION_KEY, "ts")
        .agg(F.min("seq").alias("seq"))
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
    )
    # Breaking ties on ``shift`` prevents frames exactly ``max_gap_us`` apart from matching.
    bucket_window = Window.partitionBy(
        *TRANSMISSION_KEY, floor_div(us, max_gap_us) - shift
    ).orderBy(F.pmod(us, max_gap_us), shift)
    min_seq = F.least(
        F.min(F.when(shift >= 0, seq)).over(bucket_window),
        F.min(F.when(shift <= 0, seq)).over(
            bucket_window.orderBy(F.pmod(us, max_gap_us).desc(), shift.desc())
        ),
    )
    matches = (
        exploded.withColumn("_least", min_seq)
        .filter(shift == 0)
        .select(*TRANSMISSION_KEY, "ts", "_least")
    )
    joined = null_safe_join(frames, matches, [*TRANSMISSION_KEY, "ts"], "left")
    return joined.withColumn(
        "double_of", F.when(F.col("_least") < seq, F.col("_least"))
    ).drop("_least")


def compute_duplicate_rates(
    marked_frames: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Compute ``frames``, ``doubles`` and ``double_pct`` per network and message type, including any ``earlier`` totals."""
    counts = marked_frames.selectExpr(
        "network_id",
        "message_type",
        "1L AS frames",
        "bigint(double_of IS NOT NULL) AS doubles",
    )
    if earlier is not None:
        counts = counts.union(earlier.select(*counts.columns))
    totals = counts.groupBy("network_id", "message_type").agg(
        *(F.sum(name).alias(name) for name in counts.columns[2:])
    )
    return totals.withColumn("double_pct", 100 * F.col("doubles") / F.col("frames"))
