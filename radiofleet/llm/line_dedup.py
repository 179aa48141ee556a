"""Line deduplication: keep only the first occurrence of each window of consecutive lines across the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.columns import (
    WORD_PATTERN,
    document_key,
    indices,
    bind_once,
    join_document_results,
)
from radiofleet.sources.scratch import materialize, materialize_outcome


def _nonblank_line_indices(lines: Column) -> Column:
    """Return the indices of the lines that contain at least one word."""
    return F.array_compact(
        F.transform(lines, lambda line, i: F.when(line.rlike(WORD_PATTERN), i))
    )


def _hash_line_windows(lines: Column, length: int) -> Column:
    """Return each window's ``start`` among the non-blank lines and a 128-bit hash (enough for trillions of windows)."""

    def hash_window(nonblank_lines: Column, start: Column) -> Column:
        content = [nonblank_lines[start + offset] for offset in range(length)]
        high, low = (F.xxhash64(F.lit(seed), *content) for seed in (1, 2))
        return F.struct(start.alias("start"), high.alias("high"), low.alias("low"))

    return bind_once(
        F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
        lambda nonblank: F.transform(
            indices(F.size(nonblank) - length + 1),
            lambda start: hash_window(nonblank, start),
        ),
    )


def _find_duplicate_windows(docs: DataFrame, length: int) -> DataFrame:
    """Return, per document with duplicates, the ``starts`` of the windows that also occur earlier in the corpus."""
    windows = materialize(
        docs.select(
            document_key(), F.inline(_hash_line_windows(F.split("text", "\n"), length))
        )
    )
    position = F.struct("document", "start")
    window_counts = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    # Materialize so Spark knows the size of the repeated windows and can broadcast them or split a skewed join.
    repeated_windows = materialize(window_counts.filter("count > 1").drop("count"))
    duplicates = windows.join(repeated_windows, ["high", "low"]).filter(
        position != F.col("first")
    )
    return duplicates.groupBy("document").agg(F.collect_set("start").alias("starts"))


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate windows of lines across the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``removed_lines`` (0-based indices) per input row.

    A window is ``window_lines`` consecutive lines, compared exactly. Lines without a word are skipped and never
    removed. If a window also occurs earlier, ordered by ``doc_id`` and then position, all of its lines are removed.
    Windows overlap, may repeat within one text, and are computed on the original input.

    - A null text stays null and has no lines. Texts with too few lines are unchanged; long texts are not truncated.
    - A null ``doc_id`` sorts first, and different texts with the same id are ordered by hash.
    - Rows with the same ``doc_id`` and ``text`` count as one document: each is returned with the same result.
    - Empty input gives an empty result. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    duplicates = materialize_outcome(
        docs.sparkSession, lambda: _find_duplicate_windows(docs, window_lines)
    )
    lines = F.col("lines")
    removed_lines = F.col("removed_lines")
    window_indices = bind_once(
        _nonblank_line_indices(lines),
        lambda nonblank: F.transform(
            "starts", lambda start: F.slice(nonblank, start + 1, window_lines)
        ),
    )
    duplicate_indices = F.when(F.col("starts").isNull(), F.array()).otherwise(
        F.sort_array(F.array_distinct(F.flatten(window_indices)))
    )
    annotated = (
        join_document_results(docs, duplicates)
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("removed_lines", duplicate_indices)
    )
    remaining_lines = F.transform(
        F.array_except(indices(F.size(lines)), removed_lines), lambda i: lines[i]
    )
    text = F.when(
        F.size(removed_lines) > 0, F.array_join(remaining_lines, "\n")
    ).otherwise(F.col("text"))
    n_lines = F.coalesce(F.array_size(lines), F.lit(0)).cast("long")
    return annotated.select(
        "doc_id", text.alias("text"), n_lines.alias("n_lines"), removed_lines
    )
