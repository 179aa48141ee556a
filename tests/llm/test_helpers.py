"""Tests for tokenization, minimisers, Arrow batch slicing, span merging and global ordering."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from radiofleet.llm.batches import SLICE_BYTES, map_groups, map_text_batches
from radiofleet.llm.columns import split_words
from radiofleet.llm.ordering import with_position, with_prefix_sums
from radiofleet.llm.spans import merge_spans
from radiofleet.llm.tokens import Words, ngram_hashes
from radiofleet.session import ARROW_BATCH_BYTES
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_texts, span_positions
from tests.support.compare import assert_same_rows

TEXTS = st.lists(
    st.none() | st.text("aab é三\x00\n\t", max_size=60), min_size=1, max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in brute_force.words(text)]
    hashes = words.hashes().tolist()
    assert words.counts().tolist() == [len(brute_force.words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3), st.integers(0, 4))
def test_equal_windows_have_the_same_minimiser(texts, ngram_size, max_offset):
    words = Words.of(pa.array(texts, pa.string()))
    starts, minimiser_positions = words.minimisers(
        ngram_hashes(words.hashes(), ngram_size), ngram_size, ngram_size + max_offset
    )
    windows = [
        window
        for text in texts
        for window in brute_force.ngrams(
            brute_force.words(text), ngram_size + max_offset
        )
    ]
    assert len(set(zip(windows, minimiser_positions - starts, strict=True))) == len(
        set(windows)
    )
    assert all(0 <= offset <= max_offset for offset in minimiser_positions - starts)


def test_split_words_matches_reference_regex(spark):
    rows = list(enumerate(edge_case_texts()))
    words_df = documents(spark, rows).select("doc_id", split_words(F.col("text")))
    assert_same_rows(
        words_df, [(doc_id, brute_force.words(text)) for doc_id, text in rows]
    )


def test_map_groups_keeps_groups_intact_across_slices(spark):
    def count_rows_per_key(batch):
        return pa.record_batch(
            list(np.unique(batch["key"].to_numpy(), return_counts=True)),
            names=["key", "rows"],
        )

    df = spark.range(400).withColumns(
        {"key": F.sqrt("id").cast("long"), "load": F.lit("x" * (SLICE_BYTES // 9))}
    )
    group_counts = map_groups(
        df, "key", "load", count_rows_per_key, "key long, rows long"
    )
    assert_same_rows(group_counts, [(key, 2 * key + 1) for key in range(20)])


@pytest.mark.parametrize("own_limit", [None, 4 * ARROW_BATCH_BYTES])
def test_map_text_batches_uses_default_batch_size_unless_session_overrides_it(
    spark, own_limit
):
    def measure_batch_bytes(batch):
        return pa.record_batch({"held": [batch.get_total_buffer_size()] * len(batch)})

    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    texts = session.range(2000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    n_rows, max_batch_bytes = (
        map_text_batches(texts, measure_batch_bytes, "held long")
        .agg(F.count("*"), F.max("held"))
        .first()
    )
    assert n_rows == 2000 and max_batch_bytes == pytest.approx(
        own_limit or ARROW_BATCH_BYTES, rel=0.1
    )


def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spark):
    rng = Random(0)
    cases = [
        [
            (start, start + rng.randint(1, 9))
            for start in rng.choices(range(40), k=n % 8)
        ]
        for n in range(80)
    ]
    df = spark.createDataFrame(
        [(case,) for case in cases], "spans array<struct<start: int, end: int>>"
    )
    for spans, merged in df.select("spans", merge_spans(F.col("spans"))).collect():
        assert span_positions(merged) == sorted(set(span_positions(spans)))
        assert all(
            span.end < next_span.start for span, next_span in zip(merged, merged[1:])
        )


def test_positions_and_prefix_sums_continue_across_range_partitions(spark, uncoalesced):
    df = spark.range(500).repartition(5)
    positions_df, n_rows = with_position(df, [F.desc("id")])
    assert n_rows == 500
    assert_same_rows(positions_df, [(value, 499 - value) for value in range(500)])
    prefix_sums_df = with_prefix_sums(df, ["id"], {"before": F.col("id")})
    assert_same_rows(
        prefix_sums_df, [(value, sum(range(value))) for value in range(500)]
    )


def test_weighted_range_partitioning_balances_skew_and_preserves_positions(spark):
    df = spark.range(1000).selectExpr(
        "id div 500 AS half", "nullif(id, 500) AS id", "if(id < 900, 1, 200) AS size"
    )
    positions_df, n_rows = with_position(
        df.repartition(5), ["half", "id"], F.col("size")
    )
    assert n_rows == 1000
    assert_same_rows(
        positions_df.select("id", "position"),
        [(None if n == 500 else n, n) for n in range(1000)],
    )
    partition_weights = [
        spark.read.parquet(path).agg(F.sum("size")).first()[0]
        for path in positions_df.inputFiles()
    ]
    assert (
        len(partition_weights) > 4
        and max(partition_weights)
        <= sum(partition_weights) / len(partition_weights) + 200
    )
