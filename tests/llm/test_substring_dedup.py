"""Tests for substring deduplication against a sequential reference, across minimiser and bucket settings."""

from random import Random

import pytest

from radiofleet.llm.substring_dedup import dedup_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    span_positions,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def assert_matches_brute_force(spark, texts, window, **settings):
    rows = list(enumerate(texts))
    deduped_rows = dedup_substrings(
        with_conflicting_columns(documents(spark, rows)), window, **settings
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            span_positions(row.removed_spans),
            brute_force.words(row.text),
        )
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force.remove_repeated_passages(rows, window))
    assert all(
        row.n_removed == len(span_positions(row.removed_spans)) for row in deduped_rows
    )


def test_handles_passages_near_window_length_and_edge_case_texts(spark):
    passage = generate_text("passage", 200).split()
    excerpts = [
        passage[:49],
        passage[:50],
        passage[:50],
        passage[1:52],
        passage,
        passage[30:90] + ["x"] + passage[100:],
    ]
    texts = [
        f"{generate_text(i, 30)}\n{'  '.join(excerpt)}\t{i}"
        for i, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, *edge_case_texts(), *edge_case_texts(), "la " * 5000, "la " * 60],
        50,
    )


@pytest.mark.parametrize(("minimiser", "bucket_pieces"), [(3, 1000), (2, 5), (9, 1)])
def test_skewed_buckets_from_two_word_vocabulary_match_brute_force_at_any_split_depth(
    spark, uncoalesced, minimiser, bucket_pieces
):
    rng = Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(70)]
    assert_matches_brute_force(
        spark, texts, 9, minimiser_words=minimiser, bucket_pieces=bucket_pieces
    )


def test_duplicate_rows_and_null_ids_cause_no_removals_and_whitespace_is_preserved(
    spark,
):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "a b c d"),
        (None, "a b c x y z"),
        (2, "x y z"),
        (3, "p\nq a b c\tr  s"),
    ]
    result = dedup_substrings(
        documents(spark, [*rows, rows[-1]]), window_words=3, minimiser_words=2
    )
    assert_same_rows(
        result.select("doc_id", "text"), rows[:-1] + [(3, "p\nq r  s")] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()
