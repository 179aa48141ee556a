"""Tests that winnowing finds every occurrence of every benchmark n-gram, with no false positives."""

from random import Random

import pytest

from radiofleet.llm.decontamination import drop_contaminated, find_contamination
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


def make_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_matches_brute_force(spark, rows, items, window=13):
    docs = with_conflicting_columns(documents(spark, rows))
    actual = find_contamination(
        docs, with_conflicting_columns(make_benchmark(spark, items)), window
    ).collect()
    expected = brute_force.find_overlaps(rows, items, window)
    assert_same_rows(
        [
            (row.doc_id, row.n_words, span_positions(row.hit_spans), row.item_ids)
            for row in actual
        ],
        expected,
    )
    for row in actual:
        assert row.n_hit == len(span_positions(row.hit_spans))
        assert row.contaminated == (0 < row.n_words <= 20 * row.n_hit)
    return actual


@pytest.mark.parametrize("window", [13, 6])
def test_finds_items_of_any_length_among_near_matches(spark, window):
    rng = Random(window)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(item_id, make_random_text(3 + item_id % 20)) for item_id in range(60)]
    rows = [(doc_id, make_random_text(rng.randrange(60))) for doc_id in range(200)]
    assert (
        sum(
            row.contaminated
            for row in assert_matches_brute_force(spark, rows, items, window)
        )
        > 100
    )


def test_handles_edge_case_documents_and_items(spark):
    passage = generate_text("passage", 30)
    null_id_text = generate_text("unnamed", 20)
    items = [
        *enumerate(edge_case_texts()),
        (10, passage),
        (10, passage),
        (9, passage),
        (None, null_id_text),
        (11, "École two"),
    ]
    contaminated_row = (20, f"{generate_text(1, 40)} {passage.upper()}!")
    rows = [
        *enumerate(edge_case_texts()),
        contaminated_row,
        contaminated_row,
        (None, null_id_text),
        (21, "école two"),
        (21, "École TWO"),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_drops_only_rows_with_at_least_five_percent_overlap(spark):
    passage = generate_text("passage", 13)
    rows = [
        (1, f"{passage} {generate_text(1, 247)}"),
        (1, f"{passage} {generate_text(1, 248)}"),
        (None, passage),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_contaminated(docs, make_benchmark(spark, [(1, passage)]))
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), rows[1::2])


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "a b")])
    assert_matches_brute_force(spark, [(1, generate_text(1, 20))], [])
