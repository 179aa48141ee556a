"""Tests for deduplicating repeated runs of lines against a sequential reference implementation."""

from random import Random

import pytest

from radiofleet.llm.line_dedup import dedup_lines
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_texts, with_conflicting_columns
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize("window", [3, 1])
def test_overlapping_windows_and_edge_case_texts_match_brute_force(spark, window):
    rng = Random(0)
    lines = ["a", "b", "ab", "c d", "c d ", "é", "f", "g", "", " \r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(150)]
    rows = list(
        enumerate([*texts, *edge_case_texts(), *edge_case_texts(), "same\n" * 30_000])
    )
    deduped_df = dedup_lines(with_conflicting_columns(documents(spark, rows)), window)
    assert_same_rows(deduped_df, brute_force.remove_repeated_lines(rows, window))


def test_duplicate_rows_get_same_result_and_null_id_sorts_first(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "x\na\n\nb\nc\ny"),
        (3, "p\nq\nr"),
        (None, "p\nq\nr"),
    ]
    expected = [(1, "a\nb\nc", 3, [])] * 2
    expected += [
        (2, "x\n\ny", 6, [1, 3, 4]),
        (3, "", 3, [0, 1, 2]),
        (None, "p\nq\nr", 3, []),
    ]
    assert_same_rows(dedup_lines(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
