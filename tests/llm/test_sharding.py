"""Tests for Hilbert curve indexing and shard assignment."""

from collections import Counter
from itertools import pairwise, product
from operator import eq, lt
from random import Random

import pytest
from pyspark.sql import functions as F

from radiofleet.llm.queries import curve_shards
from radiofleet.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def assert_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_index_is_bijective_and_consecutive_cells_are_adjacent(
    spark, dimensions, bits
):
    grid = spark.createDataFrame(
        [(cell,) for cell in product(range(1 << bits), repeat=dimensions)],
        "cell array<int>",
    )
    indexed_cells = sorted(
        grid.select(hilbert_index(F.col("cell"), dimensions, bits), "cell").collect()
    )
    assert [index for index, _ in indexed_cells] == list(range(1 << bits * dimensions))
    assert all(
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell)) == 1
        for prev, curr in pairwise(indexed_cells)
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path, uncoalesced):
    rng = Random(0)
    rows = [
        (doc_id, "x" * rng.randint(1, 400), "en", f"site-{rng.randrange(64):02}")
        for doc_id in range(2001)
    ]
    write_shards(
        assign_hilbert_shards(documents(spark, rows), 16, ["source", "n_chars"]),
        str(tmp_path / "shards"),
    )
    written = spark.read.parquet(str(tmp_path / "shards"))

    assert_same_rows(written.select("doc_id", "text", "lang", "source"), rows)
    sharded_rows = written.orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(sharded_rows, 16)
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sharded_rows)
    )
    bounds = shard_bounds(written, ["source", "n_chars"]).collect()
    for dimension, value in (("source", "site-07"), ("n_chars", 350)):
        assert (
            sum(
                shard[dimension]["min"] <= value <= shard[dimension]["max"]
                for shard in bounds
            )
            <= 6
        )


def reference_hilbert_curve(bits):
    """Return the cells of a square grid in Hilbert order, built recursively from its four quadrants."""
    if not bits:
        return [(0, 0)]
    quadrant = reference_hilbert_curve(bits - 1)
    half = 1 << (bits - 1)
    upper_half = [
        (x + x_offset, y + half) for x_offset in (0, half) for x, y in quadrant
    ]
    return (
        [(y, x) for x, y in quadrant]
        + upper_half
        + [(2 * half - 1 - y, half - 1 - x) for x, y in quadrant]
    )


def test_shards_are_equal_sized_ranges_in_reference_hilbert_order(spark):
    rng = Random(1)
    rows = [
        (doc_id, "same", f"l{rng.randrange(30)}", f"s{int(rng.expovariate(0.1))}")
        for doc_id in range(500)
    ]

    def get_grid_coordinate(row, column):
        n_less, n_equal = (
            sum(compare(other[column], row[column]) for other in rows)
            for compare in (lt, eq)
        )
        return (n_less + n_equal // 2) * 16 // len(rows)

    curve = reference_hilbert_curve(4)
    ordered = sorted(
        (
            curve.index((get_grid_coordinate(row, 3), get_grid_coordinate(row, 2))),
            row[0],
        )
        for row in rows
    )
    expected = [
        (doc_id, index, *divmod(rank, 100))
        for rank, (index, doc_id) in enumerate(ordered)
    ]
    sharded = assign_hilbert_shards(
        documents(spark, rows), 5, ["lang", "source"], bits=4
    )
    assert_same_rows(sharded.select("doc_id", "curve_index", "shard", "slot"), expected)


def test_edge_case_and_duplicate_rows_get_unique_slots(spark, uncoalesced):
    rows = [
        (doc_id, text, None, "web") for doc_id, text in enumerate(edge_case_texts())
    ]
    rows += [(None, "no id", "de", None)] + [(99, "copy", "en", "web")] * 13
    sharded = assign_hilbert_shards(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        sharded.select("doc_id", "text", "lang", "source", "position"),
        [(*row, "extra") for row in rows],
    )
    assert_balanced_and_contiguous(sharded.select("shard", "slot").collect(), 8)


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_contiguous(
        assign_hilbert_shards(
            documents(spark, [(1, None, None, None), (2, "a")])
        ).collect(),
        8,
    )
    assert assign_hilbert_shards(documents(spark, [])).isEmpty()


def test_sharding_preserves_all_sample_corpus_documents(spark, sample_dir):
    sharded_rows = curve_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(sharded_rows, 8)
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected_sizes = [(doc_id, len(text.encode()) + 1) for doc_id, text in texts]
    assert_same_rows([(row.doc_id, row.size) for row in sharded_rows], expected_sizes)
