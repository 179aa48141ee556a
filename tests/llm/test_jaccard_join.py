"""Tests for the Chosen Path Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from random import Random

import pytest

from radiofleet.llm import jaccard_join
from radiofleet.llm.batches import map_groups
from radiofleet.llm.chosen_paths import BranchingParams
from radiofleet.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_classes,
)
from radiofleet.llm.queries import near_duplicate_classes
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_near_duplicate_rows():
    """Build near duplicates above and below the threshold, exact duplicates, a chain, and texts sharing a passage."""
    rng = Random(0)

    def replace_random_words(text, n_edits):
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.random()}"
        return " ".join(words)

    chain = generate_text("chain", 300).split()
    texts = [
        replace_random_words(generate_text("dense", 150), rng.randint(0, 3))
        for _ in range(90)
    ]
    texts += [
        replace_random_words(generate_text(i // 3, 100), rng.randint(0, 2))
        for i in range(90)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(f'own {i // 2}', 50)} {i}"
        for i in range(120)
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1.0])
def test_pair_at_threshold_shares_at_least_one_path_on_average(threshold):
    branching = BranchingParams(threshold)
    assert branching.branches * threshold**branching.tokens >= 1
    assert branching.loss(1) <= branching.loss(20) < 1 - 1 / 21


def test_classes_and_links_match_brute_force_with_split_and_tiled_buckets(
    spark, uncoalesced
):
    rows = make_near_duplicate_rows()
    classes_df = find_similarity_classes(
        documents(spark, rows), JoinSettings(small_bucket=12, block_sets=20)
    )
    assert_same_rows(classes_df, brute_force.find_duplicate_clusters(rows))


def test_lists_each_pair_of_distinct_texts_once_at_custom_threshold(spark):
    rows = list(
        {
            text: (doc_id, text)
            for doc_id, text in reversed(make_near_duplicate_rows())
        }.values()
    )
    pairs_df = find_similar_pairs(
        documents(spark, make_near_duplicate_rows()), JoinSettings(threshold=0.6)
    )
    assert_same_rows(
        pairs_df,
        [
            (*pair, similarity)
            for pair, similarity in brute_force.links(rows, 0.6).items()
        ],
    )


def test_tile_input_rows_scale_linearly_with_near_duplicate_count(spark, monkeypatch):
    template = generate_text("template", 200).split()
    rng = Random(0)
    row_counts = Counter()

    def counting_map_groups(rows, key, payload, kernel, schema):
        row_counts[n_docs] += rows.count()
        return map_groups(rows, key, payload, kernel, schema)

    monkeypatch.setattr(jaccard_join, "map_groups", counting_map_groups)
    for n_docs in (400, 800):
        edits = [
            rng.sample(range(200), 4 if doc_id < 3 else 1) for doc_id in range(n_docs)
        ]
        rows = [
            (
                doc_id,
                " ".join(
                    f"edit{doc_id}" if i in edit_positions else word
                    for i, word in enumerate(template)
                ),
            )
            for doc_id, edit_positions in enumerate(edits)
        ]
        classes_df = find_similarity_classes(
            documents(spark, rows), JoinSettings(small_bucket=12, block_sets=20)
        )
        shingle_sets = [brute_force.shingles(text) for _, text in rows]
        n_links = [
            sum(len(a & b) >= 0.8 * len(a | b) for b in shingle_sets) - 1
            for a in shingle_sets[:20]
        ]
        assert_same_rows(
            classes_df.filter("doc_id < 20").select("doc_id", "n_links"),
            enumerate(n_links),
        )
    assert row_counts[800] < 2.5 * row_counts[400]


def test_drop_near_duplicates_matches_brute_force_with_wider_cores(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, make_near_duplicate_rows()),
        JoinSettings(small_bucket=12, block_sets=20),
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        [
            row[:1]
            for row in brute_force.find_duplicate_clusters(make_near_duplicate_rows())
            if row[3]
        ],
    )


def make_edge_case_rows():
    duplicates = [(10 + i, text) for i, text in enumerate(edge_case_texts())]
    at_threshold = [
        (20, "a b c d e f g h"),
        (21, "A  b c d e f g h\ni"),
        (22, "a b c d e f g"),
    ]
    reused_ids = [(30, "twice"), (30, "twice"), (None, "twice"), (30, "other")]
    return [*enumerate(edge_case_texts()), *duplicates, *at_threshold, *reused_ids]


def test_assigns_classes_to_edge_case_rows(spark):
    expected = [(doc_id, doc_id, 0, True) for doc_id in (0, 1, 2, 10, 11, 12, 22, 30)]
    expected += [
        (doc_id + offset, doc_id, 1, not offset)
        for doc_id in (3, 4, 5, 6)
        for offset in (0, 10)
    ]
    expected += [
        (20, 20, 1, True),
        (21, 20, 1, False),
        (30, 30, 2, True),
        (30, 30, 2, True),
        (None, 30, 2, False),
    ]
    assert_same_rows(
        find_similarity_classes(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        ),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        10,
        11,
        12,
        20,
        22,
        30,
        30,
    ]


def test_empty_input_returns_no_classes(spark):
    assert find_similarity_classes(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force.find_duplicate_clusters(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(near_duplicate_classes(spark, sample_dir), expected)
