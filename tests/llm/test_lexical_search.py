"""Tests for dual-tree BM25 search against brute-force scoring of every pair, using synthetic texts."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from radiofleet.llm.dual_tree import HIT_DTYPE, NO_HIT, ItemNode, TopKHits
from radiofleet.llm.lexical_search import TERM_PATTERN, Bm25, search
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def extract_terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_bm25(doc_rows, item_rows, k=10, k1=8, b=90):
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in doc_rows
        if (counts := Counter(extract_terms(text)))
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    query_terms = defaultdict(set)
    for item_id, text in item_rows:
        query_terms[item_id].update(extract_terms(text))

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        hits = [(doc_id, score(terms, counts)) for doc_id, counts in doc_term_counts]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1] > 0
        )


def make_search_tables(spark, doc_rows, item_rows):
    docs_df, items_df = (
        with_conflicting_columns(documents(spark, rows))
        for rows in (doc_rows, item_rows)
    )
    return docs_df, items_df.withColumnRenamed("doc_id", "item_id")


def test_prunes_whole_batches_without_losing_hits():
    rng, n_topics, k = np.random.default_rng(0), 16, 3
    impacts = rng.integers(0, 3, (8 * n_topics, 100 * n_topics), np.int32)
    impacts += np.kron(
        np.eye(n_topics, dtype=np.int32), rng.integers(0, 40, (8, 100), np.int32)
    )
    weights = np.kron(np.eye(n_topics, dtype=np.int64), rng.integers(0, 9, (4, 8)))
    leaves = [
        ItemNode(np.array([item]), np.flatnonzero(row), row[row > 0])
        for item, row in enumerate(weights)
    ]
    docs = np.zeros(impacts.shape[1], HIT_DTYPE)
    docs["doc_id"] = rng.permutation(len(docs))

    top_hits = TopKHits(np.array([NO_HIT] * len(leaves), HIT_DTYPE), k)
    for half in (slice(0, None, 2), slice(1, None, 2)):
        products_before = top_hits.products
        top_hits.search(ItemNode.over(leaves), impacts[:, half], docs[half])
    assert top_hits.products - products_before < len(leaves) * len(docs) / 2 / 5

    items, hits = top_hits.found()
    for item, scores in enumerate(weights @ impacts):
        assert (
            hits[items == item].tolist()
            == sorted(zip(-scores, docs["lacks_id"], docs["doc_id"]))[:k]
        )


@pytest.mark.parametrize(
    "division",
    [{}, {"block_terms": 300, "first_wave": 4}],
    ids=["at once", "blocks and waves"],
)
def test_top_k_matches_brute_force_with_duplicates_and_ties(spark, division):
    rng = Random(0)
    texts = [generate_text(seed, rng.randint(1, 150)) for seed in range(400)] + [
        generate_text("copied", 30)
    ] * 200
    doc_rows = list(zip(rng.sample(range(-300, 10_000), len(texts)), texts))
    item_rows = [(item_id, generate_text(item_id * 7, 12)) for item_id in range(60)] + [
        (99, generate_text("copied", 8))
    ]
    assert_same_rows(
        search(*make_search_tables(spark, doc_rows, item_rows), **division),
        brute_force_bm25(doc_rows, item_rows),
    )


def test_ranks_edge_case_rows_with_custom_bm25_params(spark):
    doc_rows = [
        *enumerate(edge_case_texts()),
        (7, "X x_X"),
        (7, "X x_X"),
        (None, "x"),
        (2**63 - 1, "x"),
        (8, "ÉÉN İß 三"),
    ]
    item_rows = [
        *enumerate(edge_case_texts()),
        (10, "x"),
        (10, "TWEE"),
        (None, "ÉÉn"),
        (11, "unheard of"),
        (12, "x X x"),
    ]
    hits_df = search(
        *make_search_tables(spark, doc_rows, item_rows),
        k=5,
        scoring=Bm25(k1=12, b=75),
        first_wave=2,
    )
    assert_same_rows(hits_df, brute_force_bm25(doc_rows, item_rows, k=5, k1=12, b=75))


def test_term_in_every_document_has_zero_idf_in_large_corpus(spark):
    doc_rows = [
        (doc_id, "common" if doc_id else "common rare") for doc_id in range(1000)
    ]
    hits_df = search(
        *make_search_tables(spark, doc_rows, [(1, "common"), (2, "common rare")])
    )
    assert_same_rows(hits_df.drop("score"), [(2, 1, 0)])


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_returns_no_hits_when_either_side_has_no_terms(spark, rows, items):
    hits_df = search(*make_search_tables(spark, rows, items))
    assert (
        hits_df.columns == ["item_id", "rank", "doc_id", "score"] and hits_df.isEmpty()
    )
