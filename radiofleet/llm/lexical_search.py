"""Exact top-k lexical search: for every item, find the documents with the highest BM25 score.

Items are split into *blocks* of bounded size, which are broadcast. For each block, every text is read once and reduced
to counts of the block's terms, and each task searches its own partition with ``dual_tree``. Documents are never
shuffled. They are searched in *rounds*, each a random subset of the corpus many times larger than all previous ones,
and the current k-th hits are the pruning thresholds (``floors``) for the next round. Every task therefore prunes with
scores from the whole corpus, and a round yields only a few hits per item regardless of the number of tasks.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.llm.batches import (
    broadcast_with_cloudpickle,
    to_list_array,
    map_text_batches,
    run_boundaries,
)
from radiofleet.llm.dual_tree import HIT_DTYPE, NO_HIT, ItemNode, TopKHits
from radiofleet.llm.tokens import Words
from radiofleet.sources.scratch import materialize, materialize_outcome

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Approximate number of (item, term) pairs per block and per item tree.
BLOCK_TERMS = 1 << 19
TREE_TERMS = 1 << 13
# Approximate number of documents in the first round, and the factor by which each round grows the total searched.
FIRST_ROUND_DOCUMENTS = 2048
ROUND_GROWTH_FACTOR = 16

# Maximum number of cells in the dense matrix that holds the leaves of a document tree.
_MAX_TREE_CELLS = 1 << 23
_VECTORS_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
_HITS_SCHEMA = "item int, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores do not depend on summation order. ``k1`` is in tenths, ``b`` in percent."""

    k1: int = 8
    b: int = 90

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100"
            )

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return the inverse document frequency of a term found in ``doc_freq`` documents, in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_norm(self, length: int, n_documents: int, n_terms: int) -> int:
        """Return the document length normalization factor, in percent."""
        return 100 - self.b + self.b * length * n_documents // n_terms

    def impacts(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1 * length_norms)


@dataclass(frozen=True)
class _SearchBlock:
    """Broadcast state for scoring a block: its item ``trees``, the term weights and the corpus statistics."""

    trees: list[ItemNode]
    weights: np.ndarray
    n_documents: int
    n_terms: int
    scoring: Bm25

    def search(self, vectors: pa.RecordBatch, top_hits: TopKHits) -> None:
        """Search a batch of documents for all items and update ``top_hits``."""
        rows = np.repeat(np.arange(len(vectors)), vectors["terms"].value_lengths())
        terms, counts = (
            vectors[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        norms = [
            self.scoring.length_norm(n, self.n_documents, self.n_terms)
            for n in vectors["length"].to_pylist()
        ]
        impacts = self.scoring.impacts(counts, np.array(norms)[rows])

        documents = np.zeros(len(vectors), HIT_DTYPE)
        documents["doc_id"], documents["lacks_id"] = (
            vectors["doc_id"].fill_null(0),
            vectors["doc_id"].is_null(),
        )
        for tree in self.trees:
            term_to_row = np.full(len(self.weights), -1)
            term_to_row[tree.terms] = np.arange(len(tree.terms))
            # Terms that are not in this tree map to an extra last row, which is discarded.
            leaves = np.zeros((len(tree.terms) + 1, len(vectors)), np.int32)
            leaves[term_to_row[terms], rows] = impacts
            top_hits.search(tree, leaves[:-1], documents)


def _build_item_trees(
    term_lists: Iterable[np.ndarray], weights: np.ndarray
) -> list[ItemNode]:
    """Build item trees of bounded size, placing items with the same highest-weight term next to each other."""
    leaves = [
        ItemNode(np.array([item]), terms, weights[terms])
        for item, terms in enumerate(map(np.sort, term_lists))
    ]
    leaves.sort(key=lambda leaf: leaf.terms[leaf.weights.argmax()])
    boundaries = run_boundaries(
        np.cumsum([len(leaf.terms) for leaf in leaves]) // TREE_TERMS
    )
    return [
        ItemNode.over(leaves[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def _count_terms(batch: pa.RecordBatch, vocabulary: Broadcast) -> pa.RecordBatch:
    """Return each text's ``length`` in terms, its in-vocabulary ``terms`` and their ``counts``."""
    words = Words.of(pc.ascii_lower(batch["text"]), TERM_PATTERN)
    vocab_size = max(len(vocabulary.value), 1)
    term_ids = pc.index_in(words.spellings(), vocabulary.value).fill_null(-1).to_numpy()
    row_term_keys = np.sort((words.rows() * vocab_size + term_ids)[term_ids >= 0])
    boundaries = run_boundaries(row_term_keys)
    rows, terms = np.divmod(row_term_keys[boundaries[:-1]], vocab_size)
    terms, counts = (
        to_list_array(rows, len(batch), values.astype(np.int32))
        for values in (terms, np.diff(boundaries))
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "length": words.counts(),
            "terms": terms,
            "counts": counts,
        }
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], block: Broadcast, floors: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    top_hits = TopKHits(floors, k)
    n_leaves = max(
        _MAX_TREE_CELLS
        // max((len(tree.terms) for tree in block.value.trees), default=1),
        1,
    )
    for batch in batches:
        # Documents of similar length have similar impacts, so sorting keeps each node's upper bounds tight.
        vectors = batch.sort_by("length")
        for start in range(0, len(vectors), n_leaves):
            block.value.search(vectors.slice(start, n_leaves), top_hits)
    items, hits = top_hits.found()
    doc_ids = pa.array(hits["doc_id"].copy(), mask=hits["lacks_id"] > 0)
    yield pa.record_batch(
        {
            "item": items.astype(np.int32),
            "doc_id": doc_ids,
            "score": -hits["negative_score"],
        }
    )


def _split_into_rounds(
    vectors: DataFrame, n_documents: int, first_wave: int
) -> Iterator[DataFrame]:
    """Split the documents that contain a block term into disjoint rounds of growing size, by ``doc_id`` hash."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(n_documents, 1)))
    start = 0
    end = first_wave
    while start < max(n_documents, 1):
        yield vectors.filter((bucket >= start) & (bucket < end) & (F.size("terms") > 0))
        start, end = end, end * ROUND_GROWTH_FACTOR


def _floors(ranked: DataFrame | None, n_items: int, k: int) -> np.ndarray:
    """Return each item's pruning threshold: its k-th hit, or ``NO_HIT`` if it has fewer than ``k``."""
    floors = np.array([NO_HIT] * n_items, HIT_DTYPE)
    for hit in ranked.filter(F.col("rank") == k).collect() if ranked else []:
        floors[hit.item] = (-hit.score, hit.doc_id is None, hit.doc_id or 0)
    return floors


def _search_block(
    texts: DataFrame, items: DataFrame, k: int, scoring: Bm25, first_wave: int
) -> DataFrame:
    """Run the search for one block of items. All collected or broadcast data is bounded by the block size."""
    spark = texts.sparkSession
    item_table = items.toArrow()
    term_lists = item_table["terms"].combine_chunks()
    encoded = term_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    count_terms = partial(
        _count_terms, vocabulary=spark.sparkContext.broadcast(encoded.dictionary)
    )
    vectors = materialize(
        map_text_batches(texts, count_terms, _VECTORS_SCHEMA).filter("length > 0")
    )

    n_documents, n_terms = vectors.agg(F.count("*"), F.sum("length")).first()
    weights = np.zeros(len(encoded.dictionary), np.int64)
    for term, doc_freq in (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        weights[term] = scoring.weight(doc_freq, n_documents)
    term_ids = np.split(
        encoded.indices.to_numpy(), np.cumsum(term_lists.value_lengths())
    )[:-1]
    block = broadcast_with_cloudpickle(
        spark,
        _SearchBlock(
            _build_item_trees(term_ids, weights), weights, n_documents, n_terms, scoring
        ),
    )

    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    ranked = None
    for round_vectors in _split_into_rounds(vectors, n_documents, first_wave):
        search_partition = partial(
            _search_partition,
            block=block,
            floors=_floors(ranked, len(item_table), k),
            k=k,
        )
        hits = round_vectors.mapInArrow(search_partition, _HITS_SCHEMA)
        candidates = hits.union(ranked.drop("rank")) if ranked else hits
        ranked = materialize(
            candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
        )

    id_lookup = item_table.select(["item_id"]).append_column(
        "item", pa.array(range(len(item_table)), pa.int32())
    )
    return ranked.join(spark.createDataFrame(id_lookup), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return the distinct ``terms`` per ``item_id``, omitting items without terms."""
    lowercased = F.translate(
        F.make_valid_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = items.select(
        "item_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)).alias(
            "term"
        ),
    )
    return terms.groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
    first_wave: int = FIRST_ROUND_DOCUMENTS,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score per ``item_id``: 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``. Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z
    is lowercased. Each distinct item term contributes to the score once. Corpus statistics cover all documents with at
    least one term. ``block_terms`` and ``first_wave`` only control how the work is split and never affect the result.

    - Null or empty texts have no terms and never match, as items or as documents. Long texts are not truncated.
    - Ties are broken by ascending ``doc_id``, nulls last. Duplicate documents are counted and ranked separately.
    - Rows of ``items`` that share an id, including null, are merged into one item with the union of their terms.
    - If either input is empty, the result is empty. Other columns are ignored.
    """
    if min(k, block_terms, first_wave) < 1:
        raise ValueError("k, block_terms and first_wave must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    item_terms = materialize(_extract_item_terms(items))
    n_blocks = -(
        -(item_terms.agg(F.sum(F.size("terms"))).first()[0] or 1) // block_terms
    )
    blocks = (
        item_terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == i)
        for i in range(n_blocks)
    )
    search_fns = (
        partial(_search_block, texts, block, k, scoring, first_wave) for block in blocks
    )
    return reduce(
        DataFrame.union,
        (materialize_outcome(docs.sparkSession, search_fn) for search_fn in search_fns),
    )
