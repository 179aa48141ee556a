"""Jaccard similarity self-join of documents on their word shingles, using the Chosen Path algorithm.

Documents with identical shingle sets are deduplicated first. ``chosen_paths`` assigns the sets to leaf buckets, and
each leaf is compared by brute force in tiles of bounded size: MinHash signatures select the candidates, which are then
verified on their exact shingles. Each pair is assigned to the largest leaf its sets share, so it is counted once and
pairs never need to be materialized: a tile returns one row per set, however many links it contains. Most pairs in a
large near-duplicate cluster are never compared, because ``pivots`` proves that they are linked.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.batches import (
    map_groups,
    map_text_batches,
    ragged_indices,
    run_boundaries,
)
from radiofleet.llm.chosen_paths import SIGNATURE_TOKENS, SKETCH_BITS, with_leaves
from radiofleet.llm.columns import (
    DOCUMENT_FIELD,
    distinct_documents,
    distinct_texts,
    document_key,
    indices,
)
from radiofleet.llm.join_settings import JoinSettings
from radiofleet.llm.pivots import compute_core_links, find_family_members
from radiofleet.llm.tokens import salted_hash, mix64, shingle_sets
from radiofleet.scale.components import component_roots
from radiofleet.scale.joins import union_by_name
from radiofleet.sources.scratch import materialize, materialize_outcome

_SCREENED_SCHEMA = f"tile long, is_large boolean, set_id long, {DOCUMENT_FIELD}, copies long, n_shingles long, partners binary"
_COMPARISON_COLUMNS = ("text", "difference")
_MAX_MATRIX_CELLS = 1 << 20
_SIGNATURE_INDICES = np.arange(SIGNATURE_TOKENS)
_MINHASH_MULTIPLIERS = (
    mix64(_SIGNATURE_INDICES.astype(np.uint64) + 1).astype(np.uint32)[:, None] | 1
)


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    low_bits = shingles.astype(np.uint32)
    chunk_size = _MAX_MATRIX_CELLS // SIGNATURE_TOKENS
    minhashes = np.full(SIGNATURE_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(low_bits), chunk_size):
        np.minimum(
            minhashes,
            (_MINHASH_MULTIPLIERS * low_bits[start : start + chunk_size]).min(axis=1),
            out=minhashes,
        )
    return minhashes


def _compute_signatures(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], length)
    tokens = salted_hash(
        np.array([_compute_minhashes(shingles) for shingles in sets], np.uint64),
        _SIGNATURE_INDICES,
    ).astype(np.uint16)
    digests = [
        hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
        for shingles in sets
    ]
    columns = {
        "document": batch["document"],
        "digest": pa.array(digests, pa.binary()),
        "n_shingles": [len(shingles) for shingles in sets],
        "signature": [row.tobytes() for row in tokens],
        "sketch": np.packbits(tokens[:, :SKETCH_BITS] & 1, axis=1)
        .view(np.int64)
        .ravel(),
    }
    return pa.record_batch(columns)


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    frequency = np.diff(run_boundaries(tokens[order]))
    set_index = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order][
        np.repeat(frequency > 1, frequency)
    ]
    chunk, column = np.divmod(
        ragged_indices(frequency[frequency > 1])[0],
        max(_MAX_MATRIX_CELLS // len(sets), 1),
    )
    intersections = np.zeros((len(sets), len(sets)), np.int32)
    for start, end in pairwise(run_boundaries(chunk)):
        incidence = np.zeros((len(sets), column[end - 1] + 1), np.float32)
        incidence[set_index[start:end], column[start:end]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Iterate over the row indices of each tile, sorted by ``set_id``."""
    tiles = batch["tile"].to_numpy()
    order = np.lexsort([batch["set_id"].to_numpy(), tiles])
    return (order[start:end] for start, end in pairwise(run_boundaries(tiles)))


def _screen_candidates(batch: pa.RecordBatch, min_agreement: int) -> pa.RecordBatch:
    """Keep the sets in each tile's candidate pairs, adding a ``partners`` bitmap of the later sets each may match."""
    signatures = np.frombuffer(
        b"".join(batch["signature"].to_pylist()), np.uint16
    ).reshape(len(batch), -1)
    tokens = signatures + (_SIGNATURE_INDICES << 16)
    earlier_leaves = batch["earlier"].to_numpy(zero_copy_only=False)
    sides = batch["side"].to_numpy()
    candidate_rows, partners = [], []
    for rows in _iter_tiles(batch):
        is_tile_pair = sides[rows, None] == -sides[rows]
        is_candidate = np.triu(
            is_tile_pair & (_intersection_sizes(earlier_leaves[rows]) == 0), 1
        )
        if is_candidate.any():
            is_candidate &= _intersection_sizes(tokens[rows]) >= min_agreement
        has_candidate = is_candidate.any(axis=0) | is_candidate.any(axis=1)
        candidate_rows.append(rows[has_candidate])
        partners += map(
            bytes, np.packbits(is_candidate[has_candidate][:, has_candidate], axis=1)
        )
    candidates = batch.drop_columns(["side", "earlier", "signature"]).take(
        np.concatenate(candidate_rows)
    )
    return candidates.append_column("partners", pa.array(partners, pa.binary()))


def _verify_candidates(
    batch: pa.RecordBatch, settings: JoinSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row indices and an upper-triangular Jaccard similarity matrix, zero for unlinked pairs.

    A tile's sets are given either all as texts or all as differences from a common pivot. Both representations give
    the same pairwise symmetric differences.
    """
    inputs = zip(
        shingle_sets(batch["text"], settings.shingle_words),
        batch["difference"].to_pylist(),
    )
    sets = [
        shingles if difference is None else np.frombuffer(difference, np.uint64)
        for shingles, difference in inputs
    ]
    lengths = np.array(list(map(len, sets)), np.int32)
    sizes = batch["n_shingles"].to_numpy().astype(np.int32)
    partners = batch["partners"].to_pylist()
    for rows in _iter_tiles(batch):
        partner_bits = np.frombuffer(
            b"".join(partners[row] for row in rows), np.uint8
        ).reshape(len(rows), -1)
        sym_diff = (
            lengths[rows, None]
            + lengths[rows]
            - 2 * _intersection_sizes([sets[row] for row in rows])
        )
        size_sum = sizes[rows, None] + sizes[rows]
        similarity = (
            (size_sum - sym_diff)
            * np.unpackbits(partner_bits, axis=1, count=len(rows))
            / (size_sum + sym_diff)
        )
        similarity[similarity < settings.threshold] = 0
        yield rows, similarity


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _count_links(batch: pa.RecordBatch, settings: JoinSettings) -> pa.RecordBatch:
    """Return each set's linked document count and its connected component's minimum ``set_id``, within each tile."""
    set_ids = batch["set_id"].to_numpy()
    copies = batch["copies"].to_numpy()
    root_ids = set_ids.copy()
    n_links = np.zeros_like(copies)
    for rows, similarity in _verify_candidates(batch, settings):
        adjacency = (similarity > 0) | (similarity.T > 0)
        root_ids[rows], n_links[rows] = (
            set_ids[rows[_connected_components(adjacency)]],
            adjacency @ copies[rows],
        )
    return pa.record_batch(
        {"set_id": set_ids, "reached": root_ids, "n_links": n_links}
    ).filter(n_links > 0)


def _list_links(batch: pa.RecordBatch, settings: JoinSettings) -> pa.RecordBatch:
    links = []
    for rows, similarity in _verify_candidates(batch, settings):
        left, right = np.nonzero(similarity)
        links.append((rows[left], rows[right], similarity[left, right]))
    left, right, similarity = map(np.concatenate, zip(*links))
    doc_ids = batch["document"].field("doc_id")
    return pa.record_batch(
        {
            "one": doc_ids.take(left),
            "other": doc_ids.take(right),
            "similarity": similarity,
        }
    )


def _build_signature_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and the distinct shingle sets with their first ``document`` and ``copies`` count."""
    texts = docs.select(document_key(), F.make_valid_utf8("text").alias("text"))
    schema = f"{DOCUMENT_FIELD}, digest binary, n_shingles long, signature binary, sketch long"
    signatures_df = materialize(
        map_text_batches(
            texts, partial(_compute_signatures, length=settings.shingle_words), schema
        )
    )
    sets_df = (
        signatures_df.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature", "sketch")
        .agg(_first_document().alias("document"), F.count("*").alias("copies"))
    )
    # The generated IDs are arbitrary; materializing them keeps them stable.
    return signatures_df.select("document", "digest"), materialize(
        sets_df.withColumn("set_id", F.monotonically_increasing_id())
    )


def _first_document() -> Column:
    return F.min_by("document", F.struct(F.col("document.doc_id").isNull(), "document"))


def _assign_leaves(
    docs: DataFrame, sets_df: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the sets that share a leaf with another set, with their ``leaves``, and a table of their ``text``."""
    build_leaves = partial(
        with_leaves,
        sets_df,
        settings.threshold,
        settings.max_loss,
        settings.small_bucket,
    )
    bucketed_df = materialize_outcome(docs.sparkSession, build_leaves)
    texts = distinct_texts(docs).join(
        bucketed_df.select("document", "set_id"), "document"
    )
    return bucketed_df, materialize(texts.withColumn("text", F.make_valid_utf8("text")))


def _explode_tiles(
    bucketed_df: DataFrame, members_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Explode to one row per set and tile. Core blocks come last in a leaf and are never paired with each other."""
    joined_df = bucketed_df.join(
        members_df.select("set_id", "family", "in_core"), "set_id", "left"
    )
    is_large = F.col("place.n_sets") > settings.block_sets
    in_core = is_large & F.col("in_core")
    leaf = F.col("place.leaf")
    exploded_df = joined_df.select("*", F.posexplode("leaves").alias("index", "place"))
    size_aggs = F.count("*").alias("core_sets"), F.sum("n_shingles").alias(
        "core_volume"
    )
    core_sizes_df = materialize(
        exploded_df.filter(in_core).groupBy(leaf.alias("leaf")).agg(*size_aggs)
    )

    core_sets, core_volume = (
        F.coalesce(name, F.lit(0)) for name in ("core_sets", "core_volume")
    )
    n_outer_blocks = settings.n_blocks(
        F.col("place.n_sets") - core_sets, F.col("place.volume") - core_volume
    )
    n_core_blocks = settings.n_blocks(core_sets, core_volume)
    set_hash = F.xxhash64("digest")
    other_block = F.col("other")
    block = F.when(in_core, n_outer_blocks + F.pmod(set_hash, n_core_blocks)).otherwise(
        F.pmod(set_hash, n_outer_blocks)
    )
    # Treat a core as its members' first shared leaf, so that pairs within the core are skipped in every tile.
    core_leaf = F.array_compact(F.array(F.when(F.col("in_core"), F.xxhash64("family"))))
    return (
        exploded_df.join(core_sizes_df, leaf == F.col("leaf"), "left")
        .withColumn(
            "other",
            F.explode(
                indices(
                    F.when(in_core, n_outer_blocks).otherwise(
                        n_outer_blocks + n_core_blocks
                    )
                )
            ),
        )
        .select(
            F.xxhash64(
                leaf, F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).alias("side"),
            F.concat(core_leaf, F.slice("leaves.leaf", 1, F.col("index"))).alias(
                "earlier"
            ),
            is_large.alias("is_large"),
            *("set_id", "document", "copies", "n_shingles", "signature"),
        )
    )


def _find_candidates(
    bucketed_df: DataFrame,
    texts: DataFrame,
    members_df: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return each tile's sets that need exact verification, with their ``partners`` and ``text`` or ``difference``."""
    screen = partial(_screen_candidates, min_agreement=settings.min_agreement)
    screened_df = materialize(
        map_groups(
            _explode_tiles(bucketed_df, members_df, settings),
            "tile",
            "signature",
            screen,
            _SCREENED_SCHEMA,
        )
    )
    # Use sort-merge joins: both sides grow with the corpus, so neither should be broadcast.
    return union_by_name(
        screened_df.filter("NOT is_large").join(
            texts.select("set_id", "text").hint("merge"), "set_id"
        ),
        screened_df.filter("is_large").join(
            members_df.select("set_id", "difference").hint("merge"), "set_id"
        ),
    )


def _assign_classes(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return each row's ``document``, its class ``representative`` and, if ``count_links`` is set, ``n_links``."""

    def build_classes() -> DataFrame:
        digests_df, sets_df = _build_signature_sets(docs, settings)
        bucketed_df, texts = _assign_leaves(docs, sets_df, settings)
        members_df = find_family_members(bucketed_df, texts, settings, count_links)
        count_fn = partial(_count_links, settings=settings)
        schema = "set_id long, reached long, n_links long"
        verified_df = map_groups(
            _find_candidates(bucketed_df, texts, members_df, settings),
            "tile",
            _COMPARISON_COLUMNS,
            count_fn,
            schema,
        )
        links_df = materialize(verified_df.union(compute_core_links(members_df)))
        roots_df = component_roots(links_df, [], "set_id", "reached").withColumnRenamed(
            "node", "set_id"
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        linked_df = materialize(
            sets_df.join(
                links_df.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
                "set_id",
                "left",
            )
            .join(roots_df, "set_id", "left")
            .select(
                "digest",
                "document",
                F.coalesce("root", "set_id").alias("root"),
                n_links.alias("n_links"),
            )
            .filter("n_links > 0")
        )
        representatives_df = materialize(
            linked_df.groupBy("root").agg(_first_document().alias("representative"))
        )
        return digests_df.join(
            linked_df.join(representatives_df, "root").drop("document"),
            "digest",
            "left",
        ).select(
            "document",
            F.coalesce("representative", "document").alias("representative"),
            *(
                [F.coalesce("n_links", F.lit(0)).alias("n_links")]
                if count_links
                else []
            ),
        )

    return materialize_outcome(docs.sparkSession, build_classes)


def find_similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``is_representative`` per row.

    Two rows are linked if the Jaccard similarity of their lowercased word shingles, compared as 64-bit hashes, meets
    the threshold. ``n_links`` is the number of other rows a row is linked to, including exact duplicates. A class is a
    connected component; the document with the minimum ``doc_id`` is its representative and provides its ID.

    - Null or empty texts have no links. A text shorter than a shingle forms one shingle; long texts are not truncated.
    - Duplicate rows are linked to each other and are all returned. Null ``doc_id`` values sort last.
    - Empty input produces an empty result. Other columns are ignored.
    """
    is_representative = (F.col("document") == F.col("representative")).alias(
        "is_representative"
    )
    class_id = F.col("representative.doc_id").alias("class_id")
    return _assign_classes(docs, settings, count_links=True).select(
        "document.doc_id", class_id, "n_links", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one representative row, with all its columns, for each class from ``find_similarity_classes``."""
    duplicates_df = _assign_classes(docs, settings, count_links=False).filter(
        F.col("document") != F.col("representative")
    )
    return (
        distinct_documents(docs)
        .join(duplicates_df.select("document").distinct(), "document", "left_anti")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return linked pairs of distinct shingle sets as ``doc_id``, the larger ``other_id`` and their ``similarity``.

    Each set is identified by its minimum ``doc_id``. Unlike ``find_similarity_classes``, the output grows
    quadratically with the size of a near-duplicate cluster. Edge cases are handled as in that function.
    """
    bucketed_df, texts = _assign_leaves(
        docs, _build_signature_sets(docs, settings)[1], settings
    )
    members_df = find_family_members(
        bucketed_df, texts, settings, count_links=True
    ).withColumn("in_core", F.lit(False))
    list_fn = partial(_list_links, settings=settings)
    schema = "one long, other long, similarity double"
    pairs_df = map_groups(
        _find_candidates(bucketed_df, texts, members_df, settings),
        "tile",
        _COMPARISON_COLUMNS,
        list_fn,
        schema,
    )
    sorted_ids = F.array_sort(F.array("one", "other"))
    return pairs_df.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
    )
