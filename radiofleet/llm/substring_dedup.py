"""Substring deduplication by super-k-mer partitioning (Li and Yan, "MSPKmerCounter", 2015).

A window's minimiser is its n-gram with the smallest hash, so identical windows have the same minimiser. Consecutive
windows that share a minimiser form a *piece* (a super-k-mer), which is shuffled to the minimiser's bucket as one
packed string. Within each bucket, windows are sorted by their words to find exact duplicates.

Three optimisations keep the buckets small. Minimisers are compared first, and pieces whose bucket holds no other
document are not shuffled. Identical pieces are deduplicated. A bucket with too many distinct pieces is split by
extending the *core*, the words that all its windows share, from the minimiser towards the full window.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.batches import (
    to_list_array,
    map_groups,
    map_text_batches,
    ragged_indices,
    run_boundaries,
    to_struct_array,
)
from radiofleet.llm.columns import (
    DOCUMENT_FIELD,
    WORD_PATTERN,
    distinct_texts,
    document_key,
    bind_once,
    join_document_results,
    word_count,
    split_words,
)
from radiofleet.llm.spans import merge_spans, span_of, count_span_words
from radiofleet.llm.tokens import Words, ngram_hashes
from radiofleet.sources.scratch import materialize, materialize_outcome

# ``start`` is the piece's word offset within its document; ``core`` is the core's word offset within the piece.
_OUTLINES_SCHEMA = f"{DOCUMENT_FIELD}, outlines array<struct<bucket: long, start: int, n_windows: int, core: int>>"


def _compute_piece_outlines(
    batch: pa.RecordBatch, window: int, minimiser: int
) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    gram_hashes = ngram_hashes(words.hashes(), minimiser)
    starts, minimiser_starts = words.minimisers(gram_hashes, minimiser, window)
    boundaries = run_boundaries(minimiser_starts)
    starts = starts[boundaries[:-1]]
    minimiser_starts = minimiser_starts[boundaries[:-1]]
    row_indices = words.rows()[starts]
    outlines = to_struct_array(
        bucket=gram_hashes[minimiser_starts].view(np.int64),
        start=(starts - words.first[row_indices]).astype(np.int32),
        n_windows=np.diff(boundaries).astype(np.int32),
        core=(minimiser_starts - starts).astype(np.int32),
    )
    return pa.record_batch(
        {
            "document": batch["document"],
            "outlines": to_list_array(row_indices, len(batch), outlines),
        }
    )


def _materialize_pieces(df: DataFrame, pieces: Column) -> DataFrame:
    digest = F.substring(F.unhex(F.sha2("packed", 256)), 1, 16)
    return materialize(
        df.select("document", F.inline(pieces)).withColumn("digest", digest)
    )


def _piece_struct(bucket: Column, start: Column, core: Column, words: Column) -> Column:
    packed = F.array_join(words, " ")
    return F.struct(
        bucket.alias("bucket"),
        start.alias("start"),
        core.alias("core"),
        packed.alias("packed"),
    )


def _find_shared_pieces(docs: DataFrame, window: int, minimiser: int) -> DataFrame:
    """Return the packed pieces whose minimiser occurs in more than one ``doc_id``."""

    def find_shared_outlines() -> DataFrame:
        compute_outlines = partial(
            _compute_piece_outlines, window=window, minimiser=minimiser
        )
        doc_outlines = materialize(
            map_text_batches(
                docs.select(document_key(), "text"), compute_outlines, _OUTLINES_SCHEMA
            )
        )
        outlines = doc_outlines.select("document", F.inline("outlines"))
        is_shared = (F.min("document.doc_id") < F.max("document.doc_id")).alias(
            "in_several"
        )
        shared_buckets = materialize(
            outlines.groupBy("bucket")
            .agg(is_shared)
            .filter("in_several")
            .select("bucket")
        )
        outline_set = F.collect_set(
            F.struct("bucket", "start", "n_windows", "core")
        ).alias("outlines")
        return (
            outlines.join(shared_buckets, "bucket", "left_semi")
            .groupBy("document")
            .agg(outline_set)
        )

    def pack_piece(words: Column, outline: Column) -> Column:
        piece_words = F.slice(
            words, outline["start"] + 1, outline["n_windows"] + window - 1
        )
        return _piece_struct(
            outline["bucket"], outline["start"], outline["core"], piece_words
        )

    texts = distinct_texts(docs).join(
        materialize_outcome(docs.sparkSession, find_shared_outlines), "document"
    )
    pieces = bind_once(
        split_words(F.col("text")),
        lambda words: F.transform("outlines", lambda x: pack_piece(words, x)),
    )
    return _materialize_pieces(texts, pieces)


def _split_piece(words: Column, window: int, core_words: int, growth: int) -> Column:
    """Split a piece into windows with at least ``growth`` words before the core and the rest, with as many after it."""
    core = F.col("core")
    n_windows = F.size(words) - window + 1
    split_index = F.greatest(F.lit(0), F.least(n_windows, core - growth + 1))

    def build_subpiece(start: Column, end: Column, core_start: Column) -> Column:
        bucket = F.xxhash64(F.slice(words, core_start + 1, core_words + growth))
        piece_words = F.slice(words, start + 1, end - start + window - 1)
        return F.when(
            start < end,
            _piece_struct(
                bucket, F.col("start") + start, core_start - start, piece_words
            ),
        )

    return F.array_compact(
        F.array(
            build_subpiece(F.lit(0), split_index, core - growth),
            build_subpiece(split_index, n_windows, core),
        )
    )


def _split_oversized_buckets(
    pieces: DataFrame, window: int, core_words: int, bucket_pieces: int
) -> DataFrame:
    """Split oversized buckets until none remain. Once the core spans a full window, a bucket's pieces are identical."""
    finished_dfs = []
    while core_words < window:
        bucket_sizes = pieces.groupBy("bucket").agg(
            F.count_distinct("digest").alias("size")
        )
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("size") > bucket_pieces).select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        growth = (window - core_words + 1) // 2
        subpieces = bind_once(
            F.split("packed", " "),
            partial(_split_piece, window=window, core_words=core_words, growth=growth),
        )
        finished_dfs.append(pieces.join(oversized_buckets, "bucket", "left_anti"))
        pieces = _materialize_pieces(
            pieces.join(oversized_buckets, "bucket", "left_semi"), subpieces
        )
        core_words += growth
    return reduce(DataFrame.unionByName, finished_dfs, pieces)


def _assign_window_owners(buckets: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Assign each window of each piece the minimum ``owner`` among all identical windows."""
    words = pc.split_pattern(buckets["packed"], " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    piece_indices, window_offsets = ragged_indices(
        pc.list_value_length(words).to_numpy() - window + 1
    )
    encoded_windows = sliding_window_view(word_ids, window)[
        words.offsets.to_numpy()[piece_indices] + window_offsets
    ]
    window_keys = encoded_windows.view(f"S{window * word_ids.itemsize}").ravel()
    order = np.argsort(window_keys)
    boundaries = run_boundaries(window_keys[order])
    owners = buckets["owner"].to_numpy()[piece_indices]
    owners[order] = np.repeat(
        np.minimum.reduceat(owners[order], boundaries[:-1]), np.diff(boundaries)
    )
    return pa.record_batch(
        {
            "digest": buckets["digest"],
            "owners": to_list_array(piece_indices, len(buckets), pa.array(owners)),
        }
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, minimiser: int, bucket_pieces: int
) -> DataFrame:
    """Return the word ``spans`` that duplicate windows of earlier documents, for each document that has any."""
    pieces = _split_oversized_buckets(
        _find_shared_pieces(docs, window, minimiser), window, minimiser, bucket_pieces
    )
    distinct_pieces = pieces.groupBy("bucket", "digest", "packed").agg(
        F.min("document.doc_id").alias("owner")
    )
    assign_owners = partial(_assign_window_owners, window=window)
    window_owners = map_groups(
        distinct_pieces,
        "bucket",
        "packed",
        assign_owners,
        "digest binary, owners array<long>",
    )

    # A piece has at most ``window`` windows, so its duplicate windows cover one contiguous span.
    duplicate_starts = F.transform(
        "owners",
        lambda owner, i: F.when(owner < F.col("document.doc_id"), F.col("start") + i),
    )
    span = bind_once(
        duplicate_starts,
        lambda starts: span_of(F.array_min(starts), F.array_max(starts) + window),
    )
    duplicate_pieces = pieces.join(window_owners, "digest").filter(
        F.array_min("owners") < F.col("document.doc_id")
    )
    return duplicate_pieces.groupBy("document").agg(
        merge_spans(F.collect_set(span)).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove disjoint word spans from a text, preserving the whitespace after each remaining word."""

    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "")

    return bind_once(
        F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}\s*"), 0),
        join_remaining_words,
    )


def dedup_substrings(
    docs: DataFrame,
    window_words: int = 50,
    minimiser_words: int = 12,
    bucket_pieces: int = 1000,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``text``, ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is part of a window of ``window_words`` words that also occurs in a document with a smaller
    ``doc_id``. Windows are compared on the original input, ignoring whitespace between words. Spans are zero-based,
    half-open word ranges ``[start, end)``. ``minimiser_words`` and ``bucket_pieces`` only affect performance.

    - Null texts stay null and have no words. Texts shorter than a window are unchanged; long ones are not truncated.
    - Rows sharing a ``doc_id`` are not deduplicated against each other, so duplicate rows each get the same result.
    - Rows with a null ``doc_id`` are returned unchanged and do not affect other rows.
    - Empty input produces an empty result. Other columns are ignored.
    """
    if not 0 < minimiser_words <= window_words:
        raise ValueError("a minimiser must have from one word to a whole window")
    docs = docs.select("doc_id", "text")
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    find_spans = partial(
        _find_duplicate_spans,
        docs_with_id,
        window_words,
        minimiser_words,
        bucket_pieces,
    )
    duplicate_spans = materialize_outcome(docs.sparkSession, find_spans)
    text = F.col("text")
    spans = F.coalesce("spans", F.array())
    return join_document_results(docs, duplicate_spans).select(
        "doc_id",
        F.when(F.size(spans) > 0, _remove_spans(text, spans))
        .otherwise(text)
        .alias("text"),
        word_count(text).alias("n_words"),
        count_span_words(spans).alias("n_removed"),
        spans.alias("removed_spans"),
    )
