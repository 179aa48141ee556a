"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing fingerprints every run of ``guarantee`` consecutive words by its minimum-hash n-gram, so two texts that
share such a run also share its fingerprint. Training and benchmark fingerprints are joined, and each match is
extended to the surrounding benchmark windows and verified word by word.

The corpus is scanned once and full texts are never shuffled: a task emits a fingerprint and its few context words
only if it passes a fixed-size Bloom filter. A larger benchmark raises the false positive rate but not the final hits.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.batches import (
    to_list_array,
    map_text_batches,
    run_boundaries,
    to_struct_array,
)
from radiofleet.llm.columns import DOCUMENT_FIELD, document_key
from radiofleet.llm.spans import merge_spans, span_of, count_span_words
from radiofleet.llm.tokens import Words, ngram_hashes
from radiofleet.sources.scratch import materialize

# Matches digits, ASCII letters and all non-ASCII characters. A to Z must be lowercased first.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOOM_FILTER_BITS = 1 << 26

# ``lead`` is the number of words before the fingerprint's n-gram.
_WINDOWS_SCHEMA = "item_id string, guarantee int, fingerprint long, lead int, length int, passage string"
_SEEDS_SCHEMA = f"{DOCUMENT_FIELD}, n_words long, seeds array<struct<fingerprint: long, at: int, lead: int, passage: string>>"


def _ngram_length(guarantee: int) -> int:
    """Return an n-gram length long enough to make chance matches rare, but short enough for adjacent runs to share one."""
    return (3 * guarantee + 4) // 5


def _winnow(
    words: Words, hashes: np.ndarray, guarantee: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``guarantee`` words, return its start index and the start index and hash of its selected n-gram."""
    gram_hashes = ngram_hashes(hashes + np.uint64(guarantee), _ngram_length(guarantee))
    starts, gram_starts = words.minimisers(
        gram_hashes, _ngram_length(guarantee), guarantee
    )
    return starts, gram_starts, gram_hashes[gram_starts].view(np.int64)


def _fingerprint_item_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Fingerprint every benchmark window. A short item's guarantee is its length rounded down to a power of two."""
    words = Words.of(pc.ascii_lower(batch["text"]), PLAIN_WORD_PATTERN)
    hashes = words.hashes()
    rows = words.rows()
    lengths = np.minimum(words.counts(), window)
    guarantees = np.where(
        lengths == window, window, 1 << np.log2(np.maximum(lengths, 1)).astype(int)
    )
    output_batches = []
    for guarantee in np.unique(guarantees).tolist():
        starts, gram_starts, fingerprints = _winnow(words, hashes, guarantee)
        item_rows = rows[starts]
        is_valid = (guarantees[item_rows] == guarantee) & (
            starts + lengths[item_rows] <= words.first[item_rows + 1]
        )
        starts = starts[is_valid]
        item_rows = item_rows[is_valid]
        columns = {
            "item_id": batch["item_id"].take(item_rows),
            "guarantee": guarantees[item_rows].astype(np.int32),
            "fingerprint": fingerprints[is_valid],
            "lead": (gram_starts[is_valid] - starts).astype(np.int32),
            "length": lengths[item_rows].astype(np.int32),
            "passage": words.passages(starts, starts + lengths[item_rows]),
        }
        output_batches.append(pa.record_batch(columns))
    return pa.concat_batches(output_batches)


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter indexed by each fingerprint's low bits. Collects at most one row per 64 bits."""
    bit_index = F.col("fingerprint").bitwiseAND(BLOOM_FILTER_BITS - 1).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    blocks = (
        windows.groupBy(F.shiftright(bit_index, 6).alias("index"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[blocks["index"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _find_document_seeds(
    batch: pa.RecordBatch, window: int, guarantees: Sequence[int], sieve: Broadcast
) -> pa.RecordBatch:
    """Return each document's fingerprints that pass the Bloom filter ``sieve``, with the words their windows can cover."""
    words = Words.of(pc.ascii_lower(batch["text"]), PLAIN_WORD_PATTERN)
    hashes, seed_arrays = words.hashes(), []
    for guarantee in guarantees:
        starts, gram_starts, fingerprints = _winnow(words, hashes, guarantee)
        boundaries = run_boundaries(gram_starts)
        bit_index = fingerprints[boundaries[:-1]] & (BLOOM_FILTER_BITS - 1)
        passed = np.flatnonzero((sieve.value[bit_index >> 6] >> (bit_index & 63)) & 1)
        first = boundaries[passed]
        last = boundaries[passed + 1] - 1
        max_length = min(window, 2 * guarantee - 1)
        seed_arrays.append(
            np.stack(
                [
                    gram_starts[first],
                    fingerprints[first],
                    starts[first],
                    starts[last] + max_length,
                ]
            )
        )
    seed_matrix = np.concatenate(seed_arrays, axis=1)
    positions, fingerprints, starts, ends = seed_matrix[:, np.argsort(seed_matrix[0])]
    rows = words.rows()[positions]
    seeds = to_struct_array(
        fingerprint=fingerprints,
        at=(positions - words.first[rows]).astype(np.int32),
        lead=(positions - starts).astype(np.int32),
        passage=words.passages(starts, np.minimum(ends, words.first[rows + 1])),
    )
    seeds_by_document = to_list_array(rows, len(batch), seeds)
    return pa.record_batch(
        {
            "document": batch["document"],
            "n_words": words.counts(),
            "seeds": seeds_by_document,
        }
    )


def _extract_plain_words(passage: Column) -> Column:
    return F.regexp_extract_all(passage, F.lit(PLAIN_WORD_PATTERN), 0)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, min_hit_percent: int
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = materialize(
        map_text_batches(
            items, partial(_fingerprint_item_windows, window=window), _WINDOWS_SCHEMA
        )
    )
    guarantees = windows.agg(F.collect_set("guarantee")).first()[0] or [window]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows)
    )
    find_seeds = partial(
        _find_document_seeds, window=window, guarantees=guarantees, sieve=bloom_filter
    )
    doc_seeds = materialize(
        map_text_batches(docs.select(document_key(), "text"), find_seeds, _SEEDS_SCHEMA)
    )

    # Deduplicate so that a seed joins each (lead, length) once, no matter how many items share its fingerprint.
    window_shapes = materialize(
        windows.select("fingerprint", "lead", "length").distinct()
    )
    seed, length = F.col("seed"), F.col("length")
    offset = seed["lead"] - F.col("lead")
    start = seed["at"] - F.col("lead")
    candidates = (
        doc_seeds.select("document", F.explode("seeds").alias("seed"))
        .join(window_shapes, seed["fingerprint"] == F.col("fingerprint"))
        .select(
            "document",
            span_of(start, start + length).alias("span"),
            length,
            F.when(
                offset >= 0,
                F.slice(_extract_plain_words(seed["passage"]), offset + 1, length),
            ).alias("words"),
        )
    )
    window_words = windows.select(
        "item_id", length, _extract_plain_words(F.col("passage")).alias("words")
    )
    hits = (
        candidates.join(window_words, ["length", "words"])
        .groupBy("document")
        .agg(
            merge_spans(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    spans = F.coalesce("spans", F.array())
    n_hit = F.col("n_hit")
    return (
        doc_seeds.select("document", "n_words")
        .join(hits, "document", "left")
        .withColumns(
            {
                "n_hit": count_span_words(spans),
                "hit_spans": spans,
                "item_ids": F.coalesce("items", F.array()),
            }
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        )
        .drop("spans", "items")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans``, matched ``item_ids`` and ``contaminated`` per row.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. Matching ignores ASCII punctuation and ASCII case. Every word inside an occurrence
    of a window counts as a hit, with no false negatives. Item IDs are returned as sorted strings.

    - Null and empty texts have no words: such a document is clean and such an item matches nothing.
    - Long texts are not truncated. Duplicate rows and null ``doc_id`` values are preserved.
    - All items that share a window are listed, with IDs deduplicated. An item with a null ID matches but is not listed.
    - An empty corpus gives an empty result, and an empty benchmark flags nothing. Other columns are ignored.
    """
    overlaps = _find_overlaps(docs, benchmark, window_words, min_hit_percent)
    return overlaps.select("document.doc_id", *overlaps.drop("document").columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all input columns."""
    overlaps = _find_overlaps(docs, benchmark, window_words, min_hit_percent)
    flagged = materialize(overlaps.filter("contaminated").select("document").distinct())
    return docs.join(flagged, document_key() == flagged["document"], "left_anti")
