"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are stored with one bit
per language in each slot, so the bitwise AND of an n-gram's slots gives the bitmask of all languages that contain it.
A text's matches are counted per language, and each count is corrected for the expected false positive rate of that
language's filter.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.llm.batches import map_text_batches, run_boundaries, apply_text_kernel
from radiofleet.llm.tokens import ngram_hashes
from radiofleet.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 4)
N_PROBES = 3
# Bloom filter slots per n-gram of the language with the most n-grams, subject to the memory budget.
SLOTS_PER_NGRAM = 16
MAX_FILTER_BYTES = 1 << 28
# A language's low score is this quantile of the scores of its own texts.
LOW_TAIL_QUANTILE = 0.05

_MIN_SLOT_BITS = 16
_PROBE_BITS = 31
_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for each n-gram length. N-grams spanning two texts get row index ``len(texts)``.

    Letters are lowercased, each text is padded with a space at both ends, and runs of non-letters collapse to one space.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points)).tolist()
    char_map = np.zeros(alphabet[-1] + 1, np.uint32)
    char_map[alphabet] = [
        ord(chr(code).lower()[0]) if chr(code).isalpha() else _SPACE
        for code in alphabet
    ]
    normalized = char_map.take(code_points)

    starts = np.cumsum([0, *map(len, padded[:-1])])
    is_letter = normalized != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    characters = normalized[keep_mask].astype(np.uint64)
    ends = np.cumsum(lengths)
    for length in NGRAM_LENGTHS:
        hashes = ngram_hashes(characters, length)
        rows = np.repeat(np.arange(len(texts)), lengths)
        rows[np.maximum(ends[:, None] - np.arange(1, length), 0)] = len(texts)
        yield rows[: len(hashes)], hashes.view(np.int64)


def _count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    split_ids = batch["half"].to_numpy()
    count_batches = []
    for split_id in np.unique(split_ids):
        texts = batch["text"].filter(split_ids == split_id)
        ngrams = np.sort(
            np.concatenate(
                [hashes[rows < len(texts)] for rows, hashes in _hash_char_ngrams(texts)]
            )
        )
        boundaries = run_boundaries(ngrams)
        labels = np.full(len(boundaries) - 1, split_id)
        count_batches.append(
            pa.record_batch(
                {
                    "half": labels,
                    "gram": ngrams[boundaries[:-1]],
                    "count": np.diff(boundaries),
                }
            )
        )
    return pa.concat_batches(count_batches)


def _ngram_match_rates(
    batch: pa.RecordBatch, filters: Broadcast, fp_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram match rate per language, and against any language (NaN if it has no n-grams)."""
    planes = filters.value
    mask_counts = np.zeros((len(planes), len(batch), 256))
    n_unknown = np.zeros(len(batch))
    for rows, hashes in _hash_char_ngrams(batch["text"]):
        slots = [
            (hashes + probe * (hashes >> _PROBE_BITS)) & (planes.shape[1] - 1)
            for probe in range(N_PROBES)
        ]
        any_match = np.zeros(len(rows), np.uint8)
        for plane, counts in zip(planes, mask_counts):
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            counts += np.bincount(rows * 256 + masks, minlength=counts.size)[
                : counts.size
            ].reshape(counts.shape)
            any_match |= masks
        n_unknown += np.bincount(rows[any_match == 0], minlength=len(batch))[
            : len(batch)
        ]

    def correct_false_positives(
        observed_rate: np.ndarray, fp_rate: np.ndarray
    ) -> np.ndarray:
        return np.clip(
            (observed_rate - fp_rate) / np.maximum(1 - fp_rate, np.finfo(float).eps),
            0,
            1,
        )

    n_ngrams = mask_counts[0].sum(axis=1)
    scores = correct_false_positives(
        np.hstack(mask_counts @ _BITS_OF_BYTE) / np.maximum(n_ngrams, 1)[:, None],
        fp_rates,
    )
    coverage = correct_false_positives(
        1 - n_unknown / np.maximum(n_ngrams, 1), 1 - np.prod(1 - fp_rates)
    )
    return scores, np.where(n_ngrams > 0, coverage, np.nan)


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted model: sorted ``languages``, their Bloom ``filters`` (eight per byte plane) and false positive rates."""

    languages: list[str]
    filters: Broadcast
    false_positive_rates: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang``, its n-gram match rate as ``score``, and ``has_letters``.

        The result depends only on the full text, so duplicate rows get the same prediction regardless of other columns.
        Null texts and texts without letters return ``und`` with score 0, as do all texts if the model has no languages.
        Ties are broken by language name in code point order.
        """
        return apply_text_kernel(
            self._identify, "lang string, score double, has_letters boolean", text
        )

    def low_scores(self, docs: DataFrame) -> dict[str, float]:
        """Return each language's ``LOW_TAIL_QUANTILE`` score over all of its correctly identified texts.

        Scripts with thousands of characters have mostly rare n-grams, so even their clean texts score low. Scores are
        rounded to three decimals, which bounds each language's aggregation buffer at 1,001 values for any input size.
        """
        predictions_df = _filter_labelled(docs).select(
            "lang", self.identify(F.col("text")).alias("verdict")
        )
        score_if_correct = F.when(
            F.col("verdict.lang") == F.col("lang"), F.round("verdict.score", 3)
        )
        return dict(
            predictions_df.groupBy("lang")
            .agg(F.percentile(score_if_correct, LOW_TAIL_QUANTILE).alias("low"))
            .dropna()
            .collect()
        )

    def keep_identified(
        self, docs: DataFrame, low_scores: Mapping[str, float], leniency: float = 0.7
    ) -> DataFrame:
        """Keep rows whose full text is in the fitted languages, and set ``lang`` to the predicted language.

        A text must score at least ``leniency`` times the low score of its predicted language. A mixed-language text is
        also kept if the fraction of its n-grams found in any language reaches that low score. A language missing from
        ``low_scores`` accepts every text assigned to it. If the model has no languages, rows containing a letter are
        returned unchanged.
        """
        thresholds = np.array(
            [low_scores.get(language, 0.0) for language in self.languages] or [0.0]
        )
        prediction = apply_text_kernel(
            partial(self._accept, thresholds, leniency),
            "lang string, accepted boolean",
            F.col("text"),
        )
        # The explode acts as an optimizer barrier, so predicate pushdown does not score the text a second time.
        predictions_df = docs.select(
            F.struct("*").alias("row"),
            F.explode_outer(F.array(prediction)).alias("verdict"),
        )
        relabelled = F.col("row").withField(
            "lang", F.coalesce("verdict.lang", "row.lang")
        )
        return (
            predictions_df.filter("verdict.accepted")
            .select(relabelled.alias("row"))
            .select("row.*")
        )

    def _identify(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, coverage = _ngram_match_rates(
            batch, self.filters, self.false_positive_rates
        )
        best_index = np.where(
            np.isnan(coverage), len(self.languages), scores.argmax(axis=1)
        )
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.record_batch(
            {
                "lang": predicted_langs,
                "score": scores.max(axis=1),
                "has_letters": ~np.isnan(coverage),
            }
        )

    def _accept(
        self, thresholds: np.ndarray, leniency: float, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        scores, coverage = _ngram_match_rates(
            batch, self.filters, self.false_positive_rates
        )
        best_index = scores.argmax(axis=1)
        accepted = ~np.isnan(coverage) & (
            (scores.max(axis=1) >= leniency * thresholds[best_index])
            | (coverage >= thresholds[best_index])
        )
        predicted_langs = pa.array(self.languages or [None], pa.string()).take(
            best_index
        )
        return pa.record_batch({"lang": predicted_langs, "accepted": accepted})


def _filter_labelled(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )


def _select_training_texts(
    docs: DataFrame, documents_per_language: int | None
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages, and the training ``text`` rows with their language index as ``language``."""
    labelled_df = _filter_labelled(docs)
    doc_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    language_index = (
        F.array_position(F.lit(list(doc_counts)).cast("array<string>"), F.col("lang"))
        - 1
    ).cast("int")
    if documents_per_language is not None:
        doc_count = F.get(
            F.lit(list(doc_counts.values())).cast("array<long>"), language_index
        )
        labelled_df = labelled_df.filter(
            F.pmod(F.xxhash64("doc_id", "text"), doc_count) < documents_per_language
        )
    return list(doc_counts), labelled_df.select(
        language_index.alias("language"), F.make_valid_utf8("text").alias("text")
    )


def _build_filter_planes(
    ngrams_df: DataFrame, n_languages: int, max_bytes: int
) -> np.ndarray:
    """Set each language's bit in the slots of its n-grams. Collects at most one row per filter byte to the driver."""
    n_planes = max(-(-n_languages // 8), 1)
    max_ngrams = (
        ngrams_df.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    )
    target_slot_bits = max((max_ngrams * SLOTS_PER_NGRAM).bit_length(), _MIN_SLOT_BITS)
    n_slots = 1 << min(
        target_slot_bits, max(max_bytes // n_planes, 1).bit_length() - 1, _PROBE_BITS
    )

    first_slot, stride = (
        F.shiftright("gram", shift).bitwiseAND(n_slots - 1)
        for shift in (0, _PROBE_BITS)
    )
    slots = F.array(
        *((first_slot + probe * stride) % n_slots for probe in range(N_PROBES))
    )
    byte_offset = (
        F.shiftright("language", 3).cast("long") * n_slots + F.col("slot")
    ).alias("byte")
    mask = (
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("language") % 8))
        .cast("short")
        .alias("mask")
    )
    nonzero_bytes = (
        ngrams_df.withColumn("slot", F.explode(slots))
        .groupBy(byte_offset)
        .agg(mask)
        .toArrow()
    )
    planes = np.zeros((n_planes, n_slots), np.uint8)
    planes.ravel()[nonzero_bytes["byte"].to_numpy()] = nonzero_bytes["mask"].to_numpy()
    return planes


def fit_language_filters(
    docs: DataFrame,
    documents_per_language: int | None = None,
    min_ratio: float = 0.2,
    max_bytes: int = MAX_FILTER_BYTES,
) -> LanguageFilters:
    """Fit Bloom filters on ``text`` and ``lang``, optionally sampling about ``documents_per_language`` rows each.

    Sampling uses a hash of ``doc_id`` and ``text``. Texts are never truncated. Each language's texts are hash-split
    into two halves, and an n-gram is kept only if it occurs in both, so that a text cannot match on n-grams unique to
    itself. An n-gram must also be at least ``min_ratio`` times as frequent in the language as in any other, which
    excludes quoted foreign passages. The filters are sized for the retained n-grams and support any number of
    languages. If they would exceed ``max_bytes``, their size is capped, all n-grams are still inserted, and scores are
    corrected for the higher false positive rate.

    Rows with a null ``lang`` or without letters are skipped, duplicate rows are each counted, and empty input produces
    a model with no languages. Other columns are ignored.
    """
    languages, texts = _select_training_texts(docs, documents_per_language)
    split_id = (2 * F.col("language") + F.pmod(F.xxhash64("text"), F.lit(2))).cast(
        "int"
    )
    with scratch_scope():
        partial_counts_df = map_text_batches(
            texts.select(split_id.alias("half"), "text"),
            _count_ngrams,
            "half int, gram long, count long",
        )
        by_ngram = partial_counts_df.groupBy(
            F.shiftright("half", 1).alias("language"), "gram"
        )
        counts_df = materialize(
            by_ngram.agg(
                F.sum("count").alias("count"), F.expr("bit_or(1 + half % 2) AS halves")
            )
        )
        totals_df = counts_df.groupBy("language").agg(
            F.sum("count").alias("total"), F.bit_or("halves").alias("all_halves")
        )
        frequency = F.col("count") / F.col("total")
        in_all_splits_df = counts_df.join(materialize(totals_df), "language").filter(
            "halves = all_halves"
        )
        ratios_df = in_all_splits_df.withColumn(
            "ratio", frequency / F.max(frequency).over(Window.partitionBy("gram"))
        )
        planes = _build_filter_planes(
            materialize(ratios_df.filter(F.col("ratio") >= min_ratio)),
            len(languages),
            max_bytes,
        )

    bits_set = np.array(
        [np.count_nonzero(plane & (1 << bit)) for plane in planes for bit in range(8)]
    )
    fp_rates = (bits_set / (planes.shape[1] + 1)) ** N_PROBES
    return LanguageFilters(
        languages, docs.sparkSession.sparkContext.broadcast(planes), fp_rates
    )
