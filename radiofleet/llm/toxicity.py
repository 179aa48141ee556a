"""Toxicity classification by multiple-instance learning: a document is a bag of sentences, toxic if any sentence is.

A sentence's score is a logistic function of its *cues*: the unigram, prefix and bigram features that are much more
frequent in toxic documents. Scores are combined by noisy-OR, with a leak term for toxicity that no cue explains.
Labels are document-level only, but maximising their likelihood also fits the sentence scores, which identify the
offending sentences. A sentence without cues scores 0, so length alone never makes a text toxic.

A weak cue is poor evidence in isolation but strong evidence in a text with high cue density. Weights are therefore
fitted for two context sizes, the sentence alone and with a share of the whole text's cues, and the higher score is used.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.batches import (
    to_list_array,
    map_text_batches,
    run_boundaries,
    to_struct_array,
    apply_text_kernel,
)
from radiofleet.llm.tokens import Words, ngram_hashes
from radiofleet.sources.scratch import materialize, scratch_scope

# Matches letters, digits, non-ASCII characters and the symbols that replace letters in obfuscated words.
TOKEN_PATTERN = r"[^\x00-\x23\x25-\x29\x2B-\x2F\x3A-\x3F\x5B-\x60\x7B-\x7F]+"
SENTENCE_TERMINATORS = b".!?\n"
# Prefix lengths in bytes. Prefix features let a cue generalise to other forms of the same word.
PREFIX_LENGTHS = range(4, 12)
# Size of the feature hashing space, which bounds the model size however many features are selected.
FEATURE_SLOTS = 1 << 26
# Context sizes: each sentence also receives the average cue weight of this many words of its text.
CONTEXT_WORDS = (0, 100)

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(SENTENCE_TERMINATORS))
_LOOKUP_MASK = (1 << 20) - 1
_SENTENCE_BIAS = -7.0
# Smoothing term that avoids overestimating the cue density of very short texts.
_PADDING_WORDS = 20
_FIT_STEPS = 300
_LEARNING_RATE = 0.2
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<number: int, score: double, text: string>>"
)


@dataclass(frozen=True)
class _Sentences:
    """Sentences of a batch of texts. Sentence ``i`` spans word indices ``first[i]:first[i + 1]``."""

    words: Words
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        words = Words.of(texts, TOKEN_PATTERN)
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(
                words.starts, np.flatnonzero(_IS_SENTENCE_TERMINATOR[words.data])
            )
        ] = True
        return cls(words, np.flatnonzero(is_sentence_start))

    def rows(self) -> np.ndarray:
        """Return the index of the text that each sentence belongs to."""
        return self.words.rows()[self.first[:-1]]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hashed feature ID of every unigram, bigram and word prefix."""
        sentence_ids = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        word_hashes = self.words.hashes()
        bigram_starts = np.flatnonzero(sentence_ids[1:] == sentence_ids[:-1])
        unigrams = (np.arange(len(sentence_ids)), word_hashes)
        bigrams = (bigram_starts, ngram_hashes(word_hashes, 2)[bigram_starts])
        word_indices, hashes = map(
            np.concatenate,
            zip(unigrams, bigrams, *map(self.words.beginnings, PREFIX_LENGTHS)),
        )
        return sentence_ids[word_indices], hashes.view(np.int64) & (FEATURE_SLOTS - 1)

    def occurrences(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) pairs, ordered by sentence. ``cues`` must be sorted."""
        sentence_ids, feature_ids = self.features()
        prefilter = np.zeros(_LOOKUP_MASK + 1, bool)
        prefilter[cues & _LOOKUP_MASK] = True
        candidates = np.flatnonzero(prefilter[feature_ids & _LOOKUP_MASK])
        cue_indices = np.searchsorted(cues[:-1], feature_ids[candidates])
        return np.divmod(
            np.unique(
                (sentence_ids[candidates] * len(cues) + cue_indices)[
                    cues[cue_indices] == feature_ids[candidates]
                ]
            ),
            len(cues),
        )


def _count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic and clean documents that contain each feature in the batch."""
    sentences = _Sentences.of(pc.utf8_lower(batch["text"]))
    sentence_ids, feature_ids = sentences.features()
    encoded = pa.array(feature_ids).dictionary_encode()
    pair_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(batch)
        + sentences.rows()[sentence_ids]
    )
    feature_codes, row_indices = np.divmod(
        pair_keys[run_boundaries(pair_keys)[:-1]], len(batch)
    )
    counts = np.bincount(
        2 * feature_codes + batch["toxic"].to_numpy()[row_indices],
        minlength=2 * len(encoded.dictionary),
    )
    return pa.record_batch(
        {"feature": encoded.dictionary, "clean": counts[0::2], "toxic": counts[1::2]}
    )


def _build_feature_bags(batch: pa.RecordBatch, cues: np.ndarray) -> pa.RecordBatch:
    sentences = _Sentences.of(pc.utf8_lower(batch["text"]))
    sentence_ids, cue_indices = sentences.occurrences(cues)
    occurrences = to_struct_array(
        opens=np.diff(sentence_ids, prepend=-1) > 0, cue=cue_indices.astype(np.int32)
    )
    with_word_counts = batch.drop_columns("text").append_column(
        "n_words", pa.array(sentences.words.counts())
    )
    return with_word_counts.append_column(
        "bag", to_list_array(sentences.rows()[sentence_ids], len(batch), occurrences)
    )


def _add_context(
    values: np.ndarray, texts: np.ndarray, n_words: np.ndarray, context_words: int
) -> np.ndarray:
    """Add a share of each text's total to its sentences' values. The map is symmetric, so it also backpropagates gradients."""
    context_weights = context_words / (n_words + _PADDING_WORDS)
    return values + (context_weights * np.bincount(texts, values, len(n_words)))[texts]


def _logits_to_hazards(logits: np.ndarray) -> np.ndarray:
    """Convert logits to hazards, ``-log(P(clean))``, which are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _hazards_to_probabilities(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature IDs (``cues``), their ``weights`` per context size and the baseline hazard (``leak``)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, text: Column, min_sentence_score: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` and its ``offending`` sentences, each with a zero-based index and score.

        The result depends only on the full text, so duplicate rows get the same result regardless of other columns.
        A null or empty text has no sentences and gets the minimum score, given by the leak term. All sentences that
        score at least ``min_sentence_score`` are listed in text order, including ties.
        """
        return apply_text_kernel(
            partial(self._judge, min_sentence_score=min_sentence_score),
            _PREDICTION_SCHEMA,
            text,
        )

    def _judge(
        self, batch: pa.RecordBatch, min_sentence_score: float
    ) -> pa.RecordBatch:
        sentences = _Sentences.of(pc.utf8_lower(batch["text"]))
        sentence_ids, cue_indices = sentences.occurrences(self.cues)
        matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
        row_indices = sentences.rows()
        context_logits = [
            _add_context(
                np.bincount(inverse, weights[cue_indices]),
                row_indices[matched_ids],
                sentences.words.counts(),
                context_words,
            )
            for weights, context_words in zip(self.weights, CONTEXT_WORDS)
        ]
        hazards = _logits_to_hazards(_SENTENCE_BIAS + np.max(context_logits, axis=0))
        scores = _hazards_to_probabilities(
            self.leak + np.bincount(row_indices[matched_ids], hazards, len(batch))
        )

        is_offending = _hazards_to_probabilities(hazards) >= min_sentence_score
        offending_ids = matched_ids[is_offending]
        original_words = Words.of(batch["text"], TOKEN_PATTERN)
        offending = to_struct_array(
            number=(
                offending_ids - np.searchsorted(row_indices, row_indices[offending_ids])
            ).astype(np.int32),
            score=_hazards_to_probabilities(hazards[is_offending]),
            text=original_words.passages(
                sentences.first[offending_ids], sentences.first[offending_ids + 1]
            ),
        )
        return pa.record_batch(
            {
                "score": scores,
                "offending": to_list_array(
                    row_indices[offending_ids], len(batch), offending
                ),
            }
        )


def _select_features(
    sample: DataFrame, n_clean: int, n_toxic: int, min_evidence: float
) -> np.ndarray:
    """Select all features that a G-test shows to be at least twice as frequent in toxic documents."""
    counts = map_text_batches(
        sample, _count_features, "feature long, clean long, toxic long"
    )
    clean, toxic = F.sum("clean"), F.sum("toxic")
    toxic_share = 2 * n_toxic / (2 * n_toxic + n_clean)

    def g_term(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / ((clean + toxic) * expected_share)),
        ).otherwise(0)

    g_statistic = F.when(
        toxic > (clean + toxic) * toxic_share,
        g_term(toxic, toxic_share) + g_term(clean, 1 - toxic_share),
    )
    cues = (
        counts.groupBy("feature")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= min_evidence)
    )
    return np.sort(cues.select("feature").toArrow()["feature"].to_numpy())


def _collect_bags(bags: DataFrame, max_occurrences: int) -> pa.Table:
    """Collect complete bags up to a total size of ``max_occurrences``, in a hash order independent of their labels."""
    sort_key = F.xxhash64("draw").alias("turn")
    sizes = (
        bags.groupBy(sort_key)
        .agg(F.sum(F.size("bag") + 1).alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    excluded_keys = sizes["turn"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_occurrences
    ]
    return (
        (bags.filter(sort_key < int(excluded_keys[0])) if len(excluded_keys) else bags)
        .toArrow()
        .sort_by("draw")
    )


def _maximise_likelihood(
    bags: pa.Table,
    n_cues: int,
    class_weights: np.ndarray,
    penalty: float,
    context_words: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and the leak term with Adam, using an L1 penalty to prune unneeded cues."""
    labels = bags["toxic"].to_numpy()
    bag_lists = bags["bag"].combine_chunks()
    is_sentence_start, cue_indices = (
        field.to_numpy(zero_copy_only=False) for field in bag_lists.flatten().flatten()
    )
    sentence_ids = np.cumsum(is_sentence_start) - 1
    bag_ids = bag_lists.value_parent_indices().to_numpy()[is_sentence_start]
    apply_context = partial(
        _add_context,
        texts=bag_ids,
        n_words=bags["n_words"].to_numpy(),
        context_words=context_words,
    )

    # The last parameter is the logit of the leak term.
    parameters = np.append(np.ones(n_cues), -3.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _FIT_STEPS + 1):
        hazards = _logits_to_hazards(
            _SENTENCE_BIAS
            + apply_context(np.bincount(sentence_ids, parameters[cue_indices]))
        )
        leak = _logits_to_hazards(parameters[-1])
        scores = _hazards_to_probabilities(
            leak + np.bincount(bag_ids, hazards, len(labels))
        )
        bag_grads = class_weights[labels] * (1 - labels / scores)
        cue_grads = (
            np.bincount(
                cue_indices,
                apply_context(bag_grads[bag_ids] * _hazards_to_probabilities(hazards))[
                    sentence_ids
                ],
                n_cues,
            )
            + penalty
        )
        gradient = np.append(
            cue_grads, bag_grads.sum() * _hazards_to_probabilities(leak)
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _FIT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-6)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(_logits_to_hazards(parameters[-1]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 10_000,
    max_occurrences: int = 2_000_000,
    min_evidence: float = 6.0,
    penalty: float = 0.8,
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``documents_per_class`` IDs per class are sampled by hash and reweighted to the original class
    proportions. Feature counting and selection run in Spark on the full texts, with no cap on the number of cues. Only
    cue occurrences are collected to the driver, in complete documents, up to ``max_occurrences`` in total.

    Null IDs and labels are ignored, an ID with both labels is treated as toxic, and ``docs`` is not deduplicated.
    Null and empty texts are empty bags. Unless both classes are present, every text scores 0.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    label = F.col("toxic")
    sample_key = F.xxhash64("doc_id").alias("draw")
    with scratch_scope():
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(F.max(label.cast("int")).alias("toxic"))
        )
        clean_df, toxic_df = (
            doc_labels.filter(label == value)
            .orderBy(sample_key)
            .limit(documents_per_class)
            for value in (0, 1)
        )
        sampled_docs = docs.select("doc_id", "text").join(
            F.broadcast(clean_df.union(toxic_df)), "doc_id"
        )
        sample = materialize(
            sampled_docs.select(
                sample_key, label, F.make_valid_utf8("text").alias("text")
            )
        )
        class_counts = [F.count_if(label == value) for value in (0, 1)]
        n_labelled, n_sampled = (
            np.array(df.agg(*class_counts).first()) for df in (doc_labels, sample)
        )
        if not n_sampled.all():
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros((len(CONTEXT_WORDS), 0)), 0.0
            )

        cues = _select_features(sample, *n_sampled.tolist(), min_evidence)
        schema = "draw long, toxic int, n_words long, bag array<struct<opens: boolean, cue: int>>"
        bags = _collect_bags(
            materialize(
                map_text_batches(
                    sample, partial(_build_feature_bags, cues=cues), schema
                )
            ),
            max_occurrences,
        )
    class_weights = n_labelled / n_sampled * n_sampled.sum() / n_labelled.sum()
    fits = (
        _maximise_likelihood(bags, len(cues), class_weights, penalty, context)
        for context in CONTEXT_WORDS
    )
    weights, leaks = map(np.array, zip(*fits))
    has_nonzero_weight = weights.any(axis=0)
    return ToxicityModel(
        cues[has_nonzero_weight], weights[:, has_nonzero_weight], float(leaks.min())
    )
