"""Quality rules: reject documents whose text statistics are outliers for their language and source."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.columns import WORD_PATTERN, indices, bind_once, split_words
from radiofleet.llm.covariance import chi_square_quantile, with_robust_distances
from radiofleet.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3

# Each entry is (numerator column, denominator column, floor on the spread of the arcsine square root of the ratio).
# Most texts have no symbols or duplicate lines, so without a floor a single occurrence would make an outlier.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_non_letters", "word_chars", 0.08),
    ("n_repeat_words", "n_words", 0.15),
    ("n_dup_lines", "n_lines", 0.20),
)
# Floor on the spread of the log mean word length.
WORD_LENGTH_FLOOR = 0.08


def _window_words(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(REPEAT_WINDOW_WORDS)]


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that share their key with an adjacent element."""
    pair_starts = F.filter(
        indices(F.size(sorted_array) - 1),
        lambda i: key(sorted_array[i]) == key(sorted_array[i + 1]),
    )
    duplicate_indices = F.array_distinct(
        F.flatten(F.transform(pair_starts, lambda i: F.array(i, i + 1)))
    )
    return F.transform(duplicate_indices, lambda i: sorted_array[i])


def _hash_windows(words: Column) -> Column:
    """Return a sorted array with one long per word window: its hash in the high bits and its start in the low bits.

    Longs sort many times faster than strings.
    """

    def pack_window(start: Column) -> Column:
        return (
            F.shiftleft(F.hash(*_window_words(words, start)).cast("long"), 32) + start
        )

    return F.sort_array(
        F.transform(indices(F.size(words) - REPEAT_WINDOW_WORDS + 1), pack_window)
    )


def _count_repeated_words(words: Column, hashed_windows: Column) -> Column:
    """Count the words covered by repeated windows. Windows that share a hash are compared exactly."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 32) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_window_words(words, start)).alias("phrase"),
            start.alias("start"),
        )

    candidates = F.transform(
        _filter_duplicate_keys(hashed_windows, lambda packed: F.shiftright(packed, 32)),
        unpack_window,
    )
    duplicates = bind_once(
        F.sort_array(candidates),
        lambda sorted_windows: _filter_duplicate_keys(
            sorted_windows, lambda window: window["phrase"]
        ),
    )
    covered_indices = F.transform(
        duplicates["start"],
        lambda start: F.array(
            *(start + offset for offset in range(REPEAT_WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_indices)))


def text_statistics(docs: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, the ``group_by`` columns as the struct ``group``, and counts over each row's full text.

    ``word_chars`` counts the code points in words, and ``n_lines`` the lines that contain a word.
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    word trigram that occurs more than once in the text. All counts are 0 for a null text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    group = F.struct(*group_by) if group_by else F.lit(0)
    tokenized_df = (
        docs.select(
            "doc_id", group.alias("group"), F.coalesce(text, F.lit("")).alias("text")
        )
        .withColumns(
            {
                "words": split_words(text),
                "lines": F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        .withColumns(
            {
                "windows": _hash_windows(words),
                "marks": F.regexp_replace(text, r"[\s\p{Ll}]+", ""),
            }
        )
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("marks", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": F.length(F.regexp_replace("marks", r"\P{Lu}+", "")),
        "n_non_letters": F.length(F.regexp_replace("marks", r"[\p{L}\p{M}]+", "")),
    }
    return tokenized_df.select(
        "doc_id",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support_fraction: float = 0.75,
    confidence: float = 0.999,
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` counts, ``base_failed``, ``distance`` and ``kept`` for each row.

    A text fails the base rules if it is too short or too repetitive. Every other text gets a feature vector:
    its log mean word length and the arcsine square root of each ratio in ``RATIO_FEATURES``. It is kept unless its
    squared Mahalanobis distance from its group's minimum covariance determinant estimate exceeds the chi-square
    quantile at ``confidence``. The estimates use all such texts, and texts are read once and never shuffled.

    - Null and empty texts fail the base rules and have a null distance. Long texts are not truncated.
    - Null is a regular value in a ``group_by`` column, and a null ``doc_id`` is preserved.
    - Duplicate rows are all counted, and identical vectors within a group get the same result.
    - A small group relies mostly on its parent's estimate: a new source on its language, and a language on the corpus.
    - Empty input gives an empty result. Other columns are ignored.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    ratio_features = (
        F.asin(F.sqrt(F.col(numerator) / F.col(denominator)))
        for numerator, denominator, _ in RATIO_FEATURES
    )
    feature_vector = F.array(F.log(F.col("word_chars") / n_words), *ratio_features)
    features_df = text_statistics(docs, group_by).withColumns(
        {"base_failed": base_failed, "vector": F.when(~base_failed, feature_vector)}
    )

    floors = [WORD_LENGTH_FLOOR, *(floor for _, _, floor in RATIO_FEATURES)]
    max_distance = math.sqrt(chi_square_quantile(confidence, len(floors)))
    scored_df = with_robust_distances(
        materialize(features_df), floors, support_fraction, nesting=group_by
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)
    ).drop("group", "vector")
