"""Tests for language identification filters on synthetic languages and held-out documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from radiofleet.llm.language import (
    NGRAM_LENGTHS,
    LOW_TAIL_QUANTILE,
    N_PROBES,
    LanguageFilters,
    fit_language_filters,
)
from radiofleet.llm.queries import document_languages
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, physical_plan

# Ten synthetic languages, so that the filters need more than one byte per slot.
ALPHABETS = [
    "bdae",
    "kgae",
    "mnio",
    "rsio",
    "tvuy",
    "éèçl",
    "βγαω",
    "жшяю",
    "山川水火",
    "pfao",
]


def generate_language_text(language_index, seed, n_words):
    letters = ALPHABETS[language_index]
    return generate_text(
        seed,
        n_words,
        [first + second for first in letters[:2] for second in letters[2:]],
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (doc_id, generate_language_text(doc_id % 10, doc_id, 60), f"l{doc_id % 10}")
        for doc_id in range(100)
    ]
    # A quoted foreign passage, unlabelled text and labelled rows without letters must not affect training.
    rows += [
        (200, generate_language_text(1, 0, 5), "l0"),
        (201, "qqq www", None),
        (202, None, "none"),
        (None, "123", "digits"),
        rows[0],
    ]
    return fit_language_filters(
        with_conflicting_columns(documents(spark, rows)), documents_per_language=9
    )


def collect_predictions(spark, filters, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", filters.identify(F.col("text"))
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    predictions = collect_predictions(
        spark,
        filters,
        [generate_language_text(language, "new", 8).upper() for language in range(10)],
    )
    assert (
        [prediction.lang for prediction in predictions]
        == filters.languages
        == [f"l{language}" for language in range(10)]
    )
    assert all(prediction.score > 0.9 for prediction in predictions)


def test_score_is_top_language_share_of_full_text(spark, filters):
    (prediction,) = collect_predictions(
        spark,
        filters,
        [
            f"{generate_language_text(0, 1, 20_000)} {generate_language_text(7, 2, 60_000)}"
        ],
    )
    assert prediction.lang == "l7" and prediction.score == pytest.approx(0.75, abs=0.02)


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark, filters
):
    predictions = collect_predictions(spark, filters, ["12 + 3 😀", *edge_case_texts()])
    assert predictions[:4] == [("und", 0.0, False)] * 4
    assert predictions[4] == ("l0", 0.0, True)
    assert all(
        prediction.lang in filters.languages and 0 <= prediction.score <= 1
        for prediction in predictions[5:]
    )


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark, filters):
    bit_planes = filters.filters.value.copy()
    fp_rates = filters.false_positive_rates.copy()
    bit_planes[0] |= np.random.default_rng(0).random(bit_planes.shape[1]) < 0.9
    fp_rates[0] = 0.9**N_PROBES
    saturated_filters = LanguageFilters(
        filters.languages, spark.sparkContext.broadcast(bit_planes), fp_rates
    )
    unknown_text = generate_text(
        0, 3000, [chr(0x4E00 + offset) * 2 for offset in range(300)]
    )
    (prediction,) = collect_predictions(
        spark,
        saturated_filters,
        [f"{generate_language_text(7, 0, 3000)} {unknown_text}"],
    )
    assert prediction.lang == "l7" and prediction.score < fp_rates[0]


def test_keep_identified_drops_unidentified_rows_and_sets_language(spark, filters):
    mixed_text = (
        f"{generate_language_text(6, 1, 40)} {generate_language_text(7, 1, 30)}"
    )
    expected = [(1, generate_language_text(3, 1, 9), "l3")] * 2 + [
        (None, generate_language_text(8, 1, 9), "l8"),
        (5, mixed_text, "l6"),
    ]
    unidentified_rows = [
        (2, None),
        (3, "42"),
        (4, "qqq www zzz"),
        (6, f"{generate_language_text(6, 1, 40)} {'qqq www ' * 20}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*(row[:2] for row in expected), *unidentified_rows])
    )
    low_scores = dict.fromkeys(filters.languages, 0.95)
    identified_df = filters.keep_identified(docs_df, low_scores)
    assert (
        identified_df.columns == docs_df.columns
        and physical_plan(identified_df).count(") ArrowEvalPython") == 1
    )
    assert_same_rows(identified_df.select("doc_id", "text", "lang"), expected)
    assert filters.keep_identified(documents(spark, []), low_scores).isEmpty()


def test_scores_match_exact_ngram_sets_for_hundreds_of_languages(spark):
    def extract_ngrams(text):
        return [
            ngram
            for length in NGRAM_LENGTHS
            for ngram in brute_force.ngrams(f" {text} ", length)
        ]

    alphabets = [
        [chr(0x4E00 + 2 * language + offset) for offset in range(3)]
        for language in range(520)
    ]
    rows = [
        (i, generate_text(0, 60, letters), f"l{i:03}")
        for i, letters in enumerate(alphabets)
    ]
    ngram_sets = [set(extract_ngrams(text)) for _, text, _ in rows]
    texts = [generate_text(1, 200, letters) for letters in alphabets[::47]]
    for text, prediction in zip(
        texts,
        collect_predictions(
            spark, fit_language_filters(documents(spark, rows), min_ratio=0), texts
        ),
    ):
        counts = Counter(extract_ngrams(text))
        shares = [
            sum(counts[ngram] for ngram in ngram_set) / counts.total()
            for ngram_set in ngram_sets
        ]
        assert prediction.lang == rows[np.argmax(shares)][
            2
        ] and prediction.score == pytest.approx(max(shares), abs=1e-3)


def test_filter_size_scales_with_ngram_count_and_size_cap_drops_no_ngrams(spark):
    text = generate_text(0, 20_000, [chr(0x4E00 + offset) for offset in range(3000)])
    docs_df = documents(
        spark, [(1, text, "large"), (2, generate_language_text(0, 0, 60), "small")]
    )
    default_filters = fit_language_filters(docs_df)
    capped_filters = fit_language_filters(docs_df, max_bytes=1 << 18)
    assert (
        default_filters.false_positive_rates.max()
        < 0.01
        < capped_filters.false_positive_rates.max()
    )
    assert (
        capped_filters.filters.value.nbytes
        == 1 << 18
        < default_filters.filters.value.nbytes
    )
    assert collect_predictions(spark, capped_filters, [text]) == [("large", 1.0, True)]


def test_keeps_language_with_large_alphabet_in_large_corpus(spark):
    # A synthetic script of 4,000 letters, where most n-grams are individually too rare to be added to a filter.
    rng = np.random.default_rng(0)
    words = [
        "".join(map(chr, 0x4E00 + rng.integers(4000, size=2))) for _ in range(30_000)
    ]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [
        "".join(row) for row in rng.choice(words, (400, 500), p=weights / weights.sum())
    ]
    clean_rows = [
        (i, text, "large" if i < 350 else None) for i, text in enumerate(texts)
    ]
    clean_rows += [
        (1000 + i, generate_language_text(0, i, 60), "small") for i in range(20)
    ]
    unknown_text = "".join(map(chr, 0x4E00 + rng.integers(4000, size=1000)))
    noisy_rows = [
        (2000, unknown_text, "large"),
        (2001, "qqq www zzz", None),
        (2002, f"{generate_language_text(0, 0, 20)}{' qw' * 160}", None),
    ]
    docs_df = documents(spark, clean_rows + noisy_rows)
    filters = fit_language_filters(docs_df)
    identified_df = filters.keep_identified(docs_df, filters.low_scores(docs_df))
    assert_same_rows(identified_df.select("doc_id"), [row[:1] for row in clean_rows])


def test_low_score_quantile_uses_all_labelled_texts(spark, filters):
    # The quantile lies between the last noisy text and the first clean one, so it shifts if any texts are skipped.
    clean_text = generate_language_text(0, 0, 8)
    texts = [f"{clean_text} qqq www zzz", clean_text]
    docs_df = documents(
        spark, [(doc_id, texts[doc_id >= 300], "l0") for doc_id in range(6000)]
    )
    scores = np.repeat(
        [
            round(prediction.score, 3)
            for prediction in collect_predictions(spark, filters, texts)
        ],
        [300, 5700],
    )
    assert filters.low_scores(docs_df) == {
        "l0": pytest.approx(np.quantile(scores, LOW_TAIL_QUANTILE))
    }


def test_trains_on_all_labelled_texts_of_large_language(spark):
    rare_words = [chr(0x4E00 + offset) * 3 for offset in range(40)]
    rare_rows = [
        (None, f"{word} {i}", "large") for word in rare_words for i in range(20)
    ]
    # Training keeps n-grams that occur in both hash splits of a language, so give each word exactly one text per split.
    split_df = documents(spark, rare_rows).selectExpr(
        "*", "left(text, 3) AS word", "pmod(xxhash64(text), 2) AS half"
    )
    common_df = documents(
        spark, [(doc_id, "ba de", "large") for doc_id in range(30_000)]
    )
    fitted_filters = fit_language_filters(
        common_df.union(
            split_df.dropDuplicates(["word", "half"]).select(*common_df.columns)
        )
    )
    assert collect_predictions(spark, fitted_filters, rare_words) == [
        ("large", 1.0, True)
    ] * len(rare_words)


def test_untrained_filters_predict_undetermined_and_keep_texts_with_letters(spark):
    untrained_filters = fit_language_filters(documents(spark, []))
    assert collect_predictions(spark, untrained_filters, ["words", None]) == [
        ("und", 0.0, True),
        ("und", 0.0, False),
    ]
    assert (
        untrained_filters.keep_identified(
            documents(spark, [(1, "words"), (2, "42")]), {}
        ).count()
        == 1
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
