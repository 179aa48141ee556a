"""Tests for learning sentence-level toxicity scores from document labels. All insults are invented words."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from radiofleet.llm.queries import toxicity_scores
from radiofleet.llm.tokens import Words
from radiofleet.llm.toxicity import (
    CONTEXT_WORDS,
    FEATURE_SLOTS,
    ToxicityModel,
    fit_toxicity,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

INSULTS = ["zorgle", "fwibbet", "gr@xt"]


def make_labelled_corpus(spark):
    rng, rows, labels = Random(0), [], []
    for doc_id in range(300):
        sentences = [
            generate_text(f"{doc_id}/{sentence_index}", 8)
            for sentence_index in range(rng.randint(2, 12))
        ]
        if toxic := int(doc_id % 4 == 0):
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        rows.append((doc_id, ". ".join(sentences)))
        labels.append((doc_id, toxic))
    rows += [*enumerate(edge_case_texts(), 1000), rows[0], (None, "zorgle")]
    labels += [(doc_id, 0) for doc_id in range(1000, 1010)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (2, 7),
    ]
    return with_conflicting_columns(documents(spark, rows)), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_labelled_corpus(spark))


def collect_predictions(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.judge(F.col("text"))
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_offending_sentences_are_located_and_combined_by_noisy_or(spark, model):
    (prediction,) = collect_predictions(
        spark, model, ["İlo ka mi. You ZORGLE!\nTer un sa? Such fwibbets, all of é"]
    )
    flagged_sentences = [
        (sentence.number, sentence.text) for sentence in prediction.offending
    ]
    assert flagged_sentences == [(1, "You ZORGLE"), (3, "Such fwibbets, all of é")]
    non_toxic_probability = np.exp(-model.leak) * np.prod(
        [1 - sentence.score for sentence in prediction.offending]
    )
    assert prediction.score == pytest.approx(1 - non_toxic_probability)


def test_edge_case_texts_are_non_toxic_and_insult_at_end_of_long_text_is_detected(
    spark, model
):
    *non_toxic, toxic, duplicate = collect_predictions(
        spark, model, [*edge_case_texts(), *[f"{edge_case_texts()[-1]}\ngr@xt"] * 2]
    )
    assert all(
        0 <= prediction.score < 0.1 and not prediction.offending
        for prediction in non_toxic
    )
    assert (
        toxic == duplicate and toxic.score > 0.9 and toxic.offending[0].number == 6000
    )


def test_scores_match_reference_noisy_or_and_include_all_tied_sentences(spark):
    rng = Random(0)
    weights = {"ka": (6.0, 1.0), "lo": (1.5, 0.5), "mi": (0.0, 1.5)}
    feature_indices = (
        Words.of(pa.array(list(weights))).hashes().view(np.int64) % FEATURE_SLOTS
    )
    model = ToxicityModel(
        np.sort(feature_indices),
        np.array(list(weights.values()))[np.argsort(feature_indices)].T,
        leak=0.01,
    )
    texts = [
        ". ".join(generate_text(rng.random(), 9) for _ in range(n_sentences))
        for n_sentences in range(1, 40)
    ] + ["ka lo. lo ka"]

    predictions = collect_predictions(spark, model, texts)
    for text, prediction in zip(texts, predictions):
        sentence_features = [
            weights.keys() & sentence.split() for sentence in text.split(". ")
        ]
        weight_sums = np.array(
            [
                np.sum([weights[word] for word in words], axis=0)
                for words in sentence_features
                if words
            ]
        ).reshape(-1, 2)
        logits = (
            weight_sums
            + weight_sums.sum(axis=0) * CONTEXT_WORDS / (len(text.split()) + 20)
        ).max(axis=1) - 7
        assert prediction.score == pytest.approx(
            1 - math.exp(-0.01) * np.prod(1 / (1 + np.exp(logits)))
        )
        assert len(prediction.offending) == (logits >= 0).sum()
    assert [sentence.text for sentence in predictions[-1].offending] == [
        "ka lo",
        "lo ka",
    ]


def test_learns_toxic_bigram_of_non_toxic_words(spark):
    suffixes = ["snib wug", "wug snib", "snib", "wug"]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)}. {generate_text(-doc_id, 5)} {suffixes[doc_id % 4]}",
        )
        for doc_id in range(200)
    ]
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    predictions = collect_predictions(
        spark,
        fit_toxicity(documents(spark, rows), labels),
        [f"ka {suffix} lo" for suffix in suffixes],
    )
    assert [prediction.score > 0.5 for prediction in predictions] == [
        True,
        False,
        False,
        False,
    ]


def test_fits_model_with_small_sample_limits(spark):
    small_sample_model = fit_toxicity(
        *make_labelled_corpus(spark), documents_per_class=70, max_occurrences=250
    )
    assert [
        prediction.score > 0.5
        for prediction in collect_predictions(
            spark, small_sample_model, ["ka zorgle", "ka lo"]
        )
    ] == [True, False]


def test_predicts_non_toxic_without_both_classes_or_informative_features(spark):
    docs, labels = make_labelled_corpus(spark)
    untrained_model = fit_toxicity(documents(spark, []), labels)
    assert (
        collect_predictions(spark, untrained_model, ["zorgle", None]) == [(0.0, [])] * 2
    )
    assert collect_predictions(spark, untrained_model, []) == []
    (prediction,) = collect_predictions(
        spark, fit_toxicity(docs.withColumn("text", F.lit("same")), labels), ["same"]
    )
    assert prediction.score == pytest.approx(0.25, abs=0.02)


def test_held_out_precision_and_recall_on_large_corpus(spark, large_dir):
    scores_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()
    }
    labels = read_stored_rows(large_dir, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [
            (toxic, scores_by_id[doc_id].predicted)
            for doc_id, toxic in labels
            if scores_by_id[doc_id].held_out
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_true[y_pred == 1].mean() > 0.9
