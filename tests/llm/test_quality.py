"""Tests for text statistics, robust covariance estimation and quality filtering."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from radiofleet.llm.covariance import (
    chi_square_quantile,
    consistency_factor,
    with_robust_distances,
)
from radiofleet.llm.quality import RATIO_FEATURES, WORD_LENGTH_FLOOR, evaluate_quality
from radiofleet.llm.queries import quality_outliers
from radiofleet.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def reference_mcd_distances(points, floor):
    """Compute reweighted MCD distances using concentration steps on exact subsets from multiple random starts."""
    n_features = points.shape[1]
    rng = np.random.default_rng(0)

    def fit(subset, support_fraction):
        scatter = consistency_factor(support_fraction, n_features) * np.cov(
            subset.T, bias=True
        ) + floor**2 * np.eye(n_features)
        centered = points - subset.mean(axis=0)
        return np.linalg.det(scatter), np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(scatter), centered
        )

    def run_concentration_steps(subset):
        for _ in range(12):
            determinant, squared_distances = fit(subset, 0.75)
            subset = points[np.argsort(squared_distances)[: int(0.75 * len(points))]]
        return determinant, squared_distances

    _, squared_distances = min(
        (
            run_concentration_steps(rng.permutation(points)[: n_features + 1])
            for _ in range(12)
        ),
        key=lambda candidate: candidate[0],
    )
    return np.sqrt(
        fit(points[squared_distances <= chi_square_quantile(0.975, n_features)], 0.975)[
            1
        ]
    )


def test_distances_match_reference_mcd_and_detect_outlier_cluster(spark):
    rng, groups = np.random.default_rng(1), {}
    for group, mixing_matrix in enumerate(
        [[[1, 0.9, 0], [0, 0.4, 0], [0, 0, 2]], [[3, 3, 1], [0, 1, 0], [0, 0, 1]]]
    ):
        points = rng.normal(size=(400, 3))
        points[:80] = 0.3 * points[:80] + [1, -8, 0]
        groups[group] = points @ np.array(mixing_matrix) + 10 * group
    rows = [
        {"group": group, "number": index, "vector": point.tolist()}
        for group, points in groups.items()
        for index, point in enumerate(points)
    ]
    result = with_robust_distances(
        materialize(spark.createDataFrame(pa.Table.from_pylist(rows))), [0.01] * 3
    ).toPandas()
    for group, points in groups.items():
        distances = (
            result[result["group"] == group]
            .sort_values("number")["distance"]
            .to_numpy()
        )
        assert distances == pytest.approx(
            reference_mcd_distances(points, 0.01), rel=0.05, abs=0.05
        )
        assert distances[:80].min() > distances[80:].max()


def test_edge_case_counts_are_exact_and_outliers_are_detected_per_group(spark):
    prose_rows = [(i, generate_text(i, 80), "en", "web") for i in range(30)]
    tabular_rows = [
        (100 + i, generate_text(i, 80).replace(" ", "| "), None, None)
        for i in range(30)
    ]
    # Synthetic, deliberately corrupted texts.
    corrupted_rows = [
        (200, tabular_rows[0][1], "en", "web"),
        (201, generate_text(1, 80).upper(), "en", "web"),
    ]
    repetitive_texts = [
        "a b c a b c a",
        "x\n \nx\n \ny\nx",
        "a a a a",
        f"{generate_text(0, 20)} " * 4,
    ]
    edge_case_rows = [
        (300 + i, text, "xx", "odd")
        for i, text in enumerate([*edge_case_texts(), *repetitive_texts])
    ]
    rows = [
        *prose_rows,
        *tabular_rows,
        *corrupted_rows,
        *edge_case_rows,
        prose_rows[0],
        (None, generate_text(5, 80), "en", "web"),
    ]

    result = materialize(
        evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        result.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *brute_force.quality_counts(row[1])) for row in rows],
    )
    long_text_id = 306
    expected_ids = [
        None,
        0,
        long_text_id,
        *(row[0] for row in prose_rows + tabular_rows),
    ]
    assert_same_rows(
        result.where("kept").select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert result.where("kept IS NULL OR base_failed != (distance IS NULL)").isEmpty()


def test_rejects_only_corrupted_text_in_small_sources(spark):
    rows = [(i, generate_text(i, 80), "en", "large") for i in range(150)]
    # Synthetic, deliberately corrupted text.
    corrupted_text = generate_text(0, 80).replace(" ", "###$$$%%%&&&*** ")
    rows += [
        (200, corrupted_text, "en", "alone"),
        (201, corrupted_text, "en", "trio"),
        (202, corrupted_text, None, "unlabelled"),
    ]
    rows += [
        (300 + i, generate_text(-i, 80), "en", source)
        for i, source in enumerate(["trio", "trio", "new"])
    ]
    assert_same_rows(
        evaluate_quality(documents(spark, rows)).where("NOT kept").select("doc_id"),
        [(200,), (201,), (202,)],
    )


def test_quality_filter_matches_reference_mcd(spark):
    rng = Random(0)
    # Synthetic texts. In 20% of them, a random fraction of the words is uppercased or suffixed with symbols.
    transforms = [str.upper, "{}#&".format, *[str] * 8] * 30
    texts = [
        " ".join(
            transform(word) if rng.random() < fraction else word
            for word in generate_text(i, 90).split()
        )
        for i, (transform, fraction) in enumerate(
            (transform, rng.random() ** 2) for transform in transforms
        )
    ]

    def extract_features(text):
        n_words, n_chars, n_symbols, _, n_repeated = brute_force.quality_counts(text)
        symbol_ratio = n_symbols / n_chars
        uppercase_ratio = sum(map(str.isupper, text)) / n_chars
        ratios = symbol_ratio, uppercase_ratio, symbol_ratio, n_repeated / n_words, 0
        return np.log(n_chars / n_words), *np.arcsin(np.sqrt(ratios))

    floors = np.array([WORD_LENGTH_FLOOR, *(floor for _, _, floor in RATIO_FEATURES)])
    relative_excess = (
        reference_mcd_distances(np.array(list(map(extract_features, texts))), floors)
        / np.sqrt(22.458)
        - 1
    )
    is_kept = (
        evaluate_quality(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .toPandas()["kept"]
        .to_numpy()
    )
    is_unambiguous = abs(relative_excess) > 0.03
    assert (
        is_unambiguous.mean() > 0.98
        and 20 < (~is_kept).sum() < 60
        and (is_kept == (relative_excess < 0))[is_unambiguous].all()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_quality_filter_agrees_with_sample_corpus_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in quality_outliers(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        counts = brute_force.quality_counts(text)
        assert results_by_id[doc_id][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
    labels = [
        row
        for row in read_stored_rows(sample_dir, "labels", "doc_id", "quality")
        if not results_by_id[row[0]].base_failed
    ]
    assert (
        np.mean(
            [
                results_by_id[doc_id].kept
                for doc_id, is_high_quality in labels
                if is_high_quality
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                results_by_id[doc_id].kept
                for doc_id, is_high_quality in labels
                if not is_high_quality
            ]
        )
        < 0.2
    )
