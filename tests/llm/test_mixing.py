"""Tests for source mixing: per-source targets, schedule fairness and document selection."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from radiofleet.llm.mixing import cycling_weights, mix_sources
from radiofleet.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

WEIGHTS = {"B": 1, "a": 2, "empty": 3, "hot": 1, "tiny": 2, "é": 3, None: 1}


def make_skewed_rows():
    rng = Random(0)
    sources = (
        ["hot"] * 300
        + ["B"] * 80
        + ["a"] * 60
        + ["tiny"] * 3
        + ["é"] * 50
        + [None] * 40
    )
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 30)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (1000, None, "en", "empty"), (1001, " ", "en", "hot")]


def test_sources_reach_capped_targets_and_stay_proportional_throughout_schedule(
    spark, uncoalesced
):
    rows, source_sizes = make_skewed_rows(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(brute_force.words(text))
    budget = source_sizes.total()
    targets = brute_force.targets(source_sizes, WEIGHTS, budget, 3)
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, cycling_weights(docs_df))

    usage = mix.usage().collect()
    assert len(usage) == len(rows) and all(row.taken <= 3 * row.size for row in usage)
    assert all(row.target == pytest.approx(targets[row.source]) for row in usage)
    assert all(row.source_size == source_sizes[row.source] for row in usage)
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=30
        )

    scheduled_sizes = Counter()
    for row in mix.schedule.orderBy("offset").collect():
        assert row.offset == scheduled_sizes.total()
        scheduled_sizes[row.source] += row.size
        assert all(
            abs(scheduled_sizes[source] - scheduled_sizes.total() * target / budget)
            <= 45
            for source, target in targets.items()
        )
    assert budget - 30 < scheduled_sizes.total() <= budget
    assert_same_rows(
        mix_sources(docs_df.repartition(7), cycling_weights(docs_df)).usage(), usage
    )


def test_schedule_matches_weighted_fair_queueing_of_shuffled_sources(spark):
    docs_df = documents(spark, make_skewed_rows())
    mix = mix_sources(docs_df, cycling_weights(docs_df), seed=7)
    shuffle_keys = F.array(
        *(F.xxhash64(F.lit(7), F.lit(epoch), "document") for epoch in range(3))
    ).alias("draws")
    size_rows = mix.sizes.select(
        "document.doc_id", "source", "size", shuffle_keys
    ).collect()
    source_sizes = Counter(
        {
            source: sum(row.size for row in size_rows if row.source == source)
            for source in WEIGHTS
        }
    )

    entries = []
    for source, target in brute_force.targets(
        source_sizes, WEIGHTS, source_sizes.total(), 3
    ).items():
        source_rows, scheduled_size = [
            row for row in size_rows if row.source == source and row.size
        ], 0
        for epoch, _, row in sorted(
            (epoch, row.draws[epoch], row) for epoch in range(3) for row in source_rows
        ):
            if scheduled_size < target:
                scheduled_size += row.size
                entries.append(
                    (round(scheduled_size / target, 12), row.doc_id, epoch, row.size)
                )
    end_offsets = accumulate(size for *_, size in sorted(entries))
    expected = [
        entry[:3]
        for entry, end_offset in zip(sorted(entries), end_offsets)
        if end_offset <= source_sizes.total()
    ]
    schedule = (
        mix.schedule.orderBy("offset")
        .select(F.round("finish", 12), "document.doc_id", "epoch")
        .collect()
    )
    assert_same_rows(schedule, expected)
    assert [entry[0] for entry in schedule] == sorted(entry[0] for entry in schedule)


def test_preserves_edge_case_rows_and_deduplicates_repeated_rows(spark):
    texts = edge_case_texts()
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (50, "said twice"),
        (50, "said twice"),
        (60, "left", "en", "unlisted"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights_df = spark.createDataFrame(
        [("web", 1.0), ("web", None), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs_df, weights_df, budget=10**9, max_epochs=2).documents()

    assert mixed_df.columns == docs_df.columns
    non_empty_rows = [row for row in rows[:-2] if brute_force.words(row[1])]
    assert_same_rows(mixed_df.select("doc_id", "text"), non_empty_rows * 2)


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    mix = mix_sources(docs_df, cycling_weights(docs_df))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_sample_corpus_mix_is_within_one_document_of_each_target(spark, sample_dir):
    for _, source_pdf in source_mix(spark, sample_dir).toPandas().groupby("source"):
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0])
            <= source_pdf["size"].max()
        )
