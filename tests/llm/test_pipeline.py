"""Tests for the corpus pipeline, using a corpus seeded with test cases for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from radiofleet.llm.tables import read_corpus_table
from radiofleet.sources.scratch import materialize
from radiofleet.sources.tables import table_path
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

QUESTION = generate_text("question", 40)


def write_data_folder(spark, folder, rows):
    documents(spark, rows).write.parquet(table_path(str(folder), "documents"))
    items = documents(spark, [(1, QUESTION)]).withColumnRenamed("doc_id", "item_id")
    items.write.parquet(table_path(str(folder), "benchmark"))
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (
            doc_id,
            generate_text(f"clean {doc_id}", 2000),
            "en",
            ["a", "b", None][doc_id % 3],
        )
        for doc_id in range(60)
    ]
    unknown_language = [
        (100, None),
        (101, ""),
        (102, "12 34"),
        (103, "жшяю яюжш", None),
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1]),
        (201, f"{clean[2][1]} kalo"),
        (None, clean[3][1]),
    ]
    rows = [
        *clean,
        (60, edge_case_texts()[-1], None, "a"),
        *unknown_language,
        *duplicates,
        (300, f"{generate_text(1, 99)} {QUESTION}"),
    ]
    folder, docs, ids_by_stage = (
        write_data_folder(spark, tmp_path, []),
        with_conflicting_columns(documents(spark, rows)),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == Counter([*range(61), 0, 200, 201, None, 300])
    assert ids_by_stage["near_duplicates"] == Counter([*range(61), 300])
    assert ids_by_stage["decontamination"] == Counter(range(61))
    low_weight_count, mid_weight_count, high_weight_count = (
        sum(ids_by_stage["mixing"][doc_id] for doc_id in range(offset, 60, 3))
        for offset in range(3)
    )
    assert (
        low_weight_count < 20 < mid_weight_count < high_weight_count
        and max(ids_by_stage["mixing"].values()) == 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert {row.shard for row in docs.select("shard").collect()} == set(range(8))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4, 5, 6, 7, 7, 7, None]),
        ("near_duplicates", [0, 1, 2, 3, 4, 5, 6, 7, 7]),
        ("decontamination", [0, 1, 2, 3, 4, 5, 6, 7, 7, None]),
        ("mixing", [3, 4, 5, 6, 7, 7, None]),
        ("sharding", [0, 1, 2, 3, 4, 5, 6, 7, 7, 7, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    rows = [
        *enumerate(edge_case_texts()),
        (7, "said twice"),
        (7, "said twice"),
        (7, QUESTION),
        (None, "said twice"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None, None) for row in rows])
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_data_folder(spark, tmp_path, [])
    )
    actual_rows = result.collect()
    assert Counter(row.doc_id for row in actual_rows) == Counter(kept)
    assert all(
        (row.doc_id, row.text) in rows and row.verdict == "extra" for row in actual_rows
    )
    assert name == "sharding" or result.columns == docs.columns


def test_language_stage_corrects_labels_and_drops_unsupported_languages(
    spark, large_dir
):
    docs = read_corpus_table(spark, large_dir, "documents")
    german = docs.filter("lang = 'de' AND n_chars > 1000").first().text
    # Synthetic Italian and Finnish sentences.
    italian = "Ieri sera siamo andati a cena in un piccolo ristorante vicino alla stazione, poi lungo il fiume."
    finnish = "Eilen illalla kävimme syömässä pienessä ravintolassa aseman lähellä ja kävelimme joen rantaa pitkin."
    injected_rows = [
        (-1, german, "en"),
        (-2, german, None),
        (-3, italian, "es"),
        (-4, finnish, None),
    ]
    result = corpus_pipeline.identify_languages(
        spark, docs.unionByName(documents(spark, injected_rows)), large_dir
    )
    languages = dict(result.select("doc_id", "lang").collect())
    assert [languages.get(row[0]) for row in injected_rows] == ["de", "de", None, None]
    assert len(languages) > 0.999 * docs.count()


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    sharded = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert sharded.isEmpty()
    assert sharded.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "curve_index",
        "shard",
        "slot",
    ]
