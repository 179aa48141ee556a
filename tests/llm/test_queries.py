"""Tests for the built-in queries: parity of the exact queries with their SQL definitions, and schema variations."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from radiofleet.llm import queries
from radiofleet.llm.definitions import load_query_sql
from radiofleet.llm.tables import CORPUS_TABLES
from radiofleet.sources.tables import table_path
from tests.llm.brute_force import sha256
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.repeated_lines,
        queries.repeated_passages,
        queries.filter_interactions,
        queries.benchmark_search,
    ],
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = pa.table(connection.sql(load_query_sql(query.__name__)))
    actual = query(spark, sample_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_queries_accept_extra_columns_and_string_item_ids(spark, tmp_path):
    folder = str(tmp_path)
    passage = generate_text(0, 20)
    docs = with_conflicting_columns(
        documents(spark, [(1, passage), (2, None)])
    ).withColumn("held_out", F.lit("extra"))
    docs.write.parquet(table_path(folder, "documents"))
    items = spark.createDataFrame(
        [("q-9", passage), ("q-10", passage)], "item_id string, text string"
    )
    items.write.parquet(table_path(folder, "benchmark"))

    overlap = queries.benchmark_overlap(spark, folder).select("doc_id", "items_sha256")
    assert_same_rows(overlap, [(1, sha256("q-10,q-9")), (2, sha256(""))])
    assert_same_rows(
        queries.document_languages(spark, folder).select("doc_id", "lang_pred"),
        [(1, "en"), (2, "und")],
    )
    assert_same_rows(
        queries.curve_shards(spark, folder).select("doc_id", "size"),
        [(1, len(passage) + 1), (2, 1)],
    )
