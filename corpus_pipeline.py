"""Build training shards from raw documents: language filter, near-deduplication, decontamination, mixing, sharding.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage takes the session, the previous stage's output, and the data directory. All but the last preserve the
input schema, including any extra columns, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from radiofleet.llm.decontamination import drop_contaminated
from radiofleet.llm.jaccard_join import drop_near_duplicates
from radiofleet.llm.language import fit_language_filters
from radiofleet.llm.mixing import cycling_weights, mix_sources
from radiofleet.llm.sharding import assign_hilbert_shards, write_shards
from radiofleet.llm.tables import read_corpus_table
from radiofleet.session import build_session, entry_point
from radiofleet.sources.scratch import materialize_outcome


@entry_point
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language filters on the corpus labels, drop documents that match no language, and set ``lang`` on the rest.

    Texts that are null, empty or contain no letters are dropped. An incorrect or null ``lang`` is overwritten. Long
    texts are scored without truncation, ties resolve to the first language, and duplicate rows get the same result.
    """
    filters = fit_language_filters(docs)
    return filters.keep_identified(docs, filters.low_scores(docs))


@entry_point
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact and near duplicates.

    Null and empty texts are never treated as duplicates and are kept. Long texts are compared without truncation.
    Ties on the lowest id are broken by text hash, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


@entry_point
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept, and long texts are searched without truncation. Each row is evaluated on its own
    text, so duplicate rows are all kept or all dropped, and null or duplicate ids do not affect the result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@entry_point
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document that contains words up to three times, with source weights cycling through 1, 2 and 3.

    Null and empty texts are never sampled, and long texts are never truncated. A null source sorts last. Rows with
    the same id, text and source count as one document, and ties in the sampling order are broken by id.
    """
    return mix_sources(docs, cycling_weights(docs)).documents()


@entry_point
def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a Hilbert ``curve_index``, one of eight ``shard`` values, and a ``slot`` within that shard.

    Existing columns with those names are overwritten. Null, empty and long texts pass through unchanged, and nulls
    sort first. Ties on the curve index are broken by text and id; duplicate rows each get their own slot.
    """
    return assign_hilbert_shards(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


@entry_point
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_outcome(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
