"""Corpus tables, each stored as a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.sources.tables import table_path

# Required columns for each table.
CORPUS_TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and validate a corpus table, keeping extra columns so that corpus metadata propagates to the shards."""
    df = spark.read.parquet(table_path(data_dir, table))
    if missing := [name for name in CORPUS_TABLES[table] if name not in df.columns]:
        raise ValueError(f"the table {table} lacks the columns {missing}")
    return df
