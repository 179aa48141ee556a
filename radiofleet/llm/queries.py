"""Predefined queries, each applying one operator to the full ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.llm.columns import split_words
from radiofleet.llm.decontamination import find_contamination
from radiofleet.llm.filter_audit import audit_filters, standard_rules
from radiofleet.llm.jaccard_join import find_similarity_classes
from radiofleet.llm.language import fit_language_filters
from radiofleet.llm.lexical_search import search
from radiofleet.llm.line_dedup import dedup_lines
from radiofleet.llm.mixing import cycling_weights, mix_sources
from radiofleet.llm.piece_coding import decode_documents, encode_documents
from radiofleet.llm.piece_model import read_piece_model
from radiofleet.llm.quality import evaluate_quality
from radiofleet.llm.sharding import assign_hilbert_shards
from radiofleet.llm.substring_dedup import dedup_substrings
from radiofleet.llm.tables import read_corpus_table
from radiofleet.llm.toxicity import fit_toxicity
from radiofleet.session import entry_point

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row belongs to the given fold, based on the CRC32 of ``doc_id``. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


@entry_point
def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that fail the base rules or are outliers for their language and source."""
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


@entry_point
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used from each document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, cycling_weights(docs)).usage()


@entry_point
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and the benchmark items that they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


@entry_point
def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards with equal row counts, clustered by language, source and length."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_hilbert_shards(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


@entry_point
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained on two thirds of the corpus with the rest held out."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, 3)
    )
    prediction = fit_language_filters(docs.filter("NOT held_out")).identify(
        F.col("text")
    )
    predictions_df = docs.select("doc_id", "held_out", prediction.alias("verdict"))
    return predictions_df.select(
        "doc_id", "held_out", F.col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


@entry_point
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and count its offending sentences, training on four fifths of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    prediction = fit_toxicity(docs, labels.filter(~_is_in_fold(0, 5))).judge(
        F.col("text")
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        F.size("verdict.offending").alias("n_offending"),
        F.get("verdict.offending", 0)["text"].alias("first_offending"),
    )


@entry_point
def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_similarity_classes(read_corpus_table(spark, data_dir, "documents"))


@entry_point
def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and return the SHA-256 of each remaining text."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


@entry_point
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and return the SHA-256 of the remaining words."""
    words_sha256 = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    deduplicated_df = dedup_substrings(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", words_sha256.alias("kept_sha256")
    )


@entry_point
def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text to SentencePiece ids with an EOS id, decode them back, and return the SHA-256 of both results.

    The model is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model = read_piece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    encoded_df = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), model, add_end=True
    )
    return decode_documents(encoded_df, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


@entry_point
def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what five filters remove in every ordering: standard rules A to D, and deduplication E."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return audit_filters(
        docs,
        dict(zip("ABCD", standard_rules().values())),
        "E",
        labels,
        label_conditions,
    ).steps(separator="")


@entry_point
def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return search(docs, benchmark)
