"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from radiofleet.sources.tables import table_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document row group vector words lines size count position shard slot score verdict spans starts bucket path "
    "digest epoch weight target copies toxic language match folder _range _row part mask marks rows terms length item"
).split()


def generate_text(
    seed,
    n_words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ter",
        "un",
        "sa",
        "vo",
        "ri",
        "ne",
        "bu",
        "dex",
        "ol",
    ),
):
    """Generate a text of random words with one to four syllables each."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_texts():
    """Return texts that are null, empty, blank, very short, very long, or full of unusual characters."""
    multiline_text = "\n".join(
        generate_text(line_number, 10) for line_number in range(6000)
    )
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "één twee 三 😀\x00\x1f İß",
        "y" * 100_000,
        multiline_text,
    ]


def documents(spark, rows):
    """Build a multi-partition DataFrame from (id, text) tuples, optionally extended with a language and a source."""
    records = [
        {"lang": "en", "source": "web"} | dict(zip(SCHEMA.names, row)) for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    return df.repartition(3).withColumn("n_chars", F.length("text").cast("long"))


def with_conflicting_columns(docs):
    """Add extra columns whose names collide with the operators' internal columns."""
    return docs.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in docs.columns
        }
    )


def read_stored_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    arrow_table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def span_positions(spans):
    """Return the word positions covered by a list of spans."""
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]
