"""Column expressions for text processing and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_TYPE = "struct<doc_id: long, version: long>"
DOCUMENT_FIELD = f"document {_DOCUMENT_TYPE}"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    # Splitting on a single fixed character is several times faster than matching every word with a regex.
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("long")


def indices(count: Column) -> Column:
    """Return the array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inside a lambda it would be evaluated per element."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def document_key(*extra_cols: str) -> Column:
    """Build the ``document`` key from the ID and a text hash, which distinguishes rows with null or duplicate IDs."""
    # Match the stored key's type exactly so that joins need no cast and can reuse a shuffle on the key.
    return (
        F.struct("doc_id", F.xxhash64("text", *extra_cols))
        .cast(_DOCUMENT_TYPE)
        .alias("document")
    )


def distinct_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``row`` struct per ``document``. Deduplicates map-side, and a join on the key reuses the shuffle."""
    return docs.select(
        document_key(*extra_cols), F.struct("*").alias("row")
    ).dropDuplicates(["document"])


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``document``."""
    return docs.select(document_key(), "text").dropDuplicates(["document"])


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join each row's ``doc_id`` and ``text`` to the results for its ``document``.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.select(document_key(), "doc_id", "text").join(
        results.hint("shuffle_hash"), "document", "left"
    )
