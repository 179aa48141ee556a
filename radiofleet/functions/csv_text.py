"""Strict parsing of CSV lines and fields.

Spark's CSV reader applies one header to all files and does not report the field count of a line. Capture
files have varying schemas and contain truncated lines, so they are read as text and parsed with these helpers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiofleet.functions.numeric import finite_or_null, null_if_empty

# Matches a quoted or unquoted field after a comma. An unterminated quote consumes the rest of the line.
_FIELD_PATTERN = r',( *"(?:[^"]++|"")*+"?[^,]*|[^,]*)'
_QUOTED_PATTERN = r'\A *"((?:[^"]++|"")*+)"?'
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, _QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(F.ltrim(field).startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index with spaces trimmed, or null if it is empty or missing."""
    return null_if_empty(F.trim(F.get(fields, index)))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, or return null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def cast_field(text: Column, sql_type: str) -> Column:
    """Cast a field to ``sql_type``, or return null if invalid. Integer types accept whole decimals like ``1500.0``."""
    if sql_type == "TIMESTAMP_NTZ":
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(sql_type))
    if sql_type == "BOOLEAN":
        return F.when(text.isin("True", "False"), text == "True")
    if sql_type == "DOUBLE":
        return to_number(text)
    if sql_type in ("INT", "BIGINT"):
        decimal_value = text.try_cast("decimal(38, 19)")
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (decimal_value % 1 == 0),
            decimal_value.try_cast(sql_type),
        )
    return text
