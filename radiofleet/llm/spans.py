"""Word spans, represented as zero-based, half-open intervals ``[start, end)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiofleet.llm.columns import bind_once


def span_of(start: Column, end: Column) -> Column:
    """Build a span struct from its start and end offsets."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a minimal sorted array that covers the same words.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the previous end.
    """

    def merge_sorted(sorted_endpoints: Column) -> Column:
        starts = sorted_endpoints["start"]
        ends = sorted_endpoints["end"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span_of)

    return bind_once(
        span_of(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_sorted
    )


def count_span_words(spans: Column) -> Column:
    """Count the words covered by an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
