"""Audit document filter interactions: what each filter removes under every ordering, in one pass over the corpus.

Each document's failed filters are encoded as a bitmask, and documents are counted per (group, mask) *cell*. The
documents that pass a set of filters do not depend on filter order, so each group (the ``part`` column) has one *state*
of survivor counts per filter subset. Subsets are enumerated in Gray code order: each step toggles one filter, updates
each cell's active failure count, and subtracts or adds back the cells whose count changes from or to zero. Every
metric is derived from differences between two states.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations
from math import factorial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.llm.columns import split_words
from radiofleet.sources.scratch import materialize

# Column name for the total document count, reported alongside the per-mark counts.
DOCUMENTS_TALLY = "documents"

_MAX_CELLS_PER_BATCH = 1 << 18


def standard_rules() -> dict[str, Column]:
    """Return four common quality filters as failure conditions on the ``text`` and ``words`` columns."""
    text = F.col("text")
    n_words = F.size("words").cast("long")
    n_uppercase = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return {
        "short": n_words < 200,
        "repetitive": 100 * F.size(F.array_distinct("words")).cast("long")
        < 50 * n_words,
        "shouting": 100 * n_uppercase > 3 * F.length(text).cast("long"),
        "symbols": text.rlike("[#$%&*|]"),
    }


def count_subset_survivors(cells: np.ndarray) -> np.ndarray:
    """Convert counts indexed by (group, mask, tally) to survivor counts indexed by (group, filter subset, tally)."""
    masks = np.arange(cells.shape[1])
    states = np.empty_like(cells)
    active_failures = np.zeros_like(masks)
    subset = 0
    states[:, subset] = survivors = cells.sum(axis=1)
    for step in range(1, len(masks)):
        toggled_bit = step & -step
        subset ^= toggled_bit
        delta = 1 if subset & toggled_bit else -1
        was_passing = active_failures == 0
        active_failures[masks & toggled_bit > 0] += delta
        survivors -= delta * cells[:, was_passing != (active_failures == 0)].sum(axis=1)
        states[:, subset] = survivors
    return states


def _to_nested_list_array(values: np.ndarray) -> pa.Array:
    nested = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, length, dtype=np.int32), nested
        )
    return nested


def _count_survivors_per_part(
    batches: Iterator[pa.RecordBatch], n_filters: int, n_tallies: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_MAX_CELLS_PER_BATCH >> n_filters, 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        masks, counts = chunk["cells"].flatten().flatten()
        part_indices = np.repeat(np.arange(len(chunk)), chunk["cells"].value_lengths())
        cells = np.zeros((len(chunk), 1 << n_filters, n_tallies), np.int64)
        cells[part_indices, masks.to_numpy()] = (
            counts.flatten().to_numpy().reshape(-1, n_tallies)
        )
        yield pa.record_batch(
            {
                "part": chunk["part"],
                "states": _to_nested_list_array(count_subset_survivors(cells)),
            }
        )


@dataclass(frozen=True)
class FilterAudit:
    """Audit results. ``states`` holds survivor counts per ``part``, indexed by ``filters`` subset bitmask and tally."""

    states: DataFrame
    filters: Sequence[str]
    marks: Sequence[str]

    def subsets(self) -> DataFrame:
        """Return the passing ``documents`` count and per-mark counts for each group and subset of ``filters``."""
        active_filters = F.filter(
            F.lit(list(self.filters)), lambda _, bit: F.getbit("subset", bit) == 1
        )
        counts = (
            F.col("state")[index].alias(name)
            for index, name in enumerate([DOCUMENTS_TALLY, *self.marks])
        )
        exploded_df = self.states.select(
            "part", F.posexplode("states").alias("subset", "state")
        )
        return exploded_df.select("part", active_filters.alias("filters"), *counts)

    def steps(
        self, orders: Sequence[Sequence[str]] | None = None, separator: str = ","
    ) -> DataFrame:
        """Return metrics per group, ``filter_order`` and 1-based ``step`` for ``orders`` (default: all permutations).

        - ``kept``, ``removed``: documents remaining after the step, and documents removed by it.
        - ``redundant``: documents that fail this filter but were removed by an earlier step.
        - ``unique_fails``: documents that fail only this filter.
        - ``<mark>_lost``: removed documents that have the mark.
        - ``shapley``: this filter's removals summed over all permutations. Divide by the number of permutations to
          get its Shapley value.
        - ``filter``: the name of the filter applied at this step.
        """
        steps = []
        for order in permutations(self.filters) if orders is None else orders:
            if len(set(order) & set(self.filters)) < len(order):
                raise ValueError(
                    f"an order must name different filters out of {list(self.filters)}"
                )
            bits = [self.filters.index(name) for name in order]
            steps += [
                (
                    separator.join(order),
                    index + 1,
                    order[index],
                    bit,
                    sum(1 << prior_bit for prior_bit in bits[:index]),
                )
                for index, bit in enumerate(bits)
            ]
        filter_mask = F.expr("shiftleft(1, bit)")
        full_mask = (1 << len(self.filters)) - 1

        def count_removed(subset: Column, tally: int = 0) -> Column:
            """Count the documents that pass ``subset`` but fail this step's filter."""
            return (
                F.col("states")[subset][tally]
                - F.col("states")[subset + filter_mask][tally]
            )

        prior_mask = F.col("before")
        return self.states.select(
            "*", self._shapley_sums().alias("shapley"), F.inline(_steps_literal(steps))
        ).select(
            "part",
            "filter_order",
            "step",
            F.col("states")[prior_mask + filter_mask][0].alias("kept"),
            count_removed(prior_mask).alias("removed"),
            (count_removed(F.lit(0)) - count_removed(prior_mask)).alias("redundant"),
            count_removed(full_mask - filter_mask).alias("unique_fails"),
            *(
                count_removed(prior_mask, tally).alias(f"{mark}_lost")
                for tally, mark in enumerate(self.marks, 1)
            ),
            F.col("shapley")[F.col("bit")].alias("shapley"),
            "filter",
        )

    def _shapley_sums(self) -> Column:
        """Return the unnormalized Shapley value of each filter.

        A filter's marginal removals after each subset are weighted by the number of permutations in which exactly that
        subset precedes it.
        """
        n, states = len(self.filters), F.col("states")
        n_orders = F.lit(
            [factorial(size) * factorial(n - 1 - size) for size in range(n)] + [0]
        )

        def sum_marginals(filter_mask: int) -> Column:
            def weight_marginal(state: Column, subset: Column) -> Column:
                return (state[0] - states[subset.bitwiseOR(filter_mask)][0]) * n_orders[
                    F.bit_count(subset)
                ]

            return F.aggregate(
                F.transform(states, weight_marginal),
                F.lit(0).cast("long"),
                lambda acc, x: acc + x,
            )

        return F.array(*(sum_marginals(1 << bit) for bit in range(n)))


def _steps_literal(steps: Sequence[tuple]) -> Column:
    """Encode the steps as a single literal, which is much cheaper to plan than one expression per step."""
    fields = {
        "filter_order": "string",
        "step": "int",
        "filter": "string",
        "bit": "int",
        "before": "int",
    }
    schema = f"array<struct<{', '.join(map(': '.join, fields.items()))}>>"
    return F.from_json(
        F.lit(json.dumps([dict(zip(fields, step)) for step in steps])), schema
    )


def _count_failure_masks(
    docs: DataFrame, rules: Sequence[Column], by: str
) -> DataFrame:
    """Count ``rows`` grouped by ``doc_id``, ``part``, text ``digest`` and the ``mask`` of failed rules."""
    part, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (by, "text")
    )
    mask = reduce(
        add,
        (F.when(rule, 1 << bit).otherwise(0) for bit, rule in enumerate(rules)),
        F.lit(0),
    )
    return (
        docs.select(
            "doc_id",
            part.alias("part"),
            text.alias("text"),
            split_words(text).alias("words"),
        )
        .select(
            "doc_id",
            "part",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            mask.alias("mask"),
        )
        .groupBy("doc_id", "part", "digest", "mask")
        .agg(F.count("*").alias("rows"))
    )


def _flag_duplicates(df: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` in the mask of rows whose text also appears under a smaller ``doc_id``.

    Rows are pre-aggregated per text and cell before the window, so a large duplicate group reduces to a few rows.
    """
    aggregated_df = df.groupBy("digest", "part", "mask", "marks").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias(
            "without_id"
        ),
        F.min("doc_id").alias("least_id"),
        F.min_by("rows", "doc_id").alias("with_least_id"),
    )
    has_original = F.col("least_id") == F.min("least_id").over(
        Window.partitionBy("digest")
    )
    n_passing = F.col("without_id") + F.when(
        has_original, F.col("with_least_id")
    ).otherwise(0)
    outcomes = F.stack(
        F.lit(2),
        "mask",
        "passing",
        F.col("mask") + (1 << bit),
        F.col("rows") - F.col("passing"),
    )
    return aggregated_df.withColumn("passing", n_passing).select(
        "part", "marks", outcomes.alias("mask", "rows")
    )


def audit_filters(
    docs: DataFrame,
    rules: Mapping[str, Column],
    copy_filter: str | None = None,
    labels: DataFrame | None = None,
    marks: Mapping[str, Column] | None = None,
    by: str = "lang",
) -> FilterAudit:
    """Audit a set of document filters, grouped by the ``by`` column.

    ``rules`` maps each filter name to its failure condition on the ``text`` column and the ``words`` array.
    ``copy_filter`` names an optional deduplication filter, which a document fails if its text appears under a smaller
    ``doc_id`` anywhere in the table.
    ``marks`` are named conditions on ``labels``; the documents matching each one are also counted separately.
    Texts are read once, in full, and never shuffled. The number of states per group doubles with each filter.

    - Null text is treated as empty, a null ``by`` value maps to group ``""``, and a null rule result counts as a pass.
    - Duplicate rows are each counted. Rows tied for a text's minimum ID, or with a null ID, all count as originals.
    - A document has a mark if any of its labels matches the condition. Unlabelled documents have no marks.
    - Empty input produces no groups. Other columns are ignored.
    """
    filters, marks = [*rules, *([copy_filter] if copy_filter else [])], marks or {}
    if not filters or copy_filter in rules or (marks and labels is None):
        raise ValueError(
            "an audit needs filters with different names, and labels for its marks"
        )

    masks_df = _count_failure_masks(docs, list(rules.values()), by)
    flag_cols = [f"mark_{index}" for index in range(len(marks))]
    if marks:
        mark_aggs = (
            F.bool_or(condition).alias(flag)
            for flag, condition in zip(flag_cols, marks.values())
        )
        masks_df = masks_df.join(
            labels.groupBy("doc_id").agg(*mark_aggs), "doc_id", "left"
        )
    masks_df = masks_df.withColumn(
        "marks",
        F.array(F.lit(1), *(F.when(F.col(flag), 1).otherwise(0) for flag in flag_cols)),
    )
    if copy_filter:
        masks_df = _flag_duplicates(masks_df, len(rules))

    n_tallies = 1 + len(marks)
    counts = F.array(
        *(F.sum(F.col("rows") * F.col("marks")[tally]) for tally in range(n_tallies))
    )
    cells_df = masks_df.groupBy("part", "mask").agg(counts.alias("counts"))
    parts_df = cells_df.groupBy("part").agg(
        F.collect_list(F.struct("mask", "counts")).alias("cells")
    )
    count_survivors = partial(
        _count_survivors_per_part, n_filters=len(filters), n_tallies=n_tallies
    )
    states_df = materialize(
        parts_df.mapInArrow(count_survivors, "part string, states array<array<long>>")
    )
    return FilterAudit(states_df, filters, list(marks))
