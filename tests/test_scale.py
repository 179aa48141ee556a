"""Test that the sliced operators match a sequential per-key reference implementation."""

from collections import defaultdict, deque

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from radiofleet.scale.components import component_roots
from radiofleet.scale.quantiles import quantiles
from radiofleet.scale.queues import match_fifo
from radiofleet.scale.running import (
    as_of_join,
    running_max,
    last_non_null,
    running_min,
    running,
    event_time_order,
    total,
    trailing_sum,
)
from tests.support.compare import assert_same_rows

few_examples_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)

# Rows of (key, time, value); the list index breaks ties in time.
events_strategy = st.lists(
    st.tuples(
        st.sampled_from("aab"), st.integers(-20, 40), st.none() | st.integers(-5, 5)
    ),
    min_size=40,
    max_size=150,
)
sparse_or_dense_values = st.integers(-(10**7), 10**7) | st.integers(1000, 1020)


def as_dataframe(spark, rows):
    keys, times, values = zip(*rows)
    table = pa.table(
        {
            "key": keys,
            "us": times,
            "at": range(len(rows)),
            "value": pa.array(values, pa.int64()),
        }
    )
    return spark.createDataFrame(table)


def group_events_by_key(rows, reverse=False):
    """Return each key's ``(at, value)`` pairs sorted by time."""
    by_key = defaultdict(list)
    for row_id, (key, _, value) in sorted(
        enumerate(rows), key=lambda row: (row[1][1], row[0]), reverse=reverse
    ):
        by_key[key].append((row_id, value))
    return by_key.values()


@pytest.mark.parametrize("backwards", [False, True])
@few_examples_settings
@given(rows=events_strategy)
def test_running_aggregates_span_slices(spark, backwards, rows):
    order = event_time_order(["key"], slice_us=7)
    value_col = F.col("value")
    aggregates = {
        "sum": total(value_col),
        "min": running_min(value_col),
        "max": running_max(value_col).before(),
        "last": last_non_null(value_col).before(),
    }
    expected = []
    for events in group_events_by_key(rows, reverse=backwards):
        seen = []
        for row_id, value in events:
            preceding = seen
            seen = seen + [value] * (value is not None)
            sum_and_min = (sum(seen), min(seen)) if seen else (None, None)
            expected.append(
                (
                    row_id,
                    *sum_and_min,
                    *((max(preceding), preceding[-1]) if preceding else (None, None)),
                )
            )
    result_df = running(
        as_dataframe(spark, rows), order.backwards() if backwards else order, aggregates
    )
    assert_same_rows(result_df.select("at", *aggregates), expected)


def test_as_of_join_includes_ties_in_both_directions(spark):
    facts_df = as_dataframe(
        spark, [("a", 10, 1), ("a", 20, 2), ("a", 30, 4), ("b", 20, 8)]
    )
    probes_df = as_dataframe(
        spark, [("a", 5, None), ("a", 20, None), ("c", 20, None)]
    ).select("key", "us")
    order = event_time_order(["key"], [], slice_us=7)
    aggregates = {"sum": total(F.col("value"))}
    assert_same_rows(
        as_of_join(probes_df, facts_df, order, aggregates),
        [("a", 5, None), ("a", 20, 3), ("c", 20, None)],
    )
    assert_same_rows(
        as_of_join(probes_df, facts_df, order.backwards(), aggregates),
        [("a", 5, 7), ("a", 20, 6), ("c", 20, None)],
    )


@few_examples_settings
@given(rows=events_strategy)
def test_trailing_sums_span_blocks(spark, rows):
    rows = [(key, us, value or 0) for key, us, value in rows]
    expected = [
        (
            row_id,
            (
                sum(value for _, value in events[index - 3 : index])
                if index >= 3
                else None
            ),
        )
        for events in group_events_by_key(rows)
        for index, (row_id, _) in enumerate(events)
    ]
    result_df = trailing_sum(
        as_dataframe(spark, rows),
        event_time_order(["key"], slice_us=7),
        "value",
        3,
        "sum",
        block_rows=4,
    )
    assert_same_rows(result_df.select("at", "sum"), expected)


@few_examples_settings
@given(rows=events_strategy)
def test_match_fifo_dequeues_in_arrival_order(spark, rows):
    served_at = {}
    for events in group_events_by_key(rows):
        queue = deque()
        for row_id, value in events:
            if value is not None:
                queue.append(row_id)
                served_at[row_id] = None
            elif queue:
                served_at[queue.popleft()] = row_id
    events_df = as_dataframe(spark, rows)
    result_df = match_fifo(
        events_df.filter("value IS NOT NULL"),
        events_df.filter("value IS NULL"),
        event_time_order(["key"], slice_us=7),
    )
    assert_same_rows(result_df.select("at", "served_at"), served_at.items())


@few_examples_settings
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "a", None]), sparse_or_dense_values),
        min_size=40,
    )
)
def test_quantiles_are_exact_and_treat_null_key_as_a_group(spark, rows):
    rows = [*rows, ("single", 7), ("void", None)]
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p95": 0.95,
        "greatest": 1.0,
    }
    groups = defaultdict(list)
    for key, value in rows[:-1]:
        groups[key].append(value)
    quantile_levels = list(probabilities.values())
    expected = [
        (key, len(values), *np.quantile(values, quantile_levels))
        for key, values in groups.items()
    ]
    values_df = as_dataframe(spark, [(key, 0, value) for key, value in rows])
    assert_same_rows(quantiles(values_df, ["key"], "value", probabilities), expected)


def test_connected_components_handle_long_chains_and_stay_within_scope(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [("x", src, dst) for src, dst in zip(chain, chain[1:])]
    edges += [("x", 100, 101), ("x", 101, 100), ("x", 200, 200), ("y", 5, 100)]
    roots_df = component_roots(
        spark.createDataFrame(edges, "scope STRING, a INT, b INT"), ["scope"], "a", "b"
    )
    assert_same_rows(
        roots_df,
        [*(("x", node, 0) for node in range(1, 60)), ("x", 101, 100), ("y", 100, 5)],
    )
