"""Tests for physical plan properties that matter at scale, such as pushdown, exchange reuse and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from radiofleet.operators.rosters import roster_members
from radiofleet.plans.catalog import QUERIES
from radiofleet.scale.crowding import Crowding
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.queues import with_queue_state
from radiofleet.scale.running import (
    running_min,
    quantile_slices,
    running,
    event_time_order,
    total,
)
from tests.support.builders import make_frames
from tests.support.compare import assert_same_rows, physical_plan


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns"),
    [
        (
            "open_sessions",
            "GreaterThanOrEqual(payload",
            {"seq", "network_id", "ts", "device_id", "payload"},
        ),
        (
            "device_addresses",
            "LessThan(payload",
            {"network_id", "device_id", "payload"},
        ),
        (
            "delay_summary",
            "EqualTo(message_type,ACK)",
            {"network_id", "message_type", "end_to_end_delay_ms"},
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed_filter, columns
):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    assert scans
    for filters, schema in scans:
        assert pushed_filter in filters
        assert set(re.findall(r"(\w+):", schema)) == columns


def test_envelope_is_parsed_once_even_when_filtering_on_its_fields(spark, sample_dir):
    assert (
        physical_plan(QUERIES["validate_uplinks"](spark, sample_dir)).count("parseJson")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("deliver_commands", 1), ("observed_battery_life", 2)]
)
def test_operators_that_read_input_twice_reuse_the_exchange(
    spark, sample_dir, name, scans
):
    session = spark.newSession()
    # Disable AQE so that exchange reuse shows in the plan before execution.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        physical_plan(QUERIES[name](session, sample_dir)).count("uplink_frames.parquet")
        == scans
    )


@pytest.mark.parametrize("name", ["delay_confidence_interval", "delivery_rate_by_sf"])
def test_summaries_with_exact_median_scan_log_once(spark, sample_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        physical_plan(QUERIES[name](session, sample_dir)).count("message_log.parquet")
        == 1
    )


def test_quantile_slices_stay_balanced_with_an_outlier(spark):
    df = spark.range(5000).selectExpr("if(id = 0, 9000000000000000000, id) AS seq")
    slices = (
        df.withColumn("slice", quantile_slices(df, "seq"))
        .orderBy("seq")
        .toPandas()["slice"]
    )
    assert slices.is_monotonic_increasing and slices.value_counts().max() < 100


def test_top_three_report_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        physical_plan(QUERIES["weakest_links"](spark, sample_dir)),
    )


@pytest.fixture
def one_hot_key(spark):
    """Return skewed events, 90% of which share a key, in a session with size thresholds of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    ids_df = session.range(40_000, numPartitions=8)
    return ids_df.selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "id AS us", "1 AS change"
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: running(
            df,
            event_time_order(["key"], [], slice_us=200),
            {"result": total(F.col("change"))},
        ),
        lambda df: with_queue_state(
            df, event_time_order(["key"], [], slice_us=200)
        ).withColumnRenamed("depth", "result"),
        lambda df: null_safe_join(
            df, df.groupBy("key").agg(F.count("*").alias("result")), ["key"]
        ),
    ],
    ids=["running total", "queue", "join to an aggregate"],
)
def test_hot_key_is_distributed_across_tasks(one_hot_key, operation):
    result_pdf = (
        operation(one_hot_key).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert result_pdf.result.max() == 36_000
    assert result_pdf.task.value_counts(normalize=True).max() < 0.25


def test_only_skewed_key_is_sliced_and_chained_aggregates_carry_across_slices(
    one_hot_key,
):
    skew = Crowding.of(one_hot_key.select("key"), "key", rows_per_key=1000)
    aggregate_levels = {"place": total("change")}, {
        "result": running_min("-place").before()
    }
    aggregated_df = skew.running(
        one_hot_key, event_time_order(["key"], [], slice_us=200), *aggregate_levels
    )
    assert len(skew.buckets) == 1
    assert_same_rows(
        aggregated_df,
        Crowding("key", []).running(
            one_hot_key, event_time_order(["key"], []), *aggregate_levels
        ),
    )
    partition_ids = (
        aggregated_df.select(F.spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_roster_requests_in_one_network_and_time_window_are_salted_across_tasks(spark):
    devices = [f"eui-{index:016x}" for index in range(400)]
    requests_df = make_frames(
        spark, *((index / 2, device, "02") for index, device in enumerate(devices))
    )
    members_df = roster_members(requests_df, requests_per_salt=8)
    members_pdf = members_df.select(
        "request_seq",
        "position",
        "peer_device_id",
        F.spark_partition_id().alias("task"),
    ).toPandas()
    expected = [
        (request_seq, position, devices[position])
        for request_seq in range(400)
        for position in range(request_seq)
    ]
    assert_same_rows(members_pdf.drop(columns="task").itertuples(index=False), expected)
    assert members_pdf.task.value_counts(normalize=True).max() < 0.33
