"""Test that window monitors bound the number of frames per task, regardless of micro-batch or window size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from radiofleet.plans.definitions import load_query_sql
from radiofleet.streaming.monitors import SignalWindows, TrafficWindows
from tests.support.builders import A, make_frame_rows, write_tables
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.streams import append_and_reopen_stream

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize(
    ("monitor", "query"),
    [
        (SignalWindows, "stream_signal_windows"),
        (TrafficWindows, "stream_traffic_windows"),
    ],
)
def test_burst_is_deduplicated_and_split_into_bounded_partitions_before_windowing(
    spark, tmp_path, monitor, query
):
    partition_sizes = Counter()

    class InstrumentedMonitor(monitor):
        frames_per_task = 100

        def _in_windows(self, frames_df):
            partition_sizes.update(frames_df.select(F.spark_partition_id()).collect())
            return super()._in_windows(frames_df)

    rows = make_frame_rows(
        [
            (0, A, "01", {"rssi": -1.0 - i % 90, "spreading_factor": "SF7"})
            for i in range(1000)
        ]
    )
    result_df = InstrumentedMonitor(spark, str(tmp_path / "job")).catch_up(
        append_and_reopen_stream(spark, tmp_path, "uplink_frames", rows * 2)
    )
    assert partition_sizes.total() == 1000 and max(partition_sizes.values()) <= 100
    assert_same_rows(
        result_df,
        query_duckdb(write_tables(tmp_path, uplink_frames=rows), load_query_sql(query)),
    )
