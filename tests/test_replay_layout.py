"""Test the sort order of a replay's stored frames, which affects its shuffle size."""

from random import Random

from pyspark.sql import functions as F

from radiofleet.replay.server import replay
from tests.support.builders import A, B, C, make_dataframe, make_frame_rows


def test_frames_are_deduplicated_and_sorted_by_device_and_time(spark):
    rows = make_frame_rows(
        [(second, device, "01") for second in range(100) for device in (A, B, C)]
    )
    uplinks_df = replay(
        make_dataframe(spark, "uplink_frames", Random(0).sample(rows * 2, 600))
    ).uplinks
    stored_rows = [
        tuple(row)
        for row in uplinks_df.select("device_id", F.unix_seconds("ts")).collect()
    ]
    assert stored_rows == sorted(
        (row["device_id"], row["ts"].timestamp()) for row in rows
    )
