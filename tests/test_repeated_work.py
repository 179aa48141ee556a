"""Tests that the server avoids redundant scans of frames and tables, and that fast paths handle edge-case rows."""

import pytest
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND
from radiofleet.jobs.live_analysis import serve_and_analyze
from radiofleet.jobs.replay import replay_in_passes
from radiofleet.operators.uplinks import valid_frames
from radiofleet.protocol import ACK
from radiofleet.replay.routing import build_address_events, route_commands
from radiofleet.replay.saved import HistoryStore, summarise_arrivals
from radiofleet.replay.server import decode_uplinks, replay
from radiofleet.replay.state import device_states, empty_state
from radiofleet.scale.crowding import Crowding
from radiofleet.scale.joins import changed_rows
from radiofleet.sources.scratch import materialize
from tests.support.builders import (
    A,
    B,
    NON_EUI_DEVICE,
    timestamp_at,
    make_dataframe,
    make_frame_rows,
    append_parquet_file,
    append_json_file,
    make_record_rows,
)
from tests.support.compare import assert_same_rows, count_scanned_rows
from tests.support.server_model import ServerModel

pytestmark = pytest.mark.usefixtures("side_by_side")


def non_adaptive_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def with_row_counter(df):
    """Return a DataFrame with the same rows, and an accumulator that counts each row as it is evaluated."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(count_row_udf()), row_counter


def test_changed_rows_scans_once_and_handles_duplicate_and_null_keys(spark):
    session = non_adaptive_session(spark)
    unchanged = [(1, "a"), (1, None)]
    updated = [(2, "a"), (2, None)]
    inserted = [(3, "a"), (3, "a"), (3, "b")]
    current = [
        *unchanged,
        *updated,
        *inserted,
        (4, "a"),
        (5, "twice"),
        (5, "twice"),
        (None, "a"),
        (None, "b"),
    ]
    previous = [
        *unchanged,
        (2, "a"),
        (2, "b"),
        (4, "a"),
        (4, "dropped"),
        (6, "gone"),
        (6, "gone too"),
    ]
    current_df, previous_df = (
        materialize(session.createDataFrame(rows, "id INT, text STRING"))
        for rows in (current, previous)
    )

    changed_df = changed_rows(current_df, previous_df, ["id"])
    assert_same_rows(
        changed_rows(current_df, previous_df, ["id"]),
        [*updated, *inserted, (4, "a"), (6, None), (None, None)],
    )
    assert_same_rows(
        changed_rows(current_df.limit(0), previous_df, ["id"]),
        [(key, None) for key in (1, 2, 4, 6)],
    )
    assert_same_rows(changed_rows(previous_df, current_df.limit(0), ["id"]), previous)
    assert count_scanned_rows(changed_df) == len(current) + len(previous)


def test_inert_frames_scans_batch_once(spark, tmp_path):
    processed_rows = make_frame_rows(
        [(0, B, "01"), (20, A, "0300b2"), (60, B, "01"), (200, B, "01")]
    )
    replay_in_passes(
        spark,
        append_parquet_file(tmp_path / "archive", "uplink_frames", processed_rows),
        str(tmp_path / "state"),
        passes=1,
    )
    rows = make_frame_rows(
        [
            (100, B, "01"),
            (30, B, "01"),
            (100, B, "02"),
            (201, B, "01"),
            (100, None, "01"),
        ],
        first_seq=10,
    )
    rows += [
        rows[0],
        *make_frame_rows([(100, B, "01")], "unknown", 20),
        *make_frame_rows([(100, B, "01")], None, 21),
    ]

    batch_df, row_counter = with_row_counter(
        make_dataframe(spark, "uplink_frames", rows)
    )
    inert_df = HistoryStore(spark, str(tmp_path / "state")).inert_frames(
        batch_df, step=1
    )
    assert_same_rows(inert_df.select("seq"), [(10,)])
    assert row_counter.value == len(rows)


def test_late_data_rewrites_only_the_affected_daily_file_without_losing_rows(
    spark, tmp_path
):
    midnight, day = 3600, 86_400
    boundary_events = [(midnight + second, A, "01") for second in (-1, 0, day - 1, day)]
    exchange_events = [
        (midnight + 1, B, "01"),
        (midnight + 10, A, "0300b2"),
        (midnight + 30, B, "01"),
    ]
    rows = make_frame_rows(boundary_events + exchange_events) + make_frame_rows(
        boundary_events + exchange_events, "idle", 10
    )
    late_rows = make_frame_rows([(midnight + 20, B, "01")], first_seq=20)

    def serve_and_get_mtimes(batch):
        output_paths = (str(tmp_path / name) for name in ("csv", "state", "report"))
        serve_and_analyze(
            spark,
            append_json_file(tmp_path / "landing", make_record_rows(batch)),
            *output_paths,
        )
        return {
            file: file.stat().st_mtime_ns for file in (tmp_path / "csv").rglob("*.csv")
        }

    mtimes_before = serve_and_get_mtimes(rows)
    mtimes_after = serve_and_get_mtimes(late_rows * 2)
    assert [
        file.parent.name
        for file in mtimes_before
        if mtimes_before[file] != mtimes_after[file]
    ] == ["network-net"]
    csv_rows = [
        line.split(",")
        for file in mtimes_after
        for line in file.read_text().splitlines()[1:]
    ]
    expected = [
        (row[3].timestamp(), *row[4:6]) for row in ServerModel(rows + late_rows).log
    ]
    assert sorted((float(fields[-1]), *fields[1:3]) for fields in csv_rows) == sorted(
        expected
    )


def test_filter_on_frame_type_skips_scanning_other_types(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    rows = make_frame_rows(
        [(second, A, "01" if second % 10 else "04") for second in range(20_000)]
    )
    uplinks_df = replay(make_dataframe(session, "uplink_frames", rows)).uplinks
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        len(rows) / 10
        <= count_scanned_rows(uplinks_df.filter(F.col("type_code") == ACK))
        < len(rows) / 4
    )


def test_simple_command_routing_scans_once_with_addresses_and_once_without(spark):
    events = [
        (0, B, "01"),
        (1, NON_EUI_DEVICE, "01"),
        (2, NON_EUI_DEVICE, "02"),
        (3, NON_EUI_DEVICE, "0300b2"),
        (4, NON_EUI_DEVICE, "03"),
        (5, A, "0300"),
        (6, NON_EUI_DEVICE, "02"),
    ]
    rows = make_frame_rows([*events, (7, B, "01")])
    archive_df = make_dataframe(
        spark,
        "uplink_frames",
        rows * 2 + make_frame_rows([(8, None, "02"), (9, A, "")], first_seq=8),
    )

    uplinks_df, row_counter = with_row_counter(materialize(decode_uplinks(archive_df)))
    routes = route_commands(
        build_address_events(uplinks_df, empty_state(spark)),
        pytest.fail,
        Crowding("network_id", []),
        300 * SECOND,
    )
    assert_same_rows(
        routes.commands.select("seq", "target_device_id"),
        [(3, B), (4, None), (5, None)],
    )
    assert_same_rows(routes.chances.select("seq"), [(2,), (6,), (7,)])
    assert_same_rows(replay(archive_df).message_log(), ServerModel(rows).log)
    assert row_counter.value == 2 * len(rows)


def test_incremental_pass_reads_only_its_time_range_at_most_three_times(
    spark, tmp_path
):
    first_batch = make_frame_rows(
        [(0, B, "01"), (1, A, "02"), (2, A, "02"), (3, A, "02"), (4, A, "0300b2")]
    )
    first_batch += make_frame_rows([(0, A, "02")], "idle", 10)
    replay_in_passes(
        spark,
        append_parquet_file(tmp_path / "archive", "uplink_frames", first_batch),
        str(tmp_path / "state"),
        passes=1,
    )
    second_batch = make_frame_rows(
        [
            (10, B, "04"),
            (11, A, "0300b2"),
            (12, B, "04"),
            (12, None, "04"),
            (12, B, ""),
        ],
        first_seq=20,
    )
    second_batch += [
        second_batch[0],
        *make_frame_rows([(13, NON_EUI_DEVICE, "02")], "new", 30),
    ]
    incomplete_rows = make_frame_rows([(11, A, "02")], None, 40) + make_frame_rows(
        [(11, A, "02", {"ts": None})], first_seq=41
    )
    (frames_df, row_counter), requested_ranges = (
        with_row_counter(
            make_dataframe(spark, "uplink_frames", second_batch + incomplete_rows)
        ),
        [],
    )

    store = HistoryStore(spark, str(tmp_path / "state"))
    store.plan(summarise_arrivals(valid_frames(frames_df)), step=1)
    store.save(
        store.prepare(
            store.resume(
                lambda *time_range: requested_ranges.append(time_range) or frames_df,
                step=1,
            ),
            step=1,
        ),
        step=1,
    )
    assert_same_rows(
        device_states(store.read()), ServerModel(first_batch + second_batch).devices
    )
    network_batches_df = store.networks.read().select("network_id", "batch")
    assert_same_rows(
        network_batches_df, [("net", 1), ("idle", 0), ("new", 1), (None, 1)]
    )
    assert row_counter.value <= 3 * len(
        second_batch + incomplete_rows
    )  # One scan each to plan, split and decode.
    assert requested_ranges == [
        (timestamp_at(10).timestamp() * SECOND, timestamp_at(13).timestamp() * SECOND)
    ]
