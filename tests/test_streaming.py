"""Test that streaming results match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import csv
from functools import partial
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from radiofleet.jobs.live_analysis import serve_and_analyze
from radiofleet.operators.uplinks import open_sessions
from radiofleet.plans.definitions import load_query_sql
from radiofleet.replay import corrections
from radiofleet.replay.server import LOG_COLUMNS, Replay
from radiofleet.replay.state import device_states
from radiofleet.sources.landing import read_uplink_stream
from radiofleet.sources.schemas import CSV_HEADER
from radiofleet.streaming.ack_timeouts import AckTimeouts
from radiofleet.streaming.backlogs import CommandBacklogs
from radiofleet.streaming.intake import UplinkIntake
from radiofleet.streaming.monitors import RunReports, SignalWindows, TrafficWindows
from radiofleet.streaming.presence import PresenceTracker
from radiofleet.streaming.server import MessageServer
from tests.support.awkward import generate_edge_case_networks
from tests.support.builders import (
    B_SAME_ADDRESS,
    A,
    B,
    C,
    NON_EUI_DEVICE,
    timestamp_at,
    make_dataframe,
    make_frame_rows,
    append_json_file,
    read_rows,
    make_record_rows,
    write_tables,
)
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.server_model import ServerModel
from tests.support.streams import (
    append_and_reopen_stream,
    delete_last_commit,
    corrupt_files,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def split_randomly(rows, n_batches):
    shuffled = Random(0).sample(rows, len(rows))
    return [shuffled[start::n_batches] for start in range(n_batches)]


@pytest.mark.parametrize(
    ("job_class", "tables", "query"),
    [
        (PresenceTracker, ["uplink_frames"], "track_presence"),
        (TrafficWindows, ["uplink_frames"], "stream_traffic_windows"),
        (SignalWindows, ["uplink_frames"], "stream_signal_windows"),
        (RunReports, ["message_log"], "refresh_run_reports"),
        (AckTimeouts, ["message_log"], "stream_ack_timeouts"),
        (
            CommandBacklogs,
            ["queued_commands", "uplink_frames"],
            "stream_command_queues",
        ),
    ],
)
def test_out_of_order_data_and_crashes_do_not_change_results(
    spark, awkward_dir, tmp_path, job_class, tables, query
):
    for batch_index, table_batches in enumerate(
        zip(*(split_randomly(read_rows(awkward_dir, table), 3) for table in tables))
    ):
        job = job_class(spark, str(tmp_path / "job"))
        result_df = job.catch_up(
            *(
                append_and_reopen_stream(spark, tmp_path, table, batch)
                for table, batch in zip(tables, table_batches)
            )
        )
        if batch_index == 1:
            delete_last_commit(job.checkpoint)
    assert_same_rows(result_df, query_duckdb(awkward_dir, load_query_sql(query)))


@pytest.mark.parametrize(
    ("monitor", "query", "entries"),
    [
        (PresenceTracker, "track_presence", 2),
        (TrafficWindows, "stream_traffic_windows", 0),
        (SignalWindows, "stream_signal_windows", 0),
    ],
)
def test_monitor_counts_very_late_frame_without_per_frame_state(
    spark, tmp_path, monitor, query, entries
):
    signal = {"rssi": -80.0, "spreading_factor": "SF7"}
    rows = make_frame_rows(
        [(seconds, A, "01", signal) for seconds in (0, 400, 5_000_000, 200)]
    )
    job = monitor(spark, str(tmp_path / "job"))
    for batch in (rows[:3], rows[1:]):
        streaming_query = job.start(
            append_and_reopen_stream(spark, tmp_path, "uplink_frames", batch)
        )
        streaming_query.awaitTermination()
    assert (
        sum(state.numRowsTotal for state in streaming_query.lastProgress.stateOperators)
        == entries
    )
    assert_same_rows(
        job.result(),
        query_duckdb(write_tables(tmp_path, uplink_frames=rows), load_query_sql(query)),
    )


def test_sharded_state_handles_timeouts_and_corrections_per_device(spark, tmp_path):
    fleet_frames = [(i, f"device {i}", "01") for i in range(200)]
    rows = make_frame_rows(
        [*fleet_frames, (350, A, "01"), (420, A, "01"), (250, "device 7", "01")]
    )
    tracker = PresenceTracker(spark, str(tmp_path / "job"), shards=4)
    for batch in (rows[:201], rows[201:]):
        streaming_query = tracker.start(
            append_and_reopen_stream(spark, tmp_path, "uplink_frames", batch)
        )
        streaming_query.awaitTermination()
    assert (
        sum(state.numRowsTotal for state in streaming_query.lastProgress.stateOperators)
        == 4
    )
    expected = query_duckdb(
        write_tables(tmp_path, uplink_frames=rows), load_query_sql("track_presence")
    )
    assert_same_rows(tracker.result(), expected)


def test_in_order_frames_write_only_presence_changes(spark, tmp_path):
    tracker = PresenceTracker(spark, str(tmp_path / "job"))
    for row in make_frame_rows([(0, A, "01"), (200, A, "01"), (9000, B, "01")]):
        tracker.catch_up(
            append_and_reopen_stream(spark, tmp_path, "uplink_frames", [row])
        )
    changes = [
        ("net", A, timestamp_at(0), True),
        ("net", A, timestamp_at(500), False),
        ("net", B, timestamp_at(9000), True),
    ]
    assert_same_rows(spark.read.parquet(tracker.table.path).drop("batch"), changes)


def test_presence_timeout_has_microsecond_precision_and_is_retracted_by_late_frame(
    spark, tmp_path
):
    # The second active period spans midnight.
    script = [
        (3000, A, "01"),
        (3400, A, "01"),
        (3699.999999, B, "01"),
        (3700, B, "01"),
        (3200, A, "01"),
    ]
    rows = make_frame_rows(script)
    tracker = PresenceTracker(spark, str(tmp_path / "job"))
    start = [(timestamp_at(3000), True)]
    gap = [(timestamp_at(3300), False), (timestamp_at(3400), True)]
    end = [(timestamp_at(3700), False)]
    for batch, expected in (
        (rows[:3], start + gap),
        (rows[3:4], start + gap + end),
        (rows[4:], start + end),
    ):
        changes_df = tracker.catch_up(
            append_and_reopen_stream(spark, tmp_path, "uplink_frames", batch)
        )
        assert_same_rows(
            changes_df.filter(F.col("device_id") == A).select("changed_at", "active"),
            expected,
        )


def test_backlog_batch_does_not_read_earlier_days_or_snapshots(spark, tmp_path):
    job = CommandBacklogs(spark, str(tmp_path))
    for day in range(4):
        command = {
            "command_id": day,
            "network_id": "net",
            "target_device_id": A,
            "queued_at": timestamp_at(day * 86_400),
        }
        frame_rows = make_frame_rows([(day * 86_400 + 1, A, "01")], first_seq=day)
        events_df = job.prepare(
            make_dataframe(spark, "queued_commands", [command]),
            make_dataframe(spark, "uplink_frames", frame_rows),
        )
        job.write_batch(events_df, day)
        corrupt_files(
            file
            for file in tmp_path.rglob("*.parquet")
            if file.parent.name != f"snapshot-{day}"
        )
    assert_same_rows(job.result(), [("net", A, 4, 4, 0, 1, None)])


def test_intake_ingests_each_json_record_exactly_once(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "uplink_records")
    landing_dir = tmp_path / "landing"
    for batch in split_randomly(rows, 2):
        append_json_file(landing_dir, batch)
        intake = UplinkIntake(spark, str(tmp_path / "job"))
        counts_df = intake.catch_up(read_uplink_stream(spark, str(landing_dir)))
        delete_last_commit(intake.checkpoint)

    expected_accepted = query_duckdb(awkward_dir, load_query_sql("ingest_uplinks"))
    assert_same_rows(
        intake.accepted.read().select("seq", "ts"),
        expected_accepted.select(["seq", "ts"]),
    )
    assert_same_rows(
        intake.rejected.read(),
        query_duckdb(awkward_dir, load_query_sql("validate_uplinks")),
    )
    assert sum(row.records for row in counts_df.collect()) == len(
        {row["seq"] for row in rows}
    )


def test_streaming_open_sessions_matches_batch(spark, awkward_dir, tmp_path):
    stream_df = append_and_reopen_stream(
        spark, tmp_path, "uplink_frames", read_rows(awkward_dir, "uplink_frames")
    )
    writer = open_sessions(stream_df).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "sessions"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    expected = query_duckdb(awkward_dir, load_query_sql("open_sessions"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "sessions")), expected)


def run_server(spark, folder, frames, hold_s=0):
    server = MessageServer(
        spark,
        str(folder / "state"),
        str(folder / "log"),
        str(folder / "outbox"),
        hold_s,
    )
    server.catch_up(
        append_and_reopen_stream(
            spark, folder, "uplink_records", make_record_rows(frames)
        )
    )
    return server


def test_server_recovers_state_after_restarts_and_is_append_only(spark, tmp_path):
    script = [
        (0, C, "7f"),
        (0, B, "01"),
        (10, A, "02"),
        (20, A, "0300b207"),
        (100, B, "04"),
        (90, B, "01"),
    ]
    rows = make_frame_rows([*script, (200, A, "02")])
    run_server(spark, tmp_path, rows[:1], hold_s=30)
    delete_last_commit(run_server(spark, tmp_path, rows[:5], hold_s=30).checkpoint)
    server = run_server(spark, tmp_path, rows[3:], hold_s=30)
    assert server.result().filter("seq = 6").isEmpty()
    server.flush()
    server.flush()

    model = ServerModel(rows)
    assert_same_rows(
        spark.read.parquet(server.log.path).select(*LOG_COLUMNS), model.log
    )
    assert_same_rows(
        server.outbox.read().drop("cause_seq", "cause_ts", "topic", "value"),
        model.downlinks,
    )
    assert_same_rows(
        server.intake.rejected.read().select("seq", "reason"), [(0, "unknown_type")]
    )


def test_frames_behind_watermark_correct_log_without_duplicate_downlinks(
    spark, sample_dir, tmp_path
):
    rows = [
        row | {"rssi": None, "snr": None}
        for row in read_rows(sample_dir, "uplink_frames")
    ]
    rows.sort(key=lambda row: row["ts"])
    first = rows[:7000]
    second = rows[7000:14000]
    third = rows[14000:]
    # The third batch needs the state saved by the first, and the fourth replays from the beginning.
    for batch in (first[::2], second[::2], third + second[1::2], first[1::2]):
        server = run_server(spark, tmp_path, batch)

    model = ServerModel(rows)
    assert_same_rows(server.result().select(*LOG_COLUMNS), model.log)
    assert_same_rows(device_states(server.state.read()), model.devices)
    sent_downlinks = server.outbox.read().collect()
    payloads = {row.cause_seq: row.payload for row in sent_downlinks}
    expected_downlinks = {
        seq: (kind, payload) for seq, *_, kind, payload in model.downlinks
    }
    assert len(payloads) == len(sent_downlinks)
    assert all(
        seq in payloads
        for seq, (kind, _) in expected_downlinks.items()
        if kind == "ROSTER"
    )
    assert all(
        payloads[row[0]] == expected_downlinks[row[4]][1]
        for row in model.traces
        if row[4] is not None
    )


def test_late_frame_corrects_only_changed_rows_in_log_csv_and_outbox(spark, tmp_path):
    script = [
        (0, B, "01"),
        (10, A, "0300b207"),
        (11, A, "0300b208"),
        (30, B, "01"),
        (40, B, "01"),
        (20, B, "01"),
    ]
    network, seq_stride = "a/b é%", 10**9
    rows = [
        row | {"seq": row["seq"] * seq_stride}
        for row in make_frame_rows(script, network)
    ]
    csv_dir, state_dir, report_dir = (
        tmp_path / name for name in ("csv", "state", "report")
    )
    for batch in (rows[:5], rows[5:]):
        landing_dir = append_json_file(tmp_path / "landing", make_record_rows(batch))
        analysis_df = serve_and_analyze(
            spark, landing_dir, str(csv_dir), str(state_dir), str(report_dir)
        )

    assert_same_rows(
        spark.read.parquet(f"{state_dir}/outbox").select(F.hex("payload")),
        [("0307",), ("0308",)],
    )
    corrections_df = spark.read.parquet(f"{state_dir}/log").filter("batch > 0")
    assert_same_rows(
        corrections_df.select("seq", "step"),
        [(4 * seq_stride, 0), (5 * seq_stride, 0), (5 * seq_stride, 1)],
    )

    csv_files = [
        list(csv.reader(file.read_text().splitlines()))
        for file in csv_dir.rglob("*.csv")
    ]
    expected_log = ServerModel(rows).log
    assert len(csv_files) == 2 and all(
        tuple(lines[0]) == tuple(CSV_HEADER) for lines in csv_files
    )
    csv_rows = [
        (float(line[-1]), *line[1:3]) for lines in csv_files for line in lines[1:]
    ]
    assert sorted(csv_rows) == sorted(
        (row[3].timestamp(), *row[4:6]) for row in expected_log
    )
    assert_same_rows(
        analysis_df.select("network_id", "log_rows"), [(network, len(expected_log))]
    )


def test_batch_writes_only_new_rows_despite_future_dated_frames(spark, tmp_path):
    year_s = 365 * 86_400
    run_server(
        spark,
        tmp_path,
        make_frame_rows([(year_s, C, "01")], "idle", 100)
        + make_frame_rows([(year_s, C, "01")], "net", 101),
    )
    rows = make_frame_rows([(second, A, "01") for second in range(10)])
    for batch in (rows[:5], rows[5:]):
        server = run_server(spark, tmp_path, batch)

    assert_same_rows(
        spark.read.parquet(server.log.path).groupBy("batch").count(),
        [(0, 2), (2, 5), (4, 5)],
    )
    assert_same_rows(
        server.state.items.scan([2, 4]).select("network_id").distinct(), [("net",)]
    )
    start_times_us = [
        server.state.networks.read_batch(step)
        .filter("network_id = 'net'")
        .first()
        .start_us
        for step in (2, 4)
    ]
    assert start_times_us == [
        timestamp_at(seconds).timestamp() * 1e6 for seconds in (0, 5)
    ]


def test_batch_does_not_rewrite_old_sessions_or_evicted_devices(spark, tmp_path):
    transient_frames = [(i, f"visitor {i}", "01") for i in range(100)]
    unacked_discovers = [
        (1000 + i, device, "02")
        for i in range(100)
        for device in (A, C, NON_EUI_DEVICE)
    ]
    # NON_EUI_DEVICE's command is still pending after the first batch, and the second does not touch C's sessions.
    first_batch = [
        *transient_frames,
        *unacked_discovers,
        (1100, B, "01"),
        (1101, NON_EUI_DEVICE, "0300b2"),
    ]
    exchanges = [(1200, B, "04"), *[(1201, A, "0300b2"), (1201, B, "04")] * 3]
    # The late command clears NON_EUI_DEVICE's session target, which reopens its oldest session.
    rows = make_frame_rows([*first_batch, *exchanges, (1150, NON_EUI_DEVICE, "03")])
    for step, end in zip((0, 2, 4), (len(first_batch), len(rows) - 1, len(rows))):
        server = run_server(spark, tmp_path, rows[:end])
        current_state_df = server.state.items.scan([step]).filter(
            "until_us IS NULL AND kind IN ('device', 'session')"
        )
        assert_same_rows(
            current_state_df.groupBy("kind").count(), [("device", 4), ("session", 3)]
        )
        assert_same_rows(
            device_states(server.state.read()), ServerModel(rows[:end]).devices
        )

    assert server.state.discovers.read().count() == len(unacked_discovers)
    assert_same_rows(server.result().select(*LOG_COLUMNS), ServerModel(rows).log)
    resumed = server.state.resume(
        partial(server.intake.accepted.read_range, before=2), step=2
    ).replayed
    assert_same_rows(
        resumed.sessions().groupBy("device_id").count(),
        [(A, 100), (C, 1), (NON_EUI_DEVICE, 100)],
    )


def test_late_no_op_keepalive_or_ack_skips_replay(spark, tmp_path):
    script = [
        (0, B, "01"),
        (10, A, "02"),
        (20, A, "0300b2"),
        (60, B, "01"),
        (65, B, "04"),
        (200, B, "01"),
    ]
    rows = make_frame_rows([*script, (15, B, "01"), (100, B, "01"), (110, B, "04")])
    run_server(spark, tmp_path, rows[:6])
    server = run_server(spark, tmp_path, rows[6:])
    assert (
        server.state.networks.read().first().batch == 0
        and server.state.items.scan([2]).isEmpty()
    )
    assert_same_rows(
        server.log.scan([2]).select("seq", "step"), [(6, 0), (7, 0), (8, 0)]
    )
    assert_same_rows(server.result().select(*LOG_COLUMNS), ServerModel(rows).log)


def test_networks_rewind_to_late_frames_with_edge_case_timestamps(spark, tmp_path):
    rows_by_seq = {
        row["seq"]: row | dict.fromkeys(("rssi", "snr"))
        for row in generate_edge_case_networks(5, 150, 60)
    }
    # With fewer than two late frames per network and batch, many networks receive only no-op frames.
    splits = split_randomly(list(rows_by_seq.values()), 16)
    for batch in ([row for split in splits[3:] for row in split], *splits[:3]):
        server = run_server(spark, tmp_path, batch)
    model = ServerModel(list(rows_by_seq.values()))
    assert_same_rows(server.result().select(*LOG_COLUMNS), model.log)
    assert_same_rows(device_states(server.state.read()), model.devices)


def test_late_frame_replays_only_connected_devices_unless_eviction_affects_others(
    spark, tmp_path, monkeypatch
):
    replayed_devices = []

    def spy_replay(uplinks, state, bystanders):
        replayed_devices.append(
            set(map(tuple, uplinks.select("network_id", "device_id").collect()))
        )
        return Replay(uplinks, state, bystanders=bystanders)

    monkeypatch.setattr(corrections, "Replay", spy_replay)
    script = [
        (0, C, "01"),
        (10, NON_EUI_DEVICE, "02"),
        (400, B, "01"),
        (410, A, "0300b2"),
        (430, B, "02"),
    ]
    script += [
        (440, NON_EUI_DEVICE, "0300c3"),
        (450, NON_EUI_DEVICE, "02"),
        (460, C, "04"),
    ]
    rows = make_frame_rows(script, "calm") + make_frame_rows(script, "disturbed", 10)
    # A late KEEPALIVE makes B's DISCOVER trigger an eviction sweep, which removes C before
    # NON_EUI_DEVICE's command unless C was seen recently.
    late_rows = make_frame_rows(
        [(420, B, "01"), (445, B_SAME_ADDRESS, "01")], "calm", 20
    ) + make_frame_rows([(420, B, "01")], "disturbed", 30)
    rows += make_frame_rows([(200, C, "01")], "calm", 19)
    for batch in (rows, late_rows):
        server = run_server(spark, tmp_path, batch)

    calm_network_devices = {("calm", device) for device in (B, B_SAME_ADDRESS)}
    assert replayed_devices == [
        calm_network_devices | {("disturbed", device) for device in affected}
        for affected in ([B], [B, C, NON_EUI_DEVICE])
    ]
    assert_same_rows(
        server.result().select(*LOG_COLUMNS), ServerModel(rows + late_rows).log
    )
    assert_same_rows(
        device_states(server.state.read()), ServerModel(rows + late_rows).devices
    )


def test_mixed_late_and_new_frames_match_model_with_disjoint_device_groups(
    spark, tmp_path
):
    rng, rows = Random(0), []
    for network, base_address in product(range(100), range(0, 8, 2)):
        devices = [
            f"eui-{prefix}{address:015x}"
            for address in (base_address, base_address + 1)
            for prefix in "aab"
        ]
        payloads = [
            "01",
            "02",
            f"03{base_address:04x}",
            f"03{base_address + 1:04x}",
            "04",
        ]
        script = [
            (50 * rng.randrange(90), rng.choice(devices), rng.choice(payloads))
            for _ in range(30)
        ]
        rows += make_frame_rows(script, f"net {network}", len(rows))

    batch_ids = [
        (row["ts"] - timestamp_at(0)).seconds // 1500 + (rng.random() < 0.03)
        for row in rows
    ]
    for batch_id in range(4):
        server = run_server(
            spark,
            tmp_path,
            [
                row
                for row, row_batch_id in zip(rows, batch_ids)
                if row_batch_id == batch_id
            ],
        )
    assert_same_rows(server.result().select(*LOG_COLUMNS), ServerModel(rows).log)
    assert_same_rows(device_states(server.state.read()), ServerModel(rows).devices)
