"""Tests for the live streaming jobs: deduplication, real-time uplink responses, and the appended CSV log."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from radiofleet.operators.doubles import TRANSMISSION_KEY, mark_duplicates
from radiofleet.operators.messages import nullify_empty_log_fields
from radiofleet.sources.landing import read_uplink_stream
from radiofleet.sources.log_files import (
    FORMATS,
    append_log_stream,
    read_log_text,
    read_message_log,
    write_message_log,
)
from radiofleet.sources.schemas import LOG_FIELDS
from radiofleet.sources.tables import read_table
from radiofleet.streaming.doubles import DuplicateFilter
from radiofleet.streaming.responder import UplinkResponder
from tests.support.awkward import generate_edge_case_networks
from tests.support.builders import (
    A,
    B,
    C,
    timestamp_at,
    make_envelope,
    make_frame_rows,
    read_rows,
    make_record_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.server_model import responses_in_arrival_order
from tests.support.streams import (
    append_and_reopen_stream,
    delete_last_commit,
    corrupt_files,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def run_responder(spark, folder, frames):
    responder = UplinkResponder(spark, str(folder / "state"), str(folder / "outbox"))
    responder.catch_up(
        append_and_reopen_stream(
            spark, folder, "uplink_records", make_record_rows(frames)
        )
    )
    return responder


def test_responds_to_each_frame_in_its_own_batch_with_monotonic_clock(spark, tmp_path):
    first_batch = [
        (0, B, "01"),
        (400, A, "0300b207"),
        (400, A, "0300b2"),
        (401, C, "7f"),
        (400, A, "02"),
    ]
    # B's late frames release commands queued after their event time, and register B at the current clock time.
    second_batch = [(10, B, "01"), (20, B, "02"), (699, C, "02"), (30, B, "02")]
    rows = make_frame_rows(first_batch + second_batch)
    run_responder(spark, tmp_path, rows[:5])
    responder = run_responder(spark, tmp_path, rows[4:])

    outbox_df = spark.read.parquet(responder.outbox.path)
    responses_df = outbox_df.select(
        "batch", "seq", "device_id", "answered_at", F.hex(F.unbase64("frm_payload"))
    )
    commands = [
        (1, 5, B, timestamp_at(400), "0307"),
        (1, 6, B, timestamp_at(400), "0342"),
    ]
    rosters = [
        (0, 4, A, timestamp_at(400), "80"),
        (1, 7, C, timestamp_at(699), "8000A100B2"),
        (1, 8, B, timestamp_at(699), "8000A100C3"),
    ]
    assert_same_rows(responses_df, commands + rosters)
    message = outbox_df.filter("seq = 5").first()
    assert message.topic == f"v3/net@ttn/devices/{B}/down/push"
    assert json.loads(message.value) == {
        "downlinks": [{"f_port": 1, "frm_payload": "Awc=", "priority": "NORMAL"}]
    }
    assert_same_rows(
        responder.intake.rejected.read().select("seq", "reason"), [(3, "unknown_type")]
    )


def test_responses_match_model_despite_batching_duplicates_crashes_and_late_data(
    spark, tmp_path
):
    rows = sorted(
        (row | {"rssi": None, "snr": None} for row in generate_edge_case_networks(6)),
        key=lambda row: row["seq"],
    )
    late_rows = rows[:5000:50]
    on_time_rows = [
        row for index, row in enumerate(rows) if index >= 5000 or index % 50
    ]
    batches = [
        on_time_rows[:3000],
        on_time_rows[2500:7000],
        late_rows + on_time_rows[7000:],
    ]
    for batch_id, batch in enumerate(batches):
        responder = run_responder(spark, tmp_path, batch)
        if batch_id == 1:
            delete_last_commit(responder.checkpoint)
    assert_same_rows(
        responder.result(),
        responses_in_arrival_order([row for batch in batches for row in batch]),
    )


def test_responder_does_not_read_earlier_frames_or_idle_network_state(spark, tmp_path):
    rows = make_frame_rows(
        [(0, B, "01"), (1, A, "0300b207"), (200_000, B, "01")], first_seq=1
    )
    run_responder(spark, tmp_path, make_frame_rows([(0, A, "01")], "idle"))
    run_responder(spark, tmp_path, rows[:2])
    corrupt_files(
        [
            *tmp_path.glob("state/accepted/**/*.parquet"),
            *tmp_path.glob("state/states/batch=0/*.parquet"),
        ]
    )
    assert_same_rows(
        run_responder(spark, tmp_path, rows[2:]).result(),
        responses_in_arrival_order(rows),
    )


def test_eviction_removes_device_from_state_but_keeps_its_queue(spark, tmp_path):
    rows = make_frame_rows(
        [(0, B, "01"), (0, C, "01"), (1, A, "0300b207"), (400, A, "02"), (500, B, "01")]
    )
    state_df = (
        run_responder(spark, tmp_path, rows[:4])
        .states.read()
        .select("kind", "device_id", "target_device_id")
    )
    assert_same_rows(state_df, [("device", A, None), ("command", None, B)])
    assert_same_rows(
        run_responder(spark, tmp_path, rows[4:]).result(),
        responses_in_arrival_order(rows),
    )


def test_mark_duplicates_matches_pairwise_comparison(spark):
    rng = Random(0)
    rows = [
        (
            seq,
            "net",
            rng.choice([A, B]),
            rng.choice([1, 2, None]),
            rng.choice([b"\x01", b"\x02"]),
            timestamp_at(seconds),
        )
        for seq in rng.sample(range(10_000), 900)
        for seconds in [rng.randrange(150) + rng.choice([0, 0, 0.5, 1e-6, -1e-6])]
    ]
    df = spark.createDataFrame(rows, ["seq", *TRANSMISSION_KEY, "ts"])

    def find_original_seq(seq, *fields):
        matches = (
            row
            for row in rows
            if row[1:5] == fields[:4] and abs(row[5] - fields[4]).total_seconds() < 2
        )
        return min(
            (row[0] for row in matches if row[0] < seq and row[3] is not None),
            default=None,
        )

    marked_df = mark_duplicates(
        df.filter("seq >= 3000"), earlier=df.filter("seq < 3000")
    )
    assert_same_rows(
        marked_df.select("seq", "double_of"),
        [(row[0], find_original_seq(*row)) for row in rows if row[0] >= 3000],
    )


def test_duplicate_command_arriving_days_later_reaches_server_once(spark, tmp_path):
    # The two copies of the command have event times on either side of midnight.
    events = [
        (3590, B, "01", 1),
        (3599.5, A, "0300b207", 7),
        (3599.5, A, "80", 7),
        (300_000, C, "01", None),
    ]
    events += [
        (3600.5, A, "0300b207", 7),
        (300_000, C, "01", None),
        (300_001, B, "01", 2),
        (300_003, B, "01", 2),
    ]
    frames = make_frame_rows([event[:3] for event in events])
    rows = [
        frame | {"envelope": make_envelope(frame, f_cnt=frame_counter)}
        for frame, (*_, frame_counter) in zip(frames, events)
    ]
    dedup_job = DuplicateFilter(
        spark, str(tmp_path / "filter"), str(tmp_path / "passed")
    )
    responder = UplinkResponder(
        spark, str(tmp_path / "state"), str(tmp_path / "outbox")
    )
    for batch in (rows[:4], rows[1:]):
        dedup_job.catch_up(
            append_and_reopen_stream(spark, tmp_path, "uplink_records", batch)
        )
        delete_last_commit(dedup_job.checkpoint)
        responses_df = responder.catch_up(
            read_uplink_stream(spark, dedup_job.passed.path, "parquet")
        )

    assert_same_rows(responses_df.select("seq", "frm_payload"), [(6, "Awc=")])
    records = [(row["seq"], "net", row["ts"], row["envelope"]) for row in rows]
    assert_same_rows(
        dedup_job.passed.read(),
        [record for record in records if record[0] not in (2, 4)],
    )
    assert_same_rows(dedup_job.doubles.read(), [(*records[4], 1)])
    assert_same_rows(
        dedup_job.rejected.read().select("seq", "reason"), [(2, "unknown_type")]
    )
    assert_same_rows(
        dedup_job.shares.read(),
        [("net", "KEEPALIVE", 5, 0, 0.0), ("net", "COMMAND", 2, 1, 50.0)],
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_per_run_export_accepts_streaming_input(
    spark, awkward_dir, tmp_path, file_format
):
    rows = read_rows(awkward_dir, "message_log")
    path = str(tmp_path / "log")
    for start in range(2):
        write_message_log(
            append_and_reopen_stream(spark, tmp_path, "message_log", rows[start::2]),
            path,
            file_format,
        )
    expected_df = nullify_empty_log_fields(
        read_table(spark, awkward_dir, "message_log")
    ).select("run_id", *LOG_FIELDS)
    assert_same_rows(read_message_log(spark, path, file_format), expected_df)
