"""Tests for batch job output and idempotency."""

import base64
import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from radiofleet.jobs import ingest, presence, replay
from radiofleet.replay.saved import HistoryStore, summarise_arrivals
from radiofleet.replay.state import device_states
from radiofleet.sources.journal import Journal
from radiofleet.sources.results import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    write_tables_concurrently,
)
from radiofleet.sources.scratch import (
    materialize,
    materialize_outcome,
    create_scratch_folder,
    scratch_scope,
)
from radiofleet.sources.tables import table_path
from tests.support.builders import (
    START_MS,
    A,
    B,
    C,
    NON_EUI_DEVICE,
    timestamp_at,
    make_dataframe,
    make_frame_rows,
    append_parquet_file,
    append_json_file,
    read_rows,
    make_record_rows,
)
from tests.support.compare import assert_same_rows, to_sorted_rows, count_scanned_rows
from tests.support.server_model import ServerModel

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_ingest_deduplicates_records_across_reruns(spark, tmp_path):
    records = make_record_rows(
        make_frame_rows([(0, A, "01"), (1, A, "80"), (2, B, "0300a1"), (3, "", "01")])
    )
    # Simulate a JSON line truncated by a partial write.
    truncated_line = '{"seq": 9, "network_id": "ne'
    landing_dir = tmp_path / "landing"
    output_path = str(tmp_path / "output")
    ingest.ingest_uplinks(
        spark,
        append_json_file(landing_dir, records[:2] * 2, truncated_line),
        output_path,
    )
    uplinks_df = ingest.ingest_uplinks(
        spark, append_json_file(landing_dir, records[1:]), output_path
    )

    decoded_df = uplinks_df.select("seq", "message_type", "target_address")
    assert_same_rows(decoded_df, [(0, "KEEPALIVE", None), (2, "COMMAND", 0xA1)])
    assert_same_rows(
        spark.read.parquet(f"{output_path}/quarantine").select("reason", "envelope"),
        [
            ("unknown_type", records[1]["envelope"]),
            ("no_device", records[3]["envelope"]),
            ("bad_record", truncated_line),
        ],
    )


def test_publish_downlinks_is_idempotent(spark, awkward_dir, tmp_path):
    downlinks_path = table_path(awkward_dir, "downlink_frames")
    first_run_rows = to_sorted_rows(
        ingest.publish_downlinks(spark, downlinks_path, str(tmp_path))
    )
    assert_same_rows(
        ingest.publish_downlinks(spark, downlinks_path, str(tmp_path)), first_run_rows
    )


def test_registry_upsert_drops_evicted_devices_and_is_idempotent(spark, tmp_path):
    last_seen = {
        A: timestamp_at(0),
        B: timestamp_at(900),
        NON_EUI_DEVICE: timestamp_at(700),
    }
    seed_rows = [
        {"network_id": "net", "device_id": device, "last_seen": ts}
        for device, ts in last_seen.items()
    ]
    seed_path = append_parquet_file(tmp_path / "seed", "presence_registry", seed_rows)
    archive_path = append_parquet_file(
        tmp_path / "archive",
        "uplink_frames",
        make_frame_rows([(800, A, "01"), (800, B, "01"), (1000, C, "01")]),
    )
    registry = SnapshotTable(spark, str(tmp_path / "registry"))

    changes_df = presence.upsert_presence_registry(
        spark, archive_path, registry.path, seed_path
    )
    assert_same_rows(
        changes_df.select("device_id", "change", "evicted"),
        [
            (A, "updated", False),
            (B, "kept", False),
            (C, "inserted", False),
            (NON_EUI_DEVICE, "kept", True),
        ],
    )
    expected = [
        (A, "net", timestamp_at(800)),
        (B, "net", timestamp_at(900)),
        (C, "net", timestamp_at(1000)),
    ]
    assert_same_rows(registry.read(), expected)
    presence.upsert_presence_registry(spark, archive_path, registry.path, seed_path)
    assert_same_rows(registry.read(), expected)


def test_derive_message_log_rerun_overwrites_output_after_late_frame(spark, tmp_path):
    rows = make_frame_rows(
        [(10, A, "0300b2"), (20, B, "01"), (30, None, "01"), (0, B, "01")]
    )
    output_path = str(tmp_path / "output")
    replay.derive_message_log(
        spark,
        append_parquet_file(tmp_path / "archive", "uplink_frames", rows[:3]),
        output_path,
    )
    replay.derive_message_log(
        spark,
        append_parquet_file(tmp_path / "archive", "uplink_frames", rows[2:]),
        output_path,
    )

    log_df, downlinks_df, quarantine_df = (
        SnapshotTable(spark, f"{output_path}/{name}").read()
        for name in ("log", "downlinks", "quarantine")
    )
    assert_same_rows(log_df, ServerModel(rows).log)
    assert_same_rows(downlinks_df.select("seq", "payload"), [(1, b"\x03\x42")])
    assert_same_rows(quarantine_df.select("seq", "reason"), [(2, "no_device")])


def test_outbox_contains_one_broker_message_per_downlink(spark, awkward_dir, tmp_path):
    for _ in range(2):
        outbox_df = replay.derive_downlinks(
            spark, table_path(awkward_dir, "uplink_frames"), str(tmp_path)
        )
    expected = []
    for seq, network, _, device, _, frame in ServerModel(
        read_rows(awkward_dir, "uplink_frames")
    ).downlinks:
        downlink = {
            "f_port": 1,
            "frm_payload": base64.b64encode(frame).decode(),
            "priority": "NORMAL",
        }
        expected.append(
            (
                seq,
                f"v3/{network}@ttn/devices/{device}/down/push",
                json.dumps({"downlinks": [downlink]}),
            )
        )
    assert_same_rows(outbox_df.select("seq", "topic", "value"), expected)


def test_multi_pass_replay_matches_model_and_skips_completed_passes(
    spark, awkward_dir, tmp_path
):
    archive_path = table_path(awkward_dir, "uplink_frames")
    state_table = SnapshotTable(spark, str(tmp_path))
    replay.replay_in_passes(spark, archive_path, state_table.path, passes=3)
    files_before = sorted(tmp_path.rglob("*"))
    final_state = replay.replay_in_passes(
        spark, archive_path, state_table.path, passes=3
    )

    assert len(state_table.batches()) == 3
    assert sorted(tmp_path.rglob("*")) == files_before
    assert_same_rows(
        device_states(final_state),
        ServerModel(read_rows(awkward_dir, "uplink_frames")).devices,
    )


def test_incremental_pass_needs_only_saved_state_and_new_frames(spark, tmp_path):
    rows = make_frame_rows(
        [(0, B, "01"), (1, A, "02"), (2, A, "0300b2"), (2, A, "0300b2"), (50, B, "04")]
    )
    state_path = str(tmp_path / "state")
    replay.advance_server_state(
        spark,
        append_parquet_file(tmp_path / "earlier", "uplink_frames", rows[:4]),
        state_path,
        timestamp_at(2),
    )
    final_state = replay.advance_server_state(
        spark,
        append_parquet_file(tmp_path / "later", "uplink_frames", rows[4:]),
        state_path,
        timestamp_at(50),
    )
    assert_same_rows(
        device_states(final_state),
        [("net", B, timestamp_at(50), 0, 1, 0), ("net", A, timestamp_at(2), 1, 0, 0)],
    )


def test_commands_reassigned_by_late_frame_are_sent_exactly_once(spark, tmp_path):
    rows = make_frame_rows(
        [
            (0, B, "01"),
            (10, A, "0300b207"),
            (11, A, "0300b208"),
            (30, B, "01"),
            (20, B, "01"),
        ]
    )
    outbox_path = str(tmp_path / "outbox")
    for batch_rows in (rows[:4], rows[4:]):
        downlinks_df = replay.derive_downlinks(
            spark,
            append_parquet_file(tmp_path / "archive", "uplink_frames", batch_rows),
            outbox_path,
        )
    assert_same_rows(
        downlinks_df.select("seq", F.hex("payload")), [(3, "0308"), (4, "0307")]
    )
    assert_same_rows(
        spark.read.parquet(outbox_path).select(F.hex("payload")), [("0307",), ("0308",)]
    )


def test_late_frames_after_completed_pass_reprocess_only_their_network(spark, tmp_path):
    rows = make_frame_rows(
        [
            (0, B, "01"),
            (10, A, "0300b207"),
            (100, A, "01"),
            (20, B, "01"),
            (25, C, "02"),
            (400, A, "01"),
        ]
    )
    idle_rows = make_frame_rows([(5, A, "02")], "idle", first_seq=9)
    state_path = str(tmp_path / "state")
    for batch_rows in (rows[:3] + idle_rows, rows[3:]):
        final_state = replay.replay_in_passes(
            spark,
            append_parquet_file(tmp_path / "archive", "uplink_frames", batch_rows),
            state_path,
            passes=1,
        )
    assert_same_rows(device_states(final_state), ServerModel(rows + idle_rows).devices)
    assert_same_rows(
        HistoryStore(spark, state_path)
        .items.scan([1, 2])
        .select("network_id")
        .distinct(),
        [("net",)],
    )


def test_late_no_op_keepalive_does_not_trigger_reprocessing(spark, tmp_path):
    frame_specs = [
        (0, B, "01"),
        (10, A, "02"),
        (20, A, "0300b2"),
        (60, B, "01"),
        (200, B, "01"),
        (100, B, "01"),
    ]
    rows = make_frame_rows(frame_specs)
    state_path = str(tmp_path / "state")
    for batch_rows in (rows[:5], rows[5:]):
        final_state = replay.replay_in_passes(
            spark,
            append_parquet_file(tmp_path / "archive", "uplink_frames", batch_rows),
            state_path,
            passes=1,
        )
    assert_same_rows(device_states(final_state), ServerModel(rows).devices)
    assert HistoryStore(spark, state_path).networks.read().first().batch == 0


def test_ingests_file_moved_into_archive_with_old_mtime_and_low_seq(spark, tmp_path):
    rows = make_frame_rows(
        [
            (0, B, "01"),
            (10, A, "0300b207"),
            (20, B, "01"),
            (25, C, "02"),
            (100, A, "01"),
            (400, A, "01"),
        ]
    )
    archive_dir = tmp_path / "archive"
    state_path = str(tmp_path / "state")
    (late_file,) = Path(
        append_parquet_file(tmp_path / "slow writer", "uplink_frames", rows[2:4])
    ).iterdir()
    os.utime(late_file, (1, 1))
    replay.replay_in_passes(
        spark,
        append_parquet_file(archive_dir, "uplink_frames", [*rows[:2], rows[4]]),
        state_path,
    )
    late_file.rename(archive_dir / "slow.parquet")
    final_state = replay.replay_in_passes(
        spark, append_parquet_file(archive_dir, "uplink_frames", rows[5:]), state_path
    )
    assert_same_rows(device_states(final_state), ServerModel(rows).devices)


def test_pass_interrupted_after_planning_is_resumed_first(spark, tmp_path):
    rows = make_frame_rows(
        [(0, B, "01"), (1, A, "02"), (2, A, "0300b2"), (50, B, "04")]
    )
    HistoryStore(spark, str(tmp_path)).plan(
        summarise_arrivals(make_dataframe(spark, "uplink_frames", rows[:3])), step=0
    )
    archive_path = append_parquet_file(tmp_path / "archive", "uplink_frames", rows)
    final_state = replay.advance_server_state(
        spark, archive_path, str(tmp_path), timestamp_at(50)
    )
    assert_same_rows(device_states(final_state), ServerModel(rows).devices)


def test_journal_returns_latest_row_per_key_in_requested_time_range(spark, tmp_path):
    table = Journal(
        spark, str(tmp_path), "id BIGINT, ts TIMESTAMP, version INT", key=["id"]
    )

    def make_versioned_df(version, *days):
        return spark.createDataFrame(
            [(day, timestamp_at(day * 86_400), version) for day in days], table.schema
        )

    for batch_id, days in enumerate([(0, 1, 2), (1, 2), ()]):
        table.write(make_versioned_df(batch_id, *days), batch_id)
    assert_same_rows(table.read().drop("ts"), [(0, 0), (1, 1), (2, 1)])
    assert_same_rows(
        table.read_around(make_versioned_df(0, 2), before=1).drop("ts"), [(2, 0)]
    )
    assert_same_rows(
        table.read_range(START_MS * 1000 + 1, (START_MS + 86_400_000) * 1000).drop(
            "ts"
        ),
        [(1, 1)],
    )


def test_lookup_of_duplicate_six_hours_late_scans_only_its_hour(spark, tmp_path):
    session, rows_per_hour = spark.newSession(), 7200
    session.conf.set("spark.sql.adaptive.enabled", "false")
    records_df = session.range(7 * rows_per_hour + 1, numPartitions=1).selectExpr(
        "id seq", "timestamp_millis(id * 500) ts"
    )
    table = Journal(session, str(tmp_path), records_df.schema)
    table.write(records_df.filter(F.col("seq") < 7 * rows_per_hour), 0)

    incoming_df = materialize(
        records_df.filter(F.col("seq").isin(rows_per_hour + 5, 7 * rows_per_hour))
    )
    unseen_df = table.unseen(incoming_df, "seq", before=1)
    assert rows_per_hour - 5 <= count_scanned_rows(unseen_df) < 1.3 * rows_per_hour
    assert_same_rows(unseen_df.select("seq"), [(7 * rows_per_hour,)])


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises(PySparkException, match="stopped midway"):
        table.write(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "stopped midway").isNull()
            )
        )
    assert table.batches() == [0]
    assert table.read().count() == 3


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().count() == 0
    table.write(spark.range(2), batch=7)
    table.write(spark.range(5), batch=7)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_upsert_replaces_rows_with_matching_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for version in range(2):
        table.write(spark.range(version, 3).withColumn("version", F.lit(version)))
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 1)])
    table.write(spark.range(2, 4).withColumn("version", F.lit(2)))
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 2)])
    assert_same_rows(table.read_before(1), [(0, 0), (1, 0), (2, 0)])


@pytest.fixture
def shared(spark):
    return Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark, shared):
    assert all(
        file.startswith(shared.as_uri())
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_outcome_keeps_only_final_result_in_checkpoint_dir(spark, shared):
    paths_before = set(shared.iterdir())
    result_df = materialize_outcome(
        spark, lambda: materialize(materialize(spark.range(3)))
    )
    assert result_df.count() == 3
    assert (
        paths_before < set(shared.iterdir())
        and len(list(shared.iterdir())) == len(paths_before) + 1
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_write_callables_inherit_caller_scratch_scope(spark, tmp_path):
    scratch_folders = []

    def build_df():
        scratch_folders.append(Path(create_scratch_folder(spark)))
        return materialize(spark.range(3))

    direct_table, deferred_table = (
        AppendTable(spark, str(tmp_path / name)) for name in ("ready", "prepared")
    )
    with scratch_scope():
        written_dfs = write_tables_concurrently(
            {direct_table: spark.range(2), deferred_table: build_df}
        )
        assert scratch_folders[0].exists()
    assert [df.count() for df in written_dfs] == [2, 3] and not scratch_folders[
        0
    ].exists()
