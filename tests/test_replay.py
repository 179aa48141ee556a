"""Test replay output against hand-traced scenarios and the brute-force reference model."""

from collections import Counter
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from radiofleet.protocol import COMMAND
from radiofleet.replay import contests, doubts
from radiofleet.replay.reconcile import reconcile_log_with_replay
from radiofleet.replay.server import LOG_COLUMNS, FRAMES_PER_SLICE, replay
from radiofleet.replay.state import device_states
from radiofleet.scale.ordered import decide_in_order
from radiofleet.sources.scratch import materialize
from radiofleet.sources.tables import read_table
from tests.support.awkward import generate_edge_case_networks
from tests.support.builders import (
    B_SAME_ADDRESS,
    START_MS,
    A,
    B,
    C,
    NON_EUI_DEVICE,
    timestamp_at,
    make_dataframe,
    make_frame_rows,
    make_frames,
    read_rows,
)
from tests.support.compare import assert_same_rows, count_jobs
from tests.support.server_model import ServerModel

pytestmark = pytest.mark.usefixtures("side_by_side")


def session(device, seconds):
    return f"{device}_{START_MS + seconds * 1000}"


def expected_roster_rows(device, seconds, peers, success=True):
    row = (
        "ROSTER",
        "SERVER",
        device,
        True,
        None,
        session(device, seconds),
        1 + 2 * peers,
    )
    return [
        ("DISCOVER", device, None, True, None, session(device, seconds), 1),
        row,
        (*row[:3], success, *row[4:]),
    ]


# Each frame paired with its expected log rows: type, source, target, success, delay, session and size.
HISTORY = [
    ((0, A, "02"), expected_roster_rows(A, 0, peers=0)),
    ((10, B, "01"), [("KEEPALIVE", B, None, True, None, None, 1)]),
    ((20, A, "02"), expected_roster_rows(A, 20, peers=1)),
    # Commands bind to the oldest open session, not the latest.
    ((30, A, "0300b2"), [("COMMAND", A, B, True, None, session(A, 0), 3)]),
    ((40, A, "0300b207"), [("COMMAND", A, B, True, None, session(A, 0), 4)]),
    # A queued command is sent instead of the roster.
    (
        (50, B, "02"),
        [
            ("DISCOVER", B, None, True, None, session(B, 50), 1),
            ("COMMAND", "SERVER", B, True, None, session(B, 50), 2),
        ],
    ),
    (
        (57, B, "04"),
        [
            ("ACK", B, None, True, 57_000, session(A, 0), 1),
            ("COMMAND", "SERVER", B, True, None, None, 2),
        ],
    ),
    ((64, B, "04"), [("ACK", B, None, True, None, None, 1)]),
    ((70, C, "7f"), []),
    # B has timed out, but remains a valid target until an eviction sweep removes it.
    ((400, A, "0300b2"), [("COMMAND", A, B, True, None, session(A, 20), 3)]),
    ((410, A, "02"), expected_roster_rows(A, 410, peers=0)),
    ((420, A, "0300b2"), [("COMMAND", A, None, False, None, session(A, 20), 3)]),
    # The command queue persists after eviction, but the failed command cleared the session's target.
    (
        (430, B, "01"),
        [
            ("KEEPALIVE", B, None, True, None, None, 1),
            ("COMMAND", "SERVER", B, True, None, None, 2),
        ],
    ),
    ((437, B, "04"), [("ACK", B, None, True, None, None, 1)]),
    (
        (730, NON_EUI_DEVICE, "01"),
        [("KEEPALIVE", NON_EUI_DEVICE, None, True, None, None, 1)],
    ),
    # B has been inactive for exactly 300 seconds, and the only remaining peer has no address.
    ((737, A, "02"), expected_roster_rows(A, 737, peers=0, success=False)),
    ((740, A, "03"), [("COMMAND", A, None, False, None, session(A, 20), 1)]),
]
SCRIPT = [frame for frame, _ in HISTORY]


def assert_matches_model(result, model):
    assert_same_rows(result.message_log(), model.log)
    assert_same_rows(result.downlinks(), model.downlinks)
    assert_same_rows(result.commands(), model.commands)
    assert_same_rows(result.acks(), model.acks)
    assert_same_rows(result.sessions(), model.sessions)
    assert_same_rows(result.traces(), model.traces)
    assert_same_rows(device_states(result.state()), model.devices)


def test_hand_traced_history_produces_expected_log(spark):
    expected = [
        (seq, step, *row)
        for seq, (_, rows) in enumerate(HISTORY)
        for step, row in enumerate(rows)
    ]
    log_df = replay(make_frames(spark, *SCRIPT)).message_log()
    assert_same_rows(
        log_df.drop("network_id", "ts", "spreading_factor", "rssi", "snr"), expected
    )
    assert_same_rows(log_df, ServerModel(make_frame_rows(SCRIPT)).log)


def test_shared_address_resolves_to_first_registered_device(spark):
    script = [
        (0, B, "01"),
        (1, B_SAME_ADDRESS, "01"),
        (2, A, "0300b2"),
        (290, B_SAME_ADDRESS, "01"),
        (300, A, "02"),
        (301, B, "01"),
    ]
    commands_df = replay(make_frames(spark, *script, (302, A, "0300b2"))).commands()
    assert_same_rows(
        commands_df.select("seq", "target_device_id"), [(2, B), (6, B_SAME_ADDRESS)]
    )


def test_ack_closes_oldest_session_not_oldest_command(spark):
    script = [
        (0, B, "01"),
        (1, A, "02"),
        (2, C, "02"),
        (3, C, "0300b2"),
        (4, A, "0300b2"),
        (5, B, "04"),
        (6, B, "04"),
    ]
    assert_same_rows(
        replay(make_frames(spark, *script)).acks().select("seq", "discover_seq"),
        [(5, 1), (6, 2)],
    )


def test_sample_traffic_matches_model(spark, sample_dir):
    result = replay(read_table(spark, sample_dir, "uplink_frames"))
    assert_matches_model(result, ServerModel(read_rows(sample_dir, "uplink_frames")))


@pytest.mark.parametrize(
    "slice_frames", [FRAMES_PER_SLICE, 30], ids=["whole devices", "sliced devices"]
)
def test_edge_case_traffic_matches_model(spark, slice_frames):
    rows = generate_edge_case_networks(seed=2)
    assert_matches_model(
        replay(make_dataframe(spark, "uplink_frames", rows), slice_frames=slice_frames),
        ServerModel(rows),
    )


def test_replay_resumed_from_saved_state_matches_full_history(spark):
    rows = generate_edge_case_networks(seed=3)
    frames_df = make_dataframe(spark, "uplink_frames", rows)
    model = ServerModel(rows)
    cutoff = timestamp_at(4000)
    state_df = materialize(replay(frames_df.filter(F.col("ts") <= cutoff)).state())
    assert {
        row.kind for row in state_df.filter("target_device_id IS NOT NULL").collect()
    } == {"command", "aim"}

    resumed = replay(frames_df.filter(F.col("ts") > cutoff), state_df, slice_frames=30)
    assert_same_rows(
        resumed.message_log(), [row for row in model.log if row[3] > cutoff]
    )
    assert_same_rows(
        resumed.downlinks(), [row for row in model.downlinks if row[2] > cutoff]
    )
    assert_same_rows(device_states(resumed.state()), model.devices)


def generate_busy_traffic(rng, addresses, n_frames):
    """Generate one random DISCOVER, COMMAND or ACK frame per second between the given addresses."""
    payloads = (
        rng.choice(["02", f"03{rng.choice(addresses):04x}", "04"])
        for _ in range(n_frames)
    )
    return [
        (second, f"eui-{rng.choice(addresses):016x}", payload)
        for second, payload in enumerate(payloads)
    ]


def test_ack_contention_among_thirty_devices_matches_model_with_bounded_slices(spark):
    rows = make_frame_rows(generate_busy_traffic(Random(0), range(30), 4000))
    result = replay(make_dataframe(spark, "uplink_frames", rows), slice_frames=100)
    assert_same_rows(result.sessions(), ServerModel(rows).sessions)


@pytest.fixture
def sent_to_python(monkeypatch):
    """Capture the input rows and group sizes of each sorted-group pass, keyed by module name."""
    calls_by_module = {}

    def spy(df, group_cols, order_cols, process_group, schema):
        input_rows = df.collect()
        calls_by_module[process_group.__module__] = input_rows, Counter(
            tuple(row[name] for name in group_cols) for row in input_rows
        )
        return decide_in_order(df, group_cols, order_cols, process_group, schema)

    for module in (contests, doubts):
        monkeypatch.setattr(module, "decide_in_order", spy)
    return calls_by_module


def test_fully_connected_network_is_distributed_across_tasks(spark, sent_to_python):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_frame_rows(generate_busy_traffic(Random(1), range(135), 5400))
    result = replay(make_dataframe(spark_session, "uplink_frames", rows))
    sessions_df = result.sessions()
    assert_same_rows(sessions_df, ServerModel(rows).sessions)

    # Each task writes one file per step, so file row counts reflect partition sizes.
    for materialized_df in (result.uplinks, sessions_df):
        assert (
            max(
                pq.read_metadata(file).num_rows for file in materialized_df.inputFiles()
            )
            < len(rows) / 3
        )
    claims, group_sizes = sent_to_python[contests.__name__]
    assert {rows[claim.seq]["payload"][0] for claim in claims} == {COMMAND}
    assert max(group_sizes.values()) < len(rows) / 5


def test_only_conflicting_claims_reach_python_with_one_group_per_conflict(
    spark, sent_to_python
):
    non_conflicting = [(0, B, "01"), (1, A, "02"), (2, A, "0300b2"), (3, B, "04")]
    conflicting = [
        (4, A, "02"),
        (5, C, "02"),
        (6, C, "0300b2"),
        (7, A, "0300b2"),
        (8, B, "04"),
        (9, B, "04"),
    ]
    rows = make_frame_rows(
        [
            (10 * cycle + second, *frame)
            for cycle in range(50)
            for second, *frame in non_conflicting + conflicting
        ]
    )
    assert_same_rows(
        replay(make_dataframe(spark, "uplink_frames", rows)).acks(),
        ServerModel(rows).acks,
    )
    claims, group_sizes = sent_to_python[contests.__name__]
    assert {claim.seq % 10 for claim in claims} == {6, 7}
    assert list(group_sizes.values()) == [2] * 50


def generate_expiry_chain(count, start=0):
    """Generate frames in which devices time out and are then sent one command each, in order.

    A device receives its command only if no earlier device's DISCOVER triggered an eviction sweep.
    """
    script = [
        (start + address, f"eui-{address:016x}", "01") for address in range(count)
    ]
    for address in range(count):
        seconds = start + 1000 + 10 * address
        script += [
            (seconds, A, f"03{address:04x}"),
            (seconds + 1, f"eui-{address:016x}", "02"),
        ]
    return script


def test_job_count_is_independent_of_expiry_chain_length(spark):
    spark_session = spark.newSession()
    job_counts = set()
    # Adaptive stages and broadcasts add jobs depending on data size. Disable both so each pass is one job.
    spark_session.conf.set("spark.sql.adaptive.enabled", "false")
    spark_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for chain_length in (3, 9, 150):
        rows = make_frame_rows(generate_expiry_chain(chain_length))
        result, n_jobs = count_jobs(
            spark_session,
            partial(replay, make_dataframe(spark_session, "uplink_frames", rows)),
        )
        assert_same_rows(result.message_log(), ServerModel(rows).log)
        job_counts.add(n_jobs)
    assert len(job_counts) == 1


def test_ambiguous_evictions_are_grouped_by_episode_and_exclude_unrelated_devices(
    spark, sent_to_python
):
    unrelated_frames = [
        (seconds, C, payload)
        for seconds in range(0, 20_000, 50)
        for payload in ("01", "0300c3")
    ]
    rows = make_frame_rows(
        [
            frame
            for start in range(0, 20_000, 2000)
            for frame in generate_expiry_chain(3, start)
        ]
        + unrelated_frames
    )
    assert_same_rows(
        replay(make_dataframe(spark, "uplink_frames", rows)).downlinks(),
        ServerModel(rows).downlinks,
    )
    events, episode_sizes = sent_to_python[doubts.__name__]
    assert len(episode_sizes) == 10 and {event.address for event in events} == {0, 1, 2}
    assert contests.__name__ not in sent_to_python


def test_intermittent_devices_with_shared_addresses_match_model(spark):
    rng, rows = Random(4), []
    for network in range(150):
        devices = [
            f"eui-{prefix}{address:015x}" for address in range(3) for prefix in "ab"
        ]
        seconds = 0
        script = []
        for device in rng.choices(rng.sample(devices, rng.randint(3, 6)), k=80):
            seconds += rng.choice([0, 0, 20, 100, 150, 300])
            payloads = ["02", f"03{rng.randrange(3):04x}"] * 4 + ["030000", "04"]
            script.append((seconds, device, rng.choice(payloads)))
        rows += make_frame_rows(script, f"net {network}", first_seq=len(rows))
    assert_matches_model(
        replay(make_dataframe(spark, "uplink_frames", rows)), ServerModel(rows)
    )


def to_server_log_rows(model_rows, run_id):
    """Convert model log rows to the server's log format, advancing the server timestamp between rows."""
    return [
        dict(zip(LOG_COLUMNS, row))
        | {"run_id": run_id, "log_id": run_id * 1000 + row[0] * 10 + row[1]}
        | {"server_timestamp": row[3].timestamp() + 0.0011 + row[1] * 0.0004}
        for row in model_rows
    ]


def test_reconcile_detects_restarts_and_missing_lines_and_accepts_valid_log(spark):
    script = make_frame_rows(
        [(0, B, "01"), (10, A, "02"), (20, A, "0300b2"), (60, B, "01"), (65, B, "04")]
    )
    valid_log = to_server_log_rows(ServerModel(make_frame_rows(SCRIPT)).log, run_id=1)
    restarted_log = to_server_log_rows(
        ServerModel(script[:3]).log + ServerModel(script[3:]).log, run_id=2
    )
    missing_keepalive_log = to_server_log_rows(
        [row for row in ServerModel(script).log if row[:2] != (3, 0)], run_id=3
    )
    missing_response_log = to_server_log_rows(
        [row for row in ServerModel(script).log if row[:2] != (3, 1)], run_id=4
    )
    late_start_log = to_server_log_rows(
        [row for row in ServerModel(script).log if row[0] > 3], run_id=5
    )

    logs = (
        valid_log
        + restarted_log
        + missing_keepalive_log
        + missing_response_log
        + late_start_log
    )
    assert_same_rows(
        reconcile_log_with_replay(make_dataframe(spark, "message_log", logs)),
        [
            (2, 2030, B, "KEEPALIVE", "answer", None, "COMMAND", True, "restart"),
            (3, 3031, B, None, "answer", "COMMAND", None, True, "lost_line"),
            (3, 3040, B, "ACK", "answer", None, "COMMAND", False, None),
            (4, 4030, B, "KEEPALIVE", "answer", None, "COMMAND", True, "lost_line"),
            (5, 5040, B, "ACK", "session", session(A, 10), None, True, "late_start"),
        ],
    )


def test_reconcile_reports_every_restart_in_a_run(spark):
    exchange = [
        (0, B, "01"),
        (10, A, "02"),
        (20, A, "0300b2"),
        (60, B, "01"),
        (65, B, "04"),
    ]
    script = make_frame_rows(
        [
            (100 * cycle + seconds, *frame)
            for cycle in range(4)
            for seconds, *frame in exchange
        ]
    )
    log_rows = [
        row
        for segment in (script[:3], script[3:13], script[13:])
        for row in ServerModel(segment).log
    ]
    findings_df = reconcile_log_with_replay(
        make_dataframe(spark, "message_log", to_server_log_rows(log_rows, run_id=1))
    )
    assert_same_rows(
        findings_df.select("log_id", "cause"), [(1030, "restart"), (1130, "restart")]
    )
