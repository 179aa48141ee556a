"""Unit tests for operator rules on small, hand-checkable inputs, and for parameters that catalog queries hard-code."""

import math

import pytest

from radiofleet.models.clipping import clipped_delay_means
from radiofleet.operators import (
    commands,
    delays,
    distributions,
    energy,
    presence,
    rates,
    reports,
    rosters,
    signal,
)
from radiofleet.operators.exchanges import stale_session_delays
from radiofleet.operators.messages import message_type_counts, select_messages
from radiofleet.operators.records import validate_records, parse_uplinks
from radiofleet.operators.sends import audit_downlink_sends
from radiofleet.sources.tables import read_table
from tests.support.builders import (
    PROFILES,
    A,
    B,
    C,
    NON_EUI_DEVICE,
    timestamp_at,
    make_dataframe,
    make_delay_log,
    make_envelope,
    make_frame_rows,
    make_frames,
    log,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

KEEPALIVE = make_frame_rows([(0, A, "01")])[0]


def records(spark, envelopes):
    rows = [
        KEEPALIVE | {"seq": seq, "envelope": envelope}
        for seq, envelope in enumerate(envelopes)
    ]
    return make_dataframe(spark, "uplink_records", rows)


def test_invalid_envelope_gets_first_applicable_rejection_reason(spark):
    valid_envelope = make_envelope(KEEPALIVE)
    # Synthetic envelopes, deliberately corrupted.
    expected_reasons = {
        valid_envelope: None,
        f" {valid_envelope}\n": None,
        make_envelope(KEEPALIVE | {"device_id": " "}): None,
        make_envelope(KEEPALIVE, rx_metadata="none", settings=[1]): None,
        valid_envelope[:-1]: "bad_json",
        valid_envelope + valid_envelope: "bad_json",
        f"{valid_envelope},1]": "bad_json",
        f"[{valid_envelope}]": "bad_json",
        valid_envelope.replace('"', "'"): "bad_json",
        "{}": "no_device",
        '{"end_device_ids": "text"}': "no_device",
        make_envelope(KEEPALIVE, frm_payload=""): "no_payload",
        make_envelope(KEEPALIVE, frm_payload="AQ"): "bad_base64",
        make_envelope(KEEPALIVE, frm_payload="gA=="): "unknown_type",
    }
    assert_same_rows(
        validate_records(records(spark, expected_reasons)).select("seq", "reason"),
        enumerate(expected_reasons.values()),
    )


def test_signal_uses_first_gateway_and_ignores_non_numeric_values(spark):
    stronger_gateway = {"rssi": -60, "snr": 9}
    envelopes = [
        make_envelope(
            KEEPALIVE | {"spreading_factor": "SF9"},
            rx_metadata=[{"rssi": -100, "snr": 0}, stronger_gateway],
        ),
        make_envelope(
            KEEPALIVE | {"spreading_factor": "SF"},
            rx_metadata=[{"rssi": "-80", "snr": True}, stronger_gateway],
        ),
        make_envelope(KEEPALIVE, rx_metadata=[]),
    ]
    parsed_df = parse_uplinks(records(spark, envelopes)).select(
        "seq", "rssi", "snr", "spreading_factor"
    )
    assert_same_rows(
        parsed_df,
        [(0, -100.0, 0.0, "SF9"), (1, None, None, "SF"), (2, None, None, None)],
    )


def test_gap_equal_to_ttl_starts_new_presence_interval(spark):
    frames_df = make_frames(
        spark, (0, A, "01"), (59.999999, A, "01"), (100, A, "7f"), (119.999999, A, "01")
    )
    intervals_df = presence.presence_intervals(frames_df, ttl_s=60).select(
        "active_from", "active_until", "frames"
    )
    assert_same_rows(
        intervals_df,
        [
            (timestamp_at(0), timestamp_at(119.999999), 2),
            (timestamp_at(119.999999), timestamp_at(179.999999), 1),
        ],
    )


def test_device_last_seen_supports_point_in_time_queries(spark):
    frames_df = make_frames(
        spark, (0, A, "01"), (1, B, "04"), (1, B, "02"), (400, A, "01"), (400, C, "01")
    )
    last_seen_df = presence.device_last_seen(frames_df, now=timestamp_at(300)).select(
        "device_id", "last_type", "active"
    )
    assert_same_rows(last_seen_df, [(A, "KEEPALIVE", False), (B, "DISCOVER", True)])


def test_device_loses_roster_position_only_if_inactive_at_eviction_sweep(spark):
    no_eviction_events = [
        (0, B, "01"),
        (1, NON_EUI_DEVICE, "01"),
        (2, C, "01"),
        (400, C, "01"),
        (401, B, "01"),
        (402, A, "02"),
    ]
    eviction_events = [(690, C, "01"), (701, A, "02"), (702, B, "01"), (703, A, "02")]
    packed_df = rosters.pack_rosters(
        make_frames(spark, *no_eviction_events, *eviction_events)
    ).select("request_seq", "frame_hex")
    assert_same_rows(packed_df, [(5, "8000B200C3"), (7, "8000C3"), (9, "8000C300B2")])


def test_roster_pack_and_explode_round_trip(spark):
    frames_df = make_frames(
        spark,
        *((index, f"eui-{0xFFFF - 257 * index:016x}", "02") for index in range(40)),
    )
    downlinks_df = rosters.pack_rosters(frames_df).selectExpr(
        "request_seq AS downlink_id",
        "network_id",
        "requester_id AS device_id",
        "unhex(frame_hex) AS payload",
    )
    assert_same_rows(
        rosters.explode_rosters(downlinks_df),
        rosters.roster_members(frames_df).drop("peer_device_id"),
    )
    assert rosters.roster_outcomes(frames_df).filter("overflow").count() == 40 - 17


def test_frame_dequeues_at_most_one_command_queued_strictly_earlier(spark):
    queued_commands = [
        {
            "command_id": command_id,
            "network_id": "net",
            "target_device_id": B,
            "queued_at": timestamp_at(10),
            "body": body,
        }
        for command_id, body in enumerate([b"\x07", b"", None])
    ]
    frames_df = make_frames(
        spark, (10, B, "01"), (11.0019, B, "01"), (12, A, "01"), (5000, B, "04")
    )
    delivered_df = commands.deliver_commands(
        make_dataframe(spark, "queued_commands", queued_commands), frames_df
    )
    assert_same_rows(
        delivered_df.select("command_id", "frame_hex", "delivered_seq", "wait_ms"),
        [(0, "0307", 1, 1001), (1, "0342", 3, 4_990_000), (2, "0342", None, None)],
    )


@pytest.fixture
def one_exchange(spark):
    """Return the message log of one successful exchange, in which the roster and the command each appear twice."""
    uplink = {"spreading_factor": "SF9", "rssi": -80.0, "snr": 5.0}
    session = {"session_id": "s"}
    return log(
        spark,
        (0, "DISCOVER", A, uplink | session),
        (0, "ROSTER", "SERVER", session),
        (0, "ROSTER", "SERVER", session),
        (5, "COMMAND", A, uplink | session),
        (20, "KEEPALIVE", B, uplink | {"rssi": math.nan}),
        (20, "COMMAND", "SERVER"),
        (25, "ACK", B, uplink | session | {"end_to_end_delay_ms": 25_000, "snr": None}),
    )


def test_rates_are_reported_both_raw_and_deduplicated(spark, one_exchange):
    empty_runs_df = make_dataframe(spark, "experiment_runs", [])
    assert_same_rows(
        rates.roster_response_rate(one_exchange, empty_runs_df, by=()),
        [(1, 2, 2, 1, 200.0, 100.0)],
    )
    assert_same_rows(rates.delivery_rate(one_exchange), [(2, 1, 1, 50.0, 100.0)])
    assert_same_rows(
        rates.delivery_rate_by_sf(one_exchange), [("SF9", 1, 1, 100.0, 1, 25.0, 25.0)]
    )


def test_reports_aggregate_whole_log_without_grouping_keys(one_exchange):
    delay_stats = (1, 25.0, 25.0, None, 25.0, 25.0, None, None)
    rssi_stats = (2, -80.0, 0.0, -80.0, -80.0)
    snr_stats = (3, 5.0, 0.0, 5.0, 5.0)
    assert_same_rows(
        reports.run_report(one_exchange),
        [(7, 200.0, 2, 50.0, *delay_stats, *rssi_stats, *snr_stats)],
    )
    assert_same_rows(signal.signal_quality(one_exchange), [(*rssi_stats, *snr_stats)])
    selected_df = select_messages(one_exchange, ["ACK", "ROSTER"])
    assert_same_rows(
        message_type_counts(selected_df), [("ROSTER", 2, 1), ("ACK", 1, 2)]
    )
    assert_same_rows(
        clipped_delay_means(one_exchange), [(1, 1, 0, 25.0, None, 25.0, 25.0)]
    )


def test_log_without_measurements_returns_no_statistics(spark):
    log_df = log(spark, (0, "KEEPALIVE", A))
    for summarise in (
        delays.delay_summary,
        signal.signal_quality,
        distributions.delay_histogram,
    ):
        assert summarise(log_df).collect() == []


def test_confidence_interval_is_wide_for_two_delays_and_zero_width_for_equal_delays(
    spark,
):
    log_df = make_delay_log(
        spark, {"one": [1000], "two": [1000, 3000], "equal": [1100] * 30}
    )
    intervals_df = delays.delay_confidence_interval(log_df, ["spreading_factor"])
    assert_same_rows(
        intervals_df.select(
            "spreading_factor", "ci_low_s", "ci_high_s", "enough_samples"
        ),
        [
            ("one", None, None, False),
            ("two", 2 - 12.7062047, 2 + 12.7062047, False),
            ("equal", 1.1, 1.1, True),
        ],
    )


def test_histogram_puts_edge_values_in_upper_bin_and_constants_in_middle_bin(spark):
    log_df = make_delay_log(
        spark, {"edges": [-100, 0, 99, 100, 300], "constant": [2000, 2000]}
    )
    bins = (
        distributions.delay_histogram(log_df, ["spreading_factor"], bins=4)
        .orderBy("bin")
        .collect()
    )
    assert [row.n for row in bins if row.spreading_factor == "edges"] == [1, 2, 1, 1]
    constant_counts = {
        row.low_s: row.n for row in bins if row.spreading_factor == "constant"
    }
    assert constant_counts == {1.5: 0, 1.75: 0, 2.0: 2, 2.25: 0}


def test_box_plot_whiskers_include_fence_values_and_never_end_inside_box(spark):
    groups = {
        "on the fence": [0, 2000, 3000, 4000, 7000],
        "beyond": [1000, 1000, 1000, 101_000],
    }
    assert_same_rows(
        distributions.delay_box_stats(make_delay_log(spark, groups)),
        [
            ("on the fence", 5, 0.0, 2.0, 3.0, 4.0, 7.0, 0),
            ("beyond", 4, 1.0, 1.0, 1.0, 26.0, 26.0, 1),
        ],
    )


def test_signal_drop_equal_to_threshold_is_flagged_once_baseline_exists(spark):
    rssi_values = [-70.0, -90.0, -90.0, 0.0, -99.9]
    frames_df = make_frames(
        spark,
        *(
            (3000 * index, A, "01", {"rssi": rssi})
            for index, rssi in enumerate(rssi_values)
        ),
    )
    assert_same_rows(
        signal.signal_drop_alerts(frames_df, baseline_frames=2).select(
            "seq", "baseline_rssi"
        ),
        [(2, -80.0)],
    )


def test_stale_session_delay_is_measured_from_the_triggering_discover(spark):
    old_session = {"session_id": "old"}
    new_session = {"session_id": "new"}
    log_df = log(
        spark,
        (0, "DISCOVER", A, old_session),
        (4000, "DISCOVER", A, new_session),
        (4010, "COMMAND", A, old_session),
        (4030, "ACK", B, old_session | {"end_to_end_delay_ms": 4_030_000}),
        (4040, "COMMAND", A, new_session),
        (4050, "ACK", B, new_session | {"end_to_end_delay_ms": 50_000}),
    )
    assert_same_rows(stale_session_delays(log_df), [(2, 1, 2040.0, 40.0, 4000.0)])


def test_recommends_fastest_spreading_factor_that_meets_snr_margin(spark):
    snr_by_device = {A: 2.5, B: 2.25, C: -19.0}
    frames_df = make_frames(
        spark,
        *((0, device, "01", {"snr": snr}) for device, snr in snr_by_device.items()),
    )
    recommendations_df = energy.recommend_spreading_factor(frames_df, min_readings=1)
    expected = [(A, "SF7", True), (B, "SF8", True), (C, "SF12", False)]
    assert_same_rows(
        recommendations_df.select("device_id", "recommended_sf", "margin_met"), expected
    )


def test_device_with_too_few_readings_has_null_recommendation(spark):
    frames_df = make_frames(
        spark, *((second, A, "01", {"snr": 9.0}) for second in range(5)), (0, B, "01")
    )
    recommendations_df = energy.recommend_spreading_factor(frames_df).select(
        "device_id", "readings", "recommended_sf", "margin_met"
    )
    assert_same_rows(recommendations_df, [(A, 5, None, None), (B, 0, None, None)])


def test_send_audit_detects_failed_sends_unlogged_frames_and_unmatched_sends(spark):
    send_fields = {"target_device_id": A, "payload_size_bytes": 1}
    roster_sends = [
        (0, "ROSTER", "SERVER", send_fields),
        (0, "ROSTER", "SERVER", send_fields | {"success": False}),
    ]
    log_df = log(
        spark,
        *roster_sends,
        (1, "COMMAND", "SERVER", send_fields | {"success": False}),
        (3, "COMMAND", "SERVER", send_fields),
    )
    downlinks = [
        {
            "downlink_id": second,
            "run_id": 1,
            "device_id": A,
            "ts": timestamp_at(second),
            "payload": payload,
        }
        for second, payload in enumerate([b"\x80", b"\x03\x42", b"\x80"])
    ]
    audit_df = audit_downlink_sends(
        make_dataframe(spark, "downlink_frames", downlinks * 2), log_df
    )
    assert_same_rows(
        audit_df.select("downlink_id", "log_id", "status", "size_matches"),
        [
            (0, 0, "sent", True),
            (1, 2, "failed", False),
            (2, None, "unlogged", None),
            (None, 3, "no_frame", None),
        ],
    )


def test_battery_life_follows_power_model_and_requires_profile(spark):
    expected = {
        ("SF7", 60): 793.9028,
        ("SF7", 180): 2000.5335,
        ("SF9", 120): 833.5417,
        ("SF12", 60): 92.9558,
        ("SF10", 60): None,
        ("sf7", 60): None,
        ("SF7", 0): None,
    }
    settings = [
        {"spreading_factor": sf, "poll_interval_s": interval}
        for sf, interval in expected
    ]
    devices_df = make_dataframe(spark, "fleet_devices", settings)
    rows = energy.estimate_battery_life(
        devices_df, make_dataframe(spark, "power_profiles", PROFILES)
    ).collect()
    battery_days = {
        (row.spreading_factor, row.poll_interval_s): row.battery_days for row in rows
    }
    assert battery_days == pytest.approx(expected, abs=1e-4)


def test_delivery_rate_by_sf_can_reuse_box_plot_medians(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, "message_log")
    group_cols = ["run_id"]
    result = rates.delivery_rate_by_sf(
        log_df, group_cols, medians=distributions.delay_box_stats(log_df, group_cols)
    )
    assert_same_rows(
        result,
        [tuple(row) for row in rates.delivery_rate_by_sf(log_df, group_cols).collect()],
    )
