"""Random table generators that oversample edge cases. All data, including the corrupt text, is synthetic.

Timestamps fall on a coarse grid with occasional microsecond jitter, so ties and gaps of exactly 60 and 300
seconds are common. They span several hours and cross midnight. Data is skewed towards one network, run and device.
"""

import json
import math
from datetime import timedelta
from random import Random

from tests.support.builders import (
    B_SAME_ADDRESS,
    PROFILES,
    A,
    B,
    C,
    NON_EUI_DEVICE,
    timestamp_at,
    make_envelope,
)

DEVICES = [
    A,
    A,
    A,
    B,
    B,
    B_SAME_ADDRESS,
    C,
    NON_EUI_DEVICE,
    "eui-00b2",
    "EUI-00000000000000a1",
    "eui-00000000000000zz",
    ' tank "é", 7 ',
]
NETWORKS = ["busy", "busy", "busy", "quiet", "Ünï %s"]
LABELS = ["SF7", "SF7", "SF9", "SF10", "SF11", "SF12", "SF", None]
_ADDRESSES = ["00a1", "00a1", "00b2", "00b2", "00c3", "ffff"]
_INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{'a': 1}",
    '{"a": NaN}',
    "{} {}",
    "{},1",
    "{}]",
    '{"a":01}',
]


def _random_times(rng: Random, count: int) -> list[float]:
    seconds, times = 0, []
    for _ in range(count):
        seconds += rng.choices([0, 10, 30, 60, 300, 900], [30, 40, 15, 10, 4, 1])[0]
        times.append(seconds + rng.choices([0, 1e-6, -1e-6, 0.0015], [85, 5, 5, 5])[0])
    return times


def _ids(rng: Random, count: int) -> list[int]:
    """Return non-contiguous IDs in mostly ascending order, with some out of order."""
    return sorted(
        range(0, 7 * count, 7),
        key=lambda row_id: row_id + rng.choice([0, 0, 0, 20, 400]),
    )


def _random_reading(rng: Random, baseline: int) -> float | None:
    edge_value = rng.choice([None, 0.0, math.nan, math.inf, baseline - 30.0])
    return edge_value if rng.random() < 0.15 else baseline + rng.randint(-20, 20) / 4


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    return rng.sample(all_rows, len(all_rows))


def generate_edge_case_frames(rng: Random, count: int) -> list[dict]:
    """Generate a mix of valid and invalid archived frames."""

    def random_payload() -> bytes | None:
        command = "03" + rng.choice(_ADDRESSES) + rng.choice(["", "07", "ff" * 70])
        weights = {
            "01": 25,
            "02": 20,
            command: 27,
            "04": 22,
            "0300": 2,
            "80": 1,
            "00": 1,
            "": 1,
            None: 1,
        }
        sampled = rng.choices(list(weights), list(weights.values()))
        return None if sampled[0] is None else bytes.fromhex(sampled[0])

    rows = [
        {
            "seq": seq,
            "network_id": rng.choice(NETWORKS),
            "ts": timestamp_at(seconds),
            "device_id": rng.choice([None, ""] if rng.random() < 0.03 else DEVICES),
            "payload": random_payload(),
            "rssi": _random_reading(rng, -90),
            "snr": _random_reading(rng, 3),
            "spreading_factor": rng.choice([*LABELS, ""]),
        }
        for seq, seconds in zip(_ids(rng, count), _random_times(rng, count))
    ]
    return _with_duplicates(rng, rows)


def generate_edge_case_networks(
    seed: int, n_histories: int = 40, frames_per_history: int = 250
) -> list[dict]:
    """Generate frames for many independent histories, so a single replay covers many rare event sequences."""
    rng = Random(seed)
    return [
        frame
        | {
            "network_id": f"{frame['network_id']} {history_id}",
            "seq": frame["seq"] * n_histories + history_id,
        }
        for history_id in range(n_histories)
        for frame in generate_edge_case_frames(rng, frames_per_history)
    ]


def _generate_records(rng: Random, count: int) -> list[dict]:
    def random_rx_metadata() -> object:
        entry = {
            "gateway_ids": {
                "gateway_id": rng.choice(["gw-1", "gw-1", "gw-2", "gw-3", "", None])
            },
            "rssi": rng.choice(
                [-80, -80, -91.5, -1e2, rng.randint(-120, -60), 0, "-70", None, True]
            ),
            "snr": rng.choice([7, -0.25, 0, "NaN", None, [1]]),
        }
        return entry if rng.random() < 0.95 else None

    def random_envelope(frame: dict) -> str | None:
        overrides = {
            "f_cnt": rng.choice([None, 0, 1, 2, 2, 5, 9]),
            "rx_metadata": rng.choice(
                [
                    None,
                    *([random_rx_metadata() for _ in range(size)] for size in range(5)),
                ]
            ),
        }
        if rng.random() < 0.1:
            overrides["frm_payload"] = rng.choice(
                ["AQ", "AQ=", "A===", "AQ==\n", " AQ==", "AQ==AQ==", "====", "-_-_"]
            )
        if rng.random() < 0.1:
            overrides["settings"] = rng.choice(
                [None, {"data_rate": {"lora": None}}, {"data_rate": {"lora": {}}}]
            )
        envelope = make_envelope(frame, **overrides)
        variants = [
            envelope[:-1],
            envelope + "x",
            f"[{envelope}]",
            "\n " + json.dumps(json.loads(envelope), indent=1) + " ",
        ]
        return (
            envelope
            if rng.random() < 0.85
            else rng.choice(_INVALID_JSON_OBJECTS + variants * 2)
        )

    frames_by_seq = {
        frame["seq"]: frame for frame in generate_edge_case_frames(rng, count)
    }
    return _with_duplicates(
        rng,
        [
            frame | {"envelope": random_envelope(frame)}
            for frame in frames_by_seq.values()
        ],
    )


def _generate_log(rng: Random, count: int) -> list[dict]:
    def make_row(log_id: int, seconds: float) -> dict:
        message_type = rng.choices(
            ["KEEPALIVE", "DISCOVER", "COMMAND", "ACK", "ROSTER", "ack"],
            [20, 10, 30, 28, 10, 2],
        )[0]
        is_downlink = rng.random() < {"COMMAND": 0.5, "ROSTER": 0.9}.get(
            message_type, 0.01
        )
        run_id = rng.choice([1] * 8 + list(range(2, 12)))
        delays = [None, 0, -5000, 1000 * rng.randint(1, 21), 10 ** rng.randint(5, 9)]
        delay = rng.choices(delays, [4, 1, 1, 20, 1])
        clock_offset = timedelta(seconds=rng.choice([0, 0, -30, 30, -3600]))
        return {
            "log_id": log_id,
            "run_id": run_id,
            "network_id": NETWORKS[run_id % len(NETWORKS)],
            "logged_at": timestamp_at(round(seconds, 3)).replace(tzinfo=None)
            + clock_offset,
            "message_type": message_type,
            "source_device_id": "SERVER" if is_downlink else rng.choice(DEVICES),
            "target_device_id": rng.choice([*DEVICES, None, "", "SERVER"]),
            "success": rng.random() < 0.85,
            "spreading_factor": rng.choice([*LABELS, ""]),
            "rssi": -70.0 if run_id == 5 else _random_reading(rng, -90),
            "snr": _random_reading(rng, 3),
            "end_to_end_delay_ms": 4100 if run_id in (4, 5) else delay[0],
            "session_id": rng.choice([None, "", *(f"s{i}" for i in range(8))]),
            "payload_size_bytes": rng.choice([None, 0, 1, 4]),
            "server_timestamp": timestamp_at(seconds).timestamp(),
        }

    return [
        make_row(log_id, seconds)
        for log_id, seconds in zip(_ids(rng, count), _random_times(rng, count))
    ]


def _generate_downlinks(rng: Random, count: int) -> list[dict]:
    def random_payload() -> bytes | None:
        peers = rng.choices(_ADDRESSES, k=rng.choice([0, 1, 2, 3, 40]))
        roster = "80" + "".join(peers) + rng.choice(["", "", "01"])
        payload_hex = rng.choices([roster, "0342", "81", "", None], [80, 14, 2, 2, 2])[
            0
        ]
        return None if payload_hex is None else bytes.fromhex(payload_hex)

    rows = [
        {
            "downlink_id": downlink_id,
            "run_id": rng.choice([1, 1, 1, 1, 2, 3, 6, 11, 99]),
            "network_id": rng.choice(NETWORKS),
            "ts": timestamp_at(seconds),
            "device_id": rng.choice([*DEVICES, ""]),
            "session_id": rng.choice([None, "", "s1"]),
            "payload": random_payload(),
        }
        for downlink_id, seconds in enumerate(_random_times(rng, count))
    ]
    return _with_duplicates(rng, rows)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the captures."""
    rng = Random(seed)
    fleet_device_ids = [*DEVICES[4:], A, "gone"]
    fleet = [
        {"network_id": network, "device_id": device}
        for network in NETWORKS[2:]
        for device in fleet_device_ids
    ]
    run_settings = [
        ("SF7", 60),
        ("SF7", 120),
        ("SF9", 60),
        ("SF12", 60),
        ("SF12", 120),
        ("SF10", 60),
    ]
    run_settings += [("SF7", 0), ("SF9", None), (None, None), ("SF7", 60)]
    commands = [
        {
            "command_id": command_id,
            "network_id": rng.choice(NETWORKS),
            "target_device_id": rng.choice([*DEVICES, None, "", "never heard"]),
            "queued_at": timestamp_at(seconds),
            "body": rng.choice([None, b"", b"\x00", b"body"]),
        }
        for command_id, seconds in zip(_ids(rng, 1000), _random_times(rng, 1000))
    ]
    return {
        "uplink_frames": generate_edge_case_frames(rng, 1000),
        "uplink_records": _generate_records(rng, 600),
        "queued_commands": _with_duplicates(rng, commands),
        "presence_registry": [
            device | {"last_seen": timestamp_at(rng.randrange(0, 38_000, 10))}
            for device in fleet[::2]
        ],
        "message_log": _generate_log(rng, 2000),
        "experiment_runs": [
            {"run_id": run_id, "network_id": "busy", "device_count": (run_id + 2) % 4}
            | {"run_sf": spreading_factor, "run_interval_s": interval}
            for run_id, (spreading_factor, interval) in enumerate(run_settings, 1)
        ],
        "downlink_frames": _generate_downlinks(rng, 400),
        "fleet_devices": [
            device
            | {"spreading_factor": rng.choice([*LABELS, "sf7"])}
            | {"poll_interval_s": rng.choice([None, 0, -5, 20, 60, 600])}
            for device in fleet[2:]
        ],
        "power_profiles": PROFILES,
    }
