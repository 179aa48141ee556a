"""Brute-force reference implementation of the server, in which every lookup scans the network's full history."""

import re
from base64 import b64encode
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from statistics import fmean, median

TTL = timedelta(seconds=300)
_MS = timedelta(milliseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MESSAGE_TYPE_NAMES = {1: "KEEPALIVE", 2: "DISCOVER", 3: "COMMAND", 4: "ACK"}


def _parse_address(device: str) -> bytes:
    return (
        bytes.fromhex(device[-4:])
        if re.fullmatch(r"(?s)eui-.*[0-9a-fA-F]{4}", device)
        else b""
    )


@dataclass
class _Session:
    discover: dict
    commands: int = 0
    target: str | None = None
    ack: dict | None = None

    @property
    def name(self) -> str:
        return f"{self.discover['device_id']}_{(self.discover['ts'] - _EPOCH) // _MS}"

    @property
    def delay_ms(self) -> int | None:
        return self.ack and (self.ack["ts"] - self.discover["ts"]) // _MS


@dataclass
class _Command:
    target: str
    frame: bytes
    seq: int
    released_by: dict | None = None

    @property
    def released(self) -> bool:
        return self.released_by is not None


@dataclass
class _History:
    last_seen: dict[str, datetime] = field(default_factory=dict)
    registry: list[str] = field(default_factory=list)
    sessions: list[_Session] = field(default_factory=list)
    commands: list[_Command] = field(default_factory=list)

    def waiting_for(self, device: str) -> list[_Command]:
        return [
            command
            for command in self.commands
            if command.target == device and not command.released
        ]

    def opened_by(self, device: str) -> list[_Session]:
        return [
            session
            for session in self.sessions
            if session.discover["device_id"] == device and not session.ack
        ]


def _deduplicate_valid_frames(frames: list[dict]) -> list[dict]:
    return list(
        {
            f["seq"]: f
            for f in frames
            if f["device_id"]
            and f["payload"]
            and f["payload"][0] in _MESSAGE_TYPE_NAMES
        }.values()
    )


def responses_in_arrival_order(frames: list[dict]) -> list[tuple]:
    """Return the responses to frames processed in input order, each at its network's maximum event time so far."""
    valid_frames = _deduplicate_valid_frames(frames)
    max_ts_by_network = {}
    restamped_frames = []
    for index, frame in enumerate(valid_frames):
        max_ts_by_network[frame["network_id"]] = max(
            max_ts_by_network.get(frame["network_id"], frame["ts"]), frame["ts"]
        )
        restamped_frames.append(
            frame | {"seq": index, "ts": max_ts_by_network[frame["network_id"]]}
        )
    return [
        (valid_frames[index]["seq"], network, device, ts, message_type, frame)
        for index, network, ts, device, message_type, _, frame in ServerModel(
            restamped_frames
        ).outbox
    ]


class ServerModel:
    """Expected output of replaying the given frames, as lists of rows in the library's column order."""

    def __init__(self, frames: list[dict]) -> None:
        self.log = []
        self.downlinks = []
        self.commands = []
        self.acks = []
        self._networks: dict[str, _History] = defaultdict(_History)
        self._frames = sorted(
            _deduplicate_valid_frames(frames), key=lambda f: (f["ts"], f["seq"])
        )
        for frame in self._frames:
            self._take(self._networks[frame["network_id"]], frame)

    @property
    def sessions(self) -> list[tuple]:
        return [
            (
                session.discover["seq"],
                network,
                session.discover["device_id"],
                session.name,
            )
            + (
                session.commands,
                session.target,
                session.ack and session.ack["seq"],
                session.delay_ms,
            )
            for network, history in self._networks.items()
            for session in history.sessions
        ]

    @property
    def devices(self) -> list[tuple]:
        return [
            (
                network,
                device,
                last_seen,
                history.registry.index(device) if device in history.registry else None,
                len(history.waiting_for(device)),
                len(history.opened_by(device)),
            )
            for network, history in self._networks.items()
            for device, last_seen in history.last_seen.items()
        ]

    @property
    def outbox(self) -> list[tuple]:
        return [
            (
                seq,
                network,
                ts,
                device,
                message_type,
                f"v3/{network}@ttn/devices/{device}/down/push",
                b64encode(frame).decode(),
            )
            for seq, network, ts, device, message_type, frame in self.downlinks
        ]

    @property
    def traces(self) -> list[tuple]:
        return [
            self._trace(seq, *sender, target, session_seq)
            for seq, *sender, _, target, session_seq, _ in self.commands
        ]

    def _trace(
        self,
        seq: int,
        network: str,
        device: str,
        target: str | None,
        session_seq: int | None,
    ) -> tuple:
        release_frame = next(
            (
                command.released_by
                for command in self._networks[network].commands
                if command.seq == seq
            ),
            None,
        )
        later_frames = (
            self._frames[self._frames.index(release_frame) + 1 :]
            if release_frame
            else []
        )
        next_frame = next(
            (
                f
                for f in later_frames
                if (f["network_id"], f["device_id"]) == (network, target)
            ),
            None,
        )
        if not next_frame or _MESSAGE_TYPE_NAMES[next_frame["payload"][0]] != "ACK":
            outcome = (
                "unacknowledged"
                if release_frame
                else "pending" if target else "unresolved"
            )
            return (
                seq,
                network,
                device,
                target,
                release_frame and release_frame["seq"],
                None,
                None,
                outcome,
            )
        closed_session_seq = next(
            row[3] for row in self.acks if row[0] == next_frame["seq"]
        )
        outcome = (
            "uncredited"
            if closed_session_seq is None
            else "credited" if closed_session_seq == session_seq else "miscredited"
        )
        ack_delay_ms = (
            next_frame["ts"] - next(f["ts"] for f in self._frames if f["seq"] == seq)
        ) // _MS
        return (
            seq,
            network,
            device,
            target,
            release_frame["seq"],
            next_frame["seq"],
            ack_delay_ms,
            outcome,
        )

    @property
    def network_reports(self) -> list[tuple]:
        return [self._report(network) for network in self._networks]

    def _report(self, network: str) -> tuple:
        commands, acks, downlinks = (
            [row for row in rows if row[1] == network]
            for rows in (self.commands, self.acks, self.downlinks)
        )
        history = self._networks[network]
        released_count = sum(command.released for command in history.commands)
        closed_sessions = [session for session in history.sessions if session.ack]
        delays = [
            session.delay_ms / 1000 for session in closed_sessions if session.delay_ms
        ]
        discovery_counts = (len(history.sessions), len(downlinks) - released_count)
        delivery_counts = (
            len(commands),
            len(history.commands),
            released_count,
            len(acks),
            len(closed_sessions),
        )
        delivery_rate = 100 * len(acks) / len(commands) if commands else 0.0
        return (
            network,
            *discovery_counts,
            *delivery_counts,
            delivery_rate,
            *((fmean(delays), median(delays)) if delays else (None, None)),
        )

    def _take(self, history: _History, frame: dict) -> None:
        device = frame["device_id"]
        payload = frame["payload"]
        message_type = _MESSAGE_TYPE_NAMES[frame["payload"][0]]
        history.last_seen[device] = frame["ts"]
        history.registry += [] if device in history.registry else [device]
        due_commands = history.waiting_for(device)[:1]

        matching_devices = [
            peer
            for peer in history.registry
            if len(payload) > 2 and _parse_address(peer) == payload[1:3]
        ]
        target = (
            matching_devices[0]
            if message_type == "COMMAND" and matching_devices
            else None
        )
        history.commands += (
            [_Command(target, b"\x03" + (payload[3:] or b"\x42"), frame["seq"])]
            if target
            else []
        )
        session = self._touch_session(history, frame, message_type, target)

        session_id = session and session.name
        radio_fields = [
            frame.get(column) or None for column in ("spreading_factor", "rssi", "snr")
        ]
        delay_ms = (session and session.delay_ms) or None
        log_fields = (
            message_type,
            device,
            target,
            message_type != "COMMAND" or bool(target),
            *radio_fields,
            delay_ms,
            session_id,
            len(payload),
        )
        self.log.append(
            (frame["seq"], 0, frame["network_id"], frame["ts"], *log_fields)
        )

        if due_commands:
            due_commands[0].released_by = frame
            self._answer(
                frame,
                "COMMAND",
                due_commands[0].frame,
                session_id if message_type == "DISCOVER" else None,
                [True],
            )
        elif message_type == "DISCOVER":
            history.registry = [
                peer
                for peer in history.registry
                if frame["ts"] - history.last_seen[peer] < TTL
            ]
            peer_addresses = [
                _parse_address(peer) for peer in history.registry if peer != device
            ]
            self._answer(
                frame,
                "ROSTER",
                b"\x80" + b"".join(peer_addresses),
                session_id,
                [True, any(peer_addresses) or not peer_addresses],
            )

    def _touch_session(
        self, history: _History, frame: dict, message_type: str, target: str | None
    ) -> _Session | None:
        device = frame["device_id"]
        payload = frame["payload"]
        history.sessions += [_Session(frame)] if message_type == "DISCOVER" else []
        candidates = {
            "DISCOVER": history.sessions[-1:],
            "COMMAND": history.opened_by(device),
            "ACK": [s for s in history.sessions if s.target == device and not s.ack],
        }
        session = next(iter(candidates.get(message_type, [])), None)
        sender_fields = (frame["seq"], frame["network_id"], device)
        session_fields = (
            (session.discover["seq"], session.name) if session else (None, None)
        )
        if message_type == "COMMAND":
            self.commands.append(
                (
                    *sender_fields,
                    int.from_bytes(payload[1:3]) if len(payload) > 2 else None,
                    target,
                    *session_fields,
                )
            )
            if session:
                session.commands, session.target = session.commands + 1, target
        if message_type == "ACK":
            if session:
                session.ack = frame
            self.acks.append(
                (*sender_fields, *session_fields, session and session.delay_ms)
            )
        return session

    def _answer(
        self,
        frame: dict,
        message_type: str,
        payload: bytes,
        session_id: str | None,
        success_flags: list[bool],
    ) -> None:
        seq, network, ts, device = (
            frame[column] for column in ("seq", "network_id", "ts", "device_id")
        )
        self.downlinks.append((seq, network, ts, device, message_type, payload))
        for step, success in enumerate(success_flags, 1):
            log_fields = (
                message_type,
                "SERVER",
                device,
                success,
                *[None] * 4,
                session_id,
                len(payload),
            )
            self.log.append((seq, step, network, ts, *log_fields))
