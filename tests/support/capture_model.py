"""Reference implementation that parses and summarises capture files using only the standard library."""

import csv
import math
import re
import statistics
from datetime import datetime

from radiofleet.sources.schemas import CSV_HEADER

_TIMESTAMP_PATTERN = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}")


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(text)
            if _TIMESTAMP_PATTERN.fullmatch(text or "")
            else None
        )
    except ValueError:
        return None


def _parse_float(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def _parse_int(text: str | None) -> int | None:
    number = _parse_float(text)
    return int(number) if number is not None and number.is_integer() else None


def _describe(values: list[float]) -> tuple:
    mean = statistics.fmean(values) if values else None
    stddev = statistics.stdev(values) if len(values) > 1 else None
    return (
        len(values),
        mean,
        stddev,
        min(values, default=None),
        max(values, default=None),
    )


class CaptureModel:
    """Reference model of a single capture file."""

    def __init__(self, file_path: str, content: str) -> None:
        self.file_path = file_path
        header, *lines = re.split(r"\r?\n", content)
        self.names, *rows = (
            [field.strip(" ") or None for field in next(csv.reader([line]))]
            for line in [header, *(line for line in lines if line.strip(" "))]
        )
        well_formed_lines = [
            dict(zip(self.names, row)) for row in rows if len(row) == len(self.names)
        ]
        self.lines = [
            line
            for line in well_formed_lines
            if _parse_timestamp(line.get("timestamp"))
        ]
        self.rejected = len(rows) - len(self.lines)

    def typed_rows(self) -> list[tuple]:
        """Return the expected typed log rows for this file."""
        filename_match = re.fullmatch(
            r"(SF\d{1,9})_(\d{1,9})\.csv", self.file_path.rpartition("/")[2]
        )
        run_settings = (
            (filename_match[1], int(filename_match[2]))
            if filename_match
            else (None, None)
        )
        parsers = {
            "timestamp": _parse_timestamp,
            "success": {"True": True, "False": False}.get,
        }
        parsers |= dict.fromkeys(["rssi", "snr", "server_timestamp"], _parse_float)
        parsers |= dict.fromkeys(
            ["end_to_end_delay_ms", "payload_size_bytes"], _parse_int
        )
        return [
            (
                self.file_path,
                *run_settings,
                *(
                    parsers.get(column, lambda text: text)(line.get(column))
                    for column in CSV_HEADER
                ),
            )
            for line in self.lines
        ]

    def manifest_row(self) -> tuple:
        """Return the expected manifest row for this file."""
        timestamps = [_parse_timestamp(line["timestamp"]) for line in self.lines]
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        return (
            self.file_path,
            len(self.lines),
            self.rejected,
            "spreading_factor" in self.names,
            *time_range,
        )

    def report_row(self) -> tuple:
        """Return the expected report row for this file, excluding the confidence interval."""

        def filter_by_type(message_type: str) -> list[dict]:
            return [
                line for line in self.lines if line.get("message_type") == message_type
            ]

        def response_rate(response_type: str, request_type: str) -> float:
            return (
                100
                * len(filter_by_type(response_type))
                / len(filter_by_type(request_type))
                if filter_by_type(request_type)
                else 0.0
            )

        def get_numeric_values(lines: list[dict], column: str) -> list[float]:
            return [
                value
                for line in lines
                if (value := _parse_float(line.get(column))) is not None
            ]

        delays = [
            delay / 1000
            for delay in get_numeric_values(
                filter_by_type("ACK"), "end_to_end_delay_ms"
            )
        ]
        signal_samples = [
            line for line in self.lines if line.get("rssi") and line.get("snr")
        ]
        return (
            self.file_path,
            len(self.lines),
            response_rate("ROSTER", "DISCOVER"),
            sum(line.get("success") == "True" for line in filter_by_type("ROSTER")),
            response_rate("ACK", "COMMAND"),
            *_describe(delays)[:2],
            statistics.median(delays) if delays else None,
            *_describe(delays)[2:],
            *_describe(get_numeric_values(signal_samples, "rssi")),
            *_describe(get_numeric_values(signal_samples, "snr")),
        )
