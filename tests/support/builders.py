"""Builders for small test inputs. Rows are dictionaries; missing columns become null. All IDs are synthetic."""

import base64
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from radiofleet.sources.schemas import TABLES
from radiofleet.sources.tables import table_path

START = datetime(2026, 3, 7, 23, 0, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

# Devices with addresses 00a1, 00b2 and 00c3, one whose address collides with 00b2, and one without an address.
A = "eui-00000000000000a1"
B = "eui-00000000000000b2"
C = "eui-00000000000000c3"
B_SAME_ADDRESS = "eui-ffff0000000000B2"
NON_EUI_DEVICE = "node-7"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

PROFILES = [
    {"spreading_factor": "SF7", "tx_ma": 45.0, "tx_s": 0.1},
    {"spreading_factor": "SF9", "tx_ma": 48.0, "tx_s": 0.2},
    {"spreading_factor": "SF12", "tx_ma": 52.0, "tx_s": 1.0},
]


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows using the input table's declared schema."""
    fields = (field.split() for field in TABLES[table].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]),
    )


def make_dataframe(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from rows using the input table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to a data folder as Parquet. Unspecified tables are written empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            table_path(str(folder), table),
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from a data folder as a list of dictionaries."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def append_parquet_file(folder: Path, table: str, rows: Iterable[dict]) -> str:
    """Add a Parquet file to a folder to simulate new streaming input, and return the folder path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def append_json_file(folder: Path, records: Iterable[dict], *raw_lines: str) -> str:
    """Add a JSON Lines file to a landing folder and return the folder path."""
    fields = ("seq", "network_id", "ts", "envelope")
    lines = [
        json.dumps(
            {field: record[field] for field in fields}, default=datetime.isoformat
        )
        for record in records
    ]
    folder.mkdir(exist_ok=True)
    (folder / f"part-{len(list(folder.iterdir()))}.json").write_text(
        "\n".join([*lines, *raw_lines])
    )
    return str(folder)


def make_frame_rows(
    events: Sequence[tuple], network_id: str = "net", first_seq: int = 0
) -> list[dict]:
    """Build frame rows from ``(seconds, device, payload_hex)`` tuples, each with an optional dict of extra columns."""
    return [
        {
            "seq": seq,
            "network_id": network_id,
            "ts": timestamp_at(seconds),
            "device_id": device,
        }
        | {"payload": bytes.fromhex(payload_hex)}
        | dict(*extra_columns)
        for seq, (seconds, device, payload_hex, *extra_columns) in enumerate(
            events, first_seq
        )
    ]


def make_frames(spark: SparkSession, *events: tuple) -> DataFrame:
    """Build a single-network DataFrame using ``make_frame_rows``, with ``seq`` starting at 0."""
    return make_dataframe(spark, "uplink_frames", make_frame_rows(events))


def make_envelope(frame: dict, **overrides: object) -> str:
    """Build the broker's JSON envelope for a frame; ``overrides`` replaces fields of its ``uplink_message``."""
    sf_label = frame.get("spreading_factor")
    uplink = {
        "frm_payload": (
            None
            if frame["payload"] is None
            else base64.b64encode(frame["payload"]).decode()
        ),
        "rx_metadata": [{"rssi": frame.get("rssi"), "snr": frame.get("snr")}],
        "settings": {
            "data_rate": (
                {"lora": {"spreading_factor": int(sf_label[2:] or 0) or None}}
                if sf_label
                else {}
            )
        },
    }
    return json.dumps(
        {
            "end_device_ids": {"device_id": frame["device_id"]},
            "uplink_message": uplink | overrides,
        }
    )


def make_record_rows(rows: Iterable[dict]) -> list[dict]:
    """Build landing records by adding a broker envelope to each frame."""
    return [frame | {"envelope": make_envelope(frame)} for frame in rows]


def log_rows(events: Sequence[tuple], run_id: int = 1, first_id: int = 0) -> list[dict]:
    """Build log rows from ``(seconds, message_type, source)`` tuples, each with an optional dict of extra columns."""
    return [
        {
            "log_id": log_id,
            "run_id": run_id,
            "network_id": "net",
            "logged_at": timestamp_at(seconds).replace(tzinfo=None),
            "server_timestamp": timestamp_at(seconds).timestamp(),
            "message_type": message_type,
            "source_device_id": source,
            "success": True,
        }
        | dict(*extra_columns)
        for log_id, (seconds, message_type, source, *extra_columns) in enumerate(
            events, first_id
        )
    ]


def log(spark: SparkSession, *events: tuple) -> DataFrame:
    """Build a single-run DataFrame using ``log_rows``, with ``log_id`` starting at 0."""
    return make_dataframe(spark, "message_log", log_rows(events))


def make_delay_log(
    spark: SparkSession, delays_ms: dict[str, Sequence[int]]
) -> DataFrame:
    """Build a message log of ACKs with the given delays for each spreading factor."""
    acks = [
        (
            0,
            "ACK",
            A,
            {"spreading_factor": spreading_factor, "end_to_end_delay_ms": delay},
        )
        for spreading_factor, delays in delays_ms.items()
        for delay in delays
    ]
    return log(spark, *acks)
