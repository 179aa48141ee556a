"""Tests for loading, streaming, analysing and exporting CSV logs."""

from pathlib import Path

import pytest

from radiofleet.jobs.captures import (
    DETAIL_TABLES,
    analyze_captures,
    load_captures,
    read_captures,
)
from radiofleet.operators.messages import nullify_empty_log_fields, with_log_timestamps
from radiofleet.replay.server import replay
from radiofleet.sources.captures import CaptureFolder, stream_capture_lines
from radiofleet.sources.location import Location
from radiofleet.sources.log_files import FORMATS, read_message_log, write_message_log
from radiofleet.sources.results import SnapshotTable
from radiofleet.sources.schemas import CSV_HEADER, LOG_FIELDS
from radiofleet.sources.tables import read_table
from radiofleet.streaming.captures import CaptureLoader
from tests.support.builders import A, B, make_frames, log
from tests.support.capture_model import CaptureModel
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.streams import delete_last_commit

pytestmark = pytest.mark.usefixtures("side_by_side")

HEADER = ",".join(CSV_HEADER)
ACK = "2026-03-08 02:30:05.000,ACK,b,,True,SF9,-90,5,3500,a_1,1,1772937005"

# Synthetic capture files with deliberately malformed lines.
FILES = {
    "net/take 1/SF9_60.csv": "\r\n".join(
        [
            HEADER,
            "2026-03-08 02:30:00.000,DISCOVER,a,,True,SF9,-80,7.5,,a_1,1,1772937000.000001",
            " 2026-03-08 02:30:00.001,ROSTER,SERVER,a,True,,,,,a_1,3,1772937000.001",
            "",
            "   ",
            '2026-03-08 02:30:01.000,COMMAND,a,"tank ""é"", 7",False,SF9,err,6,,a_1,4,1772937001',
            "2026-03-08 02:30:02.000,ACK,b,,maybe,SF9,-85,,1500.0,a_1,1.5,1772937002",
            ACK,
            ACK,
            HEADER,
            ACK + ",surplus",
            ACK[:40],
            ACK[:40],
            ACK.replace("03-08", "02-30"),
            '2026-03-08 02:30:06.000,ACK,b,,True,SF9,-90,5,3500,"cut, in, quotes',
        ]
    ),
    "net/a+b%20c/SF7_120 (copy).csv": "snr,timestamp,message_type,rssi\n2,2026-01-01 00:00:00.000,KEEPALIVE,-70\n",
    "nët/x/sf7_60.csv": HEADER + "\n",
    "net/x/empty.csv": "",
    "net/x/blank.csv": "\n\n",
    "net/x/late_header.txt": f"\n{HEADER}\n{ACK}\n",
}
MODELS = [CaptureModel(*file) for file in FILES.items()]


def write_capture_files(folder: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_load_parses_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    loaded_df = load_captures(
        spark,
        write_capture_files(tmp_path / "captures", FILES),
        str(tmp_path / "output"),
    )
    assert_same_rows(loaded_df, [row for model in MODELS for row in model.typed_rows()])
    assert_same_rows(
        loaded_df.groupBy("run_sf", "run_interval_s").count(),
        [("SF9", 60, 6), (None, None, 1)],
    )

    quarantine_df = SnapshotTable(spark, str(tmp_path / "output" / "quarantine")).read()
    assert_same_rows(
        quarantine_df.filter("file_path = 'net/take 1/SF9_60.csv'")
        .groupBy("reason")
        .sum("copies"),
        [("header", 1), ("field_count", 4), ("bad_timestamp", 1)],
    )


def test_file_split_across_partitions_uses_its_own_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    folder = write_capture_files(tmp_path / "captures", FILES)
    assert (
        CaptureFolder(session, folder).lines().select("offset").distinct().count() > 3
    )
    assert_same_rows(
        read_captures(session, folder),
        [row for model in MODELS for row in model.typed_rows()],
    )


def test_reads_single_capture_by_file_path(spark, tmp_path):
    folder = write_capture_files(tmp_path, {"SF12_180.csv": f"\ufeff{HEADER}\n{ACK}"})
    df = read_captures(spark, f"{folder}/SF12_180.csv").select(
        "file_path", "run_sf", "run_interval_s", "rssi"
    )
    assert_same_rows(df, [("SF12_180.csv", "SF12", 180, -90.0)])


def test_analysis_reports_every_file_and_writes_detail_tables(spark, tmp_path):
    report_df = analyze_captures(
        spark,
        write_capture_files(tmp_path / "captures", FILES),
        str(tmp_path / "output"),
    )
    assert_same_rows(
        report_df.drop("ci_low_s", "ci_high_s"),
        [model.report_row() for model in MODELS],
    )
    # Delays of 1.5, 3.5 and 3.5 seconds have a standard error of 2/3, and the critical t-value is 4.30265273.
    assert_same_rows(
        report_df.select("ci_low_s", "ci_high_s").dropna(), [(-0.03510182, 5.70176849)]
    )

    tables = {
        name: SnapshotTable(spark, str(tmp_path / "output" / name)).read()
        for name in DETAIL_TABLES
    }
    row_counts = {name: table.count() for name, table in tables.items()}
    assert row_counts == {
        "delivery_by_sf": 1,
        "delay_by_sf": 1,
        "delay_histogram": 10,
        "rssi_histogram": 30,
        "type_counts": 5,
        "delay_boxes": 1,
    }
    assert_same_rows(
        tables["delay_boxes"].drop("file_path"),
        [("SF9", 3, 1.5, 2.5, 3.5, 3.5, 3.5, 0)],
    )


def test_stream_loads_each_file_exactly_once(spark, tmp_path):
    folder, names = tmp_path / "captures", list(FILES)
    folder.mkdir()
    for new_files in (
        [],
        ["net/x/empty.csv"],
        names[:2],
        [name for name in names[2:] if FILES[name]],
    ):
        write_capture_files(folder, {name: FILES[name] for name in new_files})
        loader = CaptureLoader(spark, str(tmp_path / "job"), str(folder))
        manifest_df = loader.catch_up(
            stream_capture_lines(spark, str(folder), files_per_batch=2)
        )

    assert_same_rows(manifest_df, [model.manifest_row() for model in MODELS])
    assert_same_rows(
        loader.log.read(), [row for model in MODELS for row in model.typed_rows()]
    )
    assert sum(row.copies for row in loader.quarantine.read().collect()) == sum(
        model.rejected for model in MODELS
    )


def test_detects_empty_files_after_file_source_log_compaction(spark, tmp_path):
    session = spark.newSession()
    names = ["a.csv", "b c+%.csv", "é/d.csv"]
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    folder = write_capture_files(tmp_path / "captures", dict.fromkeys(names, ""))
    loader = CaptureLoader(session, str(tmp_path / "job"), folder)
    loader.catch_up(stream_capture_lines(session, folder, files_per_batch=1))
    assert_same_rows(
        session.read.parquet(loader.manifest.path).select("file_path"),
        [(name,) for name in names],
    )


def test_backlog_is_listed_once_per_run_regardless_of_batch_count(
    spark, tmp_path, monkeypatch
):
    listing_calls = []
    original_empty_files = CaptureFolder.empty_files
    monkeypatch.setattr(
        CaptureFolder,
        "empty_files",
        lambda folder: listing_calls.append(folder) or original_empty_files(folder),
    )
    folder = tmp_path / "captures"
    loader = CaptureLoader(spark, str(tmp_path / "job"), str(folder))
    for names in ("ab", "c"):
        write_capture_files(folder, dict.fromkeys(names, ""))
        manifest_df = loader.catch_up(
            stream_capture_lines(spark, str(folder), files_per_batch=1)
        )
        delete_last_commit(loader.checkpoint)
    assert len(listing_calls) == 2
    assert_same_rows(manifest_df.select("file_path"), [("a",), ("b",), ("c",)])


def test_small_captures_load_in_one_micro_batch(spark, tmp_path):
    folder = write_capture_files(
        tmp_path / "captures",
        {f"{number}.csv": f"{HEADER}\n{ACK}" for number in range(1001)},
    )
    loader = CaptureLoader(spark, str(tmp_path / "job"), folder)
    assert (
        loader.catch_up(stream_capture_lines(spark, folder))
        .filter("loaded_rows = 1")
        .count()
        == 1001
    )
    assert loader.log.batches() == [0]


def test_export_matches_csv_exchange_format(spark, tmp_path):
    empty_fields = {"snr": 0.0, "end_to_end_delay_ms": 0, "session_id": ""}
    fields = empty_fields | {"success": False, "rssi": -80.0, "payload_size_bytes": 1}
    write_message_log(
        log(spark, (2, "ACK", "b"), (1.000999, "COMMAND", ' tank "é", 7', fields)),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("run_id=1/*.csv")
    assert file.read_bytes().decode().split("\r\n") == [
        HEADER,
        '2026-03-07 23:00:01.000,COMMAND," tank ""é"", 7",,False,,-80,,,,1,1772924401.000999',
        "2026-03-07 23:00:02.000,ACK,b,,True,,,,,,,1772924402",
        "",
    ]


def test_export_splits_only_long_runs_and_keeps_files_sorted(spark, tmp_path):
    rows = [
        (second, "ACK", A, {"run_id": 1 if second % 10 else 2})
        for second in reversed(range(100))
    ]
    write_message_log(log(spark, *rows), str(tmp_path), rows_per_file=10)
    long_run_files, short_run_files = (
        sorted(tmp_path.glob(f"run_id={run_id}/*.csv")) for run_id in (1, 2)
    )
    lines = [
        line for file in long_run_files for line in file.read_text().splitlines()[1:]
    ]
    assert len(short_run_files) == 1 and len(long_run_files) >= 9
    assert len(lines) == 90 and lines == sorted(lines)


def test_replayed_log_round_trips_through_export_and_capture_load(spark, tmp_path):
    frame_specs = [
        (0, B, "01"),
        (1, A, "02", {"rssi": -80.5}),
        (2, A, "0300b2"),
        (60, B, "01"),
        (65.0019, B, "04"),
    ]
    replayed_df = with_log_timestamps(
        replay(make_frames(spark, *frame_specs)).message_log(), "-03:00"
    )
    write_message_log(replayed_df, str(tmp_path / "export"), by="network_id")
    loaded_df = load_captures(spark, str(tmp_path / "export"), str(tmp_path / "output"))
    assert_same_rows(loaded_df.select(*LOG_FIELDS), replayed_df.select(*LOG_FIELDS))


@pytest.mark.parametrize("file_format", FORMATS)
def test_appended_exports_round_trip_all_rows(
    spark, awkward_dir, tmp_path, file_format
):
    log_df = read_table(spark, awkward_dir, "message_log")
    for predicate in ("log_id < 7000", "log_id >= 7000"):
        write_message_log(log_df.filter(predicate), str(tmp_path), file_format)
    expected = to_sorted_rows(
        nullify_empty_log_fields(log_df).select("run_id", *LOG_FIELDS)
    )
    assert_same_rows(read_message_log(spark, str(tmp_path), file_format), expected)


def test_export_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    texts = [
        " ",
        '"',
        '""',
        "a\\",
        '\\"',
        "#note",
        "null",
        "two\nlines",
        "\ttab\t",
        "📡",
        "x" * 10_000,
    ]
    numbers = [1e-9, 1e300, -0.1, 1 / 3, 123456789.1234567]
    rows = [
        (0, "ACK", text, {"session_id": text, "rssi": number})
        for text in texts
        for number in numbers
    ]
    write_message_log(log(spark, *rows), str(tmp_path))
    actual_df = read_message_log(spark, str(tmp_path)).select(
        "source_device_id", "session_id", "rssi"
    )
    assert set(map(tuple, actual_df.collect())) == {
        (text, text, number) for text in texts for number in numbers
    }


def test_task_export_matches_hadoop_export_with_one_file_per_partition(
    spark, tmp_path, monkeypatch
):
    def export_and_read_files(folder, pattern):
        write_message_log(log(spark, *rows), str(folder), by="network_id")
        return sorted(
            (file.parent.name, file.read_bytes()) for file in folder.glob(pattern)
        )

    texts = [
        None,
        " a ",
        "é📡",
        "two\nlines",
        "cr\rlf\r\n",
        "".join(map(chr, range(33, 65))),
        "[\\]^_`{|}~\x7f",
    ]
    rows = [
        (second, "ACK", text, {"network_id": text, "rssi": float("nan")})
        for text in texts
        for second in (1, 0)
    ]
    task_output = export_and_read_files(tmp_path / "tasks", "*/*")
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    assert task_output == export_and_read_files(tmp_path / "hadoop", "*/*.csv") and len(
        task_output
    ) == len(texts)
