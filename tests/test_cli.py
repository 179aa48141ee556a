"""Tests for the command-line interface."""

import inspect

import pytest

from radiofleet import cli
from radiofleet.plans.definitions import load_query_sql
from radiofleet.sources.tables import table_path
from radiofleet.streaming.monitors import RunReports
from tests.support.compare import assert_same_rows, query_duckdb

COMMAND_LINES = [
    "query delay_by_sf data",
    "ingest landed output --format parquet",
    "publish-downlinks downlinks outbox",
    "merge-presence archive registry --seed saved",
    "derive-log archive output",
    "derive-downlinks archive outbox",
    "report-networks archive output",
    "advance-state archive state 2026-03-01T00:00Z",
    "replay-in-passes archive state --passes 4",
    "load-captures captures output",
    "analyze-captures captures output",
    "export-log log output",
    "fit-delay-model log runs model",
    "intake landing output",
    "answer-uplinks landing log outbox state --hold-s 600 --flush",
    "answer-on-arrival landing outbox state --format parquet",
    "drop-doubles landing passed state",
    "append-log log output state --by run_id",
    "serve-and-analyze landing csv state report --files-per-batch 10",
    "follow-captures captures output",
    "monitor-frames frames output --kind presence",
    "monitor-log log output --kind acks",
    "monitor-queues commands frames output",
]


@pytest.mark.parametrize("line", COMMAND_LINES)
def test_parsed_arguments_match_handler_signature(line):
    arguments = vars(cli.build_parser().parse_args(line.split()))
    inspect.signature(arguments.pop("run")).bind("session", **arguments)


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "against a 1% duty cycle" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "delivery_rate", awkward_dir, "--output", output_path], spark
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        query_duckdb(awkward_dir, load_query_sql("delivery_rate")),
    )


def test_stream_stops_after_processing_available_input(spark, awkward_dir, tmp_path):
    argv = [
        "monitor-log",
        table_path(awkward_dir, "message_log"),
        str(tmp_path),
        "--kind",
        "reports",
    ]
    assert cli.main(argv, spark) == 0
    assert RunReports(spark, str(tmp_path)).result().count() == 11


@pytest.mark.parametrize("command", ["analyze-captures", "derive-log", "intake"])
def test_missing_input_exits_with_error_message(spark, tmp_path, capsys, command):
    assert (
        cli.main([command, str(tmp_path / "nowhere"), str(tmp_path / "output")], spark)
        == 1
    )
    assert f"{tmp_path / 'nowhere'} does not exist" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()
