"""Tests for catalog queries against their SQL definitions in DuckDB, or else the brute-force server model."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from radiofleet.plans.catalog import QUERIES
from radiofleet.plans.definitions import list_defined_queries, load_query_sql
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, query_duckdb, physical_plan
from tests.support.server_model import ServerModel


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield futures of each selected case's rows and plan, run concurrently as one small query leaves most cores idle."""

    def run_query(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        return result.toArrow(), physical_plan(result)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (params["name"], request.getfixturevalue(params["folder"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition_without_cartesian_or_nested_loop_join(
    outcomes, request, name, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = query_duckdb(data_dir, load_query_sql(name))
    rows, plan = outcomes[name, data_dir].result()
    assert expected.num_rows > 0
    assert rows.column_names == expected.column_names
    assert_same_rows(rows, expected)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("folder", ["awkward_dir"])
@pytest.mark.parametrize(
    ("name", "part"),
    [
        ("bind_command_sessions", "commands"),
        ("match_acks", "acks"),
        ("session_lifecycle", "sessions"),
        ("trace_commands", "traces"),
        ("derive_message_log", "log"),
        ("derive_downlinks", "outbox"),
        ("uplinks_to_network_report", "network_reports"),
        ("resume_server_state", "devices"),
    ],
)
def test_replay_query_matches_server_model(outcomes, request, name, part, folder):
    data_dir = request.getfixturevalue(folder)
    rows, _ = outcomes[name, data_dir].result()
    assert_same_rows(
        rows, getattr(ServerModel(read_rows(data_dir, "uplink_frames")), part)
    )


@pytest.mark.parametrize(("name", "folder"), [("stream_message_log", "awkward_dir")])
def test_streamed_log_matches_server_model_on_accepted_records(
    outcomes, request, name, folder
):
    data_dir = request.getfixturevalue(folder)
    accepted_rows = query_duckdb(data_dir, load_query_sql("ingest_uplinks")).to_pylist()
    rows, _ = outcomes[name, data_dir].result()
    assert_same_rows(
        rows,
        ServerModel(
            [
                row | {"payload": bytes.fromhex(row["payload_hex"])}
                for row in accepted_rows
            ]
        ).log,
    )
