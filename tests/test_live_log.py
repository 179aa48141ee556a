"""Tests for publishing the live CSV log directly from Spark tasks and reading its small files in few partitions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from radiofleet.session import (
    LISTING_TASKS_SETTING,
    OPEN_COST_SETTING,
    many_small_files,
)
from radiofleet.sources import live_log
from radiofleet.sources.captures import CaptureFolder
from radiofleet.sources.line_files import write_line_files
from radiofleet.sources.location import Location
from tests.support.builders import log


def make_log_lines(spark, *senders):
    log_df = log(
        spark,
        *(
            (second, "ACK", sender, {"network_id": sender})
            for second, sender in enumerate(senders)
        ),
    )
    return log_df.selectExpr(
        "*", "logged_at AS ts", "log_id AS seq", "0 AS step", "'day.csv' AS file_name"
    )


def read_csv_contents(folder):
    return {
        file.relative_to(folder): file.read_bytes() for file in folder.rglob("*.csv")
    }


def test_task_publish_matches_hadoop_output_and_can_overwrite_it(
    spark, tmp_path, monkeypatch
):
    senders = ["a", "a", " b ", 'c, "é"', "d/%\\", "#e", "two\nlines"]
    hadoop_dir = tmp_path / "hadoop"
    task_dir = tmp_path / "the tasks %41"
    with monkeypatch.context() as patch:
        patch.setattr(Location, "mounted_path", lambda _: None)
        live_log.publish_files(make_log_lines(spark, *senders), str(hadoop_dir))

    monkeypatch.delattr(Location, "publish_as")
    live_log.publish_files(make_log_lines(spark, *senders), str(task_dir))
    assert (
        read_csv_contents(task_dir) == read_csv_contents(hadoop_dir)
        and len(list(task_dir.iterdir())) == 6
    )

    live_log.publish_files(make_log_lines(spark, *"a" * 30), str(hadoop_dir))
    assert spark.read.csv(f"{hadoop_dir}/network-a", header=True).count() == 30


def test_no_files_are_published_if_any_write_fails(spark, tmp_path):
    lines_df = spark.range(4, numPartitions=4).selectExpr(
        "string(id) AS key", "'line' AS line"
    )
    with pytest.raises(PySparkException, match="ZeroDivisionError"):
        write_line_files(
            lines_df,
            str(tmp_path),
            "header",
            lambda key, _: f"{6 // (3 - int(key))}.csv",
        )
    assert not read_csv_contents(tmp_path)


def test_many_small_files_uses_few_partitions_and_restores_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": "2",
    }
    for name, value in (settings | {LISTING_TASKS_SETTING: "3"}).items():
        session.conf.set(name, value)
    for number in range(200):
        (tmp_path / f"{number}.csv").write_text("line")
    with many_small_files(session):
        partition_ids = (
            CaptureFolder(session, str(tmp_path))
            .lines()
            .select(F.spark_partition_id())
            .collect()
        )
    assert len(partition_ids) == 200 and len(set(partition_ids)) <= 3
    assert [
        session.conf.get(name, None)
        for name in (OPEN_COST_SETTING, LISTING_TASKS_SETTING)
    ] == [None, "3"]
