"""Command-line interface: one subcommand per batch or streaming job, plus ``query`` for the predefined queries."""

import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from radiofleet.jobs import (
    captures,
    delay_model,
    ingest,
    live_analysis,
    presence,
    replay,
)
from radiofleet.plans.catalog import QUERIES
from radiofleet.session import build_session, many_small_files
from radiofleet.sources import log_files, schemas
from radiofleet.sources.captures import stream_capture_lines
from radiofleet.sources.landing import FORMATS as LANDING_FORMATS
from radiofleet.sources.landing import read_uplink_stream
from radiofleet.sources.tables import FILES_PER_BATCH, read_files, stream_files
from radiofleet.streaming.ack_timeouts import AckTimeouts
from radiofleet.streaming.backlogs import CommandBacklogs
from radiofleet.streaming.captures import CaptureLoader
from radiofleet.streaming.doubles import DuplicateFilter
from radiofleet.streaming.intake import UplinkIntake
from radiofleet.streaming.job import StreamJob
from radiofleet.streaming.monitors import RunReports, SignalWindows, TrafficWindows
from radiofleet.streaming.presence import PresenceTracker
from radiofleet.streaming.responder import UplinkResponder
from radiofleet.streaming.server import MessageServer

_FRAME_MONITORS = {
    "presence": PresenceTracker,
    "traffic": TrafficWindows,
    "signal": SignalWindows,
}
_LOG_MONITORS = {"reports": RunReports, "acks": AckTimeouts}


def _run_query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    """Run a predefined query on a data directory, and show the first rows or write the full result as Parquet."""
    result_df = QUERIES[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _export_log(spark: SparkSession, log: str, output: str, file_format: str) -> None:
    """Export the message log in the server's exchange format, partitioned by run."""
    log_files.write_message_log(
        read_files(spark, log, schemas.MESSAGE_LOG), output, file_format
    )


def _run_streaming_job(job: StreamJob, every: str | None, *streams: DataFrame) -> None:
    job.start(*streams, every=every).awaitTermination()


def _ingest_frames(
    spark: SparkSession,
    landing: str,
    output: str,
    file_format: str,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Stream records from the landing directory and write each exactly once, as accepted or rejected."""
    _run_streaming_job(
        UplinkIntake(spark, output),
        every,
        read_uplink_stream(spark, landing, file_format, files_per_batch),
    )


def _process_uplinks(
    spark: SparkSession,
    landing: str,
    log: str,
    outbox: str,
    state: str,
    *,
    file_format: str,
    every: str | None,
    files_per_batch: int,
    hold_s: int,
    zone: str,
    csv_log: str | None,
    flush: bool,
) -> None:
    """Apply the messaging server's rules to uplinks in the landing directory, appending to a log and an outbox."""
    server = MessageServer(spark, state, log, outbox, hold_s, zone, csv_log)
    _run_streaming_job(
        server, every, read_uplink_stream(spark, landing, file_format, files_per_batch)
    )
    if flush:
        server.flush()


def _process_uplinks_on_arrival(
    spark: SparkSession,
    landing: str,
    outbox: str,
    state: str,
    every: str | None,
    **reading: str | int,
) -> None:
    """Respond to each frame immediately, in arrival order, appending responses to an outbox without later revision."""
    _run_streaming_job(
        UplinkResponder(spark, state, outbox),
        every,
        read_uplink_stream(spark, landing, **reading),
    )


def _deduplicate_frames(
    spark: SparkSession,
    landing: str,
    passed: str,
    state: str,
    every: str | None,
    **reading: str | int,
) -> None:
    """Deduplicate transmissions into a Parquet landing directory and record duplicate metrics."""
    _run_streaming_job(
        DuplicateFilter(spark, state, passed),
        every,
        read_uplink_stream(spark, landing, **reading),
    )


def _append_log(
    spark: SparkSession,
    log: str,
    output: str,
    state: str,
    files_per_batch: int,
    **writing: str | None,
) -> None:
    """Stream new message log rows to a log in the server's exchange format, with exactly-once semantics."""
    log_stream = stream_files(
        spark, log, schemas.MESSAGE_LOG, files_per_batch=files_per_batch
    )
    log_files.append_log_stream(log_stream, output, state, **writing).awaitTermination()


def _ingest_captures(
    spark: SparkSession,
    folder: str,
    output: str,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Load each new capture file exactly once and maintain a manifest."""
    with many_small_files(spark):
        _run_streaming_job(
            CaptureLoader(spark, output, folder),
            every,
            stream_capture_lines(spark, folder, files_per_batch),
        )


def _monitor_frames(
    spark: SparkSession,
    frames: str,
    output: str,
    kind: str,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Incrementally update presence changes, traffic windows or signal windows as frames arrive."""
    stream = stream_files(
        spark, frames, schemas.UPLINK_FRAMES, files_per_batch=files_per_batch
    )
    _run_streaming_job(_FRAME_MONITORS[kind](spark, output), every, stream)


def _monitor_log(
    spark: SparkSession,
    log: str,
    output: str,
    kind: str,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Incrementally update run reports or ACK timeouts as message log rows arrive."""
    stream = stream_files(
        spark, log, schemas.MESSAGE_LOG, files_per_batch=files_per_batch
    )
    _run_streaming_job(_LOG_MONITORS[kind](spark, output), every, stream)


def _monitor_queues(
    spark: SparkSession,
    commands: str,
    frames: str,
    output: str,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Incrementally update each device's command backlog."""
    inputs = (commands, schemas.QUEUED_COMMANDS), (frames, schemas.UPLINK_FRAMES)
    streams = (
        stream_files(spark, path, schema, files_per_batch=files_per_batch)
        for path, schema in inputs
    )
    _run_streaming_job(CommandBacklogs(spark, output), every, *streams)


def _get_help_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "").replace("%", "%%")


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler that takes the other arguments as keywords."""
    parser = ArgumentParser(
        prog="radiofleet",
        description="Message telemetry jobs for fleets of radio devices.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_help_summary(handler),
            description=_get_help_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_microbatch_command(
        name: str, handler: Callable, *path_args: str
    ) -> ArgumentParser:
        subparser = add_command(name, handler, *path_args)
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="the bound of a micro-batch",
        )
        return subparser

    def add_stream_command(
        name: str, handler: Callable, *path_args: str
    ) -> ArgumentParser:
        subparser = add_microbatch_command(name, handler, *path_args)
        subparser.add_argument(
            "--every",
            help='keep running, with a batch at this interval, such as "1 minute"',
        )
        return subparser

    def add_format_option(
        subparser: ArgumentParser, formats: Sequence[str]
    ) -> ArgumentParser:
        subparser.add_argument(
            "--format", dest="file_format", choices=formats, default=formats[0]
        )
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("data", help="the folder of input tables")
    query_parser.add_argument("--output", help="a new folder for the result")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:27}{func.__doc__}" for name, func in QUERIES.items()
    )

    add_format_option(
        add_command("ingest", ingest.ingest_uplinks, "landing", "output"),
        LANDING_FORMATS,
    )
    add_command("publish-downlinks", ingest.publish_downlinks, "downlinks", "outbox")
    add_command(
        "merge-presence", presence.upsert_presence_registry, "archive", "registry"
    ).add_argument("--seed", help="the saved registry to start from")
    add_command("derive-log", replay.derive_message_log, "archive", "output")
    add_command("derive-downlinks", replay.derive_downlinks, "archive", "outbox")
    add_command("report-networks", replay.report_networks, "archive", "output")
    add_command(
        "advance-state", replay.advance_server_state, "archive", "state"
    ).add_argument(
        "through", type=datetime.fromisoformat, help="a time such as 2026-03-01T00:00Z"
    )
    add_command(
        "replay-in-passes", replay.replay_in_passes, "archive", "state"
    ).add_argument("--passes", type=int, default=2)
    add_command("load-captures", captures.load_captures, "folder", "output")
    add_command("analyze-captures", captures.analyze_captures, "folder", "output")
    add_format_option(
        add_command("export-log", _export_log, "log", "output"), log_files.FORMATS
    )
    add_command(
        "fit-delay-model", delay_model.fit_delay_model, "log", "runs", "coefficients"
    )

    add_format_option(
        add_stream_command("intake", _ingest_frames, "landing", "output"),
        LANDING_FORMATS,
    )
    answer_parser = add_stream_command(
        "answer-uplinks", _process_uplinks, "landing", "log", "outbox", "state"
    )
    add_format_option(answer_parser, LANDING_FORMATS)
    answer_parser.add_argument(
        "--hold-s",
        type=int,
        default=0,
        help="seconds for which frames wait for earlier ones",
    )
    answer_parser.add_argument(
        "--zone", default="UTC", help="the time zone of the log's local clock"
    )
    answer_parser.add_argument(
        "--flush",
        action="store_true",
        help="handle the frames still held before stopping",
    )
    answer_parser.add_argument(
        "--csv-log", help="a folder in which to keep the current log as CSV files too"
    )
    add_format_option(
        add_stream_command(
            "answer-on-arrival",
            _process_uplinks_on_arrival,
            "landing",
            "outbox",
            "state",
        ),
        LANDING_FORMATS,
    )
    add_format_option(
        add_stream_command(
            "drop-doubles", _deduplicate_frames, "landing", "passed", "state"
        ),
        LANDING_FORMATS,
    )
    append_parser = add_format_option(
        add_stream_command("append-log", _append_log, "log", "output", "state"),
        log_files.FORMATS,
    )
    append_parser.add_argument(
        "--by",
        choices=("run_id", "network_id"),
        help="keep a folder per run or network",
    )
    serve_parser = add_microbatch_command(
        "serve-and-analyze",
        live_analysis.serve_and_analyze,
        "landing",
        "csv_log",
        "state",
        "report",
    )
    add_format_option(serve_parser, LANDING_FORMATS)
    add_stream_command(
        "follow-captures", _ingest_captures, "folder", "output"
    ).set_defaults(files_per_batch=None)
    monitor_frames_parser = add_stream_command(
        "monitor-frames", _monitor_frames, "frames", "output"
    )
    monitor_frames_parser.add_argument("--kind", choices=_FRAME_MONITORS, required=True)
    monitor_log_parser = add_stream_command(
        "monitor-log", _monitor_log, "log", "output"
    )
    monitor_log_parser.add_argument("--kind", choices=_LOG_MONITORS, required=True)
    add_stream_command(
        "monitor-queues", _monitor_queues, "commands", "frames", "output"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    handler = args.pop("run")
    try:
        handler(spark or build_session(), **args)
    except FileNotFoundError as error:
        print(f"radiofleet: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(
            f"radiofleet: {error.getMessageParameters()['path']} does not exist",
            file=sys.stderr,
        )
        return 1
    return 0
