"""Streaming job that ingests each capture file exactly once as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from radiofleet.operators import captures
from radiofleet.session import many_small_files
from radiofleet.sources.captures import CaptureFolder
from radiofleet.sources.results import (
    AppendTable,
    UpsertTable,
    write_tables_concurrently,
)
from radiofleet.sources.scratch import materialize
from radiofleet.sources.tables import empty_dataframe
from radiofleet.streaming.job import StreamJob

_MANIFEST_SCHEMA = """
    file_path STRING, loaded_rows BIGINT, rejected_rows BIGINT, has_sf_column BOOLEAN,
    first_logged_at TIMESTAMP_NTZ, last_logged_at TIMESTAMP_NTZ"""


class CaptureLoader(StreamJob):
    """Append lines from new files to ``log`` or ``quarantine``, and record every file in ``manifest``.

    The input stream should come from calling ``stream_capture_lines`` on ``capture_folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, capture_folder: str) -> None:
        super().__init__(spark, folder)
        self.capture_folder = capture_folder
        self.log = AppendTable(spark, f"{folder}/log")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.manifest = UpsertTable(
            spark, f"{folder}/manifest", ["file_path"], _MANIFEST_SCHEMA
        )
        self._input_is_fixed = self._listed = False

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self._input_is_fixed, self._listed = not every, False
        return super().start(*streams, every=every)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        with many_small_files(self.spark):
            return super().catch_up(*streams)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(captures.parse_lines(batch_df))
        outputs = {
            self.log: captures.to_typed_log(parsed_df),
            self.quarantine: captures.get_rejected_lines(parsed_df),
            self.manifest: captures.manifest(
                parsed_df, self._new_empty_files(batch_id)
            ),
        }
        write_tables_concurrently(outputs, batch_id)

    def result(self) -> DataFrame:
        return self.manifest.read()

    def _new_empty_files(self, batch_id: int) -> DataFrame:
        """Find new empty files by listing the folder, since they trigger a micro-batch but produce no rows.

        An ``availableNow`` run processes only the files present at startup, so it lists the folder only once.
        """
        if self.manifest.has(batch_id) or (self._input_is_fixed and self._listed):
            return empty_dataframe(self.spark, "file_path STRING")
        self._listed = True
        empty_files_df = CaptureFolder(self.spark, self.capture_folder).empty_files()
        return empty_files_df.join(
            self.manifest.read_before(batch_id), "file_path", "left_anti"
        )
