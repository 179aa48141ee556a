"""Streaming job that validates broker messages from the landing folder and stores each once as accepted or rejected."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.operators import records
from radiofleet.sources.journal import Journal
from radiofleet.sources.results import AppendTable, write_tables_concurrently
from radiofleet.sources.scratch import materialize
from radiofleet.streaming.job import StreamJob

_ACCEPTED_SCHEMA = """
    seq BIGINT, network_id STRING, ts TIMESTAMP, device_id STRING, message_type STRING, payload BINARY,
    payload_size_bytes INT, target_address INT, rssi DOUBLE, snr DOUBLE, spreading_factor STRING"""
REJECTED_SCHEMA = "seq BIGINT, network_id STRING, ts TIMESTAMP, reason STRING, device_id STRING, envelope STRING"
_COUNTS_SCHEMA = "network_id STRING, day DATE, outcome STRING, records BIGINT"


class UplinkIntake(StreamJob):
    """Append records to ``accepted`` or ``rejected``, and maintain daily counts per network and outcome.

    Records are deduplicated against the stored tables rather than the state store, so arbitrarily late duplicates
    are detected without growing state. A duplicate has the same timestamp as its original, so only that hour is read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.accepted = Journal(spark, f"{folder}/accepted", _ACCEPTED_SCHEMA)
        self.rejected = Journal(spark, f"{folder}/rejected", REJECTED_SCHEMA)
        self.counts = AppendTable(spark, f"{folder}/counts", _COUNTS_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return the newly accepted frames."""
        validated_df = materialize(records.validate_records(batch_df))
        records_by_table = {
            self.accepted: records.accepted(validated_df),
            self.rejected: records.rejected(validated_df),
        }
        outputs = {
            table: partial(table.unseen, df, "seq", batch_id)
            for table, df in records_by_table.items()
        }
        accepted_df, rejected_df = write_tables_concurrently(outputs, batch_id)
        self.counts.write(
            records.count_ingest_outcomes(accepted_df, rejected_df), batch_id
        )
        return accepted_df

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .groupBy("network_id", "day", "outcome")
            .agg(F.sum("records").alias("records"))
        )
