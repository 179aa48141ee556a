"""Ingestion queries that decode and validate raw messages and archived frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.jobs import ingest
from radiofleet.operators import audits, gateways, messages, records, uplinks
from radiofleet.sources.scratch import create_scratch_folder
from radiofleet.sources.tables import read_table, table_path

# The time zone of the server's local clock.
SERVER_ZONE = "-03:00"


def parse_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every message envelope, valid or not, into sender, payload text and signal columns."""
    return records.parse_uplinks(read_table(spark, data_dir, "uplink_records"))


def validate_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that the server would ignore, each with its rejection reason."""
    return records.rejected(
        records.validate_records(read_table(spark, data_dir, "uplink_records"))
    )


def ingest_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw records and return the table of decoded, valid uplinks with hex-encoded payloads."""
    ingested = ingest.ingest_uplinks(
        spark,
        table_path(data_dir, "uplink_records"),
        create_scratch_folder(spark),
        "parquet",
    )
    return ingested.withColumn("payload", F.hex("payload")).withColumnRenamed(
        "payload", "payload_hex"
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each archived frame's type and size, plus the target address and body of commands."""
    return uplinks.decode_frames(read_table(spark, data_dir, "uplink_frames"))


def to_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert uplinks and downlinks to the log schema, without protocol state."""
    frames = read_table(spark, data_dir, "uplink_frames")
    downlinks = read_table(spark, data_dir, "downlink_frames")
    return messages.to_log_records(frames, downlinks, SERVER_ZONE)


def downlink_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the downlink frames as broker messages and return the outbox."""
    return ingest.publish_downlinks(
        spark, table_path(data_dir, "downlink_frames"), create_scratch_folder(spark)
    )


def late_uplink_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates and out-of-order arrivals per network."""
    return audits.late_uplink_audit(read_table(spark, data_dir, "uplink_frames"))


def frame_counter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost uplinks, duplicate uplinks and frame counter resets per device."""
    return audits.frame_counter_loss(read_table(spark, data_dir, "uplink_records"))


def first_gateway_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-network bias from logging the first gateway's RSSI instead of the strongest."""
    return gateways.first_gateway_bias(read_table(spark, data_dir, "uplink_records"))


def gateway_signal_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gateway's systematic RSSI offset."""
    return gateways.gateway_signal_offsets(
        read_table(spark, data_dir, "uplink_records")
    )
