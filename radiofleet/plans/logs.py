"""Extracts, exports, summaries and audits of the message log."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.operators import (
    audits,
    delays,
    distributions,
    exchanges,
    messages,
    rates,
    reports,
    sends,
    signal,
)
from radiofleet.session import many_small_files
from radiofleet.sources import log_files
from radiofleet.sources.scratch import materialize, create_scratch_folder
from radiofleet.sources.tables import read_table


def select_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed COMMAND and ROSTER messages."""
    failed = messages.select_messages(
        read_table(spark, data_dir, "message_log"), ["COMMAND", "ROSTER"], success=False
    )
    return failed.drop(
        "success",
        "spreading_factor",
        "rssi",
        "snr",
        "end_to_end_delay_ms",
        "server_timestamp",
    )


def completed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed exchanges with their delay in seconds."""
    completed = delays.completed_delays(read_table(spark, data_dir, "message_log"))
    return completed.select(
        "log_id",
        "run_id",
        "source_device_id",
        "session_id",
        "spreading_factor",
        "delay_s",
    )


def signal_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with both signal readings, replacing non-finite values with null."""
    samples = signal.signal_samples(read_table(spark, data_dir, "message_log"))
    return samples.select(
        "log_id",
        "run_id",
        "source_device_id",
        "message_type",
        "spreading_factor",
        "rssi",
        "snr",
    )


def write_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as CSV and read the file contents back."""
    export_dir = create_scratch_folder(spark)
    log_files.write_message_log(read_table(spark, data_dir, "message_log"), export_dir)
    with many_small_files(spark):
        return materialize(log_files.read_log_text(spark, export_dir))


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per network and message type, most frequent first."""
    return messages.message_type_counts(
        read_table(spark, data_dir, "message_log"), ["network_id"]
    )


def delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of ACKs to commands per network and overall."""
    return rates.delivery_rate(
        read_table(spark, data_dir, "message_log"), ["network_id"]
    )


def delivery_rate_by_sf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the command ACK rate and exchange duration per spreading factor."""
    return rates.delivery_rate_by_sf(read_table(spark, data_dir, "message_log"))


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median, standard deviation and range of each network's delays."""
    return delays.delay_summary(
        read_table(spark, data_dir, "message_log"), ["network_id"]
    )


def delay_by_sf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delay per network and spreading factor."""
    return delays.delay_by_sf(
        read_table(spark, data_dir, "message_log"), ["network_id"]
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 10-bin histogram of each network's delays."""
    return distributions.delay_histogram(
        read_table(spark, data_dir, "message_log"), ["network_id"]
    )


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of delay per spreading factor."""
    return distributions.delay_box_stats(read_table(spark, data_dir, "message_log"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail delay quantiles per day and overall."""
    return delays.approx_delay_quantiles(read_table(spark, data_dir, "message_log"))


def signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSSI and SNR statistics for every logged device."""
    return signal.signal_quality(
        read_table(spark, data_dir, "message_log"), ["network_id", "source_device_id"]
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between RSSI, SNR and delay per spreading factor."""
    return signal.metric_correlations(read_table(spark, data_dir, "message_log"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates, delay statistics and signal statistics in one row per run."""
    return reports.run_report(read_table(spark, data_dir, "message_log"), ["run_id"])


def exchange_phase_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each logged exchange's delay by phase."""
    return exchanges.exchange_phase_delays(read_table(spark, data_dir, "message_log"))


def log_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's local timestamps against its epoch timestamps."""
    return audits.log_clock_audit(read_table(spark, data_dir, "message_log"))


def audit_logged_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged ACK against its session's DISCOVER."""
    return audits.audit_logged_acks(read_table(spark, data_dir, "message_log"))


def audit_downlink_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile downlink frames with the log to find which were sent, failed or were never logged."""
    downlinks = read_table(spark, data_dir, "downlink_frames")
    log = read_table(spark, data_dir, "message_log")
    return sends.audit_downlink_sends(downlinks, log)
