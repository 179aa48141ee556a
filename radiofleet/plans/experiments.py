"""Queries by test condition: the spreading factor and polling interval configured for a run."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.jobs import delay_model
from radiofleet.models import ack_model, clipping, interval_model
from radiofleet.operators import delays, distributions, energy, exchanges, rates, signal
from radiofleet.operators.messages import with_condition
from radiofleet.protocol import CONDITION_KEY
from radiofleet.sources.scratch import create_scratch_folder
from radiofleet.sources.tables import read_table, table_path


def _read_log_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "message_log"), read_table(
        spark, data_dir, "experiment_runs"
    )


def _read_log_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_condition(*_read_log_and_runs(spark, data_dir))


def roster_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of DISCOVERs answered with a roster."""
    return rates.roster_response_rate(*_read_log_and_runs(spark, data_dir))


def command_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down command loss by stage, with a confidence interval for the ACK rate."""
    return exchanges.command_loss_funnel(*_read_log_and_runs(spark, data_dir))


def queue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long commands wait in the server's queues."""
    return exchanges.queue_retention(*_read_log_and_runs(spark, data_dir))


def exchange_completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an exchange has completed by each second, accounting for unfinished ones."""
    return exchanges.exchange_completion_curve(*_read_log_and_runs(spark, data_dir))


def rssi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 15-bin histogram of RSSI."""
    return distributions.rssi_histogram_by_condition(
        *_read_log_and_runs(spark, data_dir)
    )


def rssi_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RSSI measurement error within and between devices."""
    return signal.rssi_uncertainty(*_read_log_and_runs(spark, data_dir))


def infer_run_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's polling interval from its log."""
    return interval_model.infer_run_interval(*_read_log_and_runs(spark, data_dir))


def delay_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay statistics with a 95% confidence interval for the mean."""
    return delays.delay_confidence_interval(
        _read_log_with_conditions(spark, data_dir), CONDITION_KEY
    )


def bootstrap_median_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median delay with a 95% bootstrap confidence interval."""
    return delays.bootstrap_median_delay(
        _read_log_with_conditions(spark, data_dir), CONDITION_KEY
    )


def clipped_delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay after iterative outlier removal."""
    return clipping.clipped_delay_means(
        _read_log_with_conditions(spark, data_dir), CONDITION_KEY
    )


def stale_session_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay with and without the time added by stale sessions."""
    return exchanges.stale_session_delays(
        _read_log_with_conditions(spark, data_dir), CONDITION_KEY
    )


def compare_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean delay differs between conditions that differ in exactly one setting."""
    return delays.compare_conditions(_read_log_with_conditions(spark, data_dir))


def latency_energy_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay with battery life and identify the Pareto-optimal settings."""
    profiles = read_table(spark, data_dir, "power_profiles")
    return energy.latency_energy_tradeoff(
        _read_log_with_conditions(spark, data_dir), profiles
    )


def fit_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of delay on the run settings and return measured and predicted delays."""
    log_path = table_path(data_dir, "message_log")
    runs_path = table_path(data_dir, "experiment_runs")
    return delay_model.fit_delay_model(
        spark, log_path, runs_path, create_scratch_folder(spark)
    )


def predict_command_ack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sent command's predicted ACK probability and actual outcome."""
    return ack_model.predict_command_ack(read_table(spark, data_dir, "message_log"))
