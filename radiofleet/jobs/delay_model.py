"""Job that fits the delay model and saves its coefficients."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.models import delay_model
from radiofleet.sources import schemas
from radiofleet.sources.results import SnapshotTable
from radiofleet.sources.scratch import materialize
from radiofleet.sources.tables import read_files


def fit_delay_model(
    spark: SparkSession, log: str, runs: str, coefficients: str
) -> DataFrame:
    """Fit delay as a function of polling interval and spreading factor, and save the coefficients.

    Returns the observed and fitted delay for each test condition.
    """
    observed_df = materialize(
        delay_model.observed_delays(
            read_files(spark, log, schemas.MESSAGE_LOG),
            read_files(spark, runs, schemas.EXPERIMENT_RUNS),
        )
    )
    model = delay_model.fit(observed_df)
    SnapshotTable(spark, coefficients).write(model.as_table(spark))
    return observed_df.withColumn("fitted_s", model.predict_s())
