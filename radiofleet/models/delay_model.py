"""Regression of delay on run settings: ``ln(delay_s) = a + b * ln(interval_s) + c * spreading factor``."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.functions.power import parse_spreading_factor
from radiofleet.operators.delays import completed_delays
from radiofleet.operators.messages import with_condition
from radiofleet.protocol import CONDITION_KEY

# Relative singular values below this are rounding noise: the test conditions leave those directions undetermined.
_RANK_TOLERANCE = 1e-13


def _regressors() -> list[Column]:
    return [
        F.lit(1.0),
        F.log("run_interval_s"),
        parse_spreading_factor(F.col("run_sf")),
    ]


@dataclass(frozen=True)
class DelayModel:
    """The fitted regression coefficients a, b and c."""

    intercept: float
    per_log_interval: float
    per_spreading_factor: float

    def predict_s(self) -> Column:
        """Predict the delay in seconds from a row's ``run_sf`` and ``run_interval_s``."""
        return F.exp(
            sum(
                weight * term
                for weight, term in zip(asdict(self).values(), _regressors())
            )
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a single-row DataFrame."""
        return spark.createDataFrame(pa.Table.from_pylist([asdict(self)]))


def observed_delays(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the count ``n`` and geometric mean ``observed_s`` of positive delays for each valid test condition."""
    per_run = (
        completed_delays(log)
        .filter("delay_ms > 0")
        .groupBy("run_id")
        .agg(F.count("*").alias("n"), F.sum(F.log("delay_s")).alias("log_total"))
    )
    return (
        with_condition(per_run, runs)
        .filter(
            (F.col("run_interval_s") > 0)
            & parse_spreading_factor(F.col("run_sf")).isNotNull()
        )
        .groupBy(*CONDITION_KEY)
        .agg(
            F.sum("n").alias("n"),
            F.exp(F.sum("log_total") / F.sum("n")).alias("observed_s"),
        )
    )


def fit(observed: DataFrame) -> DelayModel:
    """Fit least squares on ``observed_delays`` weighted by ``n``, which is equivalent to fitting on all delays.

    Spark sums the twelve entries of the normal equations. If they are rank-deficient, the minimum-norm solution is used.
    """
    columns = [*_regressors(), F.log("observed_s")]
    sums = observed.agg(
        *(
            F.sum(F.col("n") * term * column)
            for term in _regressors()
            for column in columns
        )
    ).first()
    equations = np.array([entry or 0.0 for entry in sums], dtype=float).reshape(3, 4)
    solution, *_ = np.linalg.lstsq(
        equations[:, :3], equations[:, 3], rcond=_RANK_TOLERANCE
    )
    return DelayModel(*solution.tolist())
