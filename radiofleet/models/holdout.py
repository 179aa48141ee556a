"""Train/test split shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the holdout set. The split is by run because rows within a run are correlated."""
    return F.col("run_id") % N_FOLDS == 0
