"""Infer a run's polling interval from its log, so that unlabelled runs can be included in the comparison.

The run-level median gap between KEEPALIVEs is biased when one device was left at a shorter interval, since
that device then contributes most of the gaps. Each device is therefore counted once, in a histogram of per-device
median gaps, and a naive Bayes classifier trained on the labelled runs maps histograms to planned intervals.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND
from radiofleet.models.holdout import is_held_out
from radiofleet.operators.messages import is_type, to_log_events, with_condition
from radiofleet.scale.quantiles import median
from radiofleet.scale.running import running_max, running, event_time_order
from radiofleet.sources.scratch import materialize

# Logarithmic bins, each 28% wider than the one before, from under a second to over five hours.
_BINS = 40
_BINS_PER_LOG_UNIT = 4
# Each device also adds a small weight to neighbouring bins, so that a gap unseen in training is assigned to the
# label with the closest gaps. The weight decays with bin distance as a power law with this exponent.
_DECAY_RATE = 6
_SMOOTHING = 1e-4

_SENDER_KEY = ("run_id", "source_device_id")


def _gap_histograms(log: DataFrame) -> DataFrame:
    """Return a ``histogram`` of per-device median gaps for each run with KEEPALIVEs."""
    keepalives = to_log_events(log.filter(is_type("KEEPALIVE")))
    gap_s = (F.col("us") - F.col("previous_us")) / SECOND
    gaps = (
        running(
            keepalives,
            event_time_order(_SENDER_KEY, []),
            {"previous_us": running_max(F.col("us")).before()},
        )
        .filter("previous_us IS NOT NULL")
        .withColumn(
            "bin",
            F.least(F.floor(F.log1p(gap_s) * _BINS_PER_LOG_UNIT), F.lit(_BINS - 1)),
        )
    )
    bin_counts = [
        F.sum((1 + F.abs(F.col("bin") - bin_index)) ** -_DECAY_RATE)
        for bin_index in range(_BINS)
    ]
    return (
        median(gaps, _SENDER_KEY, "bin", "bin")
        .groupBy("run_id")
        .agg(F.array(*bin_counts).alias("histogram"))
    )


def _with_predictions(examples: DataFrame) -> DataFrame:
    train_df = examples.filter("role = 'train'")
    if train_df.isEmpty():
        return examples.withColumn("predicted", F.lit(None))
    label_indexer = StringIndexer(inputCol="run_interval_s", outputCol="label").fit(
        train_df
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(label_indexer.transform(train_df))
    return model.transform(examples).withColumn(
        "predicted", F.lit(label_indexer.labels)[F.col("prediction").cast("int")]
    )


def infer_run_interval(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each logged run with its ``role`` (train, test or unlabelled), label and predicted interval."""
    role = (
        F.when(F.col("run_interval_s").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    histogram = F.coalesce("histogram", F.array_repeat(F.lit(0), _BINS))
    examples = materialize(
        with_condition(log.select("run_id").distinct(), runs)
        .join(_gap_histograms(log), "run_id", "left")
        .select(
            "run_id",
            role.alias("role"),
            "run_interval_s",
            array_to_vector(histogram).alias("features"),
        )
    )
    predicted = F.col("predicted").cast("int").alias("predicted_interval_s")
    return _with_predictions(examples).select(
        "run_id", "role", "run_interval_s", predicted
    )
