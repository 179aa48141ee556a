"""Predict the probability that a command is acknowledged, using only log data from before it was sent."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.numeric import finite_or_null
from radiofleet.models.holdout import is_held_out
from radiofleet.operators.exchanges import (
    RECEIVER_KEY,
    match_commands_to_acks,
    commands_and_acks,
)
from radiofleet.operators.messages import (
    is_uplink,
    is_sent_command,
    is_type,
    to_log_events,
    logged_device_id,
)
from radiofleet.scale.running import last_non_null, running, event_time_order, total
from radiofleet.sources.scratch import materialize

# Reception drops sharply somewhere in this RSSI range; an indicator feature per edge lets the model learn the threshold.
_RSSI_EDGES_DBM = range(-130, -50, 10)
# Clamp readings to the range a receiver can report, so that one corrupt value cannot distort the fit.
_FEATURE_RANGES = {"rssi": (-150.0, -20.0), "snr": (-30.0, 30.0)}
_PRIOR_COMMANDS = 4
_L2_PENALTY = 0.01


def build_command_examples(log: DataFrame) -> DataFrame:
    """Build one example per sent command, with the ``acked`` label and point-in-time features of its target device.

    The features are the ``rssi`` and ``snr`` of the latest uplink and the counts of earlier ``commands`` and ``acks``.
    """
    uplink = is_uplink()
    events = to_log_events(log.filter(uplink | is_sent_command())).withColumn(
        "target_device_id", logged_device_id()
    )
    running_aggs = {
        "signal": last_non_null(
            F.when(
                uplink,
                F.struct(
                    *(
                        finite_or_null(F.col(name)).alias(name)
                        for name in _FEATURE_RANGES
                    )
                ),
            )
        ),
        "commands": total(~uplink).before(),
        "acks": total(is_type("ACK")),
    }
    features = (
        running(events, event_time_order(RECEIVER_KEY), running_aggs)
        .filter(~uplink)
        .select("log_id", "signal.*", "commands", "acks")
    )
    labels = match_commands_to_acks(commands_and_acks(log)).select(
        "log_id", "run_id", (~F.col("timed_out")).alias("acked")
    )
    return labels.join(features.fillna(0, ["commands"]), "log_id")


def _feature_vector() -> Column:
    features = [
        F.coalesce(F.col("rssi") >= edge, F.lit(False)) for edge in _RSSI_EDGES_DBM
    ]
    for name, (low, high) in _FEATURE_RANGES.items():
        features += [
            F.col(name).isNull(),
            F.least(F.greatest(F.col(name), F.lit(low)), F.lit(high)),
        ]
    unacked_count = F.greatest(F.col("commands") - F.col("acks"), F.lit(0))
    smoothed_count = F.col("commands") + _PRIOR_COMMANDS
    features += [unacked_count / smoothed_count, F.col("commands") / smoothed_count]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def predict_command_ack(log: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training runs and predict the ACK ``probability`` of every sent command."""
    examples = materialize(build_command_examples(log)).withColumns(
        {
            "held_out": is_held_out(),
            "features": _feature_vector(),
            "label": F.col("acked").cast("double"),
        }
    )
    train_df = examples.filter("NOT held_out")
    ack_rate = train_df.agg(F.avg("label")).first()[0]
    if ack_rate is not None and 0 < ack_rate < 1:
        model = LogisticRegression(
            regParam=_L2_PENALTY, tol=1e-4, probabilityCol="chances"
        ).fit(train_df)
        predictions = model.transform(examples).withColumn(
            "probability", vector_to_array(F.col("chances"))[1]
        )
    else:
        predictions = examples.withColumn(
            "probability", F.lit(0.5 if ack_rate is None else ack_rate)
        )
    return predictions.select("log_id", "run_id", "held_out", "acked", "probability")
