"""Detect devices whose timing, message mix or signal is anomalous for the fleet.

The baseline for each feature is the fleet median, with a separate spread on either side because most features
are skewed. Both are estimated from quantiles, so they are robust to the outliers being detected.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND
from radiofleet.functions.numeric import is_valid_reading
from radiofleet.operators.delays import MIN_SAMPLE_SIZE
from radiofleet.operators.fleet import keepalive_gaps
from radiofleet.operators.uplinks import valid_uplinks
from radiofleet.protocol import ACK, COMMAND, DEVICE_KEY, DISCOVER
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.quantiles import quantiles
from radiofleet.sources.scratch import materialize

# Lower bound on each feature's spread, so that noise is not flagged in a near-uniform fleet.
MIN_SPREAD = {
    "interval_ratio": 0.1,
    "interval_jitter": 0.25,
    "discover_share": 0.05,
    "command_share": 0.05,
    "ack_share": 0.05,
    "rssi_mean": 2.0,
    "rssi_sd": 1.0,
    "snr_mean": 1.0,
}
_TAIL_PROBABILITY = 0.1


def compute_device_features(frames: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the ``frames`` count and features of each observed device. Features that cannot be measured are null.

    ``interval_ratio`` is the median gap between KEEPALIVEs divided by the configured interval, and
    ``interval_jitter`` is the interquartile range of the gaps divided by their median.
    """
    rssi, snr = (
        F.when(is_valid_reading(F.col(name)), F.col(name)) for name in ("rssi", "snr")
    )
    share_type_codes = {
        "discover_share": DISCOVER,
        "command_share": COMMAND,
        "ack_share": ACK,
    }
    traffic_features = (
        valid_uplinks(frames, "type_code", "rssi", "snr")
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count("*").alias("frames"),
            *(
                F.avg((F.col("type_code") == code).cast("int")).alias(name)
                for name, code in share_type_codes.items()
            ),
            F.avg(rssi).alias("rssi_mean"),
            F.stddev_samp(rssi).alias("rssi_sd"),
            F.avg(snr).alias("snr_mean"),
        )
    )
    timing_features = (
        quantiles(
            keepalive_gaps(frames),
            DEVICE_KEY,
            "gap_us",
            {"q1": 0.25, "median": 0.5, "q3": 0.75},
        )
        .join(devices.filter("poll_interval_s > 0"), list(DEVICE_KEY), "left")
        .select(
            *DEVICE_KEY,
            (F.col("median") / SECOND / F.col("poll_interval_s")).alias(
                "interval_ratio"
            ),
            F.try_divide(F.col("q3") - F.col("q1"), "median").alias("interval_jitter"),
        )
    )
    return traffic_features.join(timing_features, list(DEVICE_KEY), "left")


def flag_unusual_devices(
    frames: DataFrame,
    devices: DataFrame,
    threshold: float = 4.0,
    min_frames: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Score each observed device by the largest absolute robust z-score among its features.

    ``trait`` names that feature, alongside the device's ``value`` and the ``fleet_median``. ``unusual`` is true if the
    score exceeds ``threshold``. ``unusual_traits`` lists every feature above it, so that one fault cannot mask another.
    All of these are null for a device with fewer than ``min_frames`` frames, as there is too little data to score it.
    """
    features = materialize(compute_device_features(frames, devices))
    feature_values = features.filter(F.col("frames") >= min_frames).unpivot(
        list(DEVICE_KEY), list(MIN_SPREAD), "trait", "value"
    )
    baselines = quantiles(
        feature_values,
        ["trait"],
        "value",
        {"low": _TAIL_PROBABILITY, "fleet_median": 0.5, "high": 1 - _TAIL_PROBABILITY},
    )

    value = F.col("value")
    fleet_median = F.col("fleet_median")
    tail_distance = F.when(value < fleet_median, fleet_median - F.col("low")).otherwise(
        F.col("high") - fleet_median
    )
    min_spread = F.coalesce(
        *(F.when(F.col("trait") == name, spread) for name, spread in MIN_SPREAD.items())
    )
    score = F.abs(value - fleet_median) / F.greatest(
        tail_distance / NormalDist().inv_cdf(1 - _TAIL_PROBABILITY), min_spread
    )
    device_scores = (
        null_safe_join(feature_values.filter(value.isNotNull()), baselines, ["trait"])
        .groupBy(*DEVICE_KEY)
        .agg(
            F.max(F.struct(score.alias("score"), "trait", value, fleet_median)).alias(
                "worst"
            ),
            F.sort_array(
                F.collect_list(F.when(score > threshold, F.col("trait")))
            ).alias("unusual_traits"),
        )
    )
    return (
        features.join(device_scores, list(DEVICE_KEY), "left")
        .select(*DEVICE_KEY, "frames", "worst.*", "unusual_traits")
        .withColumn("unusual", F.col("score") > threshold)
    )
