"""Estimates of systematic RSSI bias caused by gateways rather than devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions import envelope
from radiofleet.functions.numeric import nonzero
from radiofleet.operators.records import parse_envelopes
from radiofleet.protocol import DEVICE_KEY
from radiofleet.scale.joins import null_safe_join
from radiofleet.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def first_gateway_bias(records: DataFrame) -> DataFrame:
    """Measure the per-network bias from logging the first gateway's RSSI instead of the strongest."""
    readings = F.col("readings")
    shortfalls = (
        parse_envelopes(records, {"receptions": envelope.receptions})
        .withColumn("readings", F.transform("receptions.rssi", nonzero))
        .select(
            "seq",
            "network_id",
            F.size(F.array_compact(readings)).alias("gateways"),
            (F.array_max(readings) - F.get(readings, 0)).alias("shortfall"),
        )
        .distinct()
    )
    has_shortfall_value = F.col("shortfall").isNotNull()
    return (
        shortfalls.groupBy("network_id")
        .agg(
            F.count_if(has_shortfall_value).alias("records"),
            F.count_if(has_shortfall_value & (F.col("gateways") > 1)).alias(
                "multi_gateway"
            ),
            F.count_if(F.col("shortfall") > 0).alias("first_not_best"),
            F.avg("shortfall").alias("mean_shortfall_db"),
            F.max("shortfall").alias("max_shortfall_db"),
        )
        .filter("records > 0")
    )


def _links(records: DataFrame) -> DataFrame:
    """Return the count and sum of RSSI readings for each device-gateway link."""
    return (
        parse_envelopes(
            records,
            {"device_id": envelope.device_id, "receptions": envelope.receptions},
        )
        .filter("device_id != ''")
        .select("seq", *DEVICE_KEY, "receptions")
        .distinct()
        .select(*DEVICE_KEY, F.inline("receptions"))
        .filter("gateway_id != '' AND rssi != 0")
        .groupBy(*DEVICE_KEY, "gateway_id")
        .agg(F.count("*").alias("n"), F.sum("rssi").alias("total"))
    )


def gateway_signal_offsets(records: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate gateway RSSI offsets by fitting additive device and gateway effects with alternating means.

    The iterations process one row per link rather than per reading. They stay distributed because the
    numbers of devices and gateways are both unbounded.
    """
    links = materialize(_links(records))

    def fit_effects(
        known_effects: DataFrame, join_keys: list[str], group_keys: list[str]
    ) -> DataFrame:
        mean_residual = F.sum(F.col("total") - F.col("n") * F.col("effect")) / F.sum(
            "n"
        )
        return (
            null_safe_join(links, known_effects, join_keys)
            .groupBy(*group_keys)
            .agg(mean_residual.alias("effect"))
        )

    gateway_stats = links.groupBy("gateway_id").agg(
        F.sum("n").alias("readings"),
        F.count("*").alias("devices"),
        (F.sum("total") / F.sum("n")).alias("mean_rssi"),
    )
    offsets = gateway_stats.select("gateway_id", F.lit(0.0).alias("effect"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            offsets = materialize(offsets)
        device_effects = fit_effects(offsets, ["gateway_id"], list(DEVICE_KEY))
        offsets = fit_effects(device_effects, list(DEVICE_KEY), ["gateway_id"])
    return gateway_stats.join(
        offsets.select("gateway_id", F.round("effect", 6).alias("offset_db")),
        "gateway_id",
    )
