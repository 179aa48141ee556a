"""Cluster devices by link quality to guide the choice of spreading factor.

Runs k-means on the standardised mean RSSI and SNR. Centroids are initialised from equal-frequency RSSI bins
rather than random points, so the result is deterministic and never worse than that binning alone.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.numeric import is_valid_reading
from radiofleet.operators.delays import MIN_SAMPLE_SIZE
from radiofleet.operators.uplinks import valid_uplinks
from radiofleet.protocol import DEVICE_KEY
from radiofleet.sources.scratch import materialize

Point = tuple[float, float]

_FEATURE_COLUMNS = {"x": "mean_rssi", "y": "mean_snr"}
_CONVERGENCE_TOLERANCE_SD = 1e-4


def _standardise_features(profiles: DataFrame) -> DataFrame:
    stats = profiles.agg(
        *(
            F.struct(F.avg(feature), F.stddev_pop(feature)).alias(axis)
            for axis, feature in _FEATURE_COLUMNS.items()
        )
    )
    return profiles.withColumns(
        {
            axis: (
                (F.col(_FEATURE_COLUMNS[axis]) - mean) / stddev
                if stddev
                else F.lit(0.0)
            )
            for axis, (mean, stddev) in stats.first().asDict().items()
        }
    )


def _nearest_centroid_columns(centroids: list[Point]) -> dict[str, Column]:
    distances = F.array(
        *(F.hypot(F.col("x") - x, F.col("y") - y) for x, y in centroids)
    )
    return {
        "cluster": F.array_position(distances, F.array_min(distances)) - 1,
        "distance": F.array_min(distances),
    }


def _compute_centroids(assignments: DataFrame, num_clusters: int) -> list[Point]:
    """Return centroids by ascending RSSI, reseeding an empty cluster with the point farthest from its centroid."""
    point = F.struct("x", "y")
    outlier = F.when(F.min(point) < F.max(point), F.max(F.struct("distance", "x", "y")))
    cluster_stats = assignments.groupBy("cluster").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), outlier.alias("outlier")
    )
    cluster_rows = cluster_stats.collect()
    centroids = [(row.x, row.y) for row in cluster_rows]
    outliers = [row.outlier for row in cluster_rows if row.outlier]
    if len(centroids) < num_clusters and outliers:
        centroids.append(tuple(max(outliers))[1:])
    return sorted(centroids)


def cluster_link_profiles(
    frames: DataFrame, num_clusters: int = 3, min_frames: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return mean RSSI, mean SNR and ``cluster`` (0 is weakest) per device with at least ``min_frames`` valid readings."""
    frames_with_readings = frames.filter(
        is_valid_reading(F.col("rssi")) & is_valid_reading(F.col("snr"))
    )
    profiles = materialize(
        valid_uplinks(frames_with_readings, "rssi", "snr")
        .groupBy(*DEVICE_KEY)
        .agg(
            F.avg("rssi").alias("mean_rssi"),
            F.avg("snr").alias("mean_snr"),
            F.count("*").alias("frames"),
        )
        .filter(F.col("frames") >= min_frames)
        .drop("frames")
    )
    points = _standardise_features(profiles)
    bin_edges = points.approxQuantile(
        "x", [i / num_clusters for i in range(1, num_clusters)], 1e-4
    )
    initial_cluster = sum(
        ((F.col("x") > edge).cast("int") for edge in bin_edges), F.lit(0)
    )

    previous = []
    centroids = _compute_centroids(
        points.withColumns({"cluster": initial_cluster, "distance": F.hypot("x", "y")}),
        num_clusters,
    )
    while (
        len(previous) != len(centroids)
        or max(map(math.dist, previous, centroids), default=0)
        > _CONVERGENCE_TOLERANCE_SD
    ):
        previous = centroids
        centroids = _compute_centroids(
            points.withColumns(_nearest_centroid_columns(centroids)), num_clusters
        )
    cluster = (
        _nearest_centroid_columns(previous)["cluster"] if previous else F.lit(None)
    )
    return points.select(*profiles.columns, cluster.cast("int").alias("cluster"))
