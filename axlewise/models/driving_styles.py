"""Cluster vehicles into driving styles by speed and speed variability."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import DEFAULT_THRESHOLDS, is_in_sensor_range
from axlewise.sources.files import materialize

_FEATURES = ("avg_speed", "speed_deviation", "fast_share")
# Values within this tolerance are treated as equal.
_ROUNDING_TOLERANCE = 1e-9


def speed_profiles(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Return mean speed, stddev and speeding fraction for each vehicle with at least ``min_readings`` valid speeds."""
    return (
        readings.where(F.col("vehicle_id").isNotNull() & is_in_sensor_range("speed"))
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("speed").alias("avg_speed"),
            F.stddev_pop("speed").alias("speed_deviation"),
            F.avg((F.col("speed") > DEFAULT_THRESHOLDS.speed).cast("int")).alias(
                "fast_share"
            ),
        )
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )


def driving_style_clusters(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return `speed_profiles` with a k-means ``cluster``, numbered from 0 in ascending order of mean speed.

    K-means can converge to a poor local optimum, so it runs ``num_runs`` times and the lowest-cost model is used.
    """
    profiles = materialize(speed_profiles(readings))
    feature_stats = profiles.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES]
    ).first()
    varying_features = {
        name: stats
        for name, stats in zip(_FEATURES, feature_stats)
        if (stats[1] or 0) > _ROUNDING_TOLERANCE
    }
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in varying_features.items()
    ]
    if not standardized:
        return profiles.withColumn("cluster", F.lit(0))

    points = profiles.withColumn("point", F.array(*standardized))
    vectors = points.select(array_to_vector("point").alias("features"))
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit(vectors)
        for seed in range(num_runs)
    ]
    centers = [
        center.tolist()
        for center in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]
    while True:
        assigned = points.withColumn("nearest", _nearest_center(centers)).select(
            "*", "nearest.*"
        )
        farthest = F.max(F.struct("distance", "point")).alias("farthest")
        clusters = (
            assigned.groupBy("center")
            .agg(F.avg("avg_speed").alias("speed"), farthest)
            .collect()
        )
        outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) >= num_clusters or outlier.distance <= _ROUNDING_TOLERANCE**2:
            break
        # MLlib's initialization can miss a point close to another and return too few centers, so add the farthest point.
        centers = [*(centers[cluster.center] for cluster in clusters), outlier.point]
    centers_by_speed = [
        cluster.center
        for cluster in sorted(
            clusters, key=lambda cluster: (cluster.speed, cluster.farthest)
        )
    ]
    cluster_id = F.array_position(F.lit(centers_by_speed), F.col("center")) - 1
    return assigned.select(*profiles.columns, cluster_id.cast("int").alias("cluster"))


def _nearest_center(centers: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` from a row's point to the nearest ``center``, and its index."""
    distances = [
        sum((F.col("point")[axis] - value) ** 2 for axis, value in enumerate(center))
        for center in centers
    ]
    candidates = [
        F.struct(distance.alias("distance"), F.lit(i).alias("center"))
        for i, distance in enumerate(distances)
    ]
    return F.array_min(F.array(*candidates))
