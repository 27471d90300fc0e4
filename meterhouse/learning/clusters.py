"""Cluster pickup zones by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterhouse.functions.wallclock import HOURS_PER_DAY
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.scratch import materialize

ZONE = "pu_location_id"

_MAX_SEED_ATTEMPTS = 20


def build_demand_profiles(facts_df: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute ``trip_count``, ``peak_hour`` and ``profile`` (24 hourly trip shares) for each zone with enough trips."""
    hourly_counts = expr(
        "map_from_entries(collect_list(struct(pickup_hour, count))) AS hourly"
    )
    return (
        facts_df.filter(col(ZONE).isNotNull())
        .groupBy(ZONE, "pickup_hour")
        .count()
        .groupBy(ZONE)
        .agg(F.sum("count").alias("trip_count"), hourly_counts)
        .filter(col("trip_count") >= min_trips)
        .withColumn(
            "trips",
            expr(
                f"transform(sequence(0, {HOURS_PER_DAY - 1}), hour -> coalesce(hourly[hour], 0))"
            ),
        )
        .selectExpr(
            ZONE,
            "trip_count",
            "array_position(trips, array_max(trips)) - 1 AS peak_hour",
            "transform(trips, in_hour -> in_hour / trip_count) AS profile",
        )
    )


def cluster_zones(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign zones to non-empty k-means clusters, capping ``num_clusters`` at the number of distinct profiles.

    ``cluster_no`` starts at 1 and is ordered by each cluster's minimum zone ID. ``distance`` is the squared Euclidean
    distance to the cluster centroid.
    """
    features_df = materialize(profiles_df).withColumn(
        "features", array_to_vector("profile")
    )
    columns = [ZONE, "trip_count", "peak_hour"]
    num_clusters = min(num_clusters, features_df.select("profile").distinct().count())
    if num_clusters < 2:
        return features_df.selectExpr(*columns, "1L AS cluster_no", "0D AS distance")

    model = _fit_kmeans(features_df, num_clusters)
    predictions_df = model.transform(features_df)
    centroids = model.clusterCenters()
    min_zone_rows = sorted(
        predictions_df.groupBy("prediction").agg(F.min(ZONE)).collect(),
        key=lambda row: row[1],
    )
    centroid_rows = [
        (label, cluster_no, centroids[label].tolist())
        for cluster_no, (label, _) in enumerate(min_zone_rows, start=1)
    ]
    centroids_df = create_small_df(
        profiles_df.sparkSession,
        centroid_rows,
        "prediction int, cluster_no bigint, center array<double>",
    )
    distance_sql = "aggregate(zip_with(profile, center, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term)"
    return predictions_df.join(centroids_df, "prediction").selectExpr(
        *columns, "cluster_no", f"{distance_sql} AS distance"
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if the initialization leads to an empty cluster."""
    for seed in range(_MAX_SEED_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=10_000, tol=1e-12, initSteps=2 + seed
        ).fit(features_df)
        if len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        ):
            return model
    raise RuntimeError(f"No start gave {num_clusters} non-empty clusters")
