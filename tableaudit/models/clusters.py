"""K-means clustering of zones by record type distribution."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.concurrency import run_concurrently

# Minimum sample size for a reliable estimate of a zone's record type distribution.
MIN_SETS = 10


def compute_type_distributions(
    sets: DataFrame, rr_types: Sequence[int], min_sets: int = MIN_SETS
) -> DataFrame:
    """Return ``n_sets`` and ``type_shares``, in ``rr_types`` order, for each zone with enough sets of those types."""
    shares = (
        F.count_if(F.col("rr_type") == rr_type) / F.count("*") for rr_type in rr_types
    )
    return (
        sets.filter(F.col("zone_id").isNotNull() & F.col("rr_type").isin(*rr_types))
        .groupBy("zone_id")
        .agg(F.count("*").alias("n_sets"), F.array(*shares).alias("type_shares"))
        .filter(F.col("n_sets") >= min_sets)
    )


def assign_clusters(
    distributions: DataFrame, k: int = 4, seed: int = 0, n_init: int = 6
) -> DataFrame:
    """Add each zone's ``cluster``, 0 to ``k - 1``. With at most ``k`` distinct distributions, each gets its own.

    K-means can converge to a poor local optimum, so it is run ``n_init`` times and the lowest-cost model is kept.
    """
    distinct_shares = sorted(
        row.type_shares
        for row in distributions.select("type_shares").distinct().take(k + 1)
    )
    if len(distinct_shares) <= k:
        position = F.array_position(
            F.lit(distinct_shares).cast("array<array<double>>"), F.col("type_shares")
        )
        return distributions.withColumn("cluster", (position - 1).cast("int"))
    features = distributions.withColumn("features", array_to_vector("type_shares"))

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed + seed_offset, initSteps=k, tol=1e-3, predictionCol="cluster"
        )
        return kmeans.fit(features)

    models = run_concurrently(distributions.sparkSession, fit_kmeans, range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def compute_cluster_profiles(assignments: DataFrame, n_types: int) -> DataFrame:
    """Return each cluster's zone count and centroid (mean type distribution)."""
    means = (F.avg(F.col("type_shares")[i]) for i in range(n_types))
    return assignments.groupBy("cluster").agg(
        F.count("*").alias("n_zones"), F.array(*means).alias("mean_shares")
    )


def add_centroid_distances(assignments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each zone's Euclidean ``distance`` from its cluster centroid. ``profiles`` has at most ``k`` rows."""
    squared_diffs = F.zip_with(
        "type_shares", "mean_shares", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(profiles), "cluster").select(
        *assignments.columns, distance.alias("distance")
    )
