"""Cluster hosts into workload types by their event rates."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    log1p,
    shiftright,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gaugeworks.operators.joins import salted_join
from gaugeworks.operators.ordered import with_preceding_aggregates
from gaugeworks.operators.points import matches_labels, points
from gaugeworks.session import checkpoint
from gaugeworks.sources.outputs import VersionedTable

NUM_WORKLOAD_CLUSTERS = 4

# k-means only finds a local optimum, so fit once per seed and keep the best model.
SEEDS = range(8)

# The partition count is fixed because the result for a given seed depends on it.
FIT_PARTITIONS = 8

CENTROIDS_SCHEMA = "cluster_no int, metric string, centre double"


def open_centroids_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of cluster centroids. A metric without a row is 0 in that centroid."""
    return VersionedTable(spark, path, CENTROIDS_SCHEMA)


def cluster_host_workloads(
    history: DataFrame,
    centroids_table: VersionedTable,
    num_clusters: int = NUM_WORKLOAD_CLUSTERS,
    num_partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Return each host's cluster and distance from its centroid, and store the centroids.

    A host has one feature per event counter: ``log1p`` of its mean rate, or 0 if the counter is
    missing.
    """
    rates = history.filter(matches_labels("coverage", interval_label="info_1m"))
    features = checkpoint(
        points(rates.dropna(subset=["host", "metric"]))
        .filter(col("reading") >= 0)
        .groupBy("host", "metric")
        .agg(log1p(avg("reading")).alias("feature"))
    )
    assignments = checkpoint(_assign_clusters(features, num_clusters, num_partitions))
    clustered_features = features.join(assignments, "host")
    # Safe to broadcast: this and the centroid totals both have one row per cluster.
    cluster_sizes = assignments.groupBy("cluster_no").count()
    centroids_table.replace(
        clustered_features.groupBy("cluster_no", "metric")
        .agg(F.sum("feature").alias("total"))
        .join(broadcast(cluster_sizes), "cluster_no")
        .withColumn("centre", col("total") / col("count"))
    )
    return _compute_centroid_distances(clustered_features, centroids_table.read())


def _assign_clusters(
    features: DataFrame, num_clusters: int, num_partitions: int
) -> DataFrame:
    """Fit k-means and return the ``cluster_no`` of each ``host``."""
    metrics = features.select("metric", xxhash64("metric").alias("place")).distinct()
    hash_bucket = shiftright("place", 54)
    indexed = with_preceding_aggregates(
        metrics, [], ["place", "metric"], hash_bucket, slot=(F.sum, lit(1))
    )
    feature_indices = checkpoint(
        indexed.select("metric", zeroifnull("slot").alias("slot"))
    )
    num_features = feature_indices.count()
    if not num_features:
        return features.select("host", lit(0).alias("cluster_no"))
    # A seeded fit is reproducible only for identical values in the same order. Casting to float
    # drops the last digits of each mean, which depend on summation order.
    entry = struct("slot", "feature").cast("struct<slot: int, feature: float>")
    vectors = checkpoint(
        salted_join(features, feature_indices, ["metric"], ["host"])
        .repartition(num_partitions, "host")
        .groupBy("host")
        .agg(
            _build_sparse_vector(num_features, sort_array(collect_list(entry))).alias(
                "features"
            )
        )
        .sortWithinPartitions("host")
    )

    @inheritable_thread_target(features.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=3, predictionCol="cluster_no"
        ).fit(vectors)

    with ThreadPoolExecutor(len(SEEDS)) as pool:
        best_model = min(
            pool.map(fit, SEEDS),
            key=lambda model: np.float32(model.summary.trainingCost),
        )
    return best_model.transform(vectors).select("host", "cluster_no")


def _build_sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse ML vector within the JVM by parsing its serialized form with ``from_json``."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["slot"].alias("indices"),
        entries["feature"].alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]


def _compute_centroid_distances(
    clustered_features: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each host's Euclidean distance from its centroid, treating missing metrics as 0."""
    centroid = col("centre")
    centroid_totals = centroids.groupBy("cluster_no").agg(
        count("*").alias("centre_metrics"),
        F.sum(centroid * centroid).alias("centre_squares"),
    )
    host_totals = (
        salted_join(clustered_features, centroids, ["cluster_no", "metric"], ["host"])
        .groupBy("host", "cluster_no")
        .agg(
            count("*").alias("metrics_seen"),
            F.sum((col("feature") - centroid) ** 2).alias("own_squares"),
            F.sum(centroid * centroid).alias("covered_squares"),
        )
    )
    missing_squares = when(
        col("metrics_seen") < col("centre_metrics"),
        greatest(col("centre_squares") - col("covered_squares"), lit(0.0)),
    )
    distance = sqrt(col("own_squares") + missing_squares.otherwise(0.0))
    return host_totals.join(broadcast(centroid_totals), "cluster_no").select(
        "host", "metrics_seen", "cluster_no", distance.alias("distance")
    )
