"""Cluster schools by how their spending is distributed across categories."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.functions.money import ratio
from spendlens.plans.concurrency import map_concurrently
from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import add_row_numbers
from spendlens.plans.scratch import checkpoint_reliably, materialize, self_tidying
from spendlens.sources.stored_tables import empty_table

PROFILES_PER_PARTITION = 20_000


@self_tidying
def cluster_profiles(
    totals: DataFrame, clusters: int = 6, starts: int = 4
) -> DataFrame:
    """Run k-means on each entity's shares of its positive category totals, keeping the best of ``starts`` runs.

    Returns each entity's ``cluster_id`` and the ``distance`` from its shares to the cluster centroid.
    Profiles are sparse, so the cost per entity depends only on the number of categories it uses.
    """
    positive_totals = totals.where(F.col("total") > 0).dropna(subset="category")
    spending = materialize(positive_totals.select("entity_id", "category", "total"))
    category_index = add_row_numbers(
        spending.select("category").distinct(), ["category"], "slot", start=0
    )
    entities = _build_profiles(lookup_join(spending, category_index, ["category"]))
    entity_count = entities.count()
    if not entity_count:
        return empty_table(
            totals.sparkSession, "entity_id bigint, cluster_id int, distance double"
        )

    # Seeded k-means samples by row position, so partition and sort by content to be independent of input order.
    profiles = checkpoint_reliably(
        entities.groupBy("profile")
        .agg(F.count("*").cast("double").alias("weight"))
        .repartition(
            math.ceil(entity_count / PROFILES_PER_PARTITION), F.xxhash64("profile")
        )
        .sortWithinPartitions("profile")
        .withColumn("profile_id", F.monotonically_increasing_id())
    ).withColumn("features", _sparse_vector(F.col("profile"), category_index.count()))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters,
            seed=seed,
            weightCol="weight",
            predictionCol="cluster_id",
            maxIter=50,
        ).fit(profiles)

    models = map_concurrently(totals.sparkSession, fit, range(starts))
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    assignments = materialize(best_model.transform(profiles).drop("features"))
    distances = materialize(
        _with_distances(_fill_empty_clusters(assignments, clusters))
    )
    return lookup_join(entities, distances, ["profile"]).select(
        "entity_id", "cluster_id", "distance"
    )


def _build_profiles(spending: DataFrame) -> DataFrame:
    """Build each entity's sorted (``slot``, ``share``) pairs, using whole cents so equal shares give equal doubles."""
    cents = F.col("total") * 100
    entries = F.sort_array(F.collect_list(F.struct("slot", cents.alias("cents"))))
    entity_totals = spending.groupBy("entity_id").agg(
        entries.alias("cells"), F.sum(cents).alias("all_cents")
    )

    def to_share(entry: Column) -> Column:
        return F.struct(
            entry["slot"].alias("slot"),
            ratio(entry["cents"], F.col("all_cents")).alias("share"),
        )

    return materialize(
        entity_totals.select(
            "entity_id", F.transform("cells", to_share).alias("profile")
        )
    )


def _sparse_vector(profile: Column, size: int) -> Column:
    """Build a sparse vector via JSON, since no built-in function creates one. Doubles round-trip exactly."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": profile["slot"],
        "values": profile["share"],
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Return each ``profile`` with its ``cluster_id`` and Euclidean ``distance`` to the cluster centroid."""
    share, mean = F.col("share"), F.col("mean")
    entries = assignments.select(
        "profile_id", "cluster_id", "weight", F.inline("profile")
    )
    # Both broadcast tables have only one row per cluster.
    cluster_sizes = F.broadcast(
        assignments.groupBy("cluster_id").agg(F.sum("weight").alias("members"))
    )
    centroids = materialize(
        entries.groupBy("cluster_id", "slot")
        .agg(F.sum(share * F.col("weight")).alias("share"))
        .join(cluster_sizes, "cluster_id")
        .select("cluster_id", "slot", (share / F.col("members")).alias("mean"))
    )
    centroid_stats = F.broadcast(
        centroids.groupBy("cluster_id").agg(
            F.count("*").alias("slots"), F.sum(mean**2).alias("squares")
        )
    )
    profile_stats = (
        lookup_join(entries, centroids, ["cluster_id", "slot"])
        .groupBy("profile_id")
        .agg(
            F.count("*").alias("used"),
            F.sum(mean**2).alias("used_squares"),
            F.sum((share - mean) ** 2).alias("gaps"),
        )
    )
    # A slot missing from the profile has a share of zero, so it contributes the squared centroid value.
    missing_squares = F.when(
        F.col("used") < F.col("slots"), F.col("squares") - F.col("used_squares")
    )
    distance = F.round(
        F.sqrt(F.col("gaps") + F.greatest(missing_squares, F.lit(0.0))), 12
    ).alias("distance")
    return (
        assignments.join(profile_stats, "profile_id")
        .join(centroid_stats, "cluster_id")
        .select("profile", "cluster_id", distance)
    )


def _fill_empty_clusters(assignments: DataFrame, clusters: int) -> DataFrame:
    """Reassign one profile to each empty cluster without emptying another.

    K-means can leave clusters empty when there are very few profiles.
    """
    min_id_by_cluster = dict(
        assignments.groupBy("cluster_id").agg(F.min("profile_id")).collect()
    )
    empty_clusters = [
        cluster for cluster in range(clusters) if cluster not in min_id_by_cluster
    ]
    if not empty_clusters:
        return assignments
    candidates = assignments.where(
        ~F.col("profile_id").isin(list(min_id_by_cluster.values()))
    ).orderBy("weight", "profile_id")
    cluster_id = F.col("cluster_id")
    for row, cluster in zip(
        candidates.select("profile_id").take(len(empty_clusters)), empty_clusters
    ):
        cluster_id = F.when(F.col("profile_id") == row.profile_id, cluster).otherwise(
            cluster_id
        )
    return assignments.withColumn("cluster_id", cluster_id)
