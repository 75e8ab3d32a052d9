"""Compare each entity's category spend with the mean across entities in that category.

Inputs are category totals: one row per ``entity_id`` and ``category``, with its ``total``.
A category spans most entities, so its statistics are aggregated, materialized and joined back as a
lookup to avoid shuffling the totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import ratio
from spendlens.operators.attribution import Books
from spendlens.operators.reports import category_totals
from spendlens.plans.joins import lookup_join_null_safe
from spendlens.plans.scratch import materialize, self_tidying

MIN_PEERS = 6
MAX_RATIO = 10


def _aggregate_peer_stats(totals: DataFrame) -> DataFrame:
    return totals.groupBy("category").agg(
        F.count("*").alias("peers"),
        F.sum("total").alias("peer_total"),
        F.min("total").alias("least"),
        F.max("total").alias("greatest"),
    )


def _join_peer_stats(totals: DataFrame, peer_stats: DataFrame) -> DataFrame:
    return lookup_join_null_safe(totals, materialize(peer_stats), ["category"])


def _ratio_to_mean() -> Column:
    return ratio(F.col("total") * F.col("peers"), F.col("peer_total")).alias("ratio")


def compute_peer_means(totals: DataFrame) -> DataFrame:
    """Return the entity count and unweighted mean total for each category."""
    return _aggregate_peer_stats(totals).select(
        "category",
        "peers",
        ratio(F.col("peer_total"), F.col("peers")).alias("peer_mean"),
    )


def category_ratios(totals: DataFrame) -> DataFrame:
    """Add each total's ``ratio`` to its category mean, or null if the mean is 0."""
    return _join_peer_stats(totals, _aggregate_peer_stats(totals)).select(
        *totals.columns, _ratio_to_mean()
    )


def normalize(
    totals: DataFrame, min_peers: int = MIN_PEERS, max_ratio: int = MAX_RATIO
) -> DataFrame:
    """Replace totals with ratios, keeping only categories with enough peers, a non-zero mean and no outliers."""
    peer_total = F.col("peer_total")
    # When the mean is negative, the lowest total has the highest ratio.
    extreme_total = F.when(peer_total > 0, F.col("greatest")).otherwise(-F.col("least"))
    eligible_stats = _aggregate_peer_stats(totals).where(
        (F.col("peers") >= min_peers)
        & (peer_total != 0)
        & (extreme_total * F.col("peers") <= F.abs(peer_total) * max_ratio)
    )
    return _join_peer_stats(totals, eligible_stats).select(
        *totals.drop("total").columns, _ratio_to_mean()
    )


def normalized_categories(
    books: Books, min_peers: int = MIN_PEERS, max_ratio: int = MAX_RATIO
) -> DataFrame:
    """Return each entity's category profile; see :func:`normalize`."""
    return normalize(materialize(category_totals(books)), min_peers, max_ratio)


@self_tidying
def trimmed_ratios(
    totals: DataFrame, min_peers: int = MIN_PEERS, max_ratio: int = MAX_RATIO
) -> DataFrame:
    """Compute each positive total's ratio to its category mean, iteratively excluding outliers from the mean.

    A category's outlier threshold only decreases, so its state is one row of statistics. Each iteration
    rescans the totals of categories that still have outliers, and rows are labelled once at the end.
    """
    positive = materialize(
        totals.where(F.col("total") > 0).select("entity_id", "category", "total")
    )

    def is_outlier(total: Column, stats: Column) -> Column:
        return total * stats["peers"] > stats["peer_total"] * max_ratio

    current_stats = F.struct("peers", "peer_total")
    iterations: list[DataFrame] = []
    remaining = positive
    while True:
        iterations.append(
            materialize(
                _aggregate_peer_stats(remaining).withColumn(
                    "number", F.lit(len(iterations) + 1)
                )
            )
        )
        unconverged = iterations[-1].where(is_outlier(F.col("greatest"), current_stats))
        if unconverged.isEmpty():
            break
        remaining = lookup_join_null_safe(positive, unconverged, ["category"]).where(
            ~is_outlier(F.col("total"), current_stats)
        )

    final_stats = (
        reduce(DataFrame.unionByName, iterations)
        .groupBy("category")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", "peers", "peer_total"))
            ).alias("history"),
            F.min("peers").alias("peers"),
            F.min("peer_total").alias("peer_total"),
        )
        .where(F.col("peers") >= min_peers)
    )
    first_exclusion = F.get(
        F.filter("history", lambda stats: is_outlier(F.col("total"), stats)), 0
    )
    return _join_peer_stats(positive, final_stats).select(
        *positive.columns,
        _ratio_to_mean(),
        first_exclusion["number"].alias("excluded_round"),
    )
