"""Exact top-k Jaccard similarity search that prunes most candidate pairs.

Two sets are compared only if they overlap on their rarest members. This is prefix and positional filtering
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), applied to member pairs,
which are far more selective than single members.

Many targets may match a query on frequent members alone. Targets with the same frequent members and the same
size then have equal similarity, so only those with the lowest ids are kept as candidates for such matches.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import top_n_per_group
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.plans.sizing import spread

# Bit width of an integer member, so that two can be packed into one join key.
MEMBER_BITS = 32

# Larger sets would generate too many member pairs, so they are joined on single members.
MAX_PAIRED_SIZE = 64

# A member is frequent if it occurs in at least this fraction of the sets. Affects performance only.
FREQUENT_MEMBER_FRACTION = 0.02


@self_tidying
def nearest_sets(
    queries: DataFrame, targets: DataFrame, threshold: Fraction, limit: int
) -> DataFrame:
    """Return up to ``limit`` targets per distinct query with a similarity of at least ``threshold``.

    Both inputs need ``members``, a sorted array of distinct integers; targets also need a unique ``id``. The result
    has the query's ``members``, plus ``place``, ``id`` and ``similarity``. Ties are broken by lowest id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    candidates = top_n_per_group(targets, ["members"], ["id"], limit, "place").select(
        "members", "id"
    )
    sets = candidates.unionByName(
        queries.select("members").distinct(), allowMissingColumns=True
    )
    ranked = materialize(_sort_members_by_frequency(materialize(sets)))
    ranked_queries = ranked.where(F.col("id").isNull())
    ranked_targets = ranked.where(F.col("id").isNotNull())

    sized_targets = ranked_targets.withColumn("size", F.size("members"))
    representatives = top_n_per_group(
        sized_targets, ["common", "size"], ["id"], limit, "place_in_family"
    ).select("id", "place_in_family")
    query_signatures = _generate_signatures(
        spread(ranked_queries), threshold, "query"
    ).drop("id")
    target_signatures = _generate_signatures(
        spread(ranked_targets).join(representatives, "id", "left"), threshold, "target"
    ).where(
        F.col("place_in_family").isNotNull()
        | ~F.array_contains("common", F.col("first"))
    )

    query_size = F.size("query_set")
    target_size = F.size("target_set")
    scale = threshold.numerator + threshold.denominator
    min_scaled_overlap = (query_size + target_size) * threshold.numerator
    overlap = F.size(F.array_intersect("query_set", "target_set"))
    # Force a sort-merge join: the planner underestimates the exploded signatures and must not broadcast either side.
    matches = (
        query_signatures.join(target_signatures.hint("merge"), ["signature", "smaller"])
        .where((query_size <= target_size) == (F.col("smaller") == "query"))
        .where(F.least("query_room", "target_room") * scale >= min_scaled_overlap)
        .where(overlap * scale >= min_scaled_overlap)
        .select("query_set", "id", overlap / (query_size + target_size - overlap))
        .toDF("members", "id", "similarity")
        .distinct()
    )
    return top_n_per_group(
        matches, ["members"], [F.desc("similarity"), "id"], limit, "place"
    )


def _sort_members_by_frequency(sets: DataFrame) -> DataFrame:
    """Add ``ranked`` (members by ascending frequency) and ``common`` (frequent members) to each non-empty set."""
    exploded = sets.withColumn("member", F.explode("members"))
    frequencies = materialize(exploded.groupBy("member").count())
    is_frequent = F.col("count") >= sets.count() * FREQUENT_MEMBER_FRACTION
    return (
        lookup_join(exploded, frequencies, ["member"])
        .groupBy("members", "id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "member")))["member"].alias(
                "ranked"
            ),
            F.sort_array(F.collect_list(F.when(is_frequent, F.col("member")))).alias(
                "common"
            ),
        )
    )


def _generate_signatures(sets: DataFrame, threshold: Fraction, side: str) -> DataFrame:
    """Explode each set into one row per join key used to find candidate matches.

    Each key assumes that ``first`` and ``last`` are the rarest members two sets share. The ``{side}_room`` column
    is the resulting upper bound on overlap, and keys with too low a bound are pruned. A set needs more overlap
    with a larger set than with a smaller one, so the key also records which side is ``smaller``.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.size("ranked")
    last = F.col("last")
    position = F.col("position")
    empty_array = F.array().cast("array<int>")
    preceding_members = F.when(
        size <= MAX_PAIRED_SIZE, F.slice("ranked", 1, position)
    ).otherwise(empty_array)
    needs_singleton = (size * numerator <= denominator) | (
        size * denominator > MAX_PAIRED_SIZE * numerator
    )
    singleton = F.when(needs_singleton, F.array(last)).otherwise(empty_array)

    max_overlap = size - position + (F.col("first") != last).cast("int")
    other_side = "target" if side == "query" else "query"
    smaller_sides = F.when(
        max_overlap * (numerator + denominator) >= size * 2 * numerator,
        F.lit([side, other_side]),
    ).otherwise(F.lit([other_side]))
    signature = F.shiftleft(F.col("first").cast("bigint"), MEMBER_BITS) + last
    return (
        sets.select("*", F.posexplode("ranked").alias("position", "last"))
        .withColumn("first", F.explode(F.concat(preceding_members, singleton)))
        .where(max_overlap * denominator >= size * numerator)
        .withColumn("smaller", F.explode(smaller_sides))
        .withColumns(
            {
                "signature": signature,
                f"{side}_set": F.col("members"),
                f"{side}_room": max_overlap,
            }
        )
    )
