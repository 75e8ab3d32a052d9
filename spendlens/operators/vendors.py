"""Vendor analysis: top vendors, spend concentration and fuzzy clustering of vendor names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import ratio
from spendlens.functions.names import normalize_match_key
from spendlens.operators.attribution import Books, aggregate_payments
from spendlens.plans.components import with_components
from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import top_n_per_group
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.plans.sizing import spread

MIN_FUZZY_LENGTH = 8


def get_top_vendors(books: Books, limit: int = 3) -> DataFrame:
    """Return each entity's top vendors by spend, with their share of all its positive vendor totals."""
    vendor_totals = aggregate_payments(
        books.payments().dropna(subset="vendor"), "entity_id", "vendor"
    )
    positive_totals = materialize(vendor_totals.where(F.col("total") > 0))
    entity_spend = positive_totals.groupBy("entity_id").agg(
        F.sum("total").alias("spend")
    )
    top_vendors = top_n_per_group(
        positive_totals, ["entity_id"], [F.desc("total"), "vendor"], limit, "place"
    )
    return top_vendors.join(entity_spend, "entity_id").select(
        "entity_id",
        "place",
        "vendor",
        "payments",
        "total",
        ratio(F.col("total"), F.col("spend")).alias("spend_share"),
    )


def vendor_concentration(ledger: DataFrame) -> DataFrame:
    """Return the top vendor and Herfindahl-Hirschman index (sum of squared shares) per category and year."""
    vendor_total = F.col("total")
    total_spend = F.sum("total")
    top_vendor = F.min(F.struct((-vendor_total).alias("negated"), "vendor"))
    return (
        aggregate_payments(
            ledger.where(F.col("amount") > 0).dropna(subset="vendor"),
            "category",
            "year",
            "vendor",
        )
        .groupBy("category", "year")
        .agg(
            total_spend.alias("total"),
            F.count("*").alias("vendor_count"),
            top_vendor["vendor"].alias("top_vendor"),
            ratio(-top_vendor["negated"], total_spend).alias("top_share"),
            ratio(F.sum(F.pow(vendor_total, 2)), F.pow(total_spend, 2)).alias(
                "concentration"
            ),
        )
    )


@self_tidying
def vendor_clusters(
    ledger: DataFrame, min_fuzzy_length: int = MIN_FUZZY_LENGTH
) -> DataFrame:
    """Cluster vendor spellings transitively connected by normalized signatures that are equal or one edit apart.

    Each spelling gets the cluster's most frequent spelling as ``canonical``, plus the cluster's size and total.
    """
    spellings = materialize(
        aggregate_payments(ledger.dropna(subset="vendor"), "vendor").withColumns(
            {
                "signature": normalize_match_key(F.col("vendor")),
                "spelling_id": F.monotonically_increasing_id(),
            }
        )
    )
    signatures = materialize(
        spellings.where(F.col("signature") != "")
        .groupBy("signature")
        .agg(F.min("spelling_id").alias("node"))
    )
    nodes = lookup_join(spellings, signatures, ["signature"], "left").withColumn(
        "node", F.coalesce("node", "spelling_id")
    )
    edges = _build_single_edit_edges(
        signatures.where(F.length("signature") >= min_fuzzy_length)
    )

    members = materialize(
        with_components(nodes, "node", edges).select(
            "vendor", "payments", "total", "component"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min(F.struct(-F.col("payments"), "vendor"))["vendor"].alias("canonical"),
        F.count("*").alias("spellings"),
        F.sum("total").alias("cluster_total"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        "vendor", "canonical", "spellings", "cluster_total"
    )


def _build_single_edit_edges(signatures: DataFrame) -> DataFrame:
    """Build edges that connect all signatures one insertion, deletion or substitution apart.

    A signature yields a pattern for each position where a wildcard can be substituted or inserted.
    Two signatures are one edit apart if and only if they share a pattern. With 36 possible characters,
    at most 37 signatures share a pattern, regardless of the data. Patterns are shuffled as 128-bit hashes.
    """
    signature = F.col("signature")
    edit_index = F.col("cut")
    # Index 2i inserts the wildcard after i characters; index 2i + 1 substitutes it for the next character.
    pattern = F.concat(
        F.left(signature, F.shiftright(edit_index, 1)),
        F.lit("*"),
        F.substr(signature, F.shiftright(edit_index + 3, 1)),
    )
    pattern_hashes = (
        spread(signatures)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(signature) * 2)))
        .select(
            "node",
            F.xxhash64(pattern).alias("high"),
            F.xxhash64(F.lit(1), pattern).alias("low"),
        )
    )
    return pattern_hashes.select(
        F.min("node").over(Window.partitionBy("high", "low")), "node"
    ).toDF("a", "b")
