"""Spend per head across schools: rankings, rollups, inequality and comparisons with nearby schools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import ratio, rounded_quotient, sum_if
from spendlens.operators.attribution import Books
from spendlens.operators.roster import has_positive_headcount, has_valid_coordinates
from spendlens.plans.joins import lookup_join, lookup_join_null_safe
from spendlens.plans.ordering import (
    compute_distribution,
    get_median_bounds,
    add_preceding_sum,
)
from spendlens.plans.proximity import COORDINATE_COLUMNS, sum_within_radius
from spendlens.plans.scratch import materialize, self_tidying


@self_tidying
def rank_in_type(books: Books) -> DataFrame:
    """Rank schools by descending spend per head within each type and add the type's median."""
    per_head = rounded_quotient(F.col("total"), F.col("headcount")).alias("per_head")
    schools = materialize(
        books.spend()
        .where(has_positive_headcount())
        .select("entity_id", "entity_type", per_head)
    )
    distribution = materialize(
        compute_distribution(schools, ["entity_type"], "per_head")
    )
    medians = materialize(get_median_bounds(distribution, ["entity_type"], "per_head"))
    rank_stats = lookup_join_null_safe(distribution, medians, ["entity_type"])
    return lookup_join_null_safe(
        schools, rank_stats, ["entity_type", "per_head"]
    ).select(
        *schools.columns,
        F.col("group_size").alias("peers"),
        (F.col("group_size") - F.col("smaller") - F.col("equal") + 1).alias(
            "type_rank"
        ),
        ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias("type_median"),
    )


def spend_rollup(books: Books) -> DataFrame:
    """Aggregate spend and spend per head by school type and grade band, with subtotals and a grand total."""
    grain = (
        F.when(F.grouping("entity_type") == 1, "all")
        .when(F.grouping("band") == 1, "type")
        .otherwise("band")
    )
    pupils = sum_if(has_positive_headcount(), "headcount")
    rollup = (
        books.spend()
        .rollup("entity_type", "band")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("entity_count"),
            F.sum("payments").alias("payments"),
            F.sum("total").alias("total"),
            pupils.alias("headcount"),
            ratio(sum_if(has_positive_headcount(), "total"), pupils).alias("per_head"),
        )
    )
    return rollup.select("grain", *rollup.drop("grain").columns)


@self_tidying
def spending_equity(books: Books) -> DataFrame:
    """Compute the pupil-weighted Gini coefficient of spend per head for each year.

    With schools sorted by rate, the sum of pairwise differences equals the sum of
    ``total * (pupils below - pupils above)``, so a running sum avoids a self-join.
    """
    total = F.col("total")
    headcount = F.col("headcount")
    eligible = books.spend("year").where(has_positive_headcount() & (total > 0))
    rates = materialize(
        eligible.select(
            "year",
            "entity_id",
            "total",
            "headcount",
            ratio(total, headcount).alias("rate"),
        )
    )
    cumulative = add_preceding_sum(
        rates, ["year"], ["rate", "entity_id"], headcount, "below"
    )
    pupils, spend = F.sum(headcount), F.sum(total)
    return cumulative.groupBy("year").agg(
        F.count("*").alias("entity_count"),
        pupils.alias("pupils"),
        ratio(spend, pupils).alias("mean_rate"),
        ratio(
            F.sum(total * (F.col("below") * 2 + headcount)) - spend * pupils,
            spend * pupils,
        ).alias("gini"),
    )


@self_tidying
def nearby_peer_spend(books: Books, radius_km: float = 2.0) -> DataFrame:
    """Compare each geolocated school's spend per head with that of all other schools within ``radius_km``."""
    geolocated = books.spend().where(has_positive_headcount() & has_valid_coordinates())
    schools = materialize(
        geolocated.select("entity_id", *COORDINATE_COLUMNS, "total", "headcount")
    )
    measures = {
        "area_schools": F.lit(1),
        "area_total": F.col("total"),
        "area_pupils": F.col("headcount"),
    }
    area_totals = materialize(
        sum_within_radius(schools.withColumns(measures), radius_km, list(measures))
    )
    total = F.col("total")
    headcount = F.col("headcount")
    return lookup_join(schools, area_totals, COORDINATE_COLUMNS).select(
        "entity_id",
        ratio(total, headcount).alias("per_head"),
        (F.col("area_schools") - 1).alias("neighbours"),
        ratio(F.col("area_total") - total, F.col("area_pupils") - headcount).alias(
            "neighbour_per_head"
        ),
    )
