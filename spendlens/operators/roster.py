"""Clean, number and validate the building roster, and group buildings into campuses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import sum_if
from spendlens.functions.names import clean_name, school_name, normalize_match_key
from spendlens.plans.components import with_components
from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import add_row_numbers
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.schemas import ROSTER_ATTRIBUTES


def clean_roster(entities: DataFrame) -> DataFrame:
    """Clean entity names for display in reports."""
    return entities.withColumn("entity", clean_name(F.col("entity")))


def add_roster_ordinals(entities: DataFrame) -> DataFrame:
    """Return the cleaned roster sorted by name, with a zero-based ``ordinal`` for each building."""
    numbered = add_row_numbers(
        clean_roster(entities), ["entity", "address", "entity_id"], "ordinal", start=0
    )
    return numbered.select("entity_id", "ordinal", *ROSTER_ATTRIBUTES)


def has_positive_headcount() -> Column:
    """Check that the headcount is non-null and positive, so spend can be divided by it."""
    return F.col("headcount").isNotNull() & (F.col("headcount") > 0)


def has_coordinates() -> Column:
    """Check that neither coordinate is null or NaN and that they are not the (0, 0) placeholder."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_present = (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ~F.isnan(latitude)
        & ~F.isnan(longitude)
    )
    return is_present & ((latitude != 0) | (longitude != 0))


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are present and within their valid ranges."""
    return (
        has_coordinates()
        & F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180)
    )


def explode_failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one ``issue`` row for each true failure condition."""
    return F.explode(
        F.array_compact(
            F.array(*(F.when(failed, name) for name, failed in checks.items()))
        )
    ).alias("issue")


def find_roster_issues(entities: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return one row per building and data quality issue that would distort its reports."""
    roster = clean_roster(entities)
    longitude = F.col("longitude")
    majority_sign = entities.where(has_valid_coordinates()).agg(
        F.when(F.count_if(longitude > 0) * 2 > F.count("*"), 1).when(
            F.count_if(longitude < 0) * 2 > F.count("*"), -1
        )
    )
    duplicate_names = (
        roster.groupBy("entity")
        .agg(F.count("*").alias("namesakes"))
        .where(F.col("namesakes") > 1)
    )
    alias_counts = crosswalk.groupBy("entity_id").agg(F.count("*").alias("aliases"))
    checks = {
        "no_headcount": ~has_positive_headcount(),
        "no_location": ~has_coordinates(),
        "out_of_range": has_coordinates() & ~has_valid_coordinates(),
        "odd_sign": has_valid_coordinates() & (longitude * F.col("usual_sign") < 0),
        "same_name": F.col("namesakes").isNotNull(),
        "no_alias": F.col("aliases").isNull(),
    }
    return (
        lookup_join(roster, duplicate_names, ["entity"], "left")
        .join(alias_counts, "entity_id", "left")
        .withColumn("usual_sign", majority_sign.scalar())
        .select("entity_id", explode_failed_checks(checks), "entity")
    )


@self_tidying
def campus_groups(entities: DataFrame) -> DataFrame:
    """Group buildings that are transitively connected by a shared school name or address."""
    match_keys = F.array(
        F.struct(
            F.lit("school").alias("tie"),
            school_name(clean_name(F.col("entity"))).alias("value"),
        ),
        F.struct(
            F.lit("site").alias("tie"),
            normalize_match_key(F.col("address")).alias("value"),
        ),
    )
    entity_keys = entities.select(
        F.col("entity_id").alias("b"), F.inline(match_keys)
    ).where(F.col("value") != "")
    # Linking each building to the lowest id with the same key connects a group with one edge per member.
    key_groups = entity_keys.groupBy("tie", "value").agg(
        F.min("b").alias("a"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        entity_keys,
        materialize(key_groups.where(F.col("holders") > 1)),
        ["tie", "value"],
    )

    members = materialize(
        with_components(entities.select("entity_id", "headcount"), "entity_id", edges)
    )
    campuses = members.groupBy("component").agg(
        F.min("entity_id").alias("campus_id"),
        F.count("*").alias("buildings"),
        sum_if(has_positive_headcount(), "headcount").alias("campus_headcount"),
    )
    return lookup_join(members, campuses, ["component"]).select(
        "entity_id", "campus_id", "buildings", "campus_headcount"
    )
