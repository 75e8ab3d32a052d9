"""Restate per-school metrics after grouping by campus, applying crosswalk edits or deduplicating ledger lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero, rounded_quotient
from spendlens.functions.names import BUILDING_LABEL_PATTERN, school_name
from spendlens.operators.attribution import (
    Books,
    deduplicate_crosswalk,
    roll_up,
    aggregate_payments,
)
from spendlens.operators.revisions import compute_alias_changes, validate_edits
from spendlens.operators.roster import campus_groups
from spendlens.plans.ordering import get_latest_rows
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.schemas import LINE_KEY_COLUMNS


@self_tidying
def campus_summary(books: Books) -> DataFrame:
    """Return total spend and spend per head for each campus with payments.

    In addition to crosswalk matches, this includes programs named after a school with labelled
    buildings, such as ``Pine`` for ``Pine (Annex)``, which cannot be attributed to a single building.
    """
    campuses = materialize(campus_groups(books.entities))
    school_aliases = (
        books.roster()
        .where(F.col("entity").rlike(BUILDING_LABEL_PATTERN))
        .groupBy(school_name(F.col("entity")).alias("alias"))
        .agg(F.min("entity_id").alias("entity_id"))
    )
    crosswalk = school_aliases.join(books.crosswalk, "alias", "left_anti").unionByName(
        books.crosswalk
    )
    spend = replace(books, crosswalk=crosswalk).spend().join(campuses, "entity_id")
    per_head = rounded_quotient(F.col("total"), F.col("campus_headcount"))
    return roll_up(spend, "campus_id", "buildings", "campus_headcount").withColumn(
        "per_head", per_head
    )


def compute_edit_impact(books: Books, edits: DataFrame) -> DataFrame:
    """Compute the change in programs, payments and spend for each entity affected by pending crosswalk edits."""
    valid_edits = validate_edits(edits, books.entities).where(F.col("reason").isNull())
    changes = compute_alias_changes(books.crosswalk, valid_edits).where(
        F.col("outcome").isin("added", "dropped", "changed")
    )
    signed_targets = [
        F.struct(F.col(target).alias("entity_id"), F.lit(sign).alias("sign"))
        for target, sign in (("entity_id", 1), ("old_entity_id", -1))
    ]
    sign = F.col("sign")
    deltas = (
        changes.select(
            F.col("alias").alias("program"), F.inline(F.array(*signed_targets))
        )
        .join(aggregate_payments(books.in_scope(), "program"), "program")
        .groupBy("entity_id")
        .agg(
            F.count_if(sign > 0).alias("programs_gained"),
            F.count_if(sign < 0).alias("programs_lost"),
            F.sum(F.col("payments") * sign).alias("payments_change"),
            F.sum(F.col("total") * sign).alias("total_change"),
        )
    )
    return books.roster().select("entity_id", "entity").join(deltas, "entity_id")


def redelivery_impact(books: Books) -> DataFrame:
    """Compare each entity's reported total with its total after deduplicating ledger lines to their latest version.

    The standard reports count every delivery, so redelivered or corrected lines inflate their totals.
    """
    version_columns = ["loaded_at", "amount", "dept_name", "program"]
    latest = get_latest_rows(
        books.ledger.select(*LINE_KEY_COLUMNS, *version_columns),
        LINE_KEY_COLUMNS,
        version_columns,
    )
    reported = aggregate_payments(books.in_scope(), "program")
    current = aggregate_payments(books.scope.narrow(latest), "program").toDF(
        "program", "current_payments", "current_total"
    )
    metrics = ["payments", "total", "current_payments", "current_total"]
    totals = (
        reported.unionByName(current, allowMissingColumns=True)
        .join(deduplicate_crosswalk(books.crosswalk), "program")
        .groupBy("entity_id")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in metrics))
        .withColumn("overstated_by", F.col("total") - F.col("current_total"))
    )
    return books.roster().select("entity_id", "entity").join(totals, "entity_id")
