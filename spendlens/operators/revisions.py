"""Compute the changes from a new roster snapshot or a batch of crosswalk edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.attribution import deduplicate_crosswalk
from spendlens.plans.joins import lookup_join
from spendlens.schemas import ROSTER_ATTRIBUTES


def diff_rosters(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return every building in either roster with its merged attributes, ``old_headcount`` and ``outcome``.

    Buildings missing from the incoming roster are retained so their historical payments still resolve.
    """
    old, new = F.col("old"), F.col("new")
    snapshots = [
        df.select("entity_id", F.struct(*ROSTER_ATTRIBUTES).alias(name))
        for name, df in (("old", existing), ("new", incoming))
    ]
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        snapshots[0]
        .join(snapshots[1], "entity_id", "full")
        .withColumn("merged", F.coalesce(new, old))
        .select(
            "entity_id",
            "merged.*",
            old["headcount"].alias("old_headcount"),
            outcome.alias("outcome"),
        )
    )


def validate_edits(edits: DataFrame, entities: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each crosswalk edit, or null if the edit is valid."""
    edit_kind = F.col("edit_kind")
    reason = (
        F.when(F.col("alias").isNull(), "no_alias")
        .when(edit_kind.isNull() | ~edit_kind.isin("set", "drop"), "unknown_kind")
        .when((edit_kind == "set") & F.col("in_roster").isNull(), "unknown_target")
    )
    roster_ids = entities.select("entity_id", F.lit(True).alias("in_roster"))
    return lookup_join(edits, roster_ids, ["entity_id"], "left").select(
        *edits.columns, reason.alias("reason")
    )


def compute_alias_changes(crosswalk: DataFrame, valid_edits: DataFrame) -> DataFrame:
    """Return each alias's target before and after its latest edits. Conflicting edits are not applied."""
    target = F.when(F.col("edit_kind") == "set", F.col("entity_id"))
    edits_agree = (F.count(target) == 0) | (
        (F.count(target) == F.count("*")) & (F.min(target) == F.max(target))
    )
    latest_edits = (
        valid_edits.groupBy("alias", "edited_at")
        .agg(
            F.struct(F.min(target).alias("target"), edits_agree.alias("agreed")).alias(
                "decision"
            )
        )
        .groupBy("alias")
        .agg(
            F.max_by("decision", "edited_at").alias("decision"),
            F.max("edited_at").alias("edited_at"),
        )
    )
    old_target = F.col("old_entity_id")
    new_target = F.when(F.col("decision.agreed"), F.col("decision.target")).otherwise(
        old_target
    )
    outcome = (
        F.when(~F.col("decision.agreed"), "conflict")
        .when(old_target.eqNullSafe(new_target), "unchanged")
        .when(old_target.isNull(), "added")
        .when(new_target.isNull(), "dropped")
        .otherwise("changed")
    )
    current_aliases = deduplicate_crosswalk(crosswalk).toDF("alias", "old_entity_id")
    return current_aliases.join(latest_edits, "alias", "full").select(
        "alias",
        old_target,
        new_target.alias("entity_id"),
        outcome.alias("outcome"),
        "edited_at",
    )
