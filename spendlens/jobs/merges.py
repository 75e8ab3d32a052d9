"""Upserts into the stored ledger, roster and crosswalk. Each is idempotent and safe to interrupt."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.jobs.loading import quarantine
from spendlens.operators import ingest, revisions
from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize, self_tidying, tidied
from spendlens.schemas import (
    LEDGER_COLUMNS,
    LINE_KEY_COLUMNS,
    LINE_POSITION_COLUMNS,
    ROSTER_FIELDS,
)
from spendlens.session import bounded_tasks
from spendlens.sources.stored_tables import KeyedTable


def open_ledger_table(path: str, initial_df: DataFrame) -> KeyedTable:
    """Open the ledger table, keyed by voucher line. A new table is seeded with ``initial_df``, its only shuffle."""
    ledger_table = KeyedTable(
        path, LINE_KEY_COLUMNS, initial_df.select(*LEDGER_COLUMNS)
    )
    if not ledger_table.version():
        with bounded_tasks(initial_df):
            ledger_table.replace(initial_df)
    return ledger_table


def open_roster_table(path: str, initial_df: DataFrame) -> KeyedTable:
    """Open the roster table, keyed by building."""
    return KeyedTable(path, ["entity_id"], initial_df.select(*ROSTER_FIELDS))


def open_crosswalk_table(path: str, initial_df: DataFrame) -> KeyedTable:
    """Open the crosswalk table, keyed by alias."""
    return KeyedTable(path, ["alias"], initial_df.select("alias", "entity_id"))


def merge_exports(
    ledger_table: KeyedTable,
    lines: DataFrame,
    quarantine_folder: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert export lines, keeping the last line per key in file order. Only those rows are written.

    Exports have no delivery timestamp, so their rows get ``loaded_at``, if given. Returns the stored rows,
    each with the ``outcome`` of this merge: kept, replaced or inserted.
    """
    previous_version = ledger_table.version()
    reason = F.coalesce("reason", F.when(F.col("voucher").isNull(), "no_voucher"))
    with tidied(ledger_table.spark):
        validated_df = materialize(
            ingest.select_storage_columns(
                ingest.validate_ledger_lines(lines).withColumn("reason", reason)
            )
        )
        quarantine(ingest.rejected(validated_df), quarantine_folder)
        incoming_df = ingest.accepted(validated_df).withColumn(
            "loaded_at", F.lit(loaded_at.isoformat() if loaded_at else None)
        )
        with bounded_tasks(validated_df):
            ledger_table.upsert(incoming_df, latest_by=LINE_POSITION_COLUMNS)
    return ledger_table.read_with_outcomes(since=previous_version)


@self_tidying
def merge_roster_edition(
    roster: KeyedTable, lines: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Upsert a roster edition. Returns the stored rows, each with its ``old_headcount`` and ``outcome``."""
    parsed_df = materialize(ingest.load_roster(lines))
    quarantine(parsed_df.where(~ingest.has_id_and_name()), quarantine_folder)
    changes_df = materialize(
        revisions.diff_rosters(roster.read(), ingest.get_latest_entities(parsed_df))
    )
    roster.upsert(changes_df.where(F.col("outcome").isin("inserted", "updated")))
    return roster.read().join(
        changes_df.select("entity_id", "old_headcount", "outcome"), "entity_id"
    )


@self_tidying
def merge_alias_edits(
    crosswalk: KeyedTable, edits: DataFrame, entities: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Apply edits and publish the new crosswalk. Returns each alias's targets and ``outcome``.

    Invalid edits and conflicting latest edits are quarantined for analyst review.
    """
    validated_df = materialize(revisions.validate_edits(edits, entities))
    valid_df = validated_df.where(F.col("reason").isNull())
    changes_df = materialize(
        revisions.compute_alias_changes(crosswalk.read(), valid_df)
    )

    conflict_keys_df = changes_df.where(F.col("outcome") == "conflict").select(
        "alias", "edited_at"
    )
    conflicts_df = lookup_join(
        valid_df, conflict_keys_df, ["alias", "edited_at"], "left_semi"
    ).withColumn("reason", F.lit("conflict"))
    quarantine(
        validated_df.where(F.col("reason").isNotNull()).unionByName(conflicts_df),
        quarantine_folder,
    )
    crosswalk.replace(changes_df.dropna(subset="entity_id"))
    return changes_df.drop("edited_at")
