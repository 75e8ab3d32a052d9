"""Incrementally refresh the stored yearly report from changes to the ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.attribution import Books, roll_up
from spendlens.plans.scratch import materialize, tidied
from spendlens.schemas import MONEY_TOTAL
from spendlens.sources.stored_tables import KeyedTable, empty_table

KEY = ["entity_id", "year"]


def open_yearly_report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the report table. Its payment counts distinguish a year with no payments left from one that sums to 0."""
    schema = f"entity_id bigint, year int, payments bigint, total {MONEY_TOTAL}"
    return KeyedTable(path, KEY, empty_table(spark, schema))


def refresh_yearly_report(
    report_table: KeyedTable,
    ledger_table: KeyedTable,
    books: Books,
    rebuild: bool = False,
) -> None:
    """Update ``report_table`` to the current version of ``ledger_table``, using ``books`` for attribution.

    Each report version is tagged with its source ledger version, so a refresh is idempotent and
    catches up after an interruption. Set ``rebuild`` after the crosswalk or roster changes.
    """

    def aggregate_by_year(df: DataFrame, sign: int = 1) -> DataFrame:
        spend_df = books.with_ledger(df).spend("year")
        return spend_df.select(
            *KEY, *((F.col(name) * sign).alias(name) for name in ("payments", "total"))
        )

    target_version = ledger_table.version()
    applied_version = (
        None
        if rebuild or not report_table.version()
        else int(report_table.folder.current().tag)
    )
    if applied_version == target_version:
        return
    changes = (
        None if applied_version is None else ledger_table.changes_since(applied_version)
    )
    if changes is None:
        report_table.replace(
            aggregate_by_year(ledger_table.read(target_version)),
            tag=str(target_version),
        )
        return

    retracted_df = ledger_table.read(applied_version, only=changes.keys)
    with tidied(report_table.spark):
        deltas_df = materialize(
            aggregate_by_year(changes.rows).unionByName(
                aggregate_by_year(retracted_df, sign=-1)
            )
        )
        updated_df = roll_up(
            report_table.read(only=deltas_df).unionByName(deltas_df), *KEY
        )
        report_table.upsert(
            updated_df, remove_if=F.col("payments") == 0, tag=str(target_version)
        )


def yearly_changes(report_table: KeyedTable, since: int) -> DataFrame:
    """Compare totals at version ``since`` with the current ones, for each entity and year in either version."""
    previous_df = report_table.read(since).select(
        *KEY, F.col("total").alias("old_total")
    )
    joined_df = previous_df.join(report_table.read().select(*KEY, "total"), KEY, "full")
    return joined_df.withColumn(
        "changed", ~F.col("old_total").eqNullSafe(F.col("total"))
    )
