"""Queries that merge incoming changes into stored copies of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs import merges, refresh
from spendlens.operators.attribution import Books
from spendlens.plans.scratch import new_scratch_path
from spendlens.queries.common import (
    BOOKS_SQL,
    LEDGER_LINES_SQL,
    ROSTER_LINES_SQL,
    format_output,
    sql_books,
)
from spendlens.schemas import LINE_KEY_COLUMNS
from spendlens.sources.tables import read_table

_MERGED = """
incoming AS (
    SELECT * FROM loaded WHERE voucher IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY voucher, voucher_line, distribution_line ORDER BY file_name DESC, line_no DESC) = 1),
merged AS (
    SELECT *, 'kept' AS outcome FROM ledger ANTI JOIN incoming USING (voucher, voucher_line, distribution_line)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS outcome FROM incoming SEMI JOIN ledger USING (voucher, voucher_line, distribution_line)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS outcome FROM incoming ANTI JOIN ledger USING (voucher, voucher_line, distribution_line))"""


def merge_ledger_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export files into a stored copy of the ledger, replacing existing rows with restated lines."""
    scratch_dir = new_scratch_path(spark, "merge")
    ledger = merges.open_ledger_table(
        f"{scratch_dir}/ledger", read_table(spark, data_dir, "ledger")
    )
    merged = merges.merge_exports(
        ledger, read_table(spark, data_dir, "ledger_lines"), f"{scratch_dir}/quarantine"
    )
    output_columns = [
        "year",
        "month_num",
        "vendor",
        "category",
        "dept_name",
        "program",
        "amount",
        "outcome",
    ]
    return format_output(merged, *LINE_KEY_COLUMNS, *output_columns)


MERGE_LEDGER_EXPORTS_SQL = f"""
WITH {LEDGER_LINES_SQL}, {_MERGED}
SELECT voucher, voucher_line, distribution_line, year, month_num, vendor, category, dept_name, program,
       amount::DOUBLE AS amount, outcome
FROM merged"""


def refresh_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the yearly report, refresh it with new and restated export lines, and return the old and new totals."""
    books = Books.open(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "refresh")
    ledger = merges.open_ledger_table(f"{scratch_dir}/ledger", books.ledger)
    report = refresh.open_yearly_report_table(spark, f"{scratch_dir}/years")
    refresh.refresh_yearly_report(report, ledger, books)
    baseline_version = report.version()

    merges.merge_exports(
        ledger, read_table(spark, data_dir, "ledger_lines"), f"{scratch_dir}/quarantine"
    )
    refresh.refresh_yearly_report(report, ledger, books)
    return format_output(refresh.yearly_changes(report, since=baseline_version))


REFRESH_YEARLY_REPORT_SQL = f"""
WITH {LEDGER_LINES_SQL}, {_MERGED}
SELECT entity_id, year, earlier.total::DOUBLE AS old_total, later.total::DOUBLE AS total,
       earlier.total IS DISTINCT FROM later.total AS changed
FROM (WITH {BOOKS_SQL} SELECT * FROM yearly) AS earlier
FULL JOIN (WITH {sql_books("merged")} SELECT * FROM yearly) AS later USING (entity_id, year)"""


def merge_roster_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next roster edition into a stored copy of the roster and report what changed."""
    scratch_dir = new_scratch_path(spark, "merge")
    roster = merges.open_roster_table(
        f"{scratch_dir}/roster", read_table(spark, data_dir, "entities")
    )
    roster.replace(roster.initial)
    return merges.merge_roster_edition(
        roster, read_table(spark, data_dir, "roster_lines"), f"{scratch_dir}/quarantine"
    )


MERGE_ROSTER_EDITION_SQL = f"""
WITH {ROSTER_LINES_SQL}
SELECT edition.*, stored.headcount AS old_headcount,
       CASE WHEN stored.entity_id IS NULL THEN 'inserted'
            WHEN edition IS NOT DISTINCT FROM stored THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM edition LEFT JOIN entities AS stored ON edition.entity_id = stored.entity_id
UNION ALL SELECT *, headcount, 'absent' FROM entities ANTI JOIN edition USING (entity_id)"""


def merge_alias_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply analyst edits to the crosswalk, keeping aliases unique and skipping conflicting edits."""
    scratch_dir = new_scratch_path(spark, "merge")
    crosswalk = merges.open_crosswalk_table(
        f"{scratch_dir}/crosswalk", read_table(spark, data_dir, "crosswalk")
    )
    edits = read_table(spark, data_dir, "alias_edits")
    entities = read_table(spark, data_dir, "entities")
    return merges.merge_alias_edits(
        crosswalk, edits, entities, f"{scratch_dir}/quarantine"
    )


MERGE_ALIAS_EDITS_SQL = """
WITH latest AS (
    SELECT alias, if(edit_kind = 'set', entity_id, NULL) AS target FROM alias_edits
    WHERE alias IS NOT NULL
      AND (edit_kind = 'drop' OR (edit_kind = 'set' AND entity_id IN (SELECT entity_id FROM entities)))
    QUALIFY edited_at = max(edited_at) OVER (PARTITION BY alias)),
decided AS (SELECT alias, count(DISTINCT [target]) AS opinions, min(target) AS target FROM latest GROUP BY alias),
applied AS (
    SELECT alias, opinions, entity_id AS old_entity_id, if(opinions = 1, target, entity_id) AS new_entity_id
    FROM crosswalk FULL JOIN decided USING (alias))
SELECT alias, old_entity_id, new_entity_id AS entity_id,
       CASE WHEN opinions > 1 THEN 'conflict'
            WHEN old_entity_id IS NOT DISTINCT FROM new_entity_id THEN 'unchanged'
            WHEN old_entity_id IS NULL THEN 'added'
            WHEN new_entity_id IS NULL THEN 'dropped'
            ELSE 'changed' END AS outcome
FROM applied"""
