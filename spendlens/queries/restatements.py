"""Queries that measure how sensitive the standard reports are to their reporting conventions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import restatements
from spendlens.operators.attribution import Books
from spendlens.queries.common import BOOKS_SQL, format_output, sql_books, sql_rounded
from spendlens.queries.merges import MERGE_ALIAS_EDITS_SQL
from spendlens.queries.roster import CAMPUS_GROUPS_SQL
from spendlens.sources.tables import read_table


def campus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per head by campus, so costs align with headcounts. Includes multi-building schools."""
    return format_output(restatements.campus_summary(Books.open(spark, data_dir)))


CAMPUS_SUMMARY_SQL = f"""
WITH {BOOKS_SQL},
schools AS (
    SELECT regexp_replace(entity, ' [(][^()]*[)]$', '') AS school, max(entity_id) AS any_building
    FROM roster WHERE regexp_matches(entity, ' [(][^()]*[)]$') GROUP BY school)
SELECT campus_id, buildings, campus_headcount, count(*) AS payments, sum(amount)::DOUBLE AS total,
       {sql_rounded("sum(amount)", "campus_headcount")} AS per_head
FROM scoped LEFT JOIN crosswalk ON program = alias LEFT JOIN schools ON program = school
JOIN ({CAMPUS_GROUPS_SQL}) AS campuses ON campuses.entity_id = coalesce(crosswalk.entity_id, any_building)
GROUP BY campus_id, buildings, campus_headcount"""


def alias_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the pending crosswalk edits would change each school's attributed spend if approved."""
    return format_output(
        restatements.compute_edit_impact(
            Books.open(spark, data_dir), read_table(spark, data_dir, "alias_edits")
        )
    )


ALIAS_EDIT_IMPACT_SQL = f"""
WITH {BOOKS_SQL},
edited AS (SELECT * FROM ({MERGE_ALIAS_EDITS_SQL}) WHERE old_entity_id IS DISTINCT FROM entity_id),
ends AS (SELECT alias, entity_id, 1 AS way FROM edited UNION ALL SELECT alias, old_entity_id, -1 FROM edited)
SELECT entity_id, entity, count(DISTINCT program) FILTER (way > 0) AS programs_gained,
       count(DISTINCT program) FILTER (way < 0) AS programs_lost, sum(way)::BIGINT AS payments_change,
       sum(amount * way)::DOUBLE AS total_change
FROM scoped JOIN ends ON program = alias JOIN roster USING (entity_id) GROUP BY entity_id, entity"""


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much redelivered or corrected ledger lines overstate each school's reported spend."""
    return format_output(restatements.redelivery_impact(Books.open(spark, data_dir)))


REDELIVERY_IMPACT_SQL = f"""
WITH latest AS (
    SELECT * FROM ledger
    QUALIFY row_number() OVER (PARTITION BY voucher, voucher_line, distribution_line
                               ORDER BY loaded_at DESC, amount DESC, dept_name DESC, program DESC) = 1),
reported AS (WITH {BOOKS_SQL} SELECT entity_id, entity, count(*) AS entries, sum(amount) AS spend FROM paid GROUP BY ALL),
netted AS (
    WITH {sql_books("latest")} SELECT entity_id, count(*) AS entries, sum(amount) AS spend FROM paid GROUP BY ALL)
SELECT entity_id, entity, reported.entries AS payments, reported.spend::DOUBLE AS total,
       coalesce(netted.entries, 0) AS current_payments, coalesce(netted.spend, 0)::DOUBLE AS current_total,
       (reported.spend - coalesce(netted.spend, 0))::DOUBLE AS overstated_by
FROM reported LEFT JOIN netted USING (entity_id)"""
