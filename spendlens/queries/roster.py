"""Queries on the roster of buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.names import append_missing_suffix, strip_footnote_markers
from spendlens.operators import roster
from spendlens.queries.common import BOOKS_SQL, sql_cleaned, sql_signature, sql_stripped
from spendlens.sources.tables import read_table


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster name before and after stripping footnote asterisks and surrounding whitespace."""
    raw_name = F.col("entity")
    entities_df = read_table(spark, data_dir, "entities")
    return entities_df.select(
        "entity_id",
        raw_name.alias("raw_name"),
        strip_footnote_markers(raw_name).alias("entity"),
    )


CLEAN_NAMES_SQL = f"SELECT entity_id, entity AS raw_name, {sql_stripped('entity')} AS entity FROM entities"


def complete_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stripped roster name before and after appending a missing "School" suffix."""
    name = strip_footnote_markers(F.col("entity"))
    entities_df = read_table(spark, data_dir, "entities")
    return entities_df.select(
        "entity_id",
        name.alias("short_name"),
        append_missing_suffix(name).alias("entity"),
    )


COMPLETE_SUFFIXES_SQL = f"""
SELECT entity_id, {sql_stripped("entity")} AS short_name, {sql_cleaned("entity")} AS entity FROM entities"""


def entity_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each building a zero-based ordinal, ordered by cleaned name."""
    return roster.add_roster_ordinals(read_table(spark, data_dir, "entities")).select(
        "entity_id", "ordinal", "entity"
    )


ENTITY_ORDINALS_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, row_number() OVER (ORDER BY entity, address NULLS FIRST, entity_id) - 1 AS ordinal, entity
FROM roster"""


def roster_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List buildings with headcount, location, name or missing-alias issues that would distort the reports."""
    return roster.find_roster_issues(
        read_table(spark, data_dir, "entities"),
        read_table(spark, data_dir, "crosswalk"),
    )


ROSTER_QUALITY_AUDIT_SQL = f"""
WITH {BOOKS_SQL},
placed AS (
    SELECT *, CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
                        OR (latitude = 0 AND longitude = 0) THEN 'no_location'
                   WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END AS flaw
    FROM roster),
sound AS (SELECT * FROM placed WHERE flaw IS NULL)
SELECT entity_id, flaw AS issue, entity FROM placed WHERE flaw IS NOT NULL
UNION ALL SELECT entity_id, 'no_headcount', entity FROM roster WHERE coalesce(headcount, 0) <= 0
UNION ALL SELECT entity_id, 'odd_sign', entity FROM sound own
          WHERE 2 * (SELECT count(*) FROM sound WHERE sign(longitude) * sign(own.longitude) < 0)
                > (SELECT count(*) FROM sound)
UNION ALL (SELECT entity_id, 'same_name', entity FROM roster QUALIFY count(*) OVER (PARTITION BY entity) > 1)
UNION ALL SELECT entity_id, 'no_alias', entity FROM roster ANTI JOIN crosswalk USING (entity_id)"""


def campus_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buildings that share a school or site, since their costs cannot be attributed separately."""
    return roster.campus_groups(read_table(spark, data_dir, "entities"))


CAMPUS_GROUPS_SQL = f"""
WITH RECURSIVE {BOOKS_SQL},
ties AS (
    SELECT entity_id, 'school' AS tie, regexp_replace(entity, ' [(][^()]*[)]$', '') AS value FROM roster
    UNION ALL SELECT entity_id, 'site', {sql_signature("address")} FROM roster),
links AS (SELECT x.entity_id AS a, y.entity_id AS b FROM ties x JOIN ties y USING (tie, value) WHERE value <> ''),
reached(origin, member) AS (
    SELECT entity_id, entity_id FROM entities UNION SELECT origin, b FROM reached JOIN links ON member = a)
SELECT origin AS entity_id, min(member) AS campus_id, count(*) AS buildings,
       coalesce(sum(headcount) FILTER (headcount > 0), 0)::BIGINT AS campus_headcount
FROM reached JOIN entities ON member = entities.entity_id GROUP BY origin"""
