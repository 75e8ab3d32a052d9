"""Queries that attribute ledger rows to school buildings and diagnose match failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import matching
from spendlens.operators.attribution import Books, Scope, match_by_name, resolve_aliases
from spendlens.queries.common import (
    BOOKS_SQL,
    format_output,
    sql_blocked,
    sql_lowered,
    sql_rounded,
)
from spendlens.schemas import LINE_KEY_COLUMNS
from spendlens.sources.tables import read_table


def filter_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ledger to the school department."""
    filtered = read_table(spark, data_dir, "ledger").where(
        Scope.of(spark).in_department()
    )
    return format_output(filtered, *LINE_KEY_COLUMNS, "dept_name", "program", "amount")


FILTER_DEPARTMENT_SQL = """
SELECT voucher, voucher_line, distribution_line, dept_name, program, amount::DOUBLE AS amount
FROM ledger WHERE dept_name = 'Education'"""


def filter_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ledger rows whose program matches the central-office blocklist."""
    filtered = read_table(spark, data_dir, "ledger").where(
        ~Scope.of(spark).blocks(F.col("program"))
    )
    return format_output(filtered, *LINE_KEY_COLUMNS, "dept_name", "program", "amount")


FILTER_BLOCKLIST_SQL = f"""
SELECT voucher, voucher_line, distribution_line, dept_name, program, amount::DOUBLE AS amount
FROM ledger WHERE NOT {sql_blocked("program")}"""


def crosswalk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each in-scope row's program in the crosswalk, keeping unmatched rows."""
    books = Books.open(spark, data_dir)
    resolved = resolve_aliases(books.ledger, books.crosswalk, books.scope)
    return format_output(resolved, *LINE_KEY_COLUMNS, "program", "amount", "entity_id")


CROSSWALK_LOOKUP_SQL = f"""
WITH {BOOKS_SQL}
SELECT voucher, voucher_line, distribution_line, program, amount::DOUBLE AS amount, entity_id
FROM scoped LEFT JOIN crosswalk ON program = alias"""


def attribute_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each school payment with its roster attributes."""
    attributes = ["entity", "headcount", "entity_type", "band"]
    payments = Books.open(spark, data_dir).payments(*attributes)
    return format_output(
        payments,
        "entity_id",
        *attributes,
        *LINE_KEY_COLUMNS,
        "year",
        "month_num",
        "vendor",
        "category",
        "program",
        "amount",
    )


ATTRIBUTE_PAYMENTS_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, entity, headcount, entity_type, band, voucher, voucher_line, distribution_line,
       year, month_num, vendor, category, program, amount::DOUBLE AS amount
FROM paid"""


def join_exact_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ledger rows from all departments to buildings on exact name, without the crosswalk."""
    matched = match_by_name(
        read_table(spark, data_dir, "ledger"), read_table(spark, data_dir, "entities")
    )
    return format_output(
        matched,
        "entity_id",
        "entity",
        "headcount",
        *LINE_KEY_COLUMNS,
        "dept_name",
        "year",
        "amount",
    )


JOIN_EXACT_NAME_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, entity, headcount, voucher, voucher_line, distribution_line, dept_name, year, amount::DOUBLE AS amount
FROM ledger JOIN roster ON program = entity"""


def reconcile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile programs with buildings, reporting matches and unmatched records on either side."""
    return matching.reconcile_names(Books.open(spark, data_dir))


RECONCILE_NAMES_SQL = f"""
WITH {BOOKS_SQL},
programs AS (
    SELECT program, count(*) AS payments, {sql_rounded("sum(amount)")} AS total
    FROM scoped WHERE program IS NOT NULL GROUP BY program)
SELECT program, roster.entity_id, entity,
       CASE WHEN program IS NULL THEN 'roster_only' WHEN entity IS NULL THEN 'ledger_only' ELSE 'matched' END AS status,
       payments, total
FROM programs LEFT JOIN crosswalk ON program = alias FULL JOIN roster ON crosswalk.entity_id = roster.entity_id"""


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities that received payments and show one example program for each."""
    return matching.match_coverage(Books.open(spark, data_dir))


MATCH_COVERAGE_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, entity, min(program) AS program, count(*) OVER () AS matched_entities
FROM paid GROUP BY entity_id, entity"""


def attribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all ledger spend by year and outcome: attributed to a school, or the reason for exclusion."""
    return format_output(matching.attribution_funnel(Books.open(spark, data_dir)))


ATTRIBUTION_FUNNEL_SQL = f"""
SELECT year,
       CASE WHEN dept_name IS DISTINCT FROM 'Education' THEN 'other_department'
            WHEN {sql_blocked("program")} THEN 'blocked'
            WHEN alias IS NULL THEN 'no_alias'
            WHEN entity IS NULL THEN 'no_entity'
            ELSE 'attributed' END AS outcome,
       count(*) AS payments, count(DISTINCT program) AS programs, sum(amount)::DOUBLE AS total,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS row_share
FROM ledger LEFT JOIN crosswalk ON program = alias LEFT JOIN entities USING (entity_id)
GROUP BY year, outcome"""


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases that are dangling, blocked or unused, or that miss payments due to case or spacing differences."""
    return format_output(matching.audit_crosswalk(Books.open(spark, data_dir)))


CROSSWALK_AUDIT_SQL = f"""
WITH department AS (SELECT program, amount FROM ledger WHERE dept_name = 'Education')
SELECT alias, entity_id, entity_id NOT IN (SELECT entity_id FROM entities) AS dangling,
       {sql_blocked("alias")} AS blocked, count(*) OVER (PARTITION BY entity_id) - 1 AS siblings,
       (SELECT count(*) FROM department WHERE program = alias) AS exact_rows,
       count(missed.amount) AS near_rows, coalesce(sum(missed.amount), 0)::DOUBLE AS near_total
FROM crosswalk
LEFT JOIN (SELECT * FROM department ANTI JOIN crosswalk ON program = alias) AS missed
       ON replace({sql_lowered("alias")}, ' ', '') = replace({sql_lowered("missed.program")}, ' ', '')
GROUP BY alias, entity_id"""


def _sql_trigrams(names: str, name_expr: str = "name") -> str:
    """Return CTEs defining ``grams``: the distinct trigrams of the selected names and of all roster names."""
    return f"""
name_words AS (
    SELECT name, unnest(regexp_extract_all({sql_lowered(name_expr)}, '[a-z0-9]+')) AS word
    FROM ({names} UNION SELECT entity FROM entities)),
grams AS (
    SELECT name, gram, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT name, unnest(list_transform(range(1, len(word) - 1), lambda i: substr(word, i, 3))) AS gram
          FROM name_words
          WHERE word NOT IN ('school', 'elementary', 'middle', 'high', 'academy', 'center', 'early', 'years', 'house'))
    GROUP BY name, gram)"""


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three most similar roster names for each program without an alias."""
    books = Books.open(spark, data_dir)
    return matching.closest_entities(
        matching.programs_without_alias(books), books.entities
    )


SUGGEST_ALIASES_SQL = f"""
WITH {BOOKS_SQL},
programs AS (SELECT DISTINCT program FROM scoped ANTI JOIN crosswalk ON program = alias),
{_sql_trigrams("SELECT program AS name FROM programs")},
compared AS (
    SELECT program, entity_id, count(*) AS shared, p.size + e.size - count(*) AS in_either
    FROM programs JOIN grams p ON p.name = program JOIN grams e USING (gram) JOIN entities ON e.name = entity
    GROUP BY program, entity_id, p.size, e.size)
SELECT program, (row_number() OVER (PARTITION BY program ORDER BY shared / in_either DESC, entity_id))::INT AS choice,
       entity_id, shared / in_either AS similarity
FROM compared WHERE shared * 5 >= in_either * 2 QUALIFY choice <= 3"""


def suspect_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases that may map to the wrong school, based on low name similarity."""
    return matching.suspect_aliases(
        read_table(spark, data_dir, "crosswalk"),
        read_table(spark, data_dir, "entities"),
    )


SUSPECT_ALIASES_SQL = f"""
WITH {BOOKS_SQL}, {_sql_trigrams("SELECT alias AS name FROM crosswalk", "strip_accents(name)")},
compared AS (
    SELECT alias, entities.entity_id, count(*) / (a.size + e.size - count(*)) AS similarity,
           count(*) / least(a.size, e.size) AS contained
    FROM crosswalk JOIN grams a ON a.name = alias JOIN grams e USING (gram) JOIN entities ON e.name = entity
    GROUP BY alias, entities.entity_id, a.size, e.size),
best AS (
    SELECT alias, entity_id AS likelier_entity_id, similarity AS likelier_similarity FROM compared
    WHERE similarity >= 0.4 QUALIFY row_number() OVER (PARTITION BY alias ORDER BY similarity DESC, entity_id) = 1),
led AS (SELECT *, regexp_extract({sql_lowered("strip_accents(alias)")}, '[a-z0-9]+') AS first_word FROM crosswalk)
SELECT alias, entity_id, roster.entity, coalesce(contained, 0) AS similarity, likelier_entity_id, likelier_similarity
FROM led JOIN roster USING (entity_id) JOIN entities USING (entity_id)
LEFT JOIN compared USING (alias, entity_id) LEFT JOIN best USING (alias)
ANTI JOIN name_words ON name = entities.entity AND levenshtein(word, first_word) <= least(len(first_word) // 3, 2)
WHERE coalesce(contained, 0) < 0.4
  AND alias IN (SELECT name FROM grams) AND entities.entity IN (SELECT name FROM grams)"""


def multi_building_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-capita spend for multi-building schools, which the crosswalk excludes."""
    ledger = read_table(spark, data_dir, "ledger")
    entities = read_table(spark, data_dir, "entities")
    return format_output(
        matching.multi_building_summary(ledger, entities, Scope.of(spark))
    )


MULTI_BUILDING_SUMMARY_SQL = f"""
WITH {BOOKS_SQL},
schools AS (
    SELECT regexp_replace(entity, ' [(][^()]*[)]$', '') AS school, count(*) AS buildings,
           coalesce(sum(headcount) FILTER (headcount > 0), 0)::BIGINT AS headcount
    FROM roster WHERE regexp_matches(entity, ' [(][^()]*[)]$') GROUP BY school HAVING buildings >= 2)
SELECT school, buildings, headcount, count(amount) AS payments, coalesce(sum(amount), 0)::DOUBLE AS total,
       {sql_rounded("coalesce(sum(amount), 0)", "headcount")} AS per_head
FROM schools LEFT JOIN scoped ON program = school GROUP BY school, buildings, headcount"""
