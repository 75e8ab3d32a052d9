"""The standard spending reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import reports
from spendlens.operators.attribution import Books
from spendlens.plans.ordering import add_row_numbers
from spendlens.queries.common import BOOKS_SQL, format_output, sql_rounded


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's total spend and its spend per head, per payment and per year."""
    return format_output(reports.entity_summary(Books.open(spark, data_dir)))


ENTITY_SUMMARY_SQL = (
    f"WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM summary"
)


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per entity and calendar year."""
    return format_output(reports.yearly_totals(Books.open(spark, data_dir)))


YEARLY_TOTALS_SQL = (
    f"WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM yearly"
)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per entity and calendar month."""
    return format_output(reports.monthly_totals(Books.open(spark, data_dir)))


MONTHLY_TOTALS_SQL = (
    f"WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM monthly"
)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per entity and spending category."""
    return format_output(reports.category_totals(Books.open(spark, data_dir)))


CATEGORY_TOTALS_SQL = (
    f"WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM categories"
)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories of school payments."""
    return Books.open(spark, data_dir).spend("category").select("category").distinct()


DISTINCT_CATEGORIES_SQL = f"WITH {BOOKS_SQL} SELECT DISTINCT category FROM paid"


def entity_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's category count and pipe-delimited list of spending categories."""
    return reports.category_sets(Books.open(spark, data_dir)).select(
        *reports.ENTITY_COLUMNS,
        F.size("categories").cast("bigint").alias("category_count"),
        F.array_join("categories", "|").alias("categories"),
    )


ENTITY_CATEGORY_SETS_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, entity, count(category) AS category_count,
       coalesce(string_agg(category, '|' ORDER BY category), '') AS categories
FROM categories GROUP BY entity_id, entity"""


def per_head_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's spend per head, truncated to whole dollars, with its position in name order."""
    return reports.truncated_per_head(Books.open(spark, data_dir))


PER_HEAD_TRUNCATED_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, row_number() OVER (ORDER BY entity, entity_id) AS sort_pos, entity,
       {sql_rounded("total")} // headcount AS per_head
FROM summary WHERE headcount > 0"""


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's total spend with its position in case-sensitive name order."""
    totals_df = (
        Books.open(spark, data_dir).spend().select(*reports.ENTITY_COLUMNS, "total")
    )
    return format_output(
        add_row_numbers(totals_df, ["entity", "entity_id"], "sort_pos")
    )


SORT_BY_NAME_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, entity, total::DOUBLE AS total, row_number() OVER (ORDER BY entity, entity_id) AS sort_pos
FROM summary"""
