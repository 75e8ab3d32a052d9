"""Queries on spend over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import trends
from spendlens.operators.attribution import Books
from spendlens.operators.reports import yearly_totals
from spendlens.queries.common import BOOKS_SQL, format_output


def filter_complete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals for complete years only."""
    return format_output(
        trends.keep_complete_years(yearly_totals(Books.open(spark, data_dir)))
    )


FILTER_COMPLETE_YEARS_SQL = f"WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM yearly WHERE year < 2017"


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's year-over-year change in spend across complete years."""
    return format_output(
        trends.year_over_year(
            trends.keep_complete_years(yearly_totals(Books.open(spark, data_dir)))
        )
    )


YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH {BOOKS_SQL}
SELECT x.entity_id, x.year, x.total::DOUBLE AS total, y.total::DOUBLE AS prior_total,
       (x.total - y.total)::DOUBLE AS difference,
       CASE WHEN y.total > 0 THEN (x.total - y.total)::DOUBLE / y.total::DOUBLE END AS growth
FROM yearly x LEFT JOIN yearly y ON x.entity_id = y.entity_id AND x.year::BIGINT - 1 = y.year WHERE x.year < 2017"""


def monthly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly time series per entity, with trailing twelve-month totals."""
    return format_output(trends.fill_missing_months(Books.open(spark, data_dir)))


MONTHLY_SERIES_FILLED_SQL = f"""
WITH {BOOKS_SQL},
dated AS (
    SELECT entity_id, year * 12 + month_num - 1 AS month, count(*) AS entries, sum(amount) AS spend
    FROM paid WHERE month_num BETWEEN 1 AND 12 AND year BETWEEN 1900 AND 2099 GROUP BY ALL),
calendar AS (SELECT entity_id, unnest(generate_series(min(month), max(month))) AS month FROM dated GROUP BY entity_id)
SELECT c.entity_id, (c.month // 12)::INT AS year, (c.month % 12 + 1)::INT AS month_num,
       coalesce(sum(entries) FILTER (d.month = c.month), 0)::BIGINT AS payments,
       coalesce(sum(spend) FILTER (d.month = c.month), 0)::DOUBLE AS total,
       coalesce(sum(spend), 0)::DOUBLE AS trailing_total
FROM calendar c LEFT JOIN dated d ON d.entity_id = c.entity_id AND d.month BETWEEN c.month - 11 AND c.month
GROUP BY c.entity_id, c.month"""


def fiscal_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's fiscal year-to-date spend with the same period of the prior year."""
    return format_output(trends.fiscal_year_to_date(Books.open(spark, data_dir)))


FISCAL_YEAR_TO_DATE_SQL = f"""
WITH {BOOKS_SQL},
fiscal AS (SELECT entity_id, fiscal_year, fiscal_month, sum(amount) AS spend FROM paid GROUP BY ALL)
SELECT x.entity_id, x.fiscal_year, x.fiscal_month, x.spend::DOUBLE AS total,
       (sum(if(y.fiscal_month <= x.fiscal_month, y.spend, 0)) FILTER (y.fiscal_year = x.fiscal_year))::DOUBLE
           AS to_date_total,
       (sum(if(y.fiscal_month <= x.fiscal_month, y.spend, 0)) FILTER (y.fiscal_year = x.fiscal_year - 1))::DOUBLE
           AS prior_to_date_total
FROM fiscal x JOIN fiscal y USING (entity_id) GROUP BY x.entity_id, x.fiscal_year, x.fiscal_month, x.spend"""


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly spend and seasonal index to reveal fiscal year-end spikes."""
    return format_output(trends.category_seasonality(Books.open(spark, data_dir)))


CATEGORY_SEASONALITY_SQL = f"""
WITH {BOOKS_SQL}
SELECT category, shown::INT AS month_num, sum(if(paid.month_num = shown, amount, 0))::DOUBLE AS total,
       CASE WHEN sum(amount) > 0
            THEN (12 * sum(if(paid.month_num = shown, amount, 0)))::DOUBLE / sum(amount)::DOUBLE END AS seasonal_index
FROM paid, range(1, 13) AS months(shown)
WHERE year < 2017 AND paid.month_num BETWEEN 1 AND 12 GROUP BY category, shown"""


def year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which years are complete enough to compare, and how much spend was loaded after each year ended."""
    return format_output(trends.year_completeness(Books.open(spark, data_dir)))


YEAR_COMPLETENESS_SQL = f"""
WITH {BOOKS_SQL}
SELECT year, count(DISTINCT month_num) FILTER (month_num BETWEEN 1 AND 12) AS month_count, month_count = 12 AS complete,
       count(DISTINCT entity_id) AS entity_count, sum(amount)::DOUBLE AS total,
       count(*) FILTER (late) AS late_payments, count(DISTINCT entity_id) FILTER (late) AS late_entities,
       coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_total
FROM (SELECT *, year(loaded_at) > year AS late FROM paid) GROUP BY year"""
