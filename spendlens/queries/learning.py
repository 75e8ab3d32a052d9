"""Machine learning queries. Most are evaluated on held-out accuracy rather than against reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.learning.alias_matcher import match_names
from spendlens.learning.anomalies import anomaly_scores
from spendlens.learning.expected_spend import expected_spend
from spendlens.learning.forecast import forecast_months
from spendlens.learning.nearest_profiles import nearest_profiles
from spendlens.learning.payment_category import categorize
from spendlens.learning.profile_clusters import cluster_profiles
from spendlens.learning.roster_links import link_buildings
from spendlens.learning.successors import infer_successors
from spendlens.operators.attribution import Books
from spendlens.operators.ingest import load_roster
from spendlens.operators.ratios import normalized_categories
from spendlens.operators.reports import category_totals
from spendlens.plans.concurrency import map_concurrently
from spendlens.queries.common import BOOKS_SQL, format_output, sql_signature
from spendlens.schemas import LINE_KEY_COLUMNS, LINE_POSITION_COLUMNS
from spendlens.sources.tables import read_table


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each school's five nearest neighbours by category profile similarity."""
    return nearest_profiles(normalized_categories(Books.open(spark, data_dir)))


def learn_alias_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a program-to-building name matcher on the crosswalk and apply it to programs without an alias."""
    return match_names(Books.open(spark, data_dir))


def learn_payment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on past payments to impute missing categories and check those of the latest year."""
    output_columns = [
        "year",
        "month_num",
        "vendor",
        "dept_name",
        "program",
        "amount",
        "category",
        "predicted_category",
    ]
    return format_output(
        categorize(read_table(spark, data_dir, "ledger")),
        *LINE_KEY_COLUMNS,
        *output_columns,
    )


def learn_expected_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model expected annual spend from school size and type to identify schools spending above or below it."""
    return expected_spend(Books.open(spark, data_dir))


def cluster_spending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group schools into six clusters by their share of spend in each category."""
    return cluster_profiles(category_totals(Books.open(spark, data_dir)))


def forecast_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each school's monthly spend one year ahead, backtesting on the last complete year."""
    return format_output(forecast_months(Books.open(spark, data_dir)))


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each school payment from its vendor, category, timing and amount."""
    return format_output(anomaly_scores(Books.open(spark, data_dir)))


PAYMENT_ANOMALY_SCORES_SQL = f"""
WITH {BOOKS_SQL},
described AS (
    SELECT *, {sql_signature("vendor")} AS payee, sign(amount) * len(bin(abs(amount * 100)::BIGINT)) AS size_band
    FROM paid),
counted AS (
    SELECT *, log2(count(*) OVER (PARTITION BY payee, category)) AS vendor_bits,
           log2(count(*) OVER (PARTITION BY entity_id, category)) AS category_bits,
           log2(count(*) OVER (PARTITION BY category, month_num)) AS timing_bits,
           log2(count(*) OVER (PARTITION BY category, size_band)) AS amount_bits
    FROM described),
surprised AS (
    SELECT entity_id, voucher, voucher_line, distribution_line, year, month_num, vendor, category,
           amount::DOUBLE AS amount,
           round(greatest(0, avg(vendor_bits) OVER (PARTITION BY payee) - vendor_bits,
                          avg(vendor_bits) OVER (PARTITION BY category) - vendor_bits), 6) AS vendor_surprise,
           round(greatest(0, avg(category_bits) OVER (PARTITION BY entity_id) - category_bits), 6) AS category_surprise,
           round(greatest(0, avg(timing_bits) OVER (PARTITION BY category) - timing_bits), 6) AS timing_surprise,
           round(greatest(0, avg(amount_bits) OVER (PARTITION BY category) - amount_bits), 6) AS amount_surprise
    FROM counted)
SELECT *, round(vendor_surprise + category_surprise + timing_surprise + amount_surprise, 6) AS anomaly_score,
       CASE greatest(vendor_surprise, category_surprise, timing_surprise, amount_surprise)
            WHEN 0 THEN NULL WHEN vendor_surprise THEN 'vendor' WHEN timing_surprise THEN 'timing'
            WHEN category_surprise THEN 'category' ELSE 'amount' END AS main_reason
FROM surprised"""


def infer_successor_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the current successor school for each discontinued program in the ledger or the contract ledger."""
    books = Books.open(spark, data_dir)

    def infer_for_ledger(table_name: str) -> DataFrame:
        successors = infer_successors(
            books.with_ledger(read_table(spark, data_dir, table_name))
        )
        return successors.select(F.lit(table_name).alias("book"), "*")

    return DataFrame.unionByName(
        *map_concurrently(spark, infer_for_ledger, ["ledger", "contract_ledger"])
    )


def link_roster_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link buildings in the next roster edition to existing entities by attributes, regardless of their stated IDs."""
    incoming_roster = load_roster(read_table(spark, data_dir, "roster_lines"))
    linked = link_buildings(incoming_roster, read_table(spark, data_dir, "entities"))
    return linked.select(
        *LINE_POSITION_COLUMNS,
        F.col("entity_id").alias("stated_entity_id"),
        "linked_entity_id",
    )
