"""Exact and approximate queries on vendors and payment amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.loading import store
from spendlens.operators import sketches, vendors
from spendlens.operators.attribution import Books
from spendlens.plans.scratch import new_scratch_path
from spendlens.queries.common import BOOKS_SQL, format_output, sql_signature
from spendlens.sources.tables import read_table


def top_vendors_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's top three vendors and their share of its spend."""
    return format_output(vendors.get_top_vendors(Books.open(spark, data_dir)))


TOP_VENDORS_PER_ENTITY_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, (row_number() OVER (PARTITION BY entity_id ORDER BY sum(amount) DESC, vendor))::INT AS place,
       vendor, count(*) AS payments, sum(amount)::DOUBLE AS total,
       sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY entity_id))::DOUBLE AS spend_share
FROM paid WHERE vendor IS NOT NULL GROUP BY entity_id, vendor HAVING sum(amount) > 0 QUALIFY place <= 3"""


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor concentration (Herfindahl-Hirschman index) per category and year."""
    return format_output(
        vendors.vendor_concentration(read_table(spark, data_dir, "ledger"))
    )


VENDOR_CONCENTRATION_SQL = """
WITH shares AS (
    SELECT category, year, vendor, sum(amount) AS spend,
           spend::DOUBLE / (sum(spend) OVER (PARTITION BY category, year))::DOUBLE AS part
    FROM ledger WHERE vendor IS NOT NULL AND amount > 0 GROUP BY category, year, vendor)
SELECT category, year, sum(spend)::DOUBLE AS total, count(*) AS vendor_count,
       first(vendor ORDER BY spend DESC, vendor) AS top_vendor, max(part) AS top_share,
       sum(part * part) AS concentration
FROM shares GROUP BY category, year"""


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendor name variants so that spend can be aggregated per canonical vendor."""
    return format_output(vendors.vendor_clusters(read_table(spark, data_dir, "ledger")))


VENDOR_NAME_CLUSTERS_SQL = f"""
WITH RECURSIVE spelled AS (
    SELECT vendor, {sql_signature("vendor")} AS letters, count(*) AS entries, sum(amount) AS spend
    FROM ledger WHERE vendor IS NOT NULL GROUP BY vendor),
links AS MATERIALIZED (
    SELECT x.vendor AS a, y.vendor AS b
    FROM spelled x JOIN spelled y ON len(y.letters) BETWEEN len(x.letters) - 1 AND len(x.letters) + 1
    WHERE (x.letters = y.letters AND x.letters <> '')
       OR (least(len(x.letters), len(y.letters)) >= 8 AND levenshtein(x.letters, y.letters) = 1)),
reached(origin, member) AS (
    SELECT vendor, vendor FROM spelled UNION SELECT origin, b FROM reached JOIN links ON member = a)
SELECT origin AS vendor, first(member ORDER BY entries DESC, member) AS canonical, count(*) AS spellings,
       sum(spend)::DOUBLE AS cluster_total
FROM reached JOIN spelled ON member = spelled.vendor GROUP BY origin"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per department and category."""
    return format_output(
        sketches.estimate_amount_quantiles(read_table(spark, data_dir, "ledger"))
    )


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's distinct vendor count, per year and overall, from stored sketches."""
    sketches_df = store(
        sketches.build_vendor_sketches(read_table(spark, data_dir, "ledger")),
        new_scratch_path(spark, "sketches"),
    )
    return sketches.estimate_distinct_vendors(sketches_df)


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent vendors in the ledger, with approximate line counts."""
    return sketches.find_frequent_vendors(read_table(spark, data_dir, "ledger"))
