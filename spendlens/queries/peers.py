"""Queries that benchmark each school against its peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import per_head, ratios, size_adjustment
from spendlens.operators.attribution import Books
from spendlens.operators.reports import category_totals
from spendlens.plans.scratch import materialize
from spendlens.queries.common import BOOKS_SQL, format_output


def category_peer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity count and mean spend per entity for each category."""
    return ratios.compute_peer_means(category_totals(Books.open(spark, data_dir)))


CATEGORY_PEER_MEAN_SQL = f"""
WITH {BOOKS_SQL}
SELECT category, count(*) AS peers, sum(total)::DOUBLE / count(*) AS peer_mean FROM categories GROUP BY category"""


def category_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each entity's category spend to the peer mean, before any categories are filtered out."""
    return format_output(
        ratios.category_ratios(
            materialize(category_totals(Books.open(spark, data_dir)))
        )
    )


CATEGORY_RATIO_SQL = f"WITH {BOOKS_SQL} SELECT entity_id, entity, category, total::DOUBLE AS total, ratio FROM ratios"


def normalized_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's category spend relative to its peers, excluding rare categories and those with outliers."""
    return ratios.normalized_categories(Books.open(spark, data_dir))


NORMALIZED_CATEGORIES_SQL = f"WITH {BOOKS_SQL} SELECT * FROM normalized"


def trimmed_peer_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peer ratios, iteratively trimming outliers from the mean so one outlier does not drop a category."""
    return format_output(
        ratios.trimmed_ratios(category_totals(Books.open(spark, data_dir)))
    )


TRIMMED_PEER_RATIOS_SQL = f"""
WITH RECURSIVE {BOOKS_SQL},
entering(step, entity_id, category, total) AS (
    SELECT 1, entity_id, category, total FROM categories WHERE total > 0
    UNION ALL
    SELECT step + 1, entity_id, category, total
    FROM (SELECT *, total * count(*) OVER peer > 10 * sum(total) OVER peer AS outlier
          FROM entering WINDOW peer AS (PARTITION BY category))
    QUALIFY bool_or(outlier) OVER (PARTITION BY category) AND NOT outlier),
fates AS (
    SELECT entity_id, category, total, nullif(max(step), max(max(step)) OVER (PARTITION BY category)) AS excluded_round
    FROM entering GROUP BY entity_id, category, total)
SELECT entity_id, category, fates.total::DOUBLE AS total,
       (fates.total * count(*) FILTER (excluded_round IS NULL) OVER peer)::DOUBLE
           / (sum(fates.total) FILTER (excluded_round IS NULL) OVER peer)::DOUBLE AS ratio,
       excluded_round
FROM fates WINDOW peer AS (PARTITION BY category)
QUALIFY count(*) FILTER (excluded_round IS NULL) OVER peer > 5"""


def size_adjusted_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category spend relative to peers, adjusted for each school's overall spending level."""
    return format_output(
        size_adjustment.size_adjusted_ratios(
            category_totals(Books.open(spark, data_dir))
        )
    )


def per_head_rank_in_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by per-head spend within each school type."""
    return per_head.rank_in_type(Books.open(spark, data_dir))


PER_HEAD_RANK_IN_TYPE_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, entity_type, per_head, count(*) OVER peer AS peers,
       rank() OVER (PARTITION BY entity_type ORDER BY per_head DESC) AS type_rank,
       median(per_head::DOUBLE) OVER peer AS type_median
FROM summary JOIN entities USING (entity_id) WHERE summary.headcount > 0 WINDOW peer AS (PARTITION BY entity_type)"""


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and per-head spend by school type and grade band, with subtotals and a grand total."""
    return format_output(per_head.spend_rollup(Books.open(spark, data_dir)))


SPEND_ROLLUP_SQL = f"""
WITH {BOOKS_SQL},
schools AS (
    SELECT entity_id, entity_type, band, headcount AS pupils, count(*) AS entries, sum(amount) AS spend
    FROM paid GROUP BY ALL)
SELECT CASE grouping(entity_type, band) WHEN 0 THEN 'band' WHEN 1 THEN 'type' ELSE 'all' END AS grain,
       entity_type, band, count(*) AS entity_count, sum(entries)::BIGINT AS payments, sum(spend)::DOUBLE AS total,
       coalesce(sum(pupils) FILTER (pupils > 0), 0)::BIGINT AS headcount,
       (sum(spend) FILTER (pupils > 0))::DOUBLE / sum(pupils) FILTER (pupils > 0) AS per_head
FROM schools GROUP BY ROLLUP (entity_type, band) HAVING count(*) > 0"""


def spending_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headcount-weighted Gini coefficient of per-head spend across schools for each year."""
    return per_head.spending_equity(Books.open(spark, data_dir))


SPENDING_EQUITY_SQL = f"""
WITH {BOOKS_SQL},
rates AS (
    SELECT year, total, headcount, total::DOUBLE / headcount AS rate
    FROM yearly JOIN entities USING (entity_id) WHERE headcount > 0 AND total > 0),
years AS (
    SELECT year, count(*) AS entity_count, sum(headcount)::BIGINT AS pupils,
           sum(total)::DOUBLE / sum(headcount) AS mean_rate
    FROM rates GROUP BY year),
gaps AS (
    SELECT year, fsum(abs(x.rate - y.rate) * x.headcount * y.headcount) AS gap
    FROM rates x JOIN rates y USING (year) GROUP BY year)
SELECT years.*, gap / pupils / pupils / (2 * mean_rate) AS gini FROM years JOIN gaps USING (year)"""


def nearby_peer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's per-head spend with that of the schools within two kilometres."""
    return per_head.nearby_peer_spend(Books.open(spark, data_dir))


NEARBY_PEER_SPEND_SQL = f"""
WITH {BOOKS_SQL},
located AS (
    SELECT entity_id, total, summary.headcount, radians(latitude) AS north, radians(longitude) AS east
    FROM summary JOIN entities USING (entity_id)
    WHERE summary.headcount > 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0))
SELECT x.entity_id, x.total::DOUBLE / x.headcount AS per_head, count(y.entity_id) AS neighbours,
       sum(y.total)::DOUBLE / sum(y.headcount) AS neighbour_per_head
FROM located x LEFT JOIN located y ON x.entity_id <> y.entity_id AND 2 * 6371 * asin(sqrt(least(1,
    sin((x.north - y.north) / 2) ** 2 + cos(x.north) * cos(y.north) * sin((x.east - y.east) / 2) ** 2))) <= 2
GROUP BY x.entity_id, x.total, x.headcount"""
