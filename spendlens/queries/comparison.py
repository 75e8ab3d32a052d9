"""Queries for the per-school charts and the two-school comparison page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs import chart_series
from spendlens.jobs.comparison import look_up_schools
from spendlens.jobs.site import publish_site
from spendlens.operators import compare, ratios, reports
from spendlens.operators.attribution import Books
from spendlens.operators.trends import OPEN_YEAR, keep_complete_years
from spendlens.plans.scratch import materialize, new_scratch_path
from spendlens.queries.common import (
    BOOKS_SQL,
    LEDGER_LINES_SQL,
    ROSTER_LINES_SQL,
    format_output,
    publish_to_scratch,
    publish_from_raw_files,
    sql_books,
    sql_displayed,
)
from spendlens.sources.tables import read_table

_DISPLAY_NAME = sql_displayed("entity")
_DISPLAY_ORDER = f"row_number() OVER (ORDER BY upper(replace({_DISPLAY_NAME}, 'ß', 'SS')), {_DISPLAY_NAME}, entity_id)"
_REQUESTED = f"{_DISPLAY_NAME} IN (SELECT left_name FROM entity_pairs UNION SELECT right_name FROM entity_pairs)"
_LABELS = "'$' || format('{:,}', per_head) AS per_head_label, '$' || format('{:,}', per_year) AS per_year_label"
_RESOLVED_PAIRS = f"""
named AS (
    SELECT {_DISPLAY_NAME} AS name, * FROM summary
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY entity_id) = 1),
resolved AS (
    SELECT pair_id, l.entity_id AS left_id, r.entity_id AS right_id
    FROM entity_pairs JOIN named l ON l.name = left_name JOIN named r ON r.name = right_name)"""


def _read_requested_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.requested_names(read_table(spark, data_dir, "entity_pairs"))


def entity_year_series(
    spark: SparkSession, data_dir: str, open_year: int = OPEN_YEAR
) -> DataFrame:
    """Return each requested entity's totals for complete years from the published yearly report."""
    yearly = keep_complete_years(
        publish_to_scratch(spark, data_dir, "years").read("years"), open_year
    )
    return format_output(
        compare.filter_by_display_names(yearly, _read_requested_names(spark, data_dir))
    )


ENTITY_YEAR_SERIES_SQL = f"""
WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM yearly WHERE year < 2017 AND {_REQUESTED}"""


def entity_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category profile of each requested entity."""
    normalized = ratios.normalized_categories(Books.open(spark, data_dir))
    return compare.filter_by_display_names(
        normalized, _read_requested_names(spark, data_dir)
    )


ENTITY_CATEGORY_SERIES_SQL = (
    f"WITH {BOOKS_SQL} SELECT * FROM normalized WHERE {_REQUESTED}"
)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entities with a category profile. Only these entities get charts."""
    return compare.reported_entities(
        ratios.normalized_categories(Books.open(spark, data_dir))
    )


DISTINCT_ENTITIES_SQL = (
    f"WITH {BOOKS_SQL} SELECT DISTINCT entity_id, entity FROM normalized"
)


def history_for_profiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals for the entities that have a category profile."""
    books = Books.open(spark, data_dir)
    return format_output(
        compare.filter_profiled_history(
            reports.yearly_totals(books), ratios.normalized_categories(books)
        )
    )


HISTORY_FOR_PROFILED_SQL = f"""
WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM yearly SEMI JOIN normalized USING (entity_id)"""


def export_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each profiled entity's category and history series from the published reports and read them back."""
    report_store = publish_to_scratch(spark, data_dir, "normalized", "years")
    chart_series.export_series(report_store)
    return chart_series.read_series(report_store)


EXPORT_PER_ENTITY_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, {_DISPLAY_NAME} AS display_name, 'cats' AS series, category, NULL::INT AS year, ratio AS point_value
FROM normalized
UNION ALL
SELECT entity_id, {_DISPLAY_NAME}, 'history', NULL, year, total::DOUBLE
FROM yearly SEMI JOIN normalized USING (entity_id)"""


def safe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid entity's name and the display name used in charts and on the comparison page."""
    return compare.with_display_name(
        Books.open(spark, data_dir).spend().select(*reports.ENTITY_COLUMNS)
    )


SAFE_NAMES_SQL = f"WITH {BOOKS_SQL} SELECT entity_id, entity, {_DISPLAY_NAME} AS display_name FROM summary"


def sort_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paid entities by display name for the school selector, ignoring case except to break ties."""
    return compare.with_display_order(
        Books.open(spark, data_dir).spend().select(*reports.ENTITY_COLUMNS)
    ).drop("entity")


SORT_CASE_INSENSITIVE_SQL = f"""
WITH {BOOKS_SQL} SELECT entity_id, {_DISPLAY_NAME} AS display_name, {_DISPLAY_ORDER} AS sort_pos FROM summary"""


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's per-head and per-year spend with formatted dollar labels."""
    labelled = compare.with_money_labels(
        reports.entity_summary(Books.open(spark, data_dir))
    )
    return labelled.select(
        "entity_id", "per_head", "per_year", "per_head_label", "per_year_label"
    )


FORMAT_MONEY_SQL = (
    f"WITH {BOOKS_SQL} SELECT entity_id, per_head, per_year, {_LABELS} FROM summary"
)


def comparison_page_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted page feed, with display names and dollar labels, from the published JSON summary."""
    return compare.page_feed(publish_to_scratch(spark, data_dir, "avg").read("avg"))


COMPARISON_PAGE_FEED_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, {_DISPLAY_ORDER} AS sort_pos, {_DISPLAY_NAME} AS display_name, headcount, {_LABELS} FROM summary"""


def asset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each paid entity's chart file name and its percent-encoded category and history links."""
    return compare.asset_manifest(Books.open(spark, data_dir).spend())


_MANIFEST = rf"""
WITH names AS (
    SELECT entity_id, {_DISPLAY_NAME} AS display_name,
           array_to_string(list_transform(regexp_extract_all(display_name, '(?s).'), lambda c:
               if(regexp_matches(c, '[-A-Za-z0-9_.!~*''()]'), c, regexp_replace(hex(c), '(..)', '%\1', 'g'))), '')
               AS encoded
    FROM summary)
SELECT entity_id, display_name, display_name || '.png' AS file_name,
       concat('pics/category/v2/', encoded, '.png') AS category_link,
       concat('pics/history/v2/', encoded, '.png') AS history_link
FROM names"""

ASSET_MANIFEST_SQL = f"WITH {BOOKS_SQL} FROM ({_MANIFEST})"


def compare_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headcount, per-head spend and per-year spend for each requested pair of schools."""
    summary = reports.entity_summary(Books.open(spark, data_dir))
    return compare.compare_summaries(
        summary, read_table(spark, data_dir, "entity_pairs")
    )


COMPARE_ENTITIES_SQL = f"""
WITH {BOOKS_SQL}, {_RESOLVED_PAIRS}
SELECT pair_id, left_name, right_name,
       l.entity_id AS left_entity_id, l.headcount AS left_headcount,
       l.per_head AS left_per_head, l.per_year AS left_per_year,
       r.entity_id AS right_entity_id, r.headcount AS right_headcount,
       r.per_head AS right_per_head, r.per_year AS right_per_year
FROM entity_pairs LEFT JOIN named l ON l.name = left_name LEFT JOIN named r ON r.name = right_name"""


def compare_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly totals for each requested pair of schools, using complete years only."""
    yearly = materialize(reports.yearly_totals(Books.open(spark, data_dir)))
    pairs = read_table(spark, data_dir, "entity_pairs")
    paid_entities = compare.reported_entities(yearly)
    return format_output(
        compare.compare_series(
            paid_entities, keep_complete_years(yearly), pairs, "year", "total"
        )
    )


COMPARE_YEAR_SERIES_SQL = f"""
WITH {BOOKS_SQL}, {_RESOLVED_PAIRS}
SELECT pair_id, year, (max(total) FILTER (entity_id = left_id))::DOUBLE AS left_total,
       (max(total) FILTER (entity_id = right_id))::DOUBLE AS right_total
FROM resolved JOIN yearly ON entity_id IN (left_id, right_id) WHERE year < 2017 GROUP BY pair_id, year"""


def compare_category_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare normalized category spend for each requested pair of schools."""
    totals = materialize(reports.category_totals(Books.open(spark, data_dir)))
    pairs = read_table(spark, data_dir, "entity_pairs")
    paid_entities = compare.reported_entities(totals)
    return compare.compare_series(
        paid_entities, ratios.normalize(totals), pairs, "category", "ratio"
    )


COMPARE_CATEGORY_PROFILES_SQL = f"""
WITH {BOOKS_SQL}, {_RESOLVED_PAIRS}
SELECT pair_id, category, max(ratio) FILTER (entity_id = left_id) AS left_ratio,
       max(ratio) FILTER (entity_id = right_id) AS right_ratio
FROM resolved JOIN normalized ON entity_id IN (left_id, right_id) GROUP BY pair_id, category"""


def school_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reports from the raw files and compare each requested pair's metrics, history and category profiles."""
    pairs = read_table(spark, data_dir, "entity_pairs")
    return look_up_schools(spark, publish_from_raw_files(spark, data_dir).root, pairs)


_BOOKS_FROM_FILES = (
    f"{LEDGER_LINES_SQL}, {ROSTER_LINES_SQL}, {sql_books('loaded', 'edition')}"
)

SCHOOL_COMPARISON_JOB_SQL = f"""
WITH {_BOOKS_FROM_FILES}, {_RESOLVED_PAIRS},
sides AS (
    SELECT pair_id, l.entity_id AS left_entity_id, r.entity_id AS right_entity_id
    FROM entity_pairs LEFT JOIN named l ON l.name = left_name LEFT JOIN named r ON r.name = right_name),
points AS (
    SELECT entity_id, unnest(['headcount', 'per_head', 'per_year']) AS measure,
           unnest([headcount, per_head, per_year])::DOUBLE AS value
    FROM summary
    UNION ALL BY NAME SELECT entity_id, 'history' AS measure, year, total::DOUBLE AS value FROM yearly WHERE year < 2017
    UNION ALL BY NAME SELECT entity_id, 'cats' AS measure, category, ratio AS value FROM normalized),
answers AS (
    SELECT *, unnest(['headcount', 'per_head', 'per_year']) AS measure FROM sides
    UNION ALL BY NAME SELECT *, value AS on_left FROM sides JOIN points ON entity_id = left_entity_id
    UNION ALL BY NAME SELECT *, value AS on_right FROM sides JOIN points ON entity_id = right_entity_id)
SELECT pair_id, measure, year, category, left_entity_id, right_entity_id,
       max(on_left) AS left_value, max(on_right) AS right_value
FROM answers GROUP BY ALL"""


def publish_site_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all comparison page data from the raw files and flag schools that cannot be displayed."""
    return format_output(
        publish_site(
            spark,
            publish_from_raw_files(spark, data_dir).root,
            new_scratch_path(spark, "site"),
        )
    )


PUBLISH_SITE_JOB_SQL = f"""
WITH {_BOOKS_FROM_FILES},
charts AS (
    FROM (SELECT entity_id, count(*) AS cats FROM normalized GROUP BY ALL)
    JOIN (SELECT entity_id, count(*) AS history FROM yearly GROUP BY ALL) USING (entity_id))
SELECT entity_id, {_DISPLAY_ORDER} AS sort_pos, display_name, headcount, total::DOUBLE AS total,
       per_head, per_payment, per_year, {_LABELS}, file_name, category_link, history_link,
       coalesce(cats, 0) AS category_points, coalesce(history, 0) AS history_points,
       CASE WHEN entity_id > min(entity_id) OVER (PARTITION BY display_name) THEN 'shadowed'
            WHEN cats IS NULL THEN 'no_charts' ELSE 'ok' END AS status
FROM summary JOIN ({_MANIFEST}) USING (entity_id) LEFT JOIN charts USING (entity_id)"""
