"""Queries that publish reports as files and read them back."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs import verification
from spendlens.jobs.publication import LAYOUTS, Publication
from spendlens.operators import reports
from spendlens.operators.attribution import Books
from spendlens.plans.scratch import new_scratch_path
from spendlens.queries.common import BOOKS_SQL, format_output, publish_to_scratch
from spendlens.sources.report_files import read_csv, read_json, write_json_arrays


def export_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned roster as CSV, with row numbers ordered by name."""
    return publish_to_scratch(spark, data_dir, "schools").read("schools")


EXPORT_ENTITIES_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, row_number() OVER (ORDER BY entity, address NULLS FIRST, entity_id) - 1 AS ordinal,
       entity, address, latitude, longitude, headcount, entity_type, band
FROM roster"""


def simple_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment-level report as CSV with only the entity, category, period and amount columns."""
    return format_output(publish_to_scratch(spark, data_dir, "simple").read("simple"))


SIMPLE_ENTRIES_SQL = f"""
WITH {BOOKS_SQL} SELECT entity_id, entity, category, year, month_num, amount::DOUBLE AS amount FROM paid"""


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category report as CSV with headers."""
    return format_output(publish_to_scratch(spark, data_dir, "descs").read("descs"))


WRITE_REPORT_CSV_SQL = (
    f"WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM categories"
)


def write_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary as JSON Lines, including null fields."""
    return format_output(publish_to_scratch(spark, data_dir, "avg").read("avg"))


WRITE_REPORT_JSON_SQL = (
    f"WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM summary"
)


def read_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published yearly report using its header and schema inference, as a charting tool would."""
    yearly = read_csv(
        spark,
        publish_to_scratch(spark, data_dir, "years").folder("years").current().path,
    )
    return yearly.selectExpr(
        "bigint(entity_id)", "string(entity)", "int(year)", "double(total)"
    )


READ_REPORT_CSV_SQL = (
    f"WITH {BOOKS_SQL} SELECT * REPLACE (total::DOUBLE AS total) FROM yearly"
)


def read_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary as JSON arrays for the comparison page and read them back."""
    output_dir = new_scratch_path(spark, "summary")
    write_json_arrays(
        reports.entity_summary(Books.open(spark, data_dir)),
        output_dir,
        ["entity", "entity_id"],
    )
    return format_output(
        read_json(spark, output_dir, LAYOUTS["avg"].schema, arrays=True)
    )


READ_REPORT_JSON_SQL = WRITE_REPORT_JSON_SQL


def reconcile_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the published CSV and JSON reports and reconcile their totals for each entity."""
    return format_output(
        verification.reconcile_reports(
            publish_to_scratch(spark, data_dir, *verification.RECONCILED_REPORTS)
        )
    )


RECONCILE_PUBLISHED_REPORTS_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, entity, sum(amount)::DOUBLE AS summary_total,
       count(DISTINCT year) AS year_rows, summary_total AS yearly_sum,
       count(DISTINCT (year, month_num)) AS month_rows, summary_total AS monthly_sum,
       count(DISTINCT [category]) AS category_rows, summary_total AS category_sum, true AS agrees
FROM paid GROUP BY entity_id, entity"""


def resume_report_run(
    spark: SparkSession, data_dir: str, stop_at: str = "avg"
) -> DataFrame:
    """Interrupt a run with ``stop_at`` written but uncommitted, resume it, and return metrics for all seven reports."""
    books = Books.open(spark, data_dir)
    report_store = Publication(spark, new_scratch_path(spark, "reports"))
    first_attempt_reports = list(LAYOUTS)[: list(LAYOUTS).index(stop_at) + 1]

    def inject_failure(name: str, path: str) -> None:
        if name == stop_at:
            raise InterruptedError(f"Stopped before publishing {path}")

    with suppress(InterruptedError):
        report_store.publish(
            books, first_attempt_reports, run_id="nightly", inspect=inject_failure
        )
    report_store.publish(books, run_id="nightly")
    return format_output(verification.compute_report_metrics(report_store))


RESUME_REPORT_RUN_SQL = f"""
WITH {BOOKS_SQL}
SELECT 'schools' AS report, count(*) AS row_count, count(DISTINCT entity_id) AS entity_count, NULL::DOUBLE AS total
FROM roster
UNION ALL SELECT 'years', count(*), count(DISTINCT entity_id), coalesce(sum(total), 0) FROM yearly
UNION ALL SELECT 'months', count(*), count(DISTINCT entity_id), coalesce(sum(total), 0) FROM monthly
UNION ALL SELECT 'avg', count(*), count(DISTINCT entity_id), coalesce(sum(total), 0) FROM summary
UNION ALL SELECT 'simple', count(*), count(DISTINCT entity_id), coalesce(sum(amount), 0) FROM paid
UNION ALL SELECT 'descs', count(*), count(DISTINCT entity_id), coalesce(sum(total), 0) FROM categories
UNION ALL SELECT 'normalized', count(*), count(DISTINCT entity_id), NULL FROM normalized"""
