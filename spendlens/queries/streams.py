"""Queries that replay a stored table through a streaming job, with restarts, and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.attribution import Books
from spendlens.plans.scratch import new_scratch_path
from spendlens.queries.common import (
    BOOKS_SQL,
    ENTRY_DATE_SQL,
    LEDGER_LINES_SQL,
    format_output,
)
from spendlens.sources.tables import read_table
from spendlens.streaming.ledger import LatestLines, LedgerIngest, WeeklySpend
from spendlens.streaming.replay import replay
from spendlens.streaming.schools import (
    EntitySummary,
    MonthlyTotals,
    SchoolReportJob,
    SpendAlerts,
    UnmatchedPrograms,
)


def _replay_ledger(
    spark: SparkSession, data_dir: str, job: type[SchoolReportJob]
) -> DataFrame:
    books = Books.open(spark, data_dir)
    return format_output(
        replay(
            job(books, new_scratch_path(spark, "stream")),
            books.ledger.select(*job.INPUT_COLUMNS),
        )
    )


def stream_ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export lines as they arrive, routing each exactly once to the typed table or to quarantine."""
    job = LedgerIngest(spark, new_scratch_path(spark, "stream"))
    return format_output(replay(job, read_table(spark, data_dir, "ledger_lines")))


STREAM_INGEST_LEDGER_SQL = f"""
WITH {LEDGER_LINES_SQL}
SELECT file_name, line_no, 'accepted' AS status, voucher, year, vendor, program, amount::DOUBLE AS amount FROM loaded
UNION ALL BY NAME SELECT file_name, line_no, reason AS status FROM judged_lines WHERE reason IS NOT NULL"""


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly totals, with no cutoff for late-arriving ledger rows."""
    return _replay_ledger(spark, data_dir, MonthlyTotals)


STREAM_MONTHLY_TOTALS_SQL = f"""
WITH {BOOKS_SQL}
SELECT entity_id, year, month_num, count(*) AS payments, sum(amount)::DOUBLE AS total FROM paid GROUP BY ALL"""


def stream_entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the entity summary used by the comparison page as ledger rows arrive."""
    return _replay_ledger(spark, data_dir, EntitySummary)


STREAM_ENTITY_SUMMARY_SQL = f"""
WITH {BOOKS_SQL} SELECT entity_id, total::DOUBLE AS total, per_head, per_payment, per_year FROM summary"""


def stream_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each ledger line as duplicates and corrections arrive."""
    job = LatestLines(spark, new_scratch_path(spark, "stream"))
    return format_output(
        replay(job, read_table(spark, data_dir, "ledger").select(*job.INPUT_COLUMNS))
    )


STREAM_LATEST_LINES_SQL = """
SELECT voucher, voucher_line, distribution_line, max(ledger.loaded_at) AS loaded_at,
       first(ledger.amount ORDER BY ledger.loaded_at DESC, ledger.amount DESC)::DOUBLE AS amount,
       count(*) AS deliveries, count(DISTINCT ledger.amount) > 1 AS corrected
FROM ledger GROUP BY voucher, voucher_line, distribution_line"""


def stream_unmatched_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the list of programs whose payments are not matched to any school."""
    return _replay_ledger(spark, data_dir, UnmatchedPrograms)


STREAM_UNMATCHED_PROGRAMS_SQL = f"""
WITH {BOOKS_SQL}
SELECT program, if(alias IS NULL, 'no_alias', 'no_entity') AS reason, count(*) AS payments,
       sum(amount)::DOUBLE AS total, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM scoped LEFT JOIN crosswalk ON program = alias LEFT JOIN entities USING (entity_id)
WHERE program IS NOT NULL AND entity IS NULL GROUP BY program, reason"""


def stream_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by department and entry week, totalling late-arriving rows separately."""
    job = WeeklySpend(spark, new_scratch_path(spark, "stream"))
    return format_output(
        replay(job, read_table(spark, data_dir, "ledger").select(*job.INPUT_COLUMNS))
    )


STREAM_WEEKLY_SPEND_SQL = f"""
WITH weeks AS (
    SELECT *, date_trunc('week', {ENTRY_DATE_SQL})::DATE AS monday, loaded_at >= monday + 21 AS late FROM ledger)
SELECT dept_name, monday::VARCHAR AS week_start,
       count(*) FILTER (NOT late) AS on_time_rows, coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS on_time_total,
       count(*) FILTER (late) AS late_rows, coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_total
FROM weeks WHERE monday IS NOT NULL GROUP BY dept_name, monday"""


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per school and fiscal year when spend first exceeds 40 dollars per head."""
    return _replay_ledger(spark, data_dir, SpendAlerts)


STREAM_SPEND_ALERTS_SQL = f"""
WITH {BOOKS_SQL},
running AS (
    SELECT *, sum(amount) OVER (PARTITION BY entity_id, fiscal_year ORDER BY loaded_at) AS so_far,
           sum(amount) OVER (PARTITION BY entity_id, fiscal_year) AS in_all
    FROM paid WHERE headcount > 0)
SELECT entity_id, fiscal_year, min(loaded_at) AS crossed_at, first(so_far ORDER BY loaded_at)::DOUBLE AS crossing_total,
       in_all::DOUBLE AS final_total
FROM running WHERE so_far > 40 * headcount::BIGINT GROUP BY entity_id, fiscal_year, in_all"""
