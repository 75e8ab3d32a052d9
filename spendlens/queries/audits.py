"""Queries that flag individual payments for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import audits
from spendlens.operators.attribution import Books
from spendlens.operators.refunds import match_refunds
from spendlens.queries.common import BOOKS_SQL, ENTRY_DATE_SQL, format_output
from spendlens.sources.tables import read_table


def ledger_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows that fail each data quality check, per year."""
    return format_output(audits.ledger_issues(read_table(spark, data_dir, "ledger")))


LEDGER_QUALITY_AUDIT_SQL = f"""
WITH dated AS (
    SELECT *, {ENTRY_DATE_SQL} AS day, count(*) OVER (PARTITION BY voucher, voucher_line, distribution_line) AS deliveries
    FROM ledger),
flagged AS (
    SELECT year, amount, unnest([
        if(trim(coalesce(vendor, ''), ' ') = '', 'no_vendor', NULL),
        if(trim(coalesce(category, ''), ' ') = '', 'no_category', NULL),
        if(trim(coalesce(program, ''), ' ') = '', 'no_program', NULL),
        if(trim(coalesce(dept_name, ''), ' ') = '', 'no_dept_name', NULL),
        if(day IS NULL, 'bad_date', NULL),
        if(year(day) <> year OR month(day) <> month_num, 'period_mismatch', NULL),
        CASE WHEN month_num NOT BETWEEN 1 AND 12 THEN 'bad_month'
             WHEN fiscal_month <> (month_num + 5) % 12 + 1 OR fiscal_year <> year::BIGINT + (month_num >= 7)::INT
             THEN 'fiscal_mismatch' END,
        if(deliveries > 1, 'repeated_key', NULL)]) AS issue
    FROM dated)
SELECT year, issue, count(*) AS row_count, sum(amount)::DOUBLE AS total
FROM flagged WHERE issue IS NOT NULL GROUP BY year, issue"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely duplicate payments made under different vouchers."""
    return format_output(
        audits.duplicate_payments(read_table(spark, data_dir, "ledger"))
    )


DUPLICATE_PAYMENTS_SQL = f"""
WITH charges AS (
    SELECT vendor, program, amount AS billed, voucher, min({ENTRY_DATE_SQL}) AS day
    FROM ledger WHERE amount > 0 AND vendor IS NOT NULL AND program IS NOT NULL GROUP BY ALL HAVING day IS NOT NULL)
SELECT vendor, program, billed::DOUBLE AS amount, voucher, day::VARCHAR AS entered,
       lag(voucher) OVER bill AS earlier_voucher, (day - lag(day) OVER bill)::INT AS days_apart
FROM charges WINDOW bill AS (PARTITION BY vendor, program, billed ORDER BY day, voucher) QUALIFY days_apart <= 7"""


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the most recent payment it could reverse."""
    return format_output(match_refunds(read_table(spark, data_dir, "ledger")))


REFUND_MATCHING_SQL = f"""
WITH dated AS (SELECT *, {ENTRY_DATE_SQL} AS day, row_number() OVER () AS id FROM ledger)
SELECT r.voucher, r.voucher_line, r.distribution_line, r.amount::DOUBLE AS amount,
       p.voucher AS paid_voucher, p.amount::DOUBLE AS paid_amount, (r.day - p.day)::INT AS days_apart
FROM dated r
LEFT JOIN dated p ON p.vendor = r.vendor AND p.program = r.program AND p.voucher <> r.voucher
                 AND p.amount >= -r.amount AND r.day - p.day BETWEEN 0 AND 180
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.day DESC, p.amount, p.voucher) = 1"""


def payment_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school payments far above their category's median amount, e.g. due to a missing decimal point."""
    return format_output(audits.size_outliers(Books.open(spark, data_dir)))


PAYMENT_SIZE_OUTLIERS_SQL = f"""
WITH {BOOKS_SQL},
sized AS (SELECT *, quantile_disc(amount, 0.5) OVER (PARTITION BY category) AS middle FROM paid WHERE amount > 0)
SELECT entity_id, voucher, voucher_line, distribution_line, category, sized.amount::DOUBLE AS amount,
       middle::DOUBLE AS median_amount, sized.amount::DOUBLE / middle::DOUBLE AS multiple
FROM sized WHERE sized.amount > 20 * middle::DECIMAL(38,2)"""


def shared_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vouchers split across multiple schools, and the school with the largest share of each."""
    return format_output(audits.shared_vouchers(Books.open(spark, data_dir)))


SHARED_VOUCHERS_SQL = f"""
WITH {BOOKS_SQL},
shares AS (SELECT voucher, entity_id, count(*) AS entries, sum(amount) AS spend FROM paid GROUP BY ALL)
SELECT voucher, count(*) AS entity_count, sum(entries)::BIGINT AS payments, sum(spend)::DOUBLE AS total,
       first(entity_id ORDER BY spend DESC, entity_id) AS top_entity_id, max(spend)::DOUBLE AS top_total
FROM shares GROUP BY voucher HAVING entity_count >= 2"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of five vouchers per school for manual review."""
    return format_output(audits.voucher_sample(Books.open(spark, data_dir)))
