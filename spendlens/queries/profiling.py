"""Queries that profile the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.money import round_whole, rounded_quotient
from spendlens.operators import profiling
from spendlens.operators.attribution import Scope, aggregate_payments
from spendlens.plans.ordering import add_row_numbers
from spendlens.queries.common import BOOKS_SQL, format_output, sql_rounded
from spendlens.sources.tables import read_table


def _read_department_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger").where(Scope.of(spark).in_department())


def program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of school programs with payment counts and rounded totals."""
    return profiling.program_list(
        read_table(spark, data_dir, "ledger"), Scope.of(spark)
    )


PROGRAM_TOTALS_SQL = f"""
WITH {BOOKS_SQL}
SELECT program, row_number() OVER (ORDER BY program NULLS FIRST) - 1 AS sort_pos, count(*) AS payments,
       {sql_rounded("sum(amount)")} AS total
FROM scoped GROUP BY program"""


def page_slice(
    spark: SparkSession, data_dir: str, start: int = 155, end: int = 185
) -> DataFrame:
    """Return one page of the sorted program list, from ``start`` (inclusive) to ``end`` (exclusive)."""
    return profiling.program_page(
        read_table(spark, data_dir, "ledger"), start, end, Scope.of(spark)
    )


PAGE_SLICE_SQL = (
    f"SELECT * FROM ({PROGRAM_TOTALS_SQL}) WHERE sort_pos >= 155 AND sort_pos < 185"
)


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows by posting month and year across all departments."""
    return profiling.period_counts(read_table(spark, data_dir, "ledger"))


PERIOD_COUNTS_SQL = (
    "SELECT month_num, year, count(*) AS payments FROM ledger GROUP BY ALL"
)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the period counts by month, then year, so rows for the same month are consecutive."""
    return add_row_numbers(
        period_counts(spark, data_dir), ["month_num", "year"], "sort_pos"
    )


SORT_BY_KEY_SQL = f"SELECT *, row_number() OVER (ORDER BY month_num, year) AS sort_pos FROM ({PERIOD_COUNTS_SQL})"


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the school department's rows by the amount's sign and order of magnitude."""
    return profiling.magnitude_histogram(_read_department_ledger(spark, data_dir))


MAGNITUDE_HISTOGRAM_SQL = """
SELECT sign(amount)::INT AS amount_sign,
       if(amount > 0, len(list_filter(range(-1, 16), lambda e: amount >= (10 ** e)::DECIMAL(18,2))) - 2, NULL)::INT
           AS magnitude,
       count(*) AS payments
FROM ledger WHERE dept_name = 'Education' GROUP BY amount_sign, magnitude"""


def entry_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the school department's ledger rows."""
    return profiling.amount_counts(magnitude_histogram(spark, data_dir)).select(
        F.col("entries").alias("payments")
    )


ENTRY_COUNT_SQL = (
    "SELECT count(*) AS payments FROM ledger WHERE dept_name = 'Education'"
)


def zero_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the school department's rows with an amount of 0."""
    return profiling.amount_counts(magnitude_histogram(spark, data_dir)).select(
        F.col("zero").alias("payments")
    )


ZERO_AMOUNT_COUNT_SQL = f"{ENTRY_COUNT_SQL} AND amount = 0"


def small_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the school department's rows with an amount strictly between 0 and 1."""
    return profiling.amount_counts(magnitude_histogram(spark, data_dir)).select(
        F.col("small").alias("payments")
    )


SMALL_AMOUNT_COUNT_SQL = f"{ENTRY_COUNT_SQL} AND amount > 0 AND amount < 1"


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's exact total, plus its total and mean payment rounded to whole dollars."""
    total = F.col("total")
    rounded_columns = {
        "whole_total": round_whole(total),
        "per_payment": rounded_quotient(total, F.col("payments")),
    }
    return format_output(
        aggregate_payments(
            read_table(spark, data_dir, "ledger"), "program"
        ).withColumns(rounded_columns)
    )


ROUND_AMOUNTS_SQL = f"""
SELECT program, count(*) AS payments, sum(amount)::DOUBLE AS total, {sql_rounded("sum(amount)")} AS whole_total,
       {sql_rounded("sum(amount)", "count(*)")} AS per_payment
FROM ledger GROUP BY program"""
