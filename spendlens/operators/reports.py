"""Standard spending reports by payment, month, year and category, plus the entity summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import round_whole, rounded_quotient, truncated_quotient
from spendlens.operators.attribution import Books
from spendlens.operators.roster import has_positive_headcount
from spendlens.plans.ordering import add_row_numbers

ENTITY_COLUMNS = ["entity_id", "entity"]


def summarize(yearly_spend: DataFrame) -> DataFrame:
    """Aggregate ``Books.spend("year")`` into each entity's total and its spend per head, payment and active year."""
    total = F.sum("total")
    return yearly_spend.groupBy(*ENTITY_COLUMNS, "headcount").agg(
        total.alias("total"),
        rounded_quotient(total, F.col("headcount")).alias("per_head"),
        rounded_quotient(total, F.sum("payments")).alias("per_payment"),
        rounded_quotient(total, F.count("*")).alias("per_year"),
    )


def entity_summary(books: Books, unknown_per_head: int | None = None) -> DataFrame:
    """Return each entity's total spend and its spend per head, per payment and per year with payments.

    Without a positive headcount, ``per_head`` is null, or ``unknown_per_head`` if provided.
    """
    summary = summarize(books.spend("year"))
    return (
        summary
        if unknown_per_head is None
        else summary.fillna({"per_head": unknown_per_head})
    )


def yearly_totals(books: Books) -> DataFrame:
    """Return spend per entity and calendar year, omitting years without payments."""
    return books.spend("year").select(*ENTITY_COLUMNS, "year", "total")


def monthly_totals(books: Books) -> DataFrame:
    """Return spend per entity and accounting month, omitting months without payments."""
    return books.spend("year", "month_num").select(
        *ENTITY_COLUMNS, "year", "month_num", "total"
    )


def category_totals(books: Books) -> DataFrame:
    """Return spend per entity and category, treating null as a separate category."""
    return books.spend("category").select(*ENTITY_COLUMNS, "category", "total")


def simple_entries(books: Books) -> DataFrame:
    """Select the entity, category, period and amount of each payment."""
    return books.payments("entity").select(
        *ENTITY_COLUMNS, "category", "year", "month_num", "amount"
    )


def category_sets(books: Books) -> DataFrame:
    """Collect each entity's spending categories into a sorted ``categories`` array."""
    return (
        books.spend("category")
        .groupBy(*ENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_list("category")).alias("categories"))
    )


def truncated_per_head(books: Books) -> DataFrame:
    """Number entities by name and divide each whole-dollar total by headcount, truncating toward zero."""
    per_head = truncated_quotient(
        round_whole(F.col("total")), F.col("headcount")
    ).alias("per_head")
    schools = (
        books.spend().where(has_positive_headcount()).select(*ENTITY_COLUMNS, per_head)
    )
    numbered = add_row_numbers(schools, ["entity", "entity_id"], "sort_pos")
    return numbered.select("entity_id", "sort_pos", "entity", "per_head")
