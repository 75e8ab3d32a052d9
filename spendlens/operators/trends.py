"""Spend trends over time. Windows run over an entity's periods, so their size is bounded by the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    is_calendar_month,
    month_index,
    month_from_index,
    year_from_index,
)
from spendlens.functions.money import or_zero, ratio, sum_if
from spendlens.operators.attribution import Books

# The first year that the ledger does not yet cover in full.
OPEN_YEAR = 2017

PLAUSIBLE_YEARS = (1900, 2099)


def keep_complete_years(df: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Keep the years before ``open_year``, since a partial year would look like a sharp drop in spending."""
    return df.where(F.col("year") < open_year)


def year_over_year(yearly_totals: DataFrame) -> DataFrame:
    """Compare each yearly total with the previous year's. The comparison is null if that year is missing."""
    year_window = Window.partitionBy("entity_id").orderBy("year")
    prior_total = F.when(
        F.lag("year").over(year_window) + 1 == F.col("year"),
        F.lag("total").over(year_window),
    )
    difference = F.col("total") - F.col("prior_total")
    growth = F.when(F.col("prior_total") > 0, ratio(difference, F.col("prior_total")))
    with_prior = yearly_totals.select(
        "entity_id", "year", "total", prior_total.alias("prior_total")
    )
    return with_prior.withColumns({"difference": difference, "growth": growth})


def fill_missing_months(books: Books, trailing_months: int = 12) -> DataFrame:
    """Return zero-filled monthly spend from each entity's first payment to its last, with a trailing total."""
    valid_books = books.where(
        is_calendar_month(F.col("month_num")) & F.col("year").between(*PLAUSIBLE_YEARS)
    )
    monthly_spend = valid_books.spend(
        month_index(F.col("year"), F.col("month_num")).alias("paid_month")
    )
    next_paid_month = F.lead("paid_month").over(
        Window.partitionBy("entity_id").orderBy("paid_month")
    )
    spans = monthly_spend.withColumn(
        "span_end", F.coalesce(next_paid_month - 1, "paid_month")
    )
    all_months = spans.withColumn(
        "month", F.explode(F.sequence("paid_month", "span_end"))
    )

    month = F.col("month")
    payments, total = (
        or_zero(F.when(month == F.col("paid_month"), F.col(name)))
        for name in ("payments", "total")
    )
    trailing_window = (
        Window.partitionBy("entity_id")
        .orderBy(month)
        .rowsBetween(1 - trailing_months, 0)
    )
    return all_months.select(
        "entity_id",
        year_from_index(month).alias("year"),
        month_from_index(month).alias("month_num"),
        payments.alias("payments"),
        total.alias("total"),
        F.sum(total).over(trailing_window).alias("trailing_total"),
    )


def fiscal_year_to_date(books: Books) -> DataFrame:
    """Return fiscal year-to-date spend alongside the same period of the prior year."""
    total = F.col("total")
    # Duplicate each month into the following year so one window computes both running totals.
    exploded = books.spend("fiscal_year", "fiscal_month").withColumn(
        "years_later", F.explode(F.lit([0, 1]))
    )
    current_total = F.when(F.col("years_later") == 0, total)
    prior_total = F.when(F.col("years_later") == 1, total)
    year_window = Window.partitionBy("entity_id", "shown_in")
    ytd_window = year_window.orderBy("fiscal_month")
    prior_ytd = F.when(
        F.count(prior_total).over(year_window) > 0,
        or_zero(F.sum(prior_total).over(ytd_window)),
    )
    return (
        exploded.withColumn(
            "shown_in", F.col("fiscal_year").cast("bigint") + F.col("years_later")
        )
        .withColumns(
            {
                "to_date_total": F.sum(current_total).over(ytd_window),
                "prior_to_date_total": prior_ytd,
            }
        )
        .where(F.col("years_later") == 0)
        .select(
            "entity_id",
            "fiscal_year",
            "fiscal_month",
            "total",
            "to_date_total",
            "prior_to_date_total",
        )
    )


def category_seasonality(books: Books, open_year: int = OPEN_YEAR) -> DataFrame:
    """Return each category's spend for all twelve calendar months, indexed to its monthly mean."""
    valid_books = books.where(
        (F.col("year") < open_year) & is_calendar_month(F.col("month_num"))
    )
    monthly_totals = F.array(
        *(sum_if(F.col("month_num") == month, "total") for month in range(1, 13))
    )
    category_totals = (
        valid_books.spend("category", "month_num")
        .groupBy("category")
        .agg(monthly_totals.alias("months"), F.sum("total").alias("all_months"))
    )
    seasonal_index = F.when(
        F.col("all_months") > 0, ratio(F.col("total") * 12, F.col("all_months"))
    )
    return category_totals.select(
        "category", "all_months", F.posexplode("months").alias("position", "total")
    ).select(
        "category",
        (F.col("position") + 1).alias("month_num"),
        "total",
        seasonal_index.alias("seasonal_index"),
    )


def year_completeness(books: Books) -> DataFrame:
    """Report whether each year has all twelve months and how much was loaded after the year ended."""
    is_late, month = F.col("late"), F.col("month_num")
    spend = books.spend(
        "year", "month_num", (F.year("loaded_at") > F.col("year")).alias("late")
    )
    per_entity = spend.groupBy("entity_id", "year").agg(
        F.bit_or(
            F.when(
                is_calendar_month(month), F.expr("shiftleft(1, month_num)")
            ).otherwise(0)
        ).alias("month_bits"),
        F.sum("total").alias("total"),
        sum_if(is_late, "payments").alias("late_payments"),
        sum_if(is_late, "total").alias("late_total"),
    )
    month_count = F.bit_count(F.bit_or("month_bits")).cast("bigint")
    return per_entity.groupBy("year").agg(
        month_count.alias("month_count"),
        (month_count == 12).alias("complete"),
        F.count("*").alias("entity_count"),
        F.sum("total").alias("total"),
        F.sum("late_payments").alias("late_payments"),
        F.count_if(F.col("late_payments") > 0).alias("late_entities"),
        F.sum("late_total").alias("late_total"),
    )
