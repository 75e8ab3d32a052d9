"""Forecast each school's monthly spend one year ahead as the product of recent level, seasonality and growth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import is_calendar_month, month_index
from spendlens.functions.money import ratio, sum_if
from spendlens.operators.attribution import Books
from spendlens.operators.trends import OPEN_YEAR
from spendlens.plans.scratch import materialize

HALF_LIFE_MONTHS = 9

# Cap monthly totals at this multiple of the school's median, so one missing decimal point cannot dominate its level.
MAX_MEDIAN_MONTHS = 8

# Payment count at which a school's own seasonality and the pooled seasonality get equal weight.
SEASONALITY_PRIOR_PAYMENTS = 1500

# The growth factor and the uplift for capped months are each clipped to this range.
FACTOR_RANGE = (0.8, 1.2)


def forecast_months(books: Books, year: int = OPEN_YEAR - 1) -> DataFrame:
    """Forecast each month of ``year`` for every entity with payments in the prior year, using all earlier payments.

    Each row also includes the month's ``actual`` and ``last_year`` totals, which are 0 if there were no payments.
    """
    filtered_books = books.where(
        is_calendar_month(F.col("month_num")) & (F.col("year") <= year)
    )
    age = year * 12 - 1 - month_index(F.col("year"), F.col("month_num"))
    schools = materialize(
        _aggregate_histories(filtered_books.spend("month_num", age.alias("age")))
    )
    seasonality, growth, uplift = _fit_pooled_parameters(schools)

    level = (
        F.col("weighted") * uplift / _exposure(F.col("first_age"), seasonality, growth)
    )
    month = F.col("month")
    school_weight = F.when(
        F.col("own_season").isNotNull(),
        F.col("payments") / (F.col("payments") + SEASONALITY_PRIOR_PAYMENTS),
    )
    pooled_index = F.lit(seasonality.tolist())[month]
    seasonal_index = F.coalesce(
        school_weight * F.col("own_season")[month] + (1 - school_weight) * pooled_index,
        pooled_index,
    )
    return schools.select("*", F.posexplode("actuals").alias("month", "actual")).select(
        "entity_id",
        (month + 1).alias("month_num"),
        "actual",
        F.col("last_years")[month].alias("last_year"),
        F.round(level * seasonal_index, 2).alias("forecast"),
    )


def _exposure(first_age: Column, seasonality: np.ndarray, growth: float) -> Column:
    """Return the exponentially weighted spend that a school with level 1 would have had since its first month.

    Each year contributes a fixed fraction of the following year, so complete years form a geometric series.
    """
    cumulative_weights = np.cumsum(
        0.5 ** (np.arange(12) / HALF_LIFE_MONTHS) * seasonality[::-1] / growth
    ).tolist()
    yearly_decay = 0.5 ** (12 / HALF_LIFE_MONTHS) / growth
    total_decay = F.pow(F.lit(yearly_decay), F.floor(first_age / 12))
    return (
        cumulative_weights[-1] * (1 - total_decay) / (1 - yearly_decay)
        + total_decay * F.lit(cumulative_weights)[(first_age % 12).cast("int")]
    )


def _aggregate_histories(monthly_totals: DataFrame) -> DataFrame:
    """Aggregate monthly totals into one row per entity. ``age`` is 0 for the last month of the training period."""
    age = F.col("age")
    past_spend = F.when(age >= 0, F.greatest(F.col("total").cast("double"), F.lit(0.0)))
    cap = (
        F.median(F.when(past_spend > 0, past_spend)).over(
            Window.partitionBy("entity_id")
        )
        * MAX_MEDIAN_MONTHS
    )

    def sum_by_month(condition: Column, column: str) -> Column:
        return F.array(
            *(
                sum_if(condition & (F.col("month_num") == month), column)
                for month in range(1, 13)
            )
        )

    histories = (
        monthly_totals.withColumn("tamed", F.when(age >= 0, F.least(past_spend, cap)))
        .groupBy("entity_id")
        .agg(
            sum_by_month(age < 0, "total").alias("actuals"),
            sum_by_month(age.between(0, 11), "total").alias("last_years"),
            sum_by_month(age.between(0, 23), "tamed").alias("two_years"),
            sum_if(age.between(0, 11), "tamed").alias("last_year"),
            sum_if(age.between(12, 23), "tamed").alias("year_before"),
            sum_if(age.between(0, 23), "payments").alias("payments"),
            sum_if(age.between(0, 23), "total").alias("untamed"),
            F.sum(F.col("tamed") * F.pow(0.5, age / HALF_LIFE_MONTHS)).alias(
                "weighted"
            ),
            F.max(age).alias("first_age"),
            F.min(F.when(age >= 0, age)).alias("last_age"),
        )
        .where(F.col("last_age") < 12)
    )
    monthly_mean = (F.col("last_year") + F.col("year_before")) / 12
    has_enough_history = (
        (F.col("first_age") >= 23)
        & (F.col("last_year") > 0)
        & (F.col("year_before") > 0)
    )
    school_seasonality = F.transform("two_years", lambda total: total / monthly_mean)
    return histories.withColumn(
        "own_season", F.when(has_enough_history, school_seasonality)
    )


def _fit_pooled_parameters(schools: DataFrame) -> tuple[np.ndarray, float, float]:
    """Estimate pooled parameters from schools with at least two years of history, defaulting to 1 if there are none.

    Returns the mean seasonal indexes, the median yearly growth, and an uplift factor that redistributes
    the spend removed by outlier capping across all schools, so that the forecasts preserve the overall total.
    """
    *seasonality, growth, uplift = (
        schools.dropna(subset="own_season")
        .agg(
            *(
                (F.sum(F.col("own_season")[month]) + 1) / (F.count("*") + 1)
                for month in range(12)
            ),
            # Round first to limit the number of distinct values the median has to buffer.
            F.median(
                F.round(
                    F.least(
                        ratio(F.col("last_year"), F.col("year_before")),
                        F.lit(FACTOR_RANGE[1]),
                    ),
                    3,
                )
            ),
            ratio(F.sum("untamed"), F.sum(F.col("last_year") + F.col("year_before"))),
        )
        .first()
    )
    if growth is None:
        return np.ones(12), 1.0, 1.0
    return (
        np.round(seasonality, 6),
        *np.clip([growth, uplift], *FACTOR_RANGE).round(6).tolist(),
    )
