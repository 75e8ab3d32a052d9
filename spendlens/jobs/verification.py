"""Validate published reports using only their output files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero
from spendlens.jobs.publication import LAYOUTS, Publication
from spendlens.operators.reports import ENTITY_COLUMNS
from spendlens.schemas import MONEY_TOTAL

# Maps each breakdown report to the output column names for its row count and sum.
BREAKDOWNS = {
    "years": ("year_rows", "yearly_sum"),
    "months": ("month_rows", "monthly_sum"),
    "descs": ("category_rows", "category_sum"),
}
RECONCILED_REPORTS = ["avg", *BREAKDOWNS]


def compute_report_metrics(store: Publication) -> DataFrame:
    """Return each report's row count, distinct entity count and total (null if it has no money column)."""

    def compute_metrics(name: str) -> DataFrame:
        money_column = LAYOUTS[name].money
        return store.read(name).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.count_distinct("entity_id").alias("entity_count"),
            (or_zero(F.sum(money_column)) if money_column else F.lit(None))
            .cast(MONEY_TOTAL)
            .alias("total"),
        )

    return reduce(DataFrame.unionByName, map(compute_metrics, LAYOUTS))


def reconcile_reports(store: Publication) -> DataFrame:
    """Check per entity that the yearly, monthly and category reports match the summary's total and entity name."""
    combined = reduce(
        DataFrame.unionByName,
        (
            store.read(name).select(
                *ENTITY_COLUMNS, "total", F.lit(name).alias("report")
            )
            for name in RECONCILED_REPORTS
        ),
    )
    report = F.col("report")
    sums = {
        name: F.sum(F.when(report == name, F.col("total")))
        for name in RECONCILED_REPORTS
    }
    is_consistent = F.min(F.struct("entity")) == F.max(F.struct("entity"))
    aggregations = [
        F.min(F.when(report == "avg", F.col("entity"))).alias("entity"),
        sums["avg"].alias("summary_total"),
    ]
    for name, (count_column, sum_column) in BREAKDOWNS.items():
        aggregations += [
            F.count_if(report == name).alias(count_column),
            sums[name].alias(sum_column),
        ]
        is_consistent &= sums[name] == sums["avg"]
    return combined.groupBy("entity_id").agg(
        *aggregations, F.coalesce(is_consistent, F.lit(False)).alias("agrees")
    )
