"""Payment-level audits: data quality checks, duplicate payments, refunds, outliers and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    fiscal_month_index,
    is_calendar_month,
    month_index,
    parse_date,
)
from spendlens.functions.money import ratio
from spendlens.operators.attribution import Books, roll_up, aggregate_payments
from spendlens.operators.roster import explode_failed_checks
from spendlens.plans.hot_keys import hot_key_test, route_hot_keys
from spendlens.plans.joins import lookup_join, lookup_join_null_safe
from spendlens.plans.ordering import (
    compute_distribution,
    add_last_preceding_value,
    get_median_bounds,
    top_n_per_group,
)
from spendlens.plans.projection import with_columns_once
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.schemas import LINE_KEY_COLUMNS
from spendlens.session import bounded_tasks

REQUIRED_TEXT = ("vendor", "category", "program", "dept_name")


def with_entry_date(ledger: DataFrame) -> DataFrame:
    """Parse ``entered`` into an ``entered_on`` date, null if invalid. Supports streaming DataFrames."""
    return with_columns_once(ledger, {"entered_on": parse_date(F.col("entered"))})


def _row_checks() -> dict[str, Column]:
    year = F.col("year")
    month = F.col("month_num")
    entry_date = F.col("entered_on")
    recorded_period = F.when(
        is_calendar_month(F.col("fiscal_month")),
        month_index(F.col("fiscal_year"), F.col("fiscal_month")),
    )
    return {
        **{
            f"no_{name}": F.coalesce(F.trim(name), F.lit("")) == ""
            for name in REQUIRED_TEXT
        },
        "bad_date": entry_date.isNull(),
        "period_mismatch": (F.year(entry_date) != year)
        | (F.month(entry_date) != month),
        "bad_month": ~is_calendar_month(month),
        "fiscal_mismatch": is_calendar_month(month)
        & ~recorded_period.eqNullSafe(fiscal_month_index(year, month)),
    }


def ledger_issues(ledger: DataFrame) -> DataFrame:
    """Return the count and total amount of failing rows per year and data quality check."""
    checks = _row_checks()
    check_results = aggregate_payments(
        with_entry_date(ledger),
        "year",
        *(condition.alias(name) for name, condition in checks.items()),
    )
    failures = check_results.select(
        "year",
        explode_failed_checks({name: F.col(name) for name in checks}),
        "payments",
        "total",
    )
    duplicates = _count_duplicate_lines(ledger).withColumn(
        "issue", F.lit("repeated_key")
    )
    return roll_up(failures.unionByName(duplicates), "year", "issue").withColumnRenamed(
        "payments", "row_count"
    )


def _count_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Return partial aggregates by year for rows with a duplicate line key."""
    year = F.when(F.min("year") == F.max("year"), F.min("year"))
    with bounded_tasks(ledger):
        duplicates = materialize(
            ledger.groupBy(*LINE_KEY_COLUMNS)
            .agg(
                year.alias("year"),
                F.count("*").alias("payments"),
                F.sum("amount").alias("total"),
            )
            .where(F.col("payments") > 1)
        )
    # Only the rare keys that span multiple years need to be joined back to the ledger.
    multi_year_rows = lookup_join(
        ledger,
        duplicates.where(F.col("year").isNull()).select(*LINE_KEY_COLUMNS),
        LINE_KEY_COLUMNS,
        "left_semi",
    )
    return (
        duplicates.dropna(subset="year")
        .drop(*LINE_KEY_COLUMNS)
        .unionByName(aggregate_payments(multi_year_rows, "year"))
    )


def duplicate_payments(ledger: DataFrame, max_days: int = 7) -> DataFrame:
    """Find charges that repeat an earlier voucher's vendor, program and amount within ``max_days``."""
    match_keys = ["vendor", "program", "amount"]
    order_by = ["day", "voucher"]
    charges = ledger.where(F.col("amount") > 0).dropna(subset=["vendor", "program"])
    dated_charges = with_entry_date(charges).dropna(subset="entered_on")

    def deduplicate_charges(df: DataFrame) -> DataFrame:
        return df.groupBy(*match_keys, "voucher").agg(F.min("entered_on").alias("day"))

    def lag_regular_keys(df: DataFrame) -> DataFrame:
        previous = F.lag(F.struct(*order_by)).over(
            Window.partitionBy(*match_keys).orderBy(*order_by)
        )
        return deduplicate_charges(df.repartition(*match_keys)).withColumn(
            "earlier", previous
        )

    def lag_hot_keys(df: DataFrame) -> DataFrame:
        return add_last_preceding_value(
            deduplicate_charges(df),
            match_keys,
            order_by,
            F.struct(*order_by),
            "earlier",
        )

    with_previous = route_hot_keys(
        dated_charges, hot_key_test(charges, match_keys), lag_regular_keys, lag_hot_keys
    )
    return with_previous.select(
        *match_keys,
        "voucher",
        F.col("day").cast("string").alias("entered"),
        F.col("earlier.voucher").alias("earlier_voucher"),
        F.datediff("day", "earlier.day").alias("days_apart"),
    ).where(F.col("days_apart") <= max_days)


@self_tidying
def size_outliers(books: Books, max_multiple: int = 20) -> DataFrame:
    """Find school payments above ``max_multiple`` times the exact lower median of their category's positive amounts."""
    amount = F.col("amount")
    median = F.col("median_amount")
    distribution = compute_distribution(
        books.where(amount > 0).payments(), ["category"], "amount"
    )
    medians = get_median_bounds(distribution, ["category"], "amount").select(
        "category", "lower_middle"
    )
    # Outliers are rare, so filter for them before the attribution join.
    with_medians = lookup_join_null_safe(
        books.ledger,
        materialize(medians.toDF("category", "median_amount")),
        ["category"],
    )
    outliers = books.with_ledger(
        with_medians.where(amount > median * max_multiple)
    ).payments()
    return outliers.select(
        "entity_id",
        *LINE_KEY_COLUMNS,
        "category",
        amount,
        median,
        ratio(amount, median).alias("multiple"),
    )


def shared_vouchers(books: Books) -> DataFrame:
    """Find vouchers split across multiple entities, along with the entity that has the largest total."""
    top_entity = F.min(F.struct((-F.col("total")).alias("negated"), "entity_id"))
    return (
        aggregate_payments(books.payments(), "voucher", "entity_id")
        .groupBy("voucher")
        .agg(
            F.count("*").alias("entity_count"),
            F.sum("payments").alias("payments"),
            F.sum("total").alias("total"),
            top_entity["entity_id"].alias("top_entity_id"),
            (-top_entity["negated"]).alias("top_total"),
        )
        .where(F.col("entity_count") >= 2)
    )


def voucher_sample(books: Books, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample ``size`` vouchers uniformly per entity and add an inverse-probability sampling weight.

    Sampling uses a hash of the voucher, so it is deterministic regardless of row order or task retries.
    """
    vouchers = materialize(
        aggregate_payments(books.payments(), "entity_id", "voucher").drop("payments")
    )
    voucher_counts = vouchers.groupBy("entity_id").agg(
        F.count("*").alias("voucher_count")
    )
    sample_key = F.xxhash64(F.lit(seed), "entity_id", "voucher")
    sampled = top_n_per_group(
        vouchers, ["entity_id"], [sample_key, "voucher"], size, "draw"
    )
    weight = F.col("voucher_count") / F.least("voucher_count", F.lit(size))
    return (
        sampled.drop("draw")
        .join(voucher_counts, "entity_id")
        .withColumn("weight", weight)
    )
