"""Profile a ledger by program, period and amount magnitude."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import magnitude, or_zero, round_whole, sum_if
from spendlens.operators.attribution import SCHOOLS_SCOPE, Scope, aggregate_payments
from spendlens.plans.ordering import top_n, add_row_numbers

# Pages ending at or before this offset use a top-k query; deeper pages use a distributed sort.
SHALLOW_PAGE_END = 10_000


def program_totals(ledger: DataFrame) -> DataFrame:
    """Return the payment count and whole-dollar total per program, including the null program."""
    return aggregate_payments(ledger, "program").withColumn(
        "total", round_whole(F.col("total"))
    )


def program_list(ledger: DataFrame, scope: Scope = SCHOOLS_SCOPE) -> DataFrame:
    """Return the in-scope programs with a zero-based ``sort_pos`` ordered by name."""
    numbered = add_row_numbers(
        program_totals(scope.narrow(ledger)), ["program"], "sort_pos", start=0
    )
    return numbered.select("program", "sort_pos", "payments", "total")


def program_page(
    ledger: DataFrame, start: int, end: int, scope: Scope = SCHOOLS_SCOPE
) -> DataFrame:
    """Return the rows of :func:`program_list` from ``start`` (inclusive) to ``end`` (exclusive)."""
    if not 0 <= start <= end:
        raise ValueError(f"A page needs 0 <= start <= end, not {start} and {end}")
    if end <= SHALLOW_PAGE_END:
        top_rows = top_n(
            program_totals(scope.narrow(ledger)), ["program"], end, "place"
        )
        programs = top_rows.select(
            "program",
            (F.col("place").cast("bigint") - 1).alias("sort_pos"),
            "payments",
            "total",
        )
    else:
        programs = program_list(ledger, scope)
    return programs.where((F.col("sort_pos") >= start) & (F.col("sort_pos") < end))


def period_counts(ledger: DataFrame) -> DataFrame:
    """Count rows per accounting month and year."""
    return aggregate_payments(ledger, "month_num", "year").drop("total")


def _amount_classes() -> dict[str, Column]:
    amount = F.col("amount")
    return {"amount_sign": F.signum(amount).cast("int"), "magnitude": magnitude(amount)}


def magnitude_histogram(ledger: DataFrame) -> DataFrame:
    """Count rows by amount sign and, for positive amounts, by order of magnitude."""
    return aggregate_payments(
        ledger.withColumns(_amount_classes()), "amount_sign", "magnitude"
    ).drop("total")


def amount_counts(histogram: DataFrame) -> DataFrame:
    """Count all ``entries``, ``zero`` amounts and ``small`` (positive, below 1) ones in a :func:`magnitude_histogram`."""
    return histogram.agg(
        or_zero(F.sum("payments")).alias("entries"),
        sum_if(F.col("amount_sign") == 0, "payments").alias("zero"),
        sum_if(F.col("magnitude") < 0, "payments").alias("small"),
    )


def ledger_profile(
    ledger: DataFrame, scope: Scope = SCHOOLS_SCOPE, is_rejected: Column | bool = False
) -> DataFrame:
    """Compute all profile sections in a single scan.

    Period counts cover every department. Program and amount sections cover only the department of
    ``scope``, ignoring its blocklist. Rows matching ``is_rejected`` count only in the ``rejected`` section.
    """
    sections = {
        "program": ["program"],
        "period": ["month_num", "year"],
        "magnitude": ["amount_sign", "magnitude"],
    }
    keys = [name for names in sections.values() for name in names]
    section = F.coalesce(
        *(F.when(F.grouping(names[0]) == 0, name) for name, names in sections.items())
    )
    grouping_sets = [
        ["inside", "program"],
        ["rejected", *sections["period"]],
        ["inside", *sections["magnitude"]],
    ]
    flags = {
        "rejected": F.lit(is_rejected),
        "inside": scope.in_department() & ~F.lit(is_rejected),
    }
    aggregated = (
        ledger.withColumns({**flags, **_amount_classes()})
        .groupingSets(grouping_sets, *flags, *keys)
        .agg(
            section.alias("section"),
            F.count("*").alias("payments"),
            round_whole(F.sum("amount")).alias("total"),
        )
        .where(F.col("inside") | (F.col("section") == "period"))
        .withColumn(
            "section", F.when(F.col("rejected"), "rejected").otherwise(F.col("section"))
        )
    )
    numbered = add_row_numbers(aggregated, ["section", *keys], "position")
    is_detail = F.col("section").isin(*sections)
    # Safe to broadcast: one row for each of the three sections.
    offsets = F.broadcast(
        numbered.where(is_detail)
        .groupBy("section")
        .agg(F.min("position").alias("start"))
    )
    details = numbered.join(offsets, "section").select(
        "section",
        (F.col("position") - F.col("start") + 1).alias("sort_pos"),
        *keys,
        "payments",
        F.when(F.col("section") == "program", F.col("total")).alias("total"),
    )
    counts = amount_counts(numbered.where(F.col("section") == "magnitude")).unpivot(
        [], None, "section", "payments"
    )
    rejected = numbered.agg(F.lit("rejected"), sum_if(~is_detail, "payments"))
    return details.unionByName(
        counts.union(rejected).withColumn("sort_pos", F.lit(1)),
        allowMissingColumns=True,
    )
