"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
REGISTER_BITS = 14

# Frequent-item sketches are first merged into this many groups, so no task merges one sketch per input split.
MERGE_GROUPS = 256


def estimate_amount_quantiles(
    ledger: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate amount percentiles per department and category. Each estimate is an amount present in the data."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("amount").cast("double"), probabilities, math.ceil(1 / rank_error)
    )
    aggregated = ledger.groupBy("dept_name", "category").agg(
        F.count("*").alias("payments"), estimates.alias("estimates")
    )
    return aggregated.select(
        "*", F.posexplode("estimates").alias("position", "estimate")
    ).select(
        "dept_name",
        "category",
        F.lit(list(percentiles))[F.col("position")].alias("pct"),
        "payments",
        "estimate",
    )


def build_vendor_sketches(ledger: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of vendors per department and year."""
    # Hash first so the empty name is counted; the sketch would otherwise skip it.
    sketch = F.hll_sketch_agg(F.xxhash64("vendor"), REGISTER_BITS).alias("sketch")
    return (
        ledger.dropna(subset="vendor")
        .groupBy("dept_name", "year")
        .agg(F.count("*").alias("payments"), sketch)
    )


def estimate_distinct_vendors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendor counts per department and year, per department, and overall.

    Accepts :func:`build_vendor_sketches` output from any number of loads.
    """
    grain = (
        F.when(F.grouping("dept_name") == 1, "all")
        .when(F.grouping("year") == 1, "department")
        .otherwise("year")
    )
    merged = sketches.rollup("dept_name", "year").agg(
        grain.alias("grain"),
        F.sum("payments").alias("payments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vendor_estimate"),
    )
    return merged.select("grain", "dept_name", "year", "payments", "vendor_estimate")


def find_frequent_vendors(
    ledger: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find all vendors that appear in at least ``min_share`` of the rows.

    Estimated counts are accurate to within ``max_error`` times the total row count.
    """
    max_items_tracked = math.ceil(4 / max_error)
    share_threshold = min_share - max_error
    partial_sketches = (
        ledger.dropna(subset="vendor")
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(vendor, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so an empty ledger returns no rows; an ungrouped merge fails on empty input.
    top_vendors = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_items_tracked})"
    )
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        top_vendors.alias("leaders"), F.sum("rows").alias("all_rows")
    )
    vendor_counts = merged.select(
        F.inline("leaders").alias("vendor", "row_estimate"), "all_rows"
    )
    return vendor_counts.where(
        F.col("row_estimate") >= F.col("all_rows") * share_threshold
    )
