"""Predict a payment's category from its vendor, program, department, month and amount.

The model is naive Bayes with back-off smoothing: a rare vendor backs off to its trade, and a rare
program to its department. Vendors, programs and categories have unbounded cardinality, so the model
is a distributed table of counts joined to the input rather than an in-memory object on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero, amount_bucket
from spendlens.functions.names import normalize_match_key, words
from spendlens.operators.trends import OPEN_YEAR
from spendlens.plans.joins import lookup_join, lookup_join_many
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.plans.sizing import spread
from spendlens.session import bounded_tasks

INPUTS = ["vendor", "program", "dept_name", "month_num", "band"]

# Company name suffixes that carry no information about the vendor's trade.
LEGAL_FORMS = ["inc", "llc", "ltd", "co", "corp", "company"]

# Smoothing weights: the row count at which a feature value and its back-off estimate get equal weight.
BACK_OFF_ROWS = {
    "payee": 0.5,
    "trade": 5.0,
    "unit": 60.0,
    "department": 20.0,
    "month": 200.0,
    "size": 20.0,
}

# Every category observed with a row's vendor or program is a candidate. The broad features co-occur
# with nearly all categories, so each contributes only its most frequent one.
OWN = ("payee", "trade", "unit")
BROAD = ("department", "month", "size")

# Approximate memory growth from exploding a feature combination into candidates. Used only for task sizing.
CANDIDATE_GROWTH = 8


def categorize(ledger: DataFrame, open_year: int = OPEN_YEAR) -> DataFrame:
    """Learn from the categorized rows before ``open_year``, and return all others with a ``predicted_category``."""
    is_training_row = (F.col("year") < open_year) & F.col("category").isNotNull()
    with bounded_tasks(ledger):
        return predict_categories(
            ledger.where(is_training_row), ledger.where(~is_training_row)
        )


@self_tidying
def predict_categories(training: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the most likely category to ``rows`` as ``predicted_category``, which is null only if ``training`` is empty."""
    bucket = amount_bucket(F.col("amount"))
    feature_counts = materialize(
        _count_feature_values(training.withColumn("band", bucket))
    )
    class_counts = materialize(
        feature_counts.where(F.col("feature") == "month")
        .groupBy("category")
        .agg(F.sum("seen").alias("seen"))
    )
    num_examples, majority_class = class_counts.agg(
        F.sum("seen"), _most_frequent_category()
    ).first()
    if not num_examples:
        return rows.withColumn("predicted_category", F.lit(None).cast("string"))

    feature_values = F.struct(
        *(
            value.alias(f"{feature}_value")
            for feature, (_, value) in _feature_columns().items()
        )
    )
    # The rows to predict are concentrated in the newest files, so rebalance them before the expensive step.
    featurized = materialize(
        rows.hint("rebalance")
        .withColumn("band", bucket)
        .withColumn("case", feature_values)
    )
    priors = class_counts.select(
        "category", (F.col("seen") / num_examples).alias("prior")
    )
    distinct_cases = materialize(
        featurized.select("case")
        .distinct()
        .withColumn("case_id", F.monotonically_increasing_id())
    )
    with bounded_tasks(distinct_cases, CANDIDATE_GROWTH):
        predictions = materialize(
            _likeliest(distinct_cases, feature_counts, priors, majority_class)
        )
    return lookup_join(featurized, predictions, ["case"]).select(
        *rows.columns, "predicted_category"
    )


def _feature_columns() -> dict[str, tuple[str, Column]]:
    """Map each feature to its source column name and a non-null value expression."""
    trade = F.try_element_at(
        F.array_except(words(F.col("vendor")), F.lit(LEGAL_FORMS)), F.lit(-1)
    )
    features = {
        "payee": ("vendor", normalize_match_key(F.col("vendor"))),
        "trade": ("vendor", trade),
        "unit": ("program", F.col("program")),
        "department": ("dept_name", F.col("dept_name")),
        "month": ("month_num", F.col("month_num")),
        "size": ("band", F.col("band")),
    }
    return {
        name: (source, F.coalesce(value.cast("string"), F.lit("")))
        for name, (source, value) in features.items()
    }


def _count_feature_values(training: DataFrame) -> DataFrame:
    """Count training rows per (``feature``, ``value``, ``category``) as ``seen``, in a single scan."""
    grouped_input = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in INPUTS)
    )
    feature_structs = [
        F.when(
            F.col("input") == source,
            F.struct(F.lit(name).alias("feature"), value.alias("value")),
        )
        for name, (source, value) in _feature_columns().items()
    ]
    return (
        training.groupingSets(
            [[name, "category"] for name in INPUTS], *INPUTS, "category"
        )
        .agg(grouped_input.alias("input"), F.count("*").alias("seen"))
        .select(
            F.inline(F.array_compact(F.array(*feature_structs))), "category", "seen"
        )
        .groupBy("feature", "value", "category")
        .agg(F.sum("seen").alias("seen"))
    )


def _most_frequent_category() -> Column:
    return F.min_by("category", F.struct(-F.col("seen"), "category"))


def _likeliest(
    cases: DataFrame, feature_counts: DataFrame, priors: DataFrame, majority_class: str
) -> DataFrame:
    """Return the highest-scoring category for each distinct feature combination (``case``).

    ``cases`` must be materialized with a unique ``case_id``.
    """
    category_count = F.when(F.col("feature").isin(*OWN), F.struct("category", "seen"))
    stats = F.struct(
        F.sum("seen").alias("rows"),
        _most_frequent_category().alias("commonest"),
        F.map_from_entries(F.collect_list(category_count)).alias("seen"),
    )
    feature_stats = materialize(
        feature_counts.groupBy("feature", "value").agg(stats.alias("record"))
    )

    def filter_by_feature(df: DataFrame, feature: str) -> DataFrame:
        return df.where(F.col("feature") == feature).drop("feature")

    stats_lookups = {
        f"{name}_value": filter_by_feature(feature_stats, name).toDF(
            f"{name}_value", name
        )
        for name in BACK_OFF_ROWS
    }
    with_stats = lookup_join_many(
        spread(cases).select("case_id", "case", "case.*"), stats_lookups, "left"
    )
    frequent_categories = F.array(
        F.lit(majority_class), *(f"{name}.commonest" for name in BROAD)
    )
    candidate_categories = F.concat(
        frequent_categories,
        *(F.coalesce(F.map_keys(f"{name}.seen"), F.array()) for name in OWN),
    )
    exploded_categories = F.posexplode(
        F.array_distinct(F.array_compact(candidate_categories))
    ).alias("place", "category")
    # Selecting the best candidate involves a sort, so keep the feature strings on only the first one to reduce its size.
    candidates = with_stats.select("*", exploded_categories).select(
        "case_id",
        F.when(F.col("place") == 0, F.col("case")).alias("case"),
        "category",
        *(F.col(f"{name}.rows").alias(f"{name}_rows") for name in BACK_OFF_ROWS),
        *(
            F.try_element_at(f"{name}.seen", "category").alias(f"{name}_seen")
            for name in OWN
        ),
        *(F.xxhash64(f"{name}_value", "category").alias(name) for name in BROAD),
    )
    join_key = F.xxhash64("value", "category")
    broad_lookups = {
        name: filter_by_feature(feature_counts, name)
        .select(join_key, "seen")
        .toDF(name, f"{name}_seen")
        for name in BROAD
    }

    def smoothed_prob(feature: str, fallback: Column) -> Column:
        weight = BACK_OFF_ROWS[feature]
        return (or_zero(f"{feature}_seen") + weight * fallback) / (
            or_zero(f"{feature}_rows") + weight
        )

    prior = F.col("prior")
    vendor_prob = smoothed_prob("payee", smoothed_prob("trade", prior))
    program_prob = smoothed_prob("unit", smoothed_prob("department", prior))
    score = (
        vendor_prob
        * program_prob
        * smoothed_prob("month", prior)
        * smoothed_prob("size", prior)
        / (prior * prior * prior)
    )
    with_counts = lookup_join_many(
        candidates, {"category": priors, **broad_lookups}, "left"
    )
    scored = with_counts.select("case_id", "case", "category", score.alias("score"))
    best_category = F.min_by("category", F.struct(-F.col("score"), "category")).alias(
        "predicted_category"
    )
    return (
        scored.groupBy("case_id")
        .agg(F.first("case", ignorenulls=True).alias("case"), best_category)
        .drop("case_id")
    )
