"""Compute an anomaly score and its main reason for each school payment, to help auditors prioritize."""

from __future__ import annotations

import operator
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import amount_bucket
from spendlens.functions.names import normalize_match_key
from spendlens.operators.attribution import Books
from spendlens.plans.hot_keys import hot_key_test, route_hot_keys
from spendlens.plans.joins import lookup_join, lookup_join_many, lookup_join_null_safe
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.plans.sizing import estimate_parquet_partitions, estimate_source_bytes
from spendlens.schemas import LINE_KEY_COLUMNS
from spendlens.session import bounded_tasks

SHOWN = [
    "entity_id",
    *LINE_KEY_COLUMNS,
    "year",
    "month_num",
    "vendor",
    "category",
    "amount",
]

# Maps each cross-school aspect to its (context, value) columns. The value is scored conditional on the context.
ASPECTS = {
    "vendor": ("vendor", "category"),
    "payee": ("category", "vendor"),
    "timing": ("category", "month_num"),
    "amount": ("category", "size_band"),
}

# Maximum number of (vendor, category) pairs to broadcast. Payments for the remaining pairs use a shuffle join.
BROADCAST_PAIRS = 500_000


@self_tidying
def anomaly_scores(books: Books) -> DataFrame:
    """Return each school payment with four surprisals, their sum (``anomaly_score``) and the top aspect (``main_reason``).

    The surprisals measure the rarity of the category given the vendor or the vendor given the category,
    whichever is higher; the category given the school; and the month and the amount bucket given the
    category. Each is the value's information content in bits above the mean for its context,
    so 0 is typical and each additional bit means twice as rare.
    """
    with bounded_tasks(books.ledger):
        payments = materialize(books.payments().select(*SHOWN))
        surprisals = materialize(
            _compute_surprisals(materialize(_count_cells(payments)))
        )
        pairs = materialize(
            surprisals.where(F.col("aspect").isin("vendor", "payee"))
            .groupBy("cell")
            .agg(
                F.max("count").alias("count"),
                F.max("surprise").alias("vendor_surprise"),
            )
        )

    def build_lookup(aspect: str) -> DataFrame:
        rare_cells = surprisals.where(
            (F.col("aspect") == aspect) & (F.col("surprise") > 0)
        )
        return rare_cells.select("cell", "surprise").toDF(
            f"{aspect}_cell", f"{aspect}_surprise"
        )

    partially_scored = _with_category_surprisal(
        _with_vendor_surprisal(payments, pairs), payments
    )
    lookup_aspects = ("timing", "amount")
    keyed = _with_amount_bucket(partially_scored).withColumns(
        {f"{name}_cell": _cell(name) for name in lookup_aspects}
    )
    scored = lookup_join_many(
        keyed, {f"{name}_cell": build_lookup(name) for name in lookup_aspects}, "left"
    )
    components = {
        name: F.coalesce(f"{name}_surprise", F.lit(0.0))
        for name in ("vendor", "category", *lookup_aspects)
    }
    score = F.round(reduce(operator.add, components.values()), 6)
    top_component = F.greatest(
        *(
            F.struct(component.alias("bits"), F.lit(name).alias("aspect"))
            for name, component in components.items()
        )
    )
    return scored.select(
        *SHOWN,
        *(
            component.alias(f"{name}_surprise")
            for name, component in components.items()
        ),
        score.alias("anomaly_score"),
        F.when(score > 0, top_component["aspect"]).alias("main_reason"),
    )


def _with_vendor_surprisal(payments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``vendor_surprise``, broadcasting the most frequent (vendor, category) pairs so most payments avoid a shuffle."""
    histogram = sorted(
        pairs.groupBy(F.floor(F.log2("count")).alias("level")).count().collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(size for _, size in histogram)
    excluded_buckets = [
        bucket
        for (bucket, _), size in zip(histogram, cumulative_sizes)
        if size > BROADCAST_PAIRS
    ]
    is_frequent = F.floor(F.log2("count")) > max(excluded_buckets, default=-1)

    def join_surprisal(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        return rows.join(lookup, _cell("vendor") == F.col("cell"), "left").drop(
            "cell", "count"
        )

    broadcast_joined = join_surprisal(payments, F.broadcast(pairs.where(is_frequent)))
    surprisal = F.col("vendor_surprise")
    if not excluded_buckets:
        return broadcast_joined
    shuffle_joined = join_surprisal(
        broadcast_joined.where(surprisal.isNull()).select(*payments.columns),
        pairs.where(~is_frequent & (surprisal > 0)),
    )
    return broadcast_joined.where(surprisal.isNotNull()).unionByName(shuffle_joined)


def _with_category_surprisal(rows: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``category_surprise`` to ``rows`` using window counts, which need only one shuffle by school.

    Hot keys (schools too large for one task) are instead aggregated from the materialized ``payments`` and joined back.
    """
    keys = ["entity_id", "category"]
    count = F.col("count")

    def score_with_window(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(
            estimate_parquet_partitions(
                df.sparkSession, estimate_source_bytes(payments)
            ),
            "entity_id",
        )
        with_counts = repartitioned.withColumn(
            "count", F.count("*").over(Window.partitionBy(*keys))
        )
        baseline = F.avg(F.log2(count)).over(Window.partitionBy("entity_id"))
        return with_counts.withColumn(
            "category_surprise", _surprise(baseline, count)
        ).drop("count")

    def score_with_lookup(df: DataFrame) -> DataFrame:
        counts = payments.where(is_hot).groupBy(*keys).count()
        baselines = counts.groupBy("entity_id").agg(
            _mean_log_count(count).alias("usual_bits")
        )
        surprisal = _surprise(F.col("usual_bits"), count).alias("category_surprise")
        return lookup_join_null_safe(
            df,
            materialize(counts.join(baselines, "entity_id").select(*keys, surprisal)),
            keys,
        )

    is_hot = hot_key_test(payments, ["entity_id"])
    return route_hot_keys(rows, is_hot, score_with_window, score_with_lookup)


def _mean_log_count(count: Column) -> Column:
    return F.sum(count * F.log2(count)) / F.sum(count)


def _surprise(baseline_bits: Column, count: Column) -> Column:
    return F.greatest(F.round(baseline_bits - F.log2(count), 6), F.lit(0.0))


def _with_amount_bucket(payments: DataFrame) -> DataFrame:
    return payments.withColumn("size_band", amount_bucket(F.col("amount")))


def _cell(aspect: str) -> Column:
    """Hash a payment's (context, value) pair for one aspect into a compact join key."""
    context, value = ASPECTS[aspect]
    return F.xxhash64(F.isnull(context), context, value)


def _count_cells(payments: DataFrame) -> DataFrame:
    """Count payments per (context, value) cell for all aspects in one scan, normalizing vendor spellings.

    The payee aspect is the vendor aspect with context and value swapped, so it reuses the same cells and counts.
    """

    def build_entry(
        aspect: str, context: Column, value: Column, *extra_fields: Column
    ) -> Column:
        return F.struct(
            F.lit(aspect).alias("aspect"),
            context.alias("context"),
            value.alias("value"),
            *extra_fields,
        )

    cells = [
        build_entry(
            name,
            *(F.col(column).cast("string") for column in columns),
            _cell(name).alias("cell"),
        )
        for name, columns in ASPECTS.items()
        if name != "payee"
    ]
    counts = (
        _with_amount_bucket(payments)
        .select(F.inline(F.array(*cells)))
        .groupBy("aspect", "cell", "context", "value")
        .count()
    )
    payee = normalize_match_key(F.col("context"))
    category = F.col("value")
    vendor_entries = F.array(
        build_entry("vendor", payee, category), build_entry("payee", category, payee)
    )
    entries = F.when(F.col("aspect") == "vendor", vendor_entries).otherwise(
        F.array(F.struct("aspect", "context", "value"))
    )
    exploded = counts.select("cell", "count", F.inline(entries))
    return exploded.withColumns(
        {name: F.xxhash64("aspect", name) for name in ("context", "value")}
    )


def _compute_surprisals(counts: DataFrame) -> DataFrame:
    """Return each cell with its ``count`` and its surprisal in bits above the mean for its context."""
    count = F.col("seen")
    value_counts = materialize(
        counts.groupBy("context", "value").agg(F.sum("count").alias("seen"))
    )
    baselines = materialize(
        value_counts.groupBy("context").agg(_mean_log_count(count).alias("usual_bits"))
    )
    scored = lookup_join(value_counts, baselines, ["context"]).withColumn(
        "surprise", _surprise(F.col("usual_bits"), count)
    )
    return counts.join(scored, ["context", "value"]).select(
        "aspect", "cell", "count", "surprise"
    )
