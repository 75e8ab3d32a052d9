"""Row numbers, running sums and preceding values over groups of any size.

A window processes each group in a single task. These functions use range partitioning instead, so a
large group spans many partitions and only one summary row per partition is carried forward.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero
from spendlens.plans.hot_keys import hot_key_test, route_hot_keys
from spendlens.plans.joins import join_null_safe, lookup_join_null_safe
from spendlens.plans.scratch import checkpoint_reliably, materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number within a partition in its low 33 bits.
ROW_BITS = 33


def _sort_into_partitions(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the rows and add a partition index (``_slice``) and an ascending ``_id``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable for later steps.
    """
    checkpointed = checkpoint_reliably(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    return checkpointed.withColumn("_slice", F.shiftright("_id", ROW_BITS).cast("int"))


def add_row_numbers(
    rows: DataFrame, order: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Return the rows sorted by ``order`` and numbered from ``start`` without gaps."""
    partitioned = _sort_into_partitions(rows, order)
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[F.col("_slice")]
    return partitioned.withColumn(
        name, partition_offset + F.col("_id") % (1 << ROW_BITS)
    ).drop("_id", "_slice")


def top_n(rows: DataFrame, order: Sequence[str], limit: int, name: str) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered from 1. Only those rows are aggregated in a single task."""
    entry = F.struct(
        F.struct(*order).alias("key"), F.struct(*rows.columns).alias("row")
    )
    top_rows = (
        rows.orderBy(*order)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry))["row"].alias("rows"))
    )
    return top_rows.select(F.posexplode("rows").alias("index", "row")).select(
        "row.*", (F.col("index") + 1).alias(name)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in every map task before the shuffle, so group size does not matter.
    """
    return rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).where(F.col(name) <= limit)


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group, as ordered by ``version_cols``."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


def add_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of the group, or 0 for the first row.

    If most groups are small, pass a ``probe`` table that is cheap to scan and has the same groups.
    Only its hot keys are then range-partitioned; the rest use a regular window.
    """

    def apply_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            name, or_zero(F.sum(value).over(_preceding_rows_window(keys, order)))
        )

    def apply_prefix_aggregate(df: DataFrame) -> DataFrame:
        aggregated = _prefix_aggregate(df, keys, order, value, F.sum)
        return aggregated.select(
            *df.columns, (or_zero("_inside") + or_zero("_carried")).alias(name)
        )

    return (
        apply_prefix_aggregate(rows)
        if probe is None
        else route_hot_keys(
            rows, hot_key_test(probe, keys), apply_window, apply_prefix_aggregate
        )
    )


def add_last_preceding_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    probe: DataFrame | None = None,
    then: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows. See :func:`add_preceding_sum` for ``probe``.

    ``then`` maps further output names to expressions that are processed the same way, in order.
    Each may reference earlier results, and all share one probe.
    """
    steps = {name: value, **(then or {})}

    def apply_window(df: DataFrame) -> DataFrame:
        for output_col, expr in steps.items():
            df = df.withColumn(
                output_col,
                F.last(expr, ignorenulls=True).over(
                    _preceding_rows_window(keys, order)
                ),
            )
        return df

    def apply_prefix_aggregate(df: DataFrame) -> DataFrame:
        for output_col, expr in steps.items():
            value_with_id = F.when(
                expr.isNotNull(), F.struct("_id", expr.alias("value"))
            )
            aggregated = _prefix_aggregate(df, keys, order, value_with_id, F.max)
            df = aggregated.select(
                *df.columns,
                F.coalesce("_inside.value", "_carried.value").alias(output_col),
            )
        return df

    return (
        apply_prefix_aggregate(rows)
        if probe is None
        else route_hot_keys(
            rows, hot_key_test(probe, keys), apply_window, apply_prefix_aggregate
        )
    )


def compute_distribution(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the ``equal`` and ``smaller`` row counts and the ``group_size`` per group and distinct ``value``."""
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("equal"))
    ranked = add_preceding_sum(counts, keys, [value], F.col("equal"), "smaller")
    return lookup_join_null_safe(
        ranked,
        materialize(ranked.groupBy(*keys).agg(F.sum("equal").alias("group_size"))),
        keys,
    )


def get_median_bounds(
    distribution: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return each group's exact ``lower_middle`` and ``upper_middle`` from :func:`compute_distribution` output."""
    cumulative_count = F.col("smaller") + F.col("equal")
    return distribution.groupBy(*keys).agg(
        F.min(F.when(cumulative_count * 2 >= F.col("group_size"), F.col(value))).alias(
            "lower_middle"
        ),
        F.min(F.when(cumulative_count * 2 > F.col("group_size"), F.col(value))).alias(
            "upper_middle"
        ),
    )


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``value`` over the group's preceding rows.

    Adds ``_inside`` for rows in the same partition and ``_carried`` for rows in earlier partitions.
    """
    partitioned = _sort_into_partitions(rows, [*keys, *order])
    partition_keys = [*keys, "_slice"]
    partition_prefixes = (
        partitioned.groupBy(*partition_keys)
        .agg(agg_func(value).alias("_summary"))
        .select(
            *partition_keys,
            agg_func(F.col("_summary"))
            .over(_preceding_rows_window(keys, ["_slice"]))
            .alias("_carried"),
        )
    )
    return join_null_safe(
        partitioned.withColumn(
            "_inside",
            agg_func(value).over(_preceding_rows_window(partition_keys, ["_id"])),
        ),
        partition_prefixes,
        partition_keys,
    )
