"""Joins between a large, skewed fact table and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.plans.hot_keys import hot_key_test, route_hot_keys
from spendlens.plans.scratch import materialize
from spendlens.plans.sizing import (
    get_auto_broadcast_threshold,
    fits_broadcast,
    estimate_plan_bytes,
)

# Narrow rows (a few numeric columns) are cheap to shuffle, so only this fraction of the broadcast limit applies.
NARROW_SHARE = 1 / 16


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    narrow: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` (inner, left, left_semi or left_anti), avoiding skew from hot keys.

    A lookup table known or measured to be small is broadcast. Otherwise, facts with hot keys are
    broadcast-joined to just their matching lookup rows, and only the remaining rows are shuffled.
    For ``narrow`` facts, the lookup table must be much smaller to be broadcast.
    """
    broadcast_df = _prepare_broadcast(lookup, narrow)
    return (
        _shuffle_lookup_join(facts, lookup, list(keys), how)
        if broadcast_df is None
        else facts.join(broadcast_df, list(keys), how)
    )


def lookup_join_many(
    facts: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    narrow: bool = False,
) -> DataFrame:
    """Join ``facts`` to several lookup tables, given as a mapping from join key to table.

    Joining a large table scans the facts more than once, so results are materialized between such joins.
    Small tables are joined last to keep their columns out of the shuffles.
    """
    broadcast_dfs = {
        key: broadcast_df
        for key, lookup in lookups.items()
        if (broadcast_df := _prepare_broadcast(lookup, narrow)) is not None
    }
    for index, key in enumerate(key for key in lookups if key not in broadcast_dfs):
        facts = _shuffle_lookup_join(
            materialize(facts) if index else facts, lookups[key], [key], how
        )
    for key, broadcast_df in broadcast_dfs.items():
        facts = facts.join(broadcast_df, key, how)
    return facts


def lookup_join_null_safe(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe :func:`lookup_join`. Materialize a computed ``lookup`` first so its size is known."""
    join_key = F.struct(*keys)
    joined = lookup_join(
        facts.withColumn("_key", join_key),
        lookup.withColumn("_key", join_key).drop(*keys),
        ["_key"],
        how,
    )
    return joined.drop("_key")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join (inner, left, left_semi or left_anti) on ``keys`` using null-safe equality.

    Adaptive query execution broadcasts a side that turns out small, and otherwise splits skewed partitions.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _prepare_broadcast(lookup: DataFrame, narrow: bool) -> DataFrame | None:
    """Return ``lookup``, with a broadcast hint if needed, or None if it cannot be broadcast."""
    auto_threshold = get_auto_broadcast_threshold(lookup)
    if estimate_plan_bytes(lookup) <= auto_threshold:
        return lookup
    return (
        F.broadcast(lookup)
        if auto_threshold >= 0
        and fits_broadcast(lookup, NARROW_SHARE if narrow else 1.0)
        else None
    )


def _shuffle_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    is_hot = hot_key_test(facts, keys)
    if is_hot is not None and not fits_broadcast(lookup.where(is_hot)):
        # Leave keys that are skewed on both sides to adaptive query execution, which splits both.
        is_hot = None
    return route_hot_keys(
        facts,
        is_hot,
        ordinary=lambda df: df.join(lookup, keys, how),
        hot=lambda df: df.join(F.broadcast(lookup.where(is_hot)), keys, how),
    )
