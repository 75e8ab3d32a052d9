"""Detect hot keys (keys with too many rows for one task) and process their rows separately."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.spendlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 50

Transform = Callable[[DataFrame], DataFrame]


def hot_key_test(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys, or None if there are none.

    Hot keys are detected from a sample. They affect only the execution plan, never the result.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    # Cast the keys so they hash identically in another table with wider or narrower key types.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
        .where(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def route_hot_keys(
    df: DataFrame, is_hot: Column | None, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to rows matching a :func:`hot_key_test` and ``ordinary`` to the rest, then union the results."""
    if is_hot is None:
        return ordinary(df)
    return ordinary(df.where(~is_hot)).unionByName(hot(df.where(is_hot)))
