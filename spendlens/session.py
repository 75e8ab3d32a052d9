"""Recommended Spark settings for the jobs. Every job also runs in a user-provided SparkSession."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from spendlens.plans.sizing import (
    estimate_partitions,
    estimate_parquet_partitions,
    estimate_source_bytes,
)
from spendlens.sources.filesystem import total_bytes

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

TASK_COUNT_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)

# Guards temporary overrides of task settings. Without it, one thread could permanently restore another's overrides.
task_settings_lock = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAppName("spendlens")
    conf.setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def size_shuffles(spark: SparkSession, input_path: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            estimate_partitions(spark, total_bytes(spark, input_path)),
        )


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(source: DataFrame, growth: int = 1) -> Iterator[None]:
    """Raise scan and shuffle partition counts within the block so each partition of ``source`` fits in memory.

    ``source`` must be read directly from Parquet, and ``growth`` is the factor by which processing
    expands it. This is a no-op if one task per core is enough.
    """
    spark = source.sparkSession
    num_tasks = estimate_parquet_partitions(
        spark, estimate_source_bytes(source) * growth
    )
    if num_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    with task_settings_lock:
        overrides = {
            key: str(max(num_tasks, int(spark.conf.get(key, None) or 0)))
            for key in TASK_COUNT_SETTINGS
        }
        with temporarily(spark, overrides):
            yield
