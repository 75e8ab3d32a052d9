"""Table size estimates for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES_SETTING = "spark.spendlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Spark's minimum file split size. Less input than this per core leaves cores idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Input bytes per shuffle partition. Adaptive query execution coalesces partitions when less data is shuffled.
BYTES_PER_PARTITION = 256 * 1024 * 1024

# Parquet bytes per task. The rows take about 25 times as much memory in a sort or a hash table.
PARQUET_BYTES_PER_TASK = 16 * 1024 * 1024

# The planner's default estimate for a table of unknown size is far above this 1 PiB cutoff.
UNKNOWN_BYTES = 2**50


def estimate_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Return a partition count high enough to use every core and fit each partition in memory."""
    return max(
        spark.sparkContext.defaultParallelism, input_bytes // BYTES_PER_PARTITION
    )


def estimate_parquet_partitions(spark: SparkSession, file_bytes: int) -> int:
    """Like :func:`estimate_partitions`, but for sorting or grouping all rows of compressed Parquet files."""
    return max(
        spark.sparkContext.defaultParallelism, -(-file_bytes // PARQUET_BYTES_PER_TASK)
    )


def estimate_plan_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, based on file sizes. Runs no job, but greatly overestimates joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate capped at the total source size. Sources of unknown size count as 0."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return min(
        estimate_plan_bytes(rows), sum(size for size in sizes if size < UNKNOWN_BYTES)
    )


def get_auto_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's automatic broadcast join threshold in bytes, or a negative value if disabled."""
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, fraction: float = 1.0) -> bool:
    """Measure the uncompressed size of ``df`` and return whether it is within ``fraction`` of the broadcast limit."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * (len(df.columns) + 2)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes * fraction


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before costly per-row work. Large tables have enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or estimate_plan_bytes(rows) * 2 >= parallelism * MIN_SPLIT_BYTES
    ):
        return rows
    return rows.repartition(parallelism)
