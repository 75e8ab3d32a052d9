"""Stream input to a job from a folder, or replay a stored table for a backfill or test run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.plans.scratch import new_scratch_path
from spendlens.plans.sizing import estimate_parquet_partitions
from spendlens.sources import filesystem
from spendlens.streaming.job import StreamingJob


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = 2**38,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, reading at most ``max_batch_bytes`` per micro-batch."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(job: StreamingJob, df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Hash-partition ``df`` into batches, run the job on each in turn and return its final output.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    source_dir = f"{scratch_dir}/arrived"
    batch_col = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    batch_names = [f"delivery={index}" for index in range(num_batches)]
    # Write each batch separately: a single partitioned write would make every task sort its rows by batch.
    for index, name in enumerate(batch_names):
        df.where(batch_col == index).write.parquet(f"{staging_dir}/{name}")
    partitions = estimate_parquet_partitions(
        spark, filesystem.total_bytes(spark, staging_dir)
    )
    for name in batch_names:
        if not spark.read.schema(df.schema).parquet(f"{staging_dir}/{name}").isEmpty():
            filesystem.move(spark, f"{staging_dir}/{name}", f"{source_dir}/{name}")
            job.start(
                read_parquet_stream(spark, source_dir, df.schema), partitions=partitions
            ).awaitTermination()
    return job.read()
