"""Read and write bucketed Parquet directories, so joins on the bucket column avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is temporarily registered as an
external table while it is written or while a read is planned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.sources import filesystem

COUNT_MARKERS = "_buckets"

# Without this setting Spark re-sorts each bucket, even though its single file is already sorted.
SORTED_SCAN_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def write_buckets(rows: DataFrame, path: str, column: str, count: int) -> None:
    """Write ``rows`` to a new directory, bucketed and sorted by ``column``.

    Input that is already partitioned by ``column`` into ``count`` partitions produces one file per bucket.
    """
    spark = rows.sparkSession
    with _temporary_catalog_table(spark, path) as (table_name, location):
        writer = (
            rows.write.option("compression", "zstd")
            .bucketBy(count, column)
            .sortBy(column)
        )
        writer.saveAsTable(table_name, "parquet", path=location)
    filesystem.create_marker(spark, f"{path}/{COUNT_MARKERS}/{count}")


def get_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets that a directory was written with."""
    return int(filesystem.list_names(spark, f"{path}/{COUNT_MARKERS}")[0])


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> DataFrame:
    """Read a directory as a table that is bucketed and sorted by ``column``.

    Enables sorted bucket scans unless the session has already configured them. The setting is not
    restored afterwards, because the DataFrame is planned lazily.
    """
    if spark.conf.get(SORTED_SCAN_SETTING, None) is None:
        spark.conf.set(SORTED_SCAN_SETTING, "true")
    with _temporary_catalog_table(spark, path) as (table_name, location):
        layout = f"USING parquet CLUSTERED BY ({column}) SORTED BY ({column}) INTO {get_bucket_count(spark, path)} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {layout} LOCATION :path",
            {"path": location},
        )
        return spark.table(table_name)


def bucket_pruning_filter(keys_df: DataFrame, column: str, count: int) -> Column:
    """Build a predicate for :func:`read_buckets` output that prunes buckets no key in ``keys_df`` hashes to."""
    bucket_id_rows = (
        keys_df.select(F.pmod(F.hash(column), F.lit(count))).distinct().collect()
    )
    return F.col("_metadata.file_name").rlike(
        rf"_({'|'.join(f'{row[0]:05d}' for row in bucket_id_rows)})\."
    )


@contextmanager
def _temporary_catalog_table(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, str]]:
    fs, hadoop_path = filesystem.resolve(spark, path)
    table_name = f"spendlens_{uuid.uuid4().hex}"
    try:
        yield table_name, fs.makeQualified(hadoop_path).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
