"""Input tables stored in a single folder as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
