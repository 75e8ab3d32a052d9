"""Load ledger lines into a typed table and quarantine the invalid ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import ingest
from spendlens.sources import filesystem
from spendlens.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


def store(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as a new Parquet version of the folder and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, folder).publishing() as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def quarantine(df: DataFrame, folder: str) -> DataFrame:
    """Write rejected rows to ``folder``, log their count, and return the stored rows."""
    return _log_rejected(store(df, folder), folder)


def _log_rejected(rejected_df: DataFrame, folder: str) -> DataFrame:
    count = rejected_df.count()
    logger.log(
        logging.WARNING if count else logging.INFO,
        "%d rows set aside in %s",
        count,
        folder,
    )
    return rejected_df


def load_exports(
    lines: DataFrame, output_path: str, strict: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Write typed rows to ``output_path/ledger`` and rejected lines to ``output_path/quarantine``; return both.

    A single partitioned write produces both, then the rejected partition is moved to the quarantine. In
    strict mode the lines are validated first, and any rejected line fails the job before anything is written.
    """
    spark = lines.sparkSession
    validated_df = ingest.validate_ledger_lines(lines)
    if strict:
        ingest.require_all_accepted(validated_df)
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    ledger_folder, quarantine_folder = (
        VersionedFolder(spark, f"{output_path}/{name}")
        for name in ("ledger", "quarantine")
    )
    with ledger_folder.publishing() as ledger_path, quarantine_folder.publishing() as quarantine_path:
        ingest.select_storage_columns(validated_df).withColumn(
            "status", status
        ).write.partitionBy("status").parquet(ledger_path)
        for name, select_rows in (
            ("accepted", ingest.accepted),
            ("rejected", ingest.rejected),
        ):
            if f"status={name}" not in filesystem.list_names(spark, ledger_path):
                select_rows(validated_df).limit(0).write.parquet(
                    f"{ledger_path}/status={name}"
                )
        filesystem.move(spark, f"{ledger_path}/status=rejected", quarantine_path)
    accepted_df = spark.read.schema(ingest.accepted(validated_df).schema).parquet(
        f"{ledger_path}/status=accepted"
    )
    return accepted_df, _log_rejected(
        spark.read.schema(ingest.rejected(validated_df).schema).parquet(
            quarantine_path
        ),
        quarantine_folder.path,
    )
