"""Shared support for streaming jobs: checkpointing, state store settings and exactly-once aggregation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlens.plans.scratch import materialize, tidied
from spendlens.plans.sizing import PARQUET_BYTES_PER_TASK
from spendlens.session import task_settings_lock, temporarily
from spendlens.sources.stored_tables import KeyedTable

# State is never evicted, so keep it on disk instead of the heap. Explicit session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Limit input partition size: each task sorts or groups all its rows, and Parquet decompresses to many times its size.
SCAN_DEFAULTS = {"spark.sql.files.maxPartitionBytes": str(PARQUET_BYTES_PER_TASK)}


class StreamingJob(ABC):
    """Base class for a streaming job that keeps its output tables and checkpoint in one folder."""

    def __init__(self, folder: str):
        self.folder = str(folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, tag: str) -> None:
        """Write one micro-batch of prepared rows. May be retried with the same ``tag`` after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval`` such as ``"5 minutes"``, it stops once it has caught up.

        The number of state ``partitions`` is fixed at the first start and defaults to the session's shuffle partitions.
        """
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in (STATE_DEFAULTS | SCAN_DEFAULTS).items()
        }
        if partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        # A streaming query copies the session's settings when it starts.
        with task_settings_lock, temporarily(spark, settings):
            return writer.start()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with tidied(batch.sparkSession):
            self.store(batch, f"batch{batch_id}")


def upsert_aggregates(
    table: KeyedTable,
    partial_aggs: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    tag: str,
) -> None:
    """Merge a batch's partial aggregates with the existing rows for the same keys and upsert them, once per ``tag``."""
    if table.folder.has(tag):
        return
    if table.version():
        partial_aggs = materialize(partial_aggs)
        partial_aggs = partial_aggs.unionByName(
            table.read(only=partial_aggs).select(*partial_aggs.columns)
        )
    table.upsert(combine(partial_aggs), tag=tag)
