"""Replay delivers each row exactly once and keeps per-task memory bounded as the table grows."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from spendlens.plans import sizing
from spendlens.streaming.job import StreamingJob
from spendlens.streaming.ledger import LatestLines
from spendlens.streaming.replay import replay, read_parquet_stream
from tests.builders import make_payment, rows_of, table


class BatchMetricRecorder(StreamingJob):
    """Streaming job that records one metric per micro-batch."""

    def __init__(self, folder, metric_fn):
        super().__init__(folder)
        self.measure, self.figures = metric_fn, []

    def store(self, batch_df, tag):
        self.figures.append(self.measure(batch_df))

    def read(self):
        return self.figures


def test_replay_splits_rows_into_batches_without_partitioned_write_sort(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    batches = replay(BatchMetricRecorder(tmp_path, rows_of), spark.range(90))
    assert len(batches) == 3 and sorted(sum(batches, [])) == [
        (row_id,) for row_id in range(90)
    ]


def test_replay_skips_empty_batches(spark, tmp_path):
    assert replay(BatchMetricRecorder(tmp_path, rows_of), spark.range(1)) == [[(0,)]]


def test_replay_uses_small_input_splits_without_changing_session_config(
    spark, tmp_path
):
    config_key = "spark.sql.files.maxPartitionBytes"
    job = BatchMetricRecorder(
        tmp_path, lambda batch_df: batch_df.sparkSession.conf.get(config_key)
    )
    assert replay(job, spark.range(1)) == [str(16 * 1024 * 1024)]
    assert spark.conf.get(config_key, None) is None


def test_replay_scales_shuffle_partitions_with_table_size(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sizing, "PARQUET_BYTES_PER_TASK", 8000)
    job = BatchMetricRecorder(
        tmp_path,
        lambda batch_df: int(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    assert (
        min(replay(job, spark.range(4000 * cores).selectExpr("xxhash64(id) AS id")))
        >= 4 * cores
    )


def test_latest_lines_bucket_count_matches_initial_state_partitions_across_restarts(
    spark, tmp_path
):
    initial_partitions = spark.sparkContext.defaultParallelism + 3
    input_dir = str(tmp_path / "inbox")
    for amount, partitions in ((1, initial_partitions), (2, initial_partitions + 5)):
        ledger_df = table(spark, "ledger", [make_payment(amount)])
        ledger_df.write.mode("append").parquet(input_dir)
        job = LatestLines(spark, tmp_path / "job")
        job.start(
            read_parquet_stream(spark, input_dir, ledger_df.schema),
            partitions=partitions,
        ).awaitTermination()
        assert job.lines.buckets == initial_partitions and rows_of(
            job.read(), "amount", "deliveries"
        ) == [(amount, amount)]
