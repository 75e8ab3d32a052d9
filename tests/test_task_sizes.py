"""Jobs that shuffle the full ledger scale their task count with its size, keeping task size bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.jobs import merges
from spendlens.operators import audits
from spendlens.plans import sizing
from spendlens.plans.scratch import materialize
from spendlens.session import TASK_COUNT_SETTINGS
from spendlens.sources import buckets
from tests.builders import (
    executed_plan,
    make_export_line,
    make_payment,
    rows_of,
    table,
    make_lines_df,
)


@pytest.fixture
def spark(spark):
    """Return a new session, because reading text exports pins the input split count in the shared session."""
    return spark.newSession()


@pytest.fixture
def ledger(spark, monkeypatch):
    """Return a materialized ledger that needs more than two tasks per core. Vouchers 0 and 1 occur twice."""
    ledger_df = materialize(
        table(
            spark,
            "ledger",
            [make_payment(voucher=str(number % 100)) for number in range(102)],
        )
    )
    bytes_per_task = sizing.estimate_source_bytes(ledger_df) // (
        2 * spark.sparkContext.defaultParallelism + 1
    )
    monkeypatch.setattr(sizing, "PARQUET_BYTES_PER_TASK", bytes_per_task)
    return ledger_df


def test_join_does_not_inflate_source_size_estimate(ledger):
    joined_df = ledger.join(
        ledger.select("voucher", F.col("amount").alias("other")), "voucher"
    )
    assert (
        0
        < sizing.estimate_source_bytes(joined_df)
        <= 2 * sizing.estimate_source_bytes(ledger)
    )


def test_merge_reads_ledger_in_small_splits_and_shuffles_incoming_lines_once(
    spark, ledger, tmp_path, monkeypatch
):
    shuffle_counts = []
    min_partition_counts = []
    original_write_buckets = buckets.write_buckets

    def write_buckets_spy(df, *args):
        shuffle_counts.append(sum(" Exchange " in line for line in executed_plan(df)))
        min_partition_counts.append(
            spark.conf.get("spark.sql.files.minPartitionNum", None)
        )
        original_write_buckets(df, *args)

    monkeypatch.setattr(buckets, "write_buckets", write_buckets_spy)
    lines_df = make_lines_df(
        spark,
        a=[make_export_line("$9.00", voucher="0")] * 2,
        b=[make_export_line("$2.00", voucher="0")],
    )
    merged_df = merges.merge_exports(
        merges.open_ledger_table(f"{tmp_path}/ledger", ledger),
        lines_df,
        f"{tmp_path}/quarantine",
    )
    assert rows_of(
        merged_df.where("outcome != 'kept'"), "voucher", "amount", "outcome"
    ) == [("0", 2, "replaced")]
    assert (
        shuffle_counts == [1, 1]
        and int(min_partition_counts[0]) > 2 * spark.sparkContext.defaultParallelism
    )
    assert [spark.conf.get(config_key, None) for config_key in TASK_COUNT_SETTINGS] == [
        None,
        "8",
        None,
    ]


def test_duplicate_key_check_scales_partitions_with_ledger_size(
    spark, ledger, monkeypatch
):
    plan_lines = []
    monkeypatch.setattr(
        audits,
        "materialize",
        lambda df: plan_lines.extend(executed_plan(df)) or materialize(df),
    )
    assert rows_of(
        audits.ledger_issues(ledger).where("issue = 'repeated_key'"),
        "row_count",
        "total",
    ) == [(4, 40)]
    num_partitions = sizing.estimate_parquet_partitions(
        spark, sizing.estimate_source_bytes(ledger)
    )
    assert any(
        "hashpartitioning(voucher" in line and f", {num_partitions})" in line
        for line in plan_lines
    )
