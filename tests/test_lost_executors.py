"""Tests that results stay correct when an executor's shuffle output and cached blocks are lost mid-query."""

from __future__ import annotations

import threading

import pytest

from spendlens.queries.catalog import all_queries, get_reference_sql
from tests.comparison import assert_same_rows, run_sql

# Must stay below Spark's maximum number of stage attempts.
NUM_EXECUTOR_LOSSES = 3


def simulate_executor_loss(spark) -> None:
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def build_with_executor_losses(spark, query, data_dir):
    stop_event = threading.Event()

    def inject_executor_losses() -> None:
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not stop_event.wait(0.4):
                simulate_executor_loss(spark)

    fault_injector = threading.Thread(target=inject_executor_losses)
    fault_injector.start()
    try:
        result_df = query(spark, data_dir)
    finally:
        stop_event.set()
        fault_injector.join()
    simulate_executor_loss(spark)
    return result_df


@pytest.mark.parametrize(
    "name",
    ["program_totals", "spending_equity", "vendor_name_clusters", "ledger_profile_job"],
)
def test_query_recovers_from_executor_loss_during_build_and_before_collect(
    spark, data_dir, name
):
    query = all_queries()[name]
    assert_same_rows(
        build_with_executor_losses(spark, query, data_dir).toArrow(),
        run_sql(data_dir, get_reference_sql(query)),
    )
