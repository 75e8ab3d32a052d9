"""Test failure recovery and out-of-order data handling in streaming jobs."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from spendlens.streaming.job import STATE_DEFAULTS
from spendlens.streaming.ledger import LatestLines, LedgerIngest, WeeklySpend
from spendlens.streaming.replay import read_parquet_stream
from spendlens.streaming.schools import (
    EntitySummary,
    MonthlyTotals,
    SpendAlerts,
    UnmatchedPrograms,
)
from tests.builders import (
    books,
    make_building,
    make_export_line,
    make_payment,
    rows_of,
    table,
    make_lines_df,
)


def make_march_datetime(day: int) -> datetime:
    return datetime(2015, 3, day)


@pytest.fixture(scope="module")
def oak(spark):
    return books(spark, [], [make_building(1, "Oak", headcount=2)])


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream rows through a job. With ``crash``, fail between the batch write and checkpoint commit, then restart."""

    def run_batch(job, data, crash=False):
        data = table(spark, "ledger", data) if isinstance(data, list) else data
        input_dir = str(tmp_path / "inbox")
        original_store = job.store
        data.write.mode("append").parquet(input_dir)

        def store_and_fail(batch_df, tag):
            original_store(batch_df, tag)
            raise InterruptedError("stopped after storing")

        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped after storing"
            ):
                patch.setattr(job, "store", store_and_fail)
                job.start(
                    read_parquet_stream(spark, input_dir, data.schema)
                ).awaitTermination()
        job.start(read_parquet_stream(spark, input_dir, data.schema)).awaitTermination()
        return rows_of(job.read())

    return run_batch


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (MonthlyTotals, [(1, 2014, 3, 1, 4), (1, 2015, 3, 2, 3)]),
        (EntitySummary, [(1, 7, 4, 2, 4)]),
        (
            UnmatchedPrograms,
            [
                (
                    "Elm",
                    "no_alias",
                    2,
                    24,
                    make_march_datetime(1),
                    make_march_datetime(6),
                )
            ],
        ),
    ],
)
def test_batch_retried_after_crash_is_counted_once(
    oak, deliver, tmp_path, job_type, expected
):
    deliver(
        job_type(oak, tmp_path / "job"),
        [make_payment(1), make_payment(8, program="Elm")],
    )
    second_batch = [
        make_payment(2),
        make_payment(4, year=2014),
        make_payment(16, program="Elm", loaded_at=make_march_datetime(1)),
    ]
    assert (
        deliver(job_type(oak, tmp_path / "job"), second_batch, crash=True) == expected
    )


def test_unmatched_program_is_removed_once_it_has_an_alias(
    spark, oak, deliver, tmp_path
):
    assert deliver(
        UnmatchedPrograms(oak, tmp_path / "job"), [make_payment(program="Elm")]
    )
    updated_books = books(spark, [], [make_building(2, "Elm")])
    assert (
        deliver(
            UnmatchedPrograms(updated_books, tmp_path / "job"),
            [make_payment(program="Elm")],
        )
        == []
    )


def test_ingest_writes_each_line_exactly_once(spark, deliver, tmp_path):
    job = LedgerIngest(spark, tmp_path / "job")
    deliver(
        job,
        make_lines_df(spark, a=[make_export_line(), make_export_line(), "cut,short"]),
        crash=True,
    )
    assert rows_of(job.typed.read(), "line_no", "account") == [(2, 52), (3, 52)]
    assert rows_of(job.quarantine.read(), "line", "reason") == [("cut,short", "short")]


def test_older_version_does_not_overwrite_newer_version(spark, deliver, tmp_path):
    job = LatestLines(spark, tmp_path / "job")
    assert deliver(job, [make_payment(5, loaded_at=make_march_datetime(9))] * 2) == [
        ("V1", 1, 1, make_march_datetime(9), 5, 2, False)
    ]
    assert deliver(
        job, [make_payment(7, loaded_at=make_march_datetime(1))], crash=True
    ) == [("V1", 1, 1, make_march_datetime(9), 5, 3, True)]
    assert all(
        spark.conf.get(config_key, None) is None for config_key in STATE_DEFAULTS
    )


def test_weekly_window_closes_at_midnight_and_undated_rows_are_quarantined(
    spark, deliver, tmp_path
):
    job = WeeklySpend(spark, tmp_path / "job")
    deliver(
        job,
        [make_payment(1, dept_name=None, loaded_at=datetime(2015, 3, 22, 23, 59, 59))],
    )
    second_batch = [
        make_payment(2, dept_name=None, loaded_at=make_march_datetime(23)),
        make_payment(4, entered="3/5/2015"),
    ]
    assert deliver(job, second_batch, crash=True) == [(None, "2015-03-02", 1, 1, 1, 2)]
    assert rows_of(job.undated.read(), "voucher", "entered") == [("V1", "3/5/2015")]


def test_late_rows_update_and_retract_alerts(oak, deliver, tmp_path):
    job = SpendAlerts(oak, tmp_path / "job")
    rows = [
        make_payment(80, loaded_at=make_march_datetime(10)),
        make_payment(1, loaded_at=make_march_datetime(20)),
        make_payment(-50, loaded_at=make_march_datetime(30)),
    ]
    assert deliver(job, rows) == [(1, 2015, make_march_datetime(20), 81, 31)]
    assert deliver(
        job, [make_payment(2, loaded_at=make_march_datetime(5))], crash=True
    ) == [(1, 2015, make_march_datetime(10), 82, 33)]
    assert deliver(job, [make_payment(-3, loaded_at=make_march_datetime(10))]) == []


def test_alert_batch_reads_only_affected_history_partitions(oak, deliver, tmp_path):
    job = SpendAlerts(oak, tmp_path / "job")
    deliver(
        job,
        [
            make_payment(70, fiscal_year=year, loaded_at=make_march_datetime(10))
            for year in (2012, 2015)
        ],
    )
    # Corrupt the 2015 partition to verify it is not read: its rows arrive in order, and only 2012 gets a late row.
    corrupted_paths = list(tmp_path.glob("job/moments/*/fiscal_year=2015/*/part-*"))
    for path in corrupted_paths:
        path.write_text("spoiled")
    second_batch = [
        make_payment(20, loaded_at=make_march_datetime(11)),
        make_payment(30, fiscal_year=2012, loaded_at=make_march_datetime(1)),
    ]
    assert corrupted_paths and deliver(job, second_batch) == [
        (1, 2012, make_march_datetime(10), 100, 100),
        (1, 2015, make_march_datetime(11), 90, 90),
    ]
