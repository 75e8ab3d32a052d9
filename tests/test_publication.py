"""Tests that reports published together reuse aggregates and match their standalone output. All data is synthetic."""

from __future__ import annotations

import pytest

from spendlens.jobs import publication
from spendlens.jobs.publication import Publication
from spendlens.operators import reports
from spendlens.plans.scratch import materialize
from tests.builders import books, make_building, make_payment, rows_of


@pytest.fixture
def plans(monkeypatch):
    """Capture the optimized plan of every DataFrame materialized or written during publishing."""
    captured_plans = []

    def capture_plan(df):
        captured_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(
        publication, "materialize", lambda df: materialize(capture_plan(df))
    )
    monkeypatch.setattr(
        Publication, "write", lambda self, name, df, *args: capture_plan(df)
    )
    return captured_plans


@pytest.fixture(scope="module")
def school(spark):
    return books(spark, [make_payment()], [make_building(1, "Oak")])


def test_summary_and_category_reports_share_one_ledger_scan(
    spark, school, plans, tmp_path
):
    Publication(spark, tmp_path).publish(
        school.with_ledger(materialize(school.ledger)), ["avg", "descs", "normalized"]
    )
    assert sum("dept_name" in plan for plan in plans) == 1


def test_months_are_rolled_up_to_years_once(spark, school, plans, tmp_path):
    Publication(spark, tmp_path).publish(school, ["years", "months", "avg"])
    downstream_plans = plans[1:]
    assert (
        sum("Aggregate" in plan and "month_num" in plan for plan in downstream_plans)
        == 1
    )


EDGE_CASE_PAYMENTS = [
    *[make_payment(1)] * 2,
    make_payment(2, year=None),
    make_payment(4, category=None),
    make_payment(8, year=None, category=None),
    make_payment(16, year=2016, category=""),
    make_payment(32, program=None),
    {**make_payment(program="Elm"), "amount": None},
]


@pytest.mark.parametrize("payments", [EDGE_CASE_PAYMENTS, []])
def test_shared_scan_matches_standalone_reports_with_null_keys_and_duplicates(
    spark, tmp_path, payments
):
    dataset = books(
        spark,
        payments,
        [
            make_building(1, "Oak"),
            make_building(2, "Elm", None),
            make_building(2, "Elm", None),
        ],
    )
    report_builders = {
        "years": reports.yearly_totals,
        "avg": reports.entity_summary,
        "descs": reports.category_totals,
    }
    store = Publication(spark, tmp_path)
    store.publish(dataset, report_builders)
    for name, build_report in report_builders.items():
        assert rows_of(store.read(name)) == rows_of(build_report(dataset))
