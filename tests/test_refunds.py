"""Refund matching materializes only candidate payments and preserves edge-case refunds. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.operators import refunds
from spendlens.plans import ordering
from spendlens.plans.hot_keys import hot_key_test
from spendlens.plans.scratch import materialize
from tests.builders import make_payment, rows_of, table


def test_out_of_window_payments_are_not_materialized_and_hot_keys_are_detected_once(
    spark, monkeypatch
):
    materialized_vouchers, hot_key_calls = set(), []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_vouchers.update(
            row.asDict().get("voucher") for row in materialized_df.collect()
        )
        return materialized_df

    monkeypatch.setattr(refunds, "materialize", materialize_spy)
    monkeypatch.setattr(
        ordering,
        "hot_key_test",
        lambda df, keys: hot_key_calls.append(keys) or hot_key_test(df, keys),
    )
    rows = [
        make_payment(-10, voucher="refund", entered="2015-07-01"),
        make_payment(10, voucher="too old", entered="2015-01-01"),
        make_payment(10, voucher="in reach", entered="2015-01-02"),
        make_payment(10, voucher="too late", entered="2015-07-02"),
    ]
    matched_df = refunds.match_refunds(table(spark, "ledger", rows))
    assert rows_of(matched_df) == [("refund", 1, 1, -10, "in reach", 10, 180)]
    assert materialized_vouchers - {None} == {"refund", "in reach"}
    assert len(hot_key_calls) == 1


@pytest.mark.parametrize(
    "session, hashes_collide",
    [("spark", False), ("spark", True), ("large_scale_spark", False)],
)
def test_duplicate_and_incomplete_refunds_each_produce_one_row(
    request, monkeypatch, session, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            refunds,
            "_hashed",
            lambda keys: F.pmod(F.hash(*keys), F.lit(1)).alias("_hash"),
        )
    rows = [
        make_payment(10, voucher="A"),
        make_payment(20, voucher="B"),
        make_payment(-10, voucher="A"),
    ] * 15
    rows += [
        make_payment(15, voucher=None),
        make_payment(0, voucher="zero"),
        make_payment(12, voucher="C", vendor="Other"),
    ]
    rows += [
        make_payment(-10, voucher=None),
        make_payment(-10, voucher="no line", voucher_line=None),
    ]
    rows += [make_payment(-30, voucher="big")]
    for voucher, invalid_fields in {
        "v": {"vendor": None},
        "p": {"program": None},
        "d": {"entered": "2015-3-5"},
    }.items():
        rows += [
            make_payment(-10, voucher=voucher, **invalid_fields),
            make_payment(11, voucher="flawed", **invalid_fields),
        ]

    matched_df = refunds.match_refunds(
        table(request.getfixturevalue(session), "ledger", rows)
    )
    assert dict(matched_df.dtypes)["amount"] == "decimal(18,2)"
    assert rows_of(matched_df.drop("distribution_line")) == [
        (None, 1, -10, None, None, None),
        *[("A", 1, -10, "B", 20, 0)] * 15,
        ("big", 1, -30, None, None, None),
        ("d", 1, -10, None, None, None),
        ("no line", None, -10, "A", 10, 0),
        ("p", 1, -10, None, None, None),
        ("v", 1, -10, None, None, None),
    ]
