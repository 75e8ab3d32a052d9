"""Tests for anomaly scoring on the code paths used for large ledgers."""

from __future__ import annotations

import random

from spendlens.learning import anomalies
from spendlens.plans import joins
from tests.builders import books, make_building, make_payment, rows_of


def test_large_scale_vendor_and_school_joins_preserve_scores_without_rematerializing_payments(
    spark, large_scale_spark, monkeypatch
):
    rng = random.Random(1)
    schools = [
        make_building(entity_id, f"School {entity_id}") for entity_id in range(20)
    ]
    payments = [
        make_payment(
            rng.randint(1, 99),
            program=f"School {rng.choice([0, rng.randrange(20)])}",
            vendor=rng.choice(
                ["Page Books", "PAGE BOOKS", None, f"Firm {rng.randrange(30)}"]
            ),
            category=rng.choice(["Books", "Books", "Milk", None]),
        )
        for _ in range(200)
    ]
    expected = rows_of(anomalies.anomaly_scores(books(spark, payments, schools)))

    materialized_dfs = []
    original_materialize = joins.materialize
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(anomalies, "BROADCAST_PAIRS", 8, raising=False)
    assert (
        rows_of(anomalies.anomaly_scores(books(large_scale_spark, payments, schools)))
        == expected
    )
    assert len(expected) == 200 and len(materialized_dfs) <= 1
