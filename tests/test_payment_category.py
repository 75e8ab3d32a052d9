"""Tests for the memory footprint of candidate ranking in the category model."""

from __future__ import annotations

from spendlens.learning import payment_category
from spendlens.plans.scratch import materialize
from tests.builders import executed_plan, make_payment, rows_of, table


def test_candidates_use_numeric_sort_key_and_break_ties_by_category_name(
    spark, monkeypatch
):
    sort_nodes = []

    def materialize_spy(df):
        if "predicted_category" in df.columns:
            sort_nodes.extend(line for line in executed_plan(df) if " Sort [" in line)
        return materialize(df)

    monkeypatch.setattr(payment_category, "materialize", materialize_spy)
    payments = [make_payment(category=name) for name in ("Milk", "Books", "Fuel")] + [
        make_payment(year=2017)
    ] * 2
    predictions_df = payment_category.categorize(table(spark, "ledger", payments))
    assert rows_of(predictions_df, "predicted_category") == [("Books",)] * 2
    assert sort_nodes and not any("case#" in line for line in sort_nodes)
