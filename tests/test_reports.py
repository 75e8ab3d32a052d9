"""Test attribution and the standard reports against hand-calculated values."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from spendlens import Books, Scope
from spendlens.operators import profiling, ratios, reports
from spendlens.operators.size_adjustment import size_adjusted_ratios
from spendlens.plans.scratch import materialize
from spendlens.plans.sizing import BROADCAST_BYTES_SETTING
from tests.builders import (
    books,
    make_building,
    executed_plan,
    is_shuffled,
    make_payment,
    rows_of,
    table,
)


def make_category_totals(spark, **totals):
    rows = [
        (n, category, Decimal(total))
        for category, values in totals.items()
        for n, total in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "entity_id bigint, category string, total decimal(38,2)"
    )


@pytest.fixture(scope="module")
def four_schools(spark):
    payments = [
        make_payment(amount, program="A", year=2020)
        for amount in ("100.00", "50.50", "-20.50")
    ]
    payments += [
        make_payment(0, program="A", year=2022),
        make_payment(10, program="B"),
        make_payment(-5, program="C"),
    ]
    return books(
        spark,
        payments,
        [
            make_building(1, "A", 4),
            make_building(2, "B", 0),
            make_building(3, "C", 2),
            make_building(4, "D", 9),
        ],
    )


def test_summary_divides_total_by_headcount_payment_count_and_active_years(
    four_schools,
):
    assert rows_of(reports.entity_summary(four_schools)) == [
        (1, "A", 4, 130, 33, 33, 65),
        (2, "B", 0, 10, None, 10, 10),
        (3, "C", 2, -5, -2, -5, -5),
    ]


def test_summary_fills_null_spend_per_head_with_placeholder(four_schools):
    assert rows_of(
        reports.entity_summary(four_schools, unknown_per_head=-1), "entity", "per_head"
    )[1] == ("B", -1)


def test_spend_per_head_truncates_toward_zero(four_schools):
    assert rows_of(reports.truncated_per_head(four_schools)) == [
        (1, 1, "A", 32),
        (3, 2, "C", -2),
    ]


def test_department_and_blocked_term_filters_are_literal_and_configurable(spark):
    programs = ["Chief Officer", "chief officer", "a.c", "abc"]
    payments = [
        make_payment(program=name, dept_name=dept)
        for name in programs
        for dept in ("Education", "Parks", None)
    ]
    default_books = books(
        spark, payments, [make_building(1, "Oak")], [(name, 1) for name in programs]
    )
    assert rows_of(default_books.payments(), "program") == [
        ("a.c",),
        ("abc",),
        ("chief officer",),
    ]
    parks_books = replace(default_books, scope=Scope("Parks", ("a.c", "chief")))
    assert rows_of(parks_books.payments(), "program", "dept_name") == [
        ("Chief Officer", "Parks"),
        ("abc", "Parks"),
    ]
    assert replace(default_books, scope=Scope("Parks", ())).payments().count() == 4


def test_spend_aggregates_across_aliases_without_double_counting_duplicates(spark):
    payments = [
        make_payment(1, program="Oak"),
        make_payment(2, program="Oak Annex"),
        make_payment(4, program="Elm"),
    ]
    aliases = [("Oak", 1), ("Oak", 1), ("Oak Annex", 1), ("Elm ", 1)]
    assert rows_of(
        books(spark, payments, [make_building(1, "Oak")], aliases).spend(),
        "payments",
        "total",
    ) == [(2, 3)]


@pytest.mark.parametrize("view", [Books.payments, Books.spend])
def test_alias_mapped_to_two_entities_raises(spark, view):
    conflicting_books = books(
        spark,
        [make_payment()],
        [make_building(1, "Oak"), make_building(2, "Elm")],
        [("Oak", 1), ("Oak", 2)],
    )
    with pytest.raises(Exception, match="two entities to the alias 'Oak'"):
        view(conflicting_books).collect()


def test_normalize_drops_rare_all_zero_and_outlier_categories(spark):
    totals_df = make_category_totals(
        spark,
        rare=[10] * 5,
        spread=[10, 20, 30, 40, 50, 60],
        at_limit=[100] + [0] * 9,
        over_limit=[100] + [0] * 10,
        zero=[0] * 6,
        negative=[-1] * 6,
        negative_outlier=[-100] + [0] * 10,
    )
    normalized_rows = rows_of(ratios.normalize(totals_df), "category", "ratio")
    assert {category for category, _ in normalized_rows} == {
        "spread",
        "at_limit",
        "negative",
    }
    assert [ratio for category, ratio in normalized_rows if category == "spread"] == [
        n / 35 for n in range(10, 70, 10)
    ]


def test_trimming_iterates_until_no_outliers_remain(spark):
    totals_df = make_category_totals(
        spark, steep=[10**6, 10**4, 100] + [1] * 30 + [0, -5], rare=[1] * 5
    )
    trimmed_df = ratios.trimmed_ratios(totals_df)
    assert set(rows_of(trimmed_df, "ratio", "excluded_round")) == {
        (1e6, 1),
        (1e4, 2),
        (100.0, 3),
        (1.0, None),
    }
    assert trimmed_df.count() == 33


@pytest.mark.parametrize("block_size", [1024, 1])
def test_size_adjustment_of_dense_table_matches_product_of_marginals(spark, block_size):
    adjusted_df = size_adjusted_ratios(
        make_category_totals(spark, a=[10, 30], b=[20, 40]), block_size
    )
    assert [
        row[2] for row in rows_of(adjusted_df, "entity_id", "category", "expected")
    ] == pytest.approx([12, 18, 28, 42])


def test_size_adjustment_converges_with_weak_links_and_disconnected_components(spark):
    # The entity-category graph is acyclic, so the marginals fully determine the fit and every ratio is 1.
    chain_totals = {
        "a": [10**6, 0, 0],
        "b": ["0.5", 10**6, 0],
        "c": [0, "0.5", 10**6],
        "apart": [0, 0, 0, 7],
    }
    adjusted_df = size_adjusted_ratios(make_category_totals(spark, **chain_totals))
    assert [row.ratio for row in adjusted_df.collect()] == pytest.approx(
        [1] * 6, rel=1e-7
    )


@pytest.mark.parametrize("block_size", [1024, 400])
def test_size_adjustment_converges_on_long_chain_of_weakly_linked_categories(
    spark, block_size
):
    rows = [
        (n, f"c{n + step:03d}", Decimal(1000 + step * (n % 3 - 1)))
        for n in range(599)
        for step in (0, 1)
    ]
    rows += [(1000 + n, f"c{n:03d}", Decimal(10**7)) for n in range(600)]
    totals_df = spark.createDataFrame(
        rows, "entity_id bigint, category string, total decimal(38,2)"
    )
    adjusted_rows = size_adjusted_ratios(totals_df, block_size).collect()
    assert [row.ratio for row in adjusted_rows] == pytest.approx(
        [1] * len(rows), rel=1e-7
    )


@pytest.mark.parametrize(
    "report", [ratios.category_ratios, ratios.normalize, ratios.trimmed_ratios]
)
def test_totals_too_large_to_broadcast_are_not_shuffled_by_category(spark, report):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    source_df = session.range(900).selectExpr("id", "string(nullif(id % 3, 0))", "1.0")
    totals_df = materialize(source_df.toDF("entity_id", "category", "total"))
    assert not is_shuffled(executed_plan(report(totals_df)), "entity_id")
    session.conf.set(BROADCAST_BYTES_SETTING, "1")
    assert (
        is_shuffled(executed_plan(shuffled_df := report(totals_df)), "entity_id")
        and shuffled_df.count() == 900
    )


def test_shallow_and_deep_pagination_follow_sort_order(spark, monkeypatch):
    ledger_df = table(
        spark,
        "ledger",
        [make_payment(program=name) for name in (None, "Ua", "UZ", "a", "é")],
    )
    assert rows_of(profiling.program_page(ledger_df, 1, 3), "sort_pos", "program") == [
        (1, "UZ"),
        (2, "Ua"),
    ]
    monkeypatch.setattr(profiling, "SHALLOW_PAGE_END", 0)
    assert rows_of(profiling.program_page(ledger_df, 3, 9), "sort_pos", "program") == [
        (3, "a"),
        (4, "é"),
    ]


def test_reports_prune_columns_push_down_filters_and_aggregate_before_joining(
    spark, data_dir, capsys
):
    reports.entity_summary(Books.open(spark, data_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "struct<year:int,dept_name:string,program:string,amount:decimal(18,2)>" in plan
    )
    assert "(dept_name,Education)" in plan
    assert (
        plan.index(") HashAggregate")
        < plan.index(") Exchange")
        < plan.index(") BroadcastHashJoin")
    )
    assert "Python" not in plan
