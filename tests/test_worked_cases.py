"""Test the boundary conditions of each business rule against hand-calculated values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from spendlens.operators import (
    audits,
    compare,
    matching,
    per_head,
    reports,
    restatements,
    trends,
    vendors,
)
from spendlens.operators.refunds import match_refunds
from tests.builders import books, make_building, make_payment, rows_of, table


def make_payment_on_day(
    day_offset: int, amount: int, voucher: str, **fields: object
) -> dict:
    return make_payment(
        amount,
        voucher=voucher,
        entered=str(date(2015, 1, 1) + timedelta(day_offset)),
        **fields,
    )


def test_refund_matches_latest_covering_payment_with_different_voucher(spark):
    payments_by_case = {
        "at the limit": [(20, 10, "A")],
        "too old": [(19, 10, "A")],
        "too small or too late": [(200, 9, "A"), (201, 10, "B")],
        "own voucher": [(200, 10, "own voucher"), (150, 50, "A")],
        "ties": [(199, 10, "A"), (200, 30, "B"), (200, 20, "D"), (200, 20, "C")],
    }
    rows = [
        make_payment_on_day(*payment, vendor=case)
        for case, payments in payments_by_case.items()
        for payment in payments
    ]
    rows += [
        make_payment_on_day(200, -10, case, vendor=case) for case in payments_by_case
    ]
    matched_df = match_refunds(table(spark, "ledger", rows))
    assert rows_of(
        matched_df, "voucher", "paid_voucher", "paid_amount", "days_apart"
    ) == [
        ("at the limit", "A", 10, 180),
        ("own voucher", "A", 50, 50),
        ("ties", "C", 20, 0),
        ("too old", None, None, None),
        ("too small or too late", None, None, None),
    ]


def test_duplicate_payments_are_flagged_within_seven_days_but_not_eight(spark):
    charges = [
        (0, 10, "A"),
        (3, 10, "A"),
        (7, 10, "B"),
        (15, 10, "D"),
        (15, 10, "C"),
        (15, 11, "E"),
    ]
    duplicates_df = audits.duplicate_payments(
        table(spark, "ledger", [make_payment_on_day(*charge) for charge in charges])
    )
    assert rows_of(duplicates_df, "voucher", "earlier_voucher", "days_apart") == [
        ("B", "A", 7),
        ("D", "C", 0),
    ]


def test_prior_ytd_is_zero_before_first_payment_and_null_without_prior_year_payments(
    spark,
):
    payments = [(2014, 5, 100), (2015, 2, 1), (2015, 7, 2), (2015, 13, 4), (2017, 9, 8)]
    rows = [
        make_payment(amount, fiscal_year=year, fiscal_month=month)
        for year, month, amount in payments
    ]
    ytd_df = trends.fiscal_year_to_date(books(spark, rows, [make_building(1, "Oak")]))
    assert [row[4:] for row in rows_of(ytd_df)] == [
        (100, None),
        (1, 0),
        (3, 100),
        (7, 100),
        (8, None),
    ]


def test_yoy_growth_requires_consecutive_years_and_positive_prior_total(spark):
    rows = [
        make_payment(amount, year=year)
        for year, amount in ((2011, 4), (2012, 5), (2014, 0), (2015, 3))
    ]
    yoy_df = trends.year_over_year(
        reports.yearly_totals(books(spark, rows, [make_building(1, "Oak")]))
    )
    assert [row[3:] for row in rows_of(yoy_df)] == [
        (None, None, None),
        (4, 1, 0.25),
        (None, None, None),
        (0, 3, None),
    ]


def test_gini_is_weighted_by_headcount_and_ties_share_rank(spark):
    schools = [
        make_building(1, "Oak", 2),
        make_building(2, "Elm", 1),
        make_building(3, "Ash", 1),
        make_building(4, "Fir", 0),
    ]
    school_books = books(
        spark,
        [
            make_payment(amount, program=school["entity"])
            for amount, school in zip((20, 10, 50, 99), schools)
        ],
        schools,
    )
    # Per-pupil spend is 10, 10, 10 and 50. Six of the 16 ordered pairs differ by 40, so Gini = 15 / (2 * 20) = 0.375.
    assert rows_of(per_head.spending_equity(school_books)) == [
        (2015, 3, 4, 20, pytest.approx(0.375))
    ]
    ranked_rows = rows_of(
        per_head.rank_in_type(school_books), "entity_id", "type_rank", "type_median"
    )
    assert ranked_rows == [(1, 2, 10), (2, 2, 10), (3, 1, 10)]


def test_vendor_names_cluster_transitively_by_single_edits_except_short_names(spark):
    names = [
        "Hill Dairy",
        "HILL-DAIRY",
        "Hill Dairy",
        "Hall Dairy",
        "Hall Dary",
        "Acme",
        "Acne",
        "?",
        "!",
    ]
    clusters_df = vendors.vendor_clusters(
        table(spark, "ledger", [make_payment(1, vendor=name) for name in names])
    )
    singleton_clusters = [(name, 1, 1) for name in sorted(names[5:])]
    assert rows_of(clusters_df.drop("vendor").distinct()) == [
        *singleton_clusters,
        ("Hill Dairy", 4, 5),
    ]


def test_ambiguous_display_name_resolves_to_lowest_id_school_with_payments(spark):
    schools = [
        make_building(1, "A B"),
        make_building(2, "A/B", 5),
        make_building(3, "A B*"),
    ]
    school_books = books(
        spark,
        [make_payment(program="two"), make_payment(program="three")],
        schools,
        [("two", 2), ("three", 3)],
    )
    requests_df = table(spark, "entity_pairs", [(1, "A B", "a b"), (2, None, "A B")])
    comparisons_df = compare.compare_summaries(
        reports.entity_summary(school_books), requests_df
    )
    assert rows_of(
        comparisons_df, "left_entity_id", "left_per_head", "right_entity_id"
    ) == [(None, None, 2), (2, 2, None)]


def test_only_aliases_dissimilar_to_their_target_are_flagged(spark):
    names = [
        "Justurört Elementary",
        "Bradford, Wilhelmina Q. High",
        "Marigold Academy",
        "Quenton Middle",
    ]
    valid_aliases = [
        ("Justurort Elemntary School", 0),
        ("Bradford HS", 1),
        ("Marygold Acdmy", 2),
        ("Quent Mid Sch", 3),
    ]
    mismatched_aliases = [("Marigold", 1), ("Old Harbour", 3)]
    entities_df = table(
        spark, "entities", [make_building(*row) for row in enumerate(names)]
    )
    suspects_df = matching.suspect_aliases(
        table(spark, "crosswalk", valid_aliases + mismatched_aliases), entities_df
    )
    assert rows_of(suspects_df, "alias", "likelier_entity_id") == [
        ("Marigold", 2),
        ("Old Harbour", None),
    ]


def test_attribution_funnel_classifies_rows_by_first_failed_check(spark):
    rows = [
        make_payment(1),
        make_payment(2, program="HQ"),
        make_payment(4, program=None),
        make_payment(8, program="Gone"),
    ]
    rows.append(make_payment(16, program="HQ", dept_name=None))
    funnel_df = matching.attribution_funnel(
        books(
            spark, rows, [make_building(1, "Oak")], [("Oak", 1), ("HQ", 1), ("Gone", 9)]
        )
    )
    outcomes = ["attributed", "blocked", "no_alias", "no_entity", "other_department"]
    assert rows_of(funnel_df, "outcome", "total", "row_share") == [
        (name, 2**n, 0.2) for n, name in enumerate(outcomes)
    ]


def test_campus_summary_aggregates_headcount_and_spend_of_colocated_schools(spark):
    schools = [
        make_building(1, "Pine (Annex)", 1),
        make_building(2, "Pine (Main)", 2, address="1 Elm St."),
    ]
    schools.append(make_building(3, "Oak", 3, address="1 ELM ST"))
    school_books = books(
        spark,
        [make_payment(12, program="Pine"), make_payment(6)],
        schools,
        [("Oak", 3)],
    )
    assert rows_of(restatements.campus_summary(school_books)) == [(1, 3, 6, 2, 18, 3)]


def test_pending_alias_edit_reattributes_spend_and_redelivery_overstates_it(spark):
    next_day = make_payment()["loaded_at"] + timedelta(1)
    school_books = books(
        spark,
        [make_payment(10), make_payment(7, loaded_at=next_day)],
        [make_building(1, "Oak"), make_building(2, "Elm")],
    )
    edits_df = table(spark, "alias_edits", [(1, "Oak", 2, "set", next_day)])
    assert rows_of(restatements.compute_edit_impact(school_books, edits_df)) == [
        (1, "Oak", 0, 1, -2, -17),
        (2, "Elm", 1, 0, 2, 17),
    ]
    assert rows_of(restatements.redelivery_impact(school_books)) == [
        (1, "Oak", 2, 17, 1, 7, 10)
    ]
