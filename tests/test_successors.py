"""Test successor inference when one shared vendor links every closed program to every school."""

from __future__ import annotations

from spendlens.learning import successors
from tests.builders import books, make_building, make_payment, rows_of


def test_scores_all_candidates_without_materializing_all_pairs_regardless_of_block_size(
    spark, monkeypatch
):
    schools = [make_building(n, f"School {n}") for n in range(200)]
    payments = []
    for n in range(200):
        vendors = ["Everyone", *(f"Shop {n % 100} {suffix}" for suffix in "abcd")]
        payments += [
            make_payment(program=f"School {n}", vendor=vendor) for vendor in vendors
        ]
        months = [
            {"year": 2013, "month_num": month} for month in range(9, 13) if n < 30
        ]
        payments += [
            make_payment(program=f"Closed {n:02}", vendor=name, **month)
            for name in vendors
            for month in months
        ]
    school_books = books(spark, payments, schools)
    candidate_counts = []
    original_likeliest = successors._likeliest

    def likeliest_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_likeliest(candidates_df, *args)

    monkeypatch.setattr(successors, "_likeliest", likeliest_spy)
    columns = "program", "successor_entity_id", "shared_vendors", "probability"
    baseline_rows = rows_of(successors.infer_successors(school_books), *columns)
    assert [row[1:3] for row in baseline_rows] == [(n, 5) for n in range(30)] and all(
        0.49 < row[3] < 0.5 for row in baseline_rows
    )
    assert candidate_counts[0] <= 30 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(successors, "VENDORS_PER_BLOCK", 140)
    assert rows_of(successors.infer_successors(school_books), *columns) == baseline_rows
