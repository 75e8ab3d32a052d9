"""Tests that ML jobs recover injected patterns, avoid data leakage and are deterministic."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendlens import Books
from spendlens.learning.alias_matcher import match_names
from spendlens.learning.anomalies import anomaly_scores
from spendlens.learning.expected_spend import expected_spend
from spendlens.learning.forecast import forecast_months
from spendlens.learning.nearest_profiles import nearest_profiles
from spendlens.learning.payment_category import categorize
from spendlens.learning.profile_clusters import cluster_profiles
from spendlens.learning.roster_links import link_buildings
from spendlens.learning.successors import extend_crosswalk, infer_successors
from spendlens.operators.audits import voucher_sample
from spendlens.operators.reports import category_totals
from spendlens.operators.sketches import (
    estimate_distinct_vendors,
    find_frequent_vendors,
    build_vendor_sketches,
)
from spendlens.sources.tables import read_table
from tests.builders import books, make_building, make_payment, rows_of, table
from tests.guarantees import recall


@pytest.fixture(scope="module")
def district(spark, data_dir):
    return Books.open(spark, data_dir)


def with_amounts_tripled(dataset: Books, condition) -> Books:
    amount = (
        F.when(condition, F.col("amount") * 3)
        .otherwise(F.col("amount"))
        .cast("decimal(18,2)")
    )
    return dataset.with_ledger(dataset.ledger.withColumn("amount", amount))


def cluster_schools(schools: Books):
    return cluster_profiles(category_totals(schools))


@pytest.mark.parametrize("job", [voucher_sample, cluster_schools])
def test_randomized_jobs_are_independent_of_row_order(district, job):
    assert rows_of(job(district)) == rows_of(
        job(district.with_ledger(district.ledger.repartition(7, "vendor")))
    )


def test_holdout_year_does_not_leak_into_forecast(district):
    perturbed = with_amounts_tripled(district, F.col("year") >= 2016)
    assert rows_of(forecast_months(district).drop("actual")) == rows_of(
        forecast_months(perturbed).drop("actual")
    )


def test_six_year_old_payment_affects_forecast(spark):
    def forecast_january(old_amount):
        payments = [
            make_payment(old_amount, year=2010, month_num=12),
            *make_monthly_payments("Oak", [2015], []),
        ]
        return (
            forecast_months(books(spark, payments, [make_building(1, "Oak")]))
            .where("month_num = 1")
            .first()
            .forecast
        )

    assert forecast_january(80) > forecast_january(1)


def test_own_spend_does_not_leak_into_expected_spend(district):
    school = district.payments("headcount").where("headcount > 0").first()
    before, after = (
        expected_spend(dataset).where(F.col("entity_id") == school.entity_id).first()
        for dataset in (
            district,
            with_amounts_tripled(district, F.col("program") == school.program),
        )
    )
    assert (
        after.expected_spend == before.expected_spend
        and after.yearly_spend > before.yearly_spend
    )


def test_expected_spend_handles_single_school(spark):
    assert rows_of(
        expected_spend(books(spark, [make_payment(50)], [make_building(1, "Oak")]))
    ) == [(1, 50.0, 10.0, 5.0)]


def test_expected_spend_stays_within_observed_range_for_identical_features(spark):
    schools = [make_building(i, f"School {i}") for i in range(12)]
    payments = [
        make_payment(100 + row["entity_id"], program=row["entity"]) for row in schools
    ]
    assert all(
        100 < row.expected_spend < 111
        for row in expected_spend(books(spark, payments, schools)).collect()
    )


def test_matcher_tolerates_typos_and_avoids_label_leakage(spark):
    rng = random.Random(5)
    surnames = ["".join(rng.choices("abdeiklmnorstu", k=9)).title() for _ in range(60)]
    buildings = [
        make_building(i, f"{name}, Pat Q. Elementary*")
        for i, name in enumerate(surnames)
    ]
    aliases = [(f"{name} Elem Sch", i or 59) for i, name in enumerate(surnames)]
    unmapped_programs = [
        f"{surnames[7][:4]}x{surnames[7][5:]} ES",
        "Choir Fund Elementary",
    ]
    matched_df = match_names(
        books(
            spark,
            [make_payment(program=name) for name in unmapped_programs],
            buildings,
            aliases,
        )
    )
    predictions = dict(rows_of(matched_df, "program", "predicted_entity_id"))
    assert [predictions[alias] for alias, _ in aliases] == list(range(60))
    assert [predictions[name] for name in unmapped_programs] == [7, None]


def test_matcher_finds_candidates_for_non_latin_names_and_common_tokens(spark):
    # Each token appears in a hundred names and is too short to produce a trigram.
    tokens = [first + second for first in "bdfgklmnpr" for second in "aeiou12345"]
    names = [f"{a} {b[::-1]} School" for a in tokens for b in tokens]
    names += ["St. Anne School", "St Anne School", "上海学校", "北京学校"]
    aliases = [(names[n].replace("School", "Sch"), n) for n in range(0, 10_000, 167)]
    programs = {
        names[4321].upper().replace("SCHOOL", "ES"): 4321,
        **{names[n]: n for n in range(10_000, 10_004)},
    }
    buildings = [make_building(i, name) for i, name in enumerate(names)]
    matched_df = match_names(
        books(
            spark, [make_payment(program=name) for name in programs], buildings, aliases
        )
    )
    assert dict(rows_of(matched_df, "program", "predicted_entity_id")) == {
        **dict(aliases),
        **programs,
    }


def test_matcher_scores_all_similar_names_and_disambiguates_by_generic_words(spark):
    school_types = ["Elementary School"] * 6 + [
        "Middle School",
        "Academy",
        "Early Years Center",
        "High School",
        "High School",
    ]
    buildings = [
        make_building(i, f"Lincoln {school_type}")
        for i, school_type in enumerate(school_types, 1)
    ]
    buildings.append(make_building(12, "Middle House Academy"))
    programs = {
        "Lincoln High Sch": 10,
        "Lincoln Early Years Ctr": 9,
        "Lincoln Elementary": 1,
        "Middle House Acad": 12,
    }
    matched_df = match_names(
        books(spark, [make_payment(program=name) for name in programs], buildings, [])
    )
    assert dict(rows_of(matched_df, "program", "predicted_entity_id")) == programs


def test_categorize_supports_high_cardinality_labels(spark):
    payments = [
        make_payment(vendor=f"Firm {n}", category=f"Kind {n}", year=year)
        for n in range(1500)
        for year in (2016, 2017)
    ]
    assert (
        categorize(table(spark, "ledger", payments))
        .where("category = predicted_category")
        .count()
        == 1500
    )


def test_categorize_uses_vendor_name_or_tokens_and_ignores_account(spark):
    train_rows = [
        make_payment(vendor="Hill Dairy, Inc.", category="Milk", account=1)
    ] * 20
    train_rows += [make_payment(vendor="Page Books", category="Books", account=2)] * 30
    vendors = ["HILL DAIRY INC", "Vale Dairy LLC", None]
    holdout_rows = [
        make_payment(vendor=vendor, year=2017, category="Unseen", account=2)
        for vendor in vendors
    ]
    predictions_df = categorize(table(spark, "ledger", train_rows + holdout_rows))
    assert dict(rows_of(predictions_df, "vendor", "predicted_category")) == dict(
        zip(vendors, ["Milk", "Milk", "Books"])
    )
    assert (
        rows_of(categorize(table(spark, "ledger", holdout_rows)), "predicted_category")
        == [(None,)] * 3
    )


def test_six_distinct_profiles_form_six_clusters_despite_duplicates(spark):
    shares = [(1, 1)] * 200 + [(3, 3), (1, 2), (1, 3), (1, 4), (1000, 1), (1001, 1)]
    rows = [
        (n, category, Decimal(total))
        for n, pair in enumerate(shares)
        for category, total in zip("ab", pair)
    ]
    totals_df = spark.createDataFrame(
        rows, "entity_id bigint, category string, total decimal(38,2)"
    )
    assignments = rows_of(cluster_profiles(totals_df))
    assert {row[1:] for row in assignments} == {(cluster, 0.0) for cluster in range(6)}
    assert len({row[1] for row in assignments[:201]}) == 1


def test_clustering_handles_sparse_high_dimensional_profiles(spark):
    # As dense vectors, these 12,000 profiles over 60,006 categories would take 5.8 GB.
    totals_df = spark.range(12_000 * 6).selectExpr(
        "id div 6 AS entity_id",
        "if(id % 6 = 0, concat('main ', id div 6 % 6), concat('own ', id)) AS category",
        "cast(if(id % 6 = 0, 95, 1) AS decimal(38,2)) AS total",
    )
    assignments = rows_of(cluster_profiles(totals_df))
    assert len(assignments) == 12_000
    assert (
        len({(row[0] % 6, row[1]) for row in assignments})
        == len({row[1] for row in assignments})
        == 6
    )
    np.testing.assert_allclose(
        [row[2] for row in assignments], 0.01 * math.sqrt(5 * (1 - 1 / 2000)), atol=1e-9
    )


def test_nearest_profiles_maintains_recall_with_many_blocks_and_duplicates(spark):
    rng = np.random.default_rng(6)
    vectors = (
        rng.lognormal(size=(3000, 12)) * (rng.random((3000, 12)) < 0.8) + np.eye(12)[0]
    )
    vectors[:1000] = vectors[0]
    profiles_pdf = pd.DataFrame(
        vectors, columns=[f"c{i}" for i in range(12)]
    ).rename_axis("entity_id")
    unpivoted_pdf = profiles_pdf.reset_index().melt(
        "entity_id", var_name="category", value_name="ratio"
    )
    normalized_df = spark.createDataFrame(unpivoted_pdf)
    neighbours_pdf = nearest_profiles(normalized_df, block_size=200).toPandas()
    assert len(neighbours_pdf) == 5 * len(profiles_pdf)
    assert (
        recall(profiles_pdf, neighbours_pdf[neighbours_pdf["entity_id"] >= 1000], 5)
        >= 0.85
    )


def test_nearest_profiles_accounts_for_rare_categories(spark):
    rows = [
        (n, category, ratio)
        for n in range(2400)
        for category, ratio in (("all", 1.0), (f"rare {n // 2}", 3.0))
    ]
    normalized_df = spark.createDataFrame(
        rows, "entity_id bigint, category string, ratio double"
    )
    neighbours_df = nearest_profiles(normalized_df, peers=1, block_size=100, orders=3)
    assert rows_of(neighbours_df, "entity_id", "peer_id") == [
        (n, n ^ 1) for n in range(2400)
    ]


def test_injected_anomalies_score_highest(spark):
    normal_payments = [
        make_payment(vendor="Hill Dairy", category="Milk", program=name)
        for name in ("Oak", "Elm")
    ] * 30
    normal_payments += [
        make_payment(vendor="Page Books", program=name)
        for name in ("Oak", "Elm", "Ash")
    ] * 30
    anomalies = [
        make_payment(voucher="vendor", vendor="HILL DAIRY"),
        make_payment(
            voucher="category", vendor="Hill Dairy", category="Milk", program="Ash"
        ),
        make_payment(voucher="timing", vendor="Page Books", month_num=13),
        make_payment(1000, voucher="amount", vendor="Page Books"),
    ]
    schools = [make_building(i, name) for i, name in enumerate(["Oak", "Elm", "Ash"])]
    flagged_df = anomaly_scores(
        books(spark, normal_payments + anomalies, schools)
    ).where("anomaly_score > 3")
    assert rows_of(flagged_df, "voucher", "main_reason") == sorted(
        (row["voucher"],) * 2 for row in anomalies
    )


def test_one_time_vendor_has_highest_anomaly_score(spark):
    payments = [make_payment(vendor="Page Books")] * 500 + [
        make_payment(vendor="PAGE BOOKS"),
        make_payment(vendor="Nobody"),
    ]
    flagged_df = anomaly_scores(
        books(spark, payments, [make_building(1, "Oak")])
    ).where("anomaly_score > 0")
    assert (
        rows_of(flagged_df, "vendor", "main_reason") == [("Nobody", "vendor")]
        and flagged_df.first().anomaly_score > 8
    )


def make_monthly_payments(program, years, vendors):
    months = [
        {"year": year, "month_num": month} for year in years for month in range(1, 13)
    ]
    return [
        make_payment(program=program, vendor=vendor, **month)
        for month in months
        for vendor in [*vendors, "Everyone"]
    ]


def test_successor_is_inferred_from_inherited_vendors(spark):
    local_vendors = ["Baker", "Plumber", "Tutor", "Printer"]
    occasional_vendors = [f"Shop {i}" for i in range(20)]
    payments = make_monthly_payments(
        "Closed", [2012, 2013], [*local_vendors, "Coach"]
    ) + make_monthly_payments("Vanished", [2012], ["Own"])
    payments += make_monthly_payments("Heir", [2012, 2013], []) + make_monthly_payments(
        "Heir", [2014, 2015], local_vendors
    )
    payments += make_monthly_payments(
        "Neighbour", range(2012, 2016), ["Coach", *local_vendors[:2]]
    )
    payments += make_monthly_payments("Old name", [2012], []) + make_monthly_payments(
        "New name", range(2013, 2016), []
    )
    payments += make_monthly_payments(
        "Unrelated", [2013], occasional_vendors
    ) + make_monthly_payments("Neighbour", [2014], occasional_vendors[:2])
    other_schools = [f"School {i}" for i in range(20)]
    payments += [
        row
        for name in other_schools
        for row in make_monthly_payments(name, [2015], [f"{name} Supplies"])
    ]
    schools = [
        make_building(i, name)
        for i, name in enumerate(["Heir", "Neighbour", "New name", *other_schools], 1)
    ]
    dataset = books(
        spark,
        payments,
        schools,
        [*((row["entity"], row["entity_id"]) for row in schools), ("Old name", 3)],
    )

    successors_df = infer_successors(dataset)
    assert rows_of(
        successors_df,
        "program",
        "last_year",
        "successor_entity_id",
        "basis",
        "shared_vendors",
    ) == [
        ("Closed", 2013, 1, "vendors", 4),
        ("Old name", 2012, 3, "crosswalk", None),
        ("Unrelated", 2013, None, None, None),
        ("Vanished", 2012, None, None, None),
    ]
    # The successor made 4 of the period's 46 first-time vendor payments, to 4 of the closed program's 6 vendors.
    # Its payment count rose from 12 to 60; the expected increase is 0.6 of the closed program's 72. There are 23 schools.
    volume_log_odds = 1.5 * math.tanh(43.2 * (48 - 43.2 / 2) / (72 + 43.2) / 1.5)
    odds = (1 + 1.5 / (1 - math.exp(-4 / 46))) ** 4 * 0.4**6 * math.exp(volume_log_odds)
    # Twenty schools each made 2 first-time payments, one to the common vendor, and had no payments the year before.
    competing_odds = (
        20
        * (1 + 1.5 / (1 - math.exp(-20 * 2 / 46)))
        * 0.4**6
        * math.exp(1.5 * math.tanh(-43.2 / 2 / 1.5))
    )
    successor = successors_df.where("basis = 'vendors'").first()
    assert (successor.vendor_share, successor.probability) == pytest.approx(
        (4 / 6, odds / (odds + competing_odds + 23)), abs=1e-6
    )
    for min_probability, programs in {
        0.95: [("Closed",), ("Heir",)],
        0.999: [("Heir",)],
    }.items():
        extended_dataset = replace(
            dataset,
            crosswalk=extend_crosswalk(
                dataset.crosswalk, successors_df, min_probability
            ),
        )
        assert (
            rows_of(
                extended_dataset.payments()
                .where("entity_id = 1")
                .select("program")
                .distinct()
            )
            == programs
        )


def test_successor_is_inferred_from_vendors_with_many_new_customers(spark):
    popular_vendors = [f"Chain {n}" for n in range(6)]
    schools = [make_building(n, f"School {n}") for n in range(1801)]
    payments = [
        row
        for row in make_monthly_payments("Closed", [2013], [*popular_vendors, "Lapsed"])
        if row["vendor"] != "Everyone"
    ]
    payments += [
        make_payment(program="School 0", vendor=vendor) for vendor in popular_vendors
    ]
    for n in range(1, 1801):
        vendors = [popular_vendors[n % 6], *(f"Firm {i}" for i in range(20))]
        payments += [
            make_payment(program=f"School {n}", vendor=vendor) for vendor in vendors
        ]
    successors_df = infer_successors(books(spark, payments, schools))
    assert rows_of(
        successors_df, "successor_entity_id", "shared_vendors", "vendor_share"
    ) == [(0, 6, 6 / 7)]


def test_tied_successors_split_probability_evenly(spark):
    local_vendors = [f"Shop {n}" for n in range(12)]
    schools = [make_building(n, f"School {n}") for n in range(100)]
    payments = make_monthly_payments("Closed", [2012, 2013], local_vendors)
    for n in range(100):
        vendors = local_vendors if n < 10 else [f"Firm {n} {i}" for i in range(12)]
        payments += [
            make_payment(program=f"School {n}", vendor=vendor) for vendor in vendors
        ]
    actual = rows_of(
        infer_successors(books(spark, payments, schools)),
        "successor_entity_id",
        "probability",
    )
    assert actual == [(0, pytest.approx(0.1, abs=0.001))]


def test_injected_successors_are_detected_only_when_dates_align(
    spark, data_dir, district
):
    contracts = district.with_ledger(read_table(spark, data_dir, "contract_ledger"))
    payment_counts_df = (
        contracts.payments()
        .where("year = 2017")
        .groupBy("entity_id")
        .agg(F.min("program"), F.count("*"))
    )
    target_schools = [row for row in rows_of(payment_counts_df) if row[2] < 10][:20]
    injected_payments = []
    for n, (_, program, _) in enumerate(target_schools):
        vendors = [
            f"Planted {n} {vendor_type}"
            for vendor_type in ("Buses", "Meals", "Music", "Paper")
        ]
        injected_payments += make_monthly_payments(
            f"Planted {n}", [2012 if n % 2 else 2014], vendors
        ) + make_monthly_payments(program, [2015], vendors[1:])
    successors_df = infer_successors(
        contracts.with_ledger(
            contracts.ledger.union(table(spark, "ledger", injected_payments))
        )
    )
    predictions = dict(rows_of(successors_df, "program", "successor_entity_id"))
    assert [predictions[f"Planted {n}"] for n in range(20)] == [
        None if n % 2 else school[0] for n, school in enumerate(target_schools)
    ]


def test_link_buildings_matches_renamed_or_moved_buildings_and_ignores_ids(spark):
    site = {
        "address": "1 Main St.",
        "latitude": 40.5,
        "longitude": -100.25,
        "entity_type": "Public",
        "band": "K-5",
    }
    other_site = {**site, "address": "9 Hill Rd", "latitude": 41.0}
    roster = [
        make_building(1, "Oak High*", 100, **site),
        make_building(2, "Elm", 400, **site),
        make_building(3, "Ash", None),
    ]
    edition = {
        1: make_building(9, "OAK High School", 104, **other_site),
        2: make_building(
            1, "Birch", 390, **{**site, "address": "1 main st", "longitude": 100.25}
        ),
        3: make_building(8, "Ash", 50, **other_site),
        None: make_building(
            2, "Pine", 100, **{**site, "entity_type": "Charter", "band": "9-12"}
        ),
    }
    edition_df = table(
        spark, "entities", [*edition.values(), make_building(3, None, None)]
    )
    linked_df = link_buildings(edition_df, table(spark, "entities", roster))
    expected = {row["entity"]: entity_id for entity_id, row in edition.items()}
    assert dict(rows_of(linked_df, "entity", "linked_entity_id")) == {
        **expected,
        None: None,
    }


def test_link_buildings_ranks_near_duplicates_by_score_then_closest_headcount(spark):
    site = {"address": "1 Main St.", "entity_type": "Public", "band": "K-5"}
    other_site = {**site, "address": "9 Hill Rd"}
    roster = [
        make_building(n, f"Twin {n}", headcount, **site)
        for n, headcount in enumerate([92, 100, 106, 106, 112], 1)
    ]
    roster += [
        make_building(6, "Elm", 50, **{**other_site, "band": "9-12"}),
        make_building(7, "Ash", 50, **{**other_site, "band": None}),
    ]
    expected = {101: 2, 103: 2, 105: 3, 106: 3, 120: 5, None: 1, 50: 7}
    edition = [
        make_building(
            0, "Renamed", headcount, **(other_site if headcount == 50 else site)
        )
        for headcount in expected
    ]
    linked_df = link_buildings(
        table(spark, "entities", edition), table(spark, "entities", roster)
    )
    assert dict(rows_of(linked_df, "headcount", "linked_entity_id")) == expected


def test_sketches_stay_within_error_bounds_when_cardinality_exceeds_capacity(spark):
    vendor = F.expr(
        "case when id % 3 = 0 then 'hot' when id % 200 = 1 or id % 300 = 2 then 'warm' else string(id) end"
    )
    ledger_df = (
        spark.range(300_000)
        .select(vendor, F.lit("Parks"), F.lit(2015))
        .toDF("vendor", "dept_name", "year")
    )
    exact_counts = dict(
        ledger_df.groupBy("vendor").count().where("count > 1").collect()
    )
    assert dict(
        rows_of(find_frequent_vendors(ledger_df), "vendor", "row_estimate")
    ) == pytest.approx(exact_counts, abs=300)

    duplicated_sketches_df = build_vendor_sketches(ledger_df).unionByName(
        build_vendor_sketches(ledger_df)
    )
    estimates = [
        row.vendor_estimate
        for row in estimate_distinct_vendors(duplicated_sketches_df).collect()
    ]
    assert estimates == pytest.approx([ledger_df.distinct().count()] * 3, rel=0.05)
