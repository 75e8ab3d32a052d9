"""End-to-end tests for batch jobs, including interruptions and reruns. The corrupted lines are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendlens import cli
from spendlens.jobs import chart_series, loading, merges, refresh, verification
from spendlens.jobs.publication import LAYOUTS, Publication
from spendlens.operators.reports import yearly_totals
from spendlens.sources.versions import VersionedFolder
from tests.builders import (
    books,
    make_building,
    make_export_line,
    make_payment,
    make_roster_line,
    rows_of,
    table,
    make_lines_df,
)


def read_current_version(spark, folder):
    return spark.read.parquet(VersionedFolder(spark, folder).current().path)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def six_schools(spark):
    buildings = [make_building(i, f'School "{i}", A/B') for i in range(6)]
    return books(
        spark,
        [
            make_payment(row["entity_id"] + 1, program=row["entity"])
            for row in buildings
        ],
        buildings,
    )


def test_roster_is_written_in_ordinal_order_across_files(large_scale_spark, tmp_path):
    buildings = [make_building(i, f"School {i * 37 % 100}") for i in range(100)]
    Publication(large_scale_spark, tmp_path).publish(
        books(large_scale_spark, [], buildings), ["schools"]
    )
    part_files = sorted(tmp_path.glob("schools/*/part-*"))
    ordinals = [
        int(row["ordinal"])
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1 and ordinals == list(range(100))


def test_load_exports_is_strict_by_default(spark, tmp_path):
    lines_df = make_lines_df(
        spark,
        a=[
            make_export_line("$12.50", vendor="Acme, Inc."),
            make_export_line(year="20x0"),
        ],
    )
    with pytest.raises(ValueError, match=r"a line 3 \(bad_integer\)"):
        loading.load_exports(lines_df, tmp_path)
    assert not get_file_mtimes(tmp_path)

    parsed_df, rejected_df = loading.load_exports(lines_df, tmp_path, strict=False)
    assert rows_of(parsed_df, "vendor", "dept_name", "program", "amount") == [
        ("Acme, Inc.", "Education", "Oak", 12.5)
    ]
    assert dict(parsed_df.dtypes)["amount"] == "decimal(18,2)"
    assert rows_of(rejected_df, "line_no", "bad_column") == [(3, "year")]
    assert loading.load_exports(lines_df.where("line_no < 3"), tmp_path)[0].count() == 1


def test_interrupted_publish_resumes_without_rewriting_completed_reports(
    spark, six_schools, tmp_path
):
    def simulate_partial_write(name, path):
        if name in ("months", "simple"):
            Path(path, "part-99999.csv").write_text("half a ro")
            raise InterruptedError

    store = Publication(spark, tmp_path)
    with pytest.raises(InterruptedError):
        store.publish(six_schools, run_id="monday", inspect=simulate_partial_write)
    mtimes_before = get_file_mtimes(tmp_path)

    assert store.publish(six_schools, run_id="monday") == ["months", "simple"]
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    expected = sorted(
        (name, 6, 6, 21 if layout.money else None) for name, layout in LAYOUTS.items()
    )
    assert rows_of(verification.compute_report_metrics(store)) == expected

    assert store.publish(six_schools, run_id="monday") == []
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_reconciliation_flags_changed_renamed_and_missing_entities(
    spark, six_schools, tmp_path
):
    store = Publication(spark, tmp_path)
    store.publish(six_schools, verification.RECONCILED_REPORTS)
    changes = {
        "total": F.expr("total + if(entity_id = 0, 0.01, 0)"),
        "entity": F.expr(
            "case entity_id when 1 then entity || ' ' when 2 then null else entity end"
        ),
        "entity_id": F.expr("if(entity_id = 3, 99, entity_id)"),
    }
    store.write("years", store.read("years").withColumns(changes))
    reconciled = rows_of(
        verification.reconcile_reports(store), "entity_id", "year_rows", "agrees"
    )
    mismatches = [
        (0, 1, False),
        (1, 1, False),
        (2, 1, False),
        (3, 0, False),
        (99, 1, False),
    ]
    assert reconciled == sorted([*mismatches, (4, 1, True), (5, 1, True)])
    with pytest.raises(SystemExit, match="5 entities"):
        cli.main(["verify", "--reports", str(tmp_path)])


def test_chart_series_are_read_by_entity_and_overwritten_on_rerun(
    spark, six_schools, tmp_path
):
    store = Publication(spark, tmp_path)
    store.publish(six_schools, ["normalized", "years"])
    chart_series.export_series(store)
    store.write("normalized", store.read("normalized").where("entity_id > 0"))
    chart_series.export_series(store)
    assert rows_of(chart_series.read_series(store, entity_id=0)) == []
    assert rows_of(chart_series.read_series(store, entity_id=1)) == [
        (1, 'School "1", A B', "cats", "Books", None, 2 / 3.5),
        (1, 'School "1", A B', "history", None, 2015, 2.0),
    ]


def test_merge_exports_is_idempotent(spark, tmp_path):
    payments = [
        make_payment(1, voucher="01"),
        make_payment(2, voucher="01"),
        make_payment(3, voucher="1"),
        make_payment(3, voucher="1"),
    ]
    ledger = merges.open_ledger_table(
        tmp_path / "ledger", table(spark, "ledger", payments)
    )
    lines_df = make_lines_df(
        spark,
        a=[
            make_export_line("4", voucher="02"),
            make_export_line("5", voucher="01"),
            make_export_line(voucher=None),
            "",
        ],
        b=[make_export_line("6", voucher="01")],
    )
    first_merge_df = merges.merge_exports(ledger, lines_df, tmp_path / "quarantine")
    expected_outcomes = [
        ("01", 6, "replaced"),
        ("02", 4, "inserted"),
        ("1", 3, "kept"),
        ("1", 3, "kept"),
    ]
    assert rows_of(first_merge_df, "voucher", "amount", "outcome") == expected_outcomes
    assert rows_of(read_current_version(spark, tmp_path / "quarantine"), "reason") == [
        ("blank",),
        ("no_voucher",),
    ]
    second_merge_df = merges.merge_exports(ledger, lines_df, tmp_path / "quarantine")
    assert (
        rows_of(second_merge_df.drop("outcome"))
        == rows_of(first_merge_df.drop("outcome"))
        == rows_of(ledger.read())
    )


def test_incremental_refresh_matches_full_rebuild_after_interruptions_and_reruns(
    spark, tmp_path
):
    payments = [
        make_payment(5, voucher="moved", year=2014),
        make_payment(7, voucher="zeroed"),
        make_payment(9, voucher="left", year=2016),
    ]
    dataset = books(spark, payments, [make_building(1, "Oak"), make_building(2, "Elm")])
    ledger = merges.open_ledger_table(tmp_path / "ledger", dataset.ledger)
    report = refresh.open_yearly_report_table(spark, tmp_path / "years")
    refresh.refresh_yearly_report(report, ledger, dataset)

    # Skip the refresh after the first merge to simulate an interrupted job.
    first_batch_df = make_lines_df(
        spark, a=[make_export_line("5", voucher="moved", program="Elm")]
    )
    merges.merge_exports(ledger, first_batch_df, tmp_path / "q")
    second_batch_df = make_lines_df(
        spark,
        b=[
            make_export_line("0", voucher="zeroed"),
            make_export_line(voucher="left", dept_name="Parks"),
        ],
    )
    for _ in range(2):
        merges.merge_exports(ledger, second_batch_df, tmp_path / "q")
        refresh.refresh_yearly_report(report, ledger, dataset)
        refresh.refresh_yearly_report(report, ledger, dataset)
        assert rows_of(report.read(), "entity_id", "year", "total") == [
            (1, 2015, 0),
            (2, 2015, 5),
        ]
    assert rows_of(
        yearly_totals(dataset.with_ledger(ledger.read())).drop("entity")
    ) == [(1, 2015, 0), (2, 2015, 5)]


def test_merge_roster_edition_is_idempotent(spark, tmp_path):
    entities_df = table(spark, "entities", [make_building(i, "Oak") for i in (1, 2, 3)])
    roster = merges.open_roster_table(tmp_path / "roster", entities_df)
    edition = [
        make_roster_line(1, "Oak"),
        make_roster_line(2, "Oak", ""),
        make_roster_line(4, "Elm"),
        make_roster_line("?", "Ash"),
    ]
    lines_df = make_lines_df(spark, r=edition)
    first_merge_df = merges.merge_roster_edition(
        roster, lines_df, tmp_path / "quarantine"
    )
    expected_outcomes = [
        (1, 10, "unchanged"),
        (2, None, "updated"),
        (3, 10, "absent"),
        (4, 10, "inserted"),
    ]
    assert (
        rows_of(first_merge_df, "entity_id", "headcount", "outcome")
        == expected_outcomes
    )
    assert rows_of(read_current_version(spark, tmp_path / "quarantine"), "entity") == [
        ("Ash",)
    ]
    second_merge_df = merges.merge_roster_edition(
        roster, lines_df, tmp_path / "quarantine"
    )
    assert rows_of(second_merge_df, "outcome") == [("absent",)] + [("unchanged",)] * 3


def test_merge_alias_edits_quarantines_conflicts_and_is_idempotent(spark, tmp_path):
    early_ts = make_payment()["loaded_at"].replace(day=1)
    late_ts = make_payment()["loaded_at"]
    crosswalk = merges.open_crosswalk_table(
        tmp_path / "crosswalk", table(spark, "crosswalk", [("a", 1), ("b", 1)])
    )
    changes = [
        ("a", 2, "set", early_ts),
        ("a", 2, "set", late_ts),
        ("a", 2, "drop", late_ts),
        ("b", 9, "drop", early_ts),
    ]
    changes += [
        ("b", 9, "set", late_ts),
        ("c", 2, "set", late_ts),
        ("c", 1, "SET", late_ts),
        (None, 1, "set", late_ts),
    ]
    edits_df = table(
        spark,
        "alias_edits",
        [(edit_id, *change) for edit_id, change in enumerate(changes)],
    )
    entities_df = table(
        spark, "entities", [make_building(1, "Oak"), make_building(2, "Elm")]
    )
    for _ in range(2):
        merges.merge_alias_edits(
            crosswalk, edits_df, entities_df, tmp_path / "quarantine"
        )
        assert rows_of(crosswalk.read()) == [("a", 1), ("c", 2)]
    expected_reasons = [
        (1, "conflict"),
        (2, "conflict"),
        (4, "unknown_target"),
        (6, "unknown_kind"),
        (7, "no_alias"),
    ]
    assert (
        rows_of(
            read_current_version(spark, tmp_path / "quarantine"), "edit_id", "reason"
        )
        == expected_reasons
    )
