"""Tests for the CLI on a small set of raw files. One line is deliberately truncated to test rejection."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from spendlens import cli
from spendlens.jobs.publication import LAYOUTS
from spendlens.sources.versions import VersionedFolder
from tests.awkward_tables import write_tables
from tests.builders import (
    LEDGER_HEADER,
    make_building,
    make_export_line,
    make_payment,
    make_roster_line,
    rows_of,
    table,
)

RAW_FILES = {
    "ledger/a.csv": [
        LEDGER_HEADER,
        make_export_line("$12.50", vendor="Acme, Inc.", dept_name="Schools"),
        "cut,short",
    ],
    "ledger/b.csv": [
        LEDGER_HEADER,
        make_export_line("1", dept_name="Schools"),
        make_export_line("1", dept_name="Schools", program="Oak Admin"),
    ],
    "roster/r.csv": [
        make_roster_line(9, "Header"),
        make_roster_line(1, "Old name"),
        make_roster_line(1, "Oak High*", 0),
    ],
    "aliases.csv": ["alias,entity_id", "Oak,1", "Oak Admin,1"],
}
REPORTS_COMMAND = "reports --ledger {0}/ledger --roster {0}/roster --crosswalk {0}/aliases.csv --output {0}/out"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces ``{0}`` with the raw data directory and returns captured stdout."""
    for name, lines in RAW_FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())

    def run_command(command: str) -> str:
        cli.main([arg.format(tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def read_report_outputs(stdout: str) -> dict[str, str]:
    report_paths = dict(line.split("\t") for line in stdout.splitlines())
    return {
        name: next(Path(path).glob("part-*")).read_text()
        for name, path in report_paths.items()
    }


def test_builds_verified_reports_and_charts_from_raw_files(spark, run, tmp_path):
    reports = read_report_outputs(
        run(f"{REPORTS_COMMAND} --department Schools --block Admin --single-file")
    )
    assert list(reports) == list(LAYOUTS)
    assert (
        reports["years"]
        == "entity_id,entity,year,total\n1,Oak High School,2015,13.50\n"
    )
    expected_metrics = {
        "headcount": 0,
        "total": 13.5,
        "per_head": None,
        "per_payment": 7,
        "per_year": 14,
    }
    assert json.loads(reports["avg"]) == {
        "entity_id": 1,
        "entity": "Oak High School",
        **expected_metrics,
    }

    quarantined_df = spark.read.parquet(
        VersionedFolder(spark, tmp_path / "out/quarantine").current().path
    )
    assert rows_of(quarantined_df, "file_name", "line_no", "reason") == [
        ("a.csv", 3, "short")
    ]
    assert run("stale {0}/out/years") == ""
    assert (
        next(Path(run("current {0}/out/years").strip()).glob("part-*")).read_text()
        == reports["years"]
    )
    assert run("verify --reports {0}/out") == "The reports agree\n"
    assert [
        line.split()[0] for line in run("charts --reports {0}/out").splitlines()
    ] == ["cats", "history"]


def test_ids_by_position_resolves_crosswalk_ids_in_name_order(run):
    reports = read_report_outputs(
        run(f"{REPORTS_COMMAND} --department Schools --ids-by-position --single-file")
    )
    assert reports["years"].splitlines()[1] == "1,Old name,2015,14.50"


@pytest.mark.parametrize(
    "line", [f"{REPORTS_COMMAND} --strict", "load --ledger {0}/ledger --output {0}/out"]
)
def test_strict_runs_fail_before_writing(run, tmp_path, line):
    with pytest.raises(ValueError, match="a.csv line 3"):
        run(line)
    assert not (tmp_path / "out").exists()


def test_load_profile_and_preview_raw_files(run):
    assert (
        run("load --ledger {0}/ledger --output {0}/out --lenient")
        == "3 lines loaded, 1 rejected\n"
    )
    profile = run("profile --ledger {0}/ledger --department Schools")
    assert "Oak Admin" in profile and profile.endswith("1 lines rejected\n")
    preview = run("preview --roster {0}/roster --rows 1")
    assert (
        "Old name" in preview and "Oak High" not in preview and "Header" not in preview
    )


def test_query_and_stream_commands_read_data_directory(spark, run, tmp_path):
    tables = {
        "ledger": [make_payment(7)],
        "entities": [make_building(1, "Oak")],
        "crosswalk": [("Oak", 1)],
    }
    write_tables(str(tmp_path), tables)
    assert "yearly_totals" in run("list")
    run("query yearly_totals --data {0} --output {0}/years --format json")
    assert rows_of(spark.read.json(str(tmp_path / "years")), "entity", "total") == [
        ("Oak", 7.0)
    ]
    for filter_option in ("--department Parks", "--block Oa"):
        assert "Oak" not in run(f"query program_totals --data {{0}} {filter_option}")

    table(spark, "ledger", [make_payment(9)]).write.parquet(str(tmp_path / "inbox"))
    assert "9.00" in run(
        "stream monthly --inbox {0}/inbox --data {0} --output {0}/live"
    )


def test_builds_comparison_and_site_from_raw_files(spark, run, tmp_path):
    (tmp_path / "roster/s.csv").write_text(
        f"header\n{make_roster_line(1, 'Oak', 2)}\n{make_roster_line(2, 'Elm', 1)}"
    )
    (tmp_path / "aliases.csv").write_text("alias,entity_id\nOak,1\nOak Admin,2")
    run(f"{REPORTS_COMMAND} --department Schools")
    run("compare --reports {0}/out --school Elm --with Oak --output {0}/answer")
    assert rows_of(
        spark.read.parquet(str(tmp_path / "answer")),
        "measure",
        "year",
        "left_value",
        "right_value",
    ) == [
        ("headcount", None, 1, 2),
        ("history", 2015, 1, 13.5),
        ("per_head", None, 1, 7),
        ("per_year", None, 1, 14),
    ]
    single_school_output = run(
        "compare --reports {0}/out --school Oak --open-year 2015"
    )
    assert "14.0" in single_school_output and "history" not in single_school_output

    run("site --reports {0}/out --output {0}/site")
    output_lines = run(
        "site --reports {0}/out --output {0}/site --single-file"
    ).splitlines()
    summary, feed, manifest = map(
        json.loads, read_report_outputs("\n".join(output_lines[:3])).values()
    )
    assert [(row["display_name"], row["per_year_label"]) for row in feed] == [
        ("Elm", "$1"),
        ("Oak", "$14"),
    ]
    assert [row["total"] for row in summary] == [13.5, 1] and manifest[1][
        "file_name"
    ] == "Elm.png"


def test_skips_headers_of_same_named_files_in_different_directories(run, tmp_path):
    for year, name in ((2015, "Oak"), (2016, "Elm")):
        for dataset, line in (
            ("ledgers", make_export_line(year=year)),
            ("rosters", make_roster_line("", name)),
        ):
            (tmp_path / f"{dataset}/{year}").mkdir(parents=True)
            (tmp_path / f"{dataset}/{year}/export.csv").write_text(
                f"{make_roster_line(9, 'Header')}\n{line}\n"
            )
    assert (
        run("load --ledger {0}/ledgers/* --output {0}/typed")
        == "2 lines loaded, 0 rejected\n"
    )
    assert "Header" not in run("preview --roster {0}/rosters")
    command = REPORTS_COMMAND.replace("/ledger", "/ledgers").replace(
        "/roster", "/rosters"
    )
    years = read_report_outputs(
        run(f"{command} --strict --ids-by-position --single-file")
    )["years"]
    assert sorted(years.splitlines()[1:]) == ["1,Oak,2015,10.00", "1,Oak,2016,10.00"]


@pytest.mark.parametrize(
    ("line", "copies"),
    [
        ("load --ledger {0}/big --output {0}/out --lenient", 1),
        ("profile --ledger {0}/big", 0),
        ("preview --roster {0}/big", 0),
    ],
)
def test_raw_input_is_written_at_most_once(
    spark, run, tmp_path, monkeypatch, line, copies
):
    (tmp_path / "big").mkdir()
    (tmp_path / "big/a.csv").write_text(
        "\n".join(
            [LEDGER_HEADER, *[make_export_line(), make_roster_line(1, "Oak")] * 200]
        )
    )
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    run(line)
    assert sum(row_count >= 200 for row_count in row_counts) == copies
