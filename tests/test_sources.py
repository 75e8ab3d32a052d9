"""Test file round trips and the resilience of stored tables to interrupted writes."""

from __future__ import annotations

import gzip
import json
import os
import shutil
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendlens.plans import sizing
from spendlens.plans.scratch import materialize
from spendlens.schemas import TEXT_LINES_SCHEMA
from spendlens.session import temporarily
from spendlens.sources import report_files, stored_tables
from spendlens.sources.stored_tables import AppendTable, KeyedTable
from spendlens.sources.text_files import read_lines, write_lines
from spendlens.sources.versions import VersionedFolder
from tests.builders import executed_plan, frame, is_shuffled, rows_of

SPARK_ERRORS = (PySparkException, Py4JJavaError)
SCHEMA = "id int, text string, money decimal(38,2), last string"
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "a,b",
    "a\nb",
    "a\rb",
    "a\r\nb",
    "a\\",
    "#x",
    "a\0b",
    "[é😀",
    "null",
]


@pytest.fixture(scope="module")
def tricky(spark):
    amount = Decimal("12345678901234567890.01")
    return spark.createDataFrame(
        [
            (n, text, amount if n else None, text)
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ],
        SCHEMA,
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_values(spark, tricky, tmp_path, single_file):
    report_files.write_csv(tricky, str(tmp_path / "out"), single_file)
    assert rows_of(
        report_files.read_csv(spark, str(tmp_path / "out"), SCHEMA)
    ) == rows_of(tricky)
    assert not single_file or len(list(tmp_path.glob("out/*.csv"))) == 1


def test_read_csv_rejects_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "report.csv").write_text("b,a\n1,2\n")
    with pytest.raises(SPARK_ERRORS):
        report_files.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_json_lines_and_arrays_round_trip_and_preserve_nulls(spark, tricky, tmp_path):
    report_files.write_json_lines(tricky, str(tmp_path / "lines"))
    report_files.write_json_arrays(
        tricky, str(tmp_path / "arrays"), ["id"], rows_per_file=10
    )
    for json_format in ("lines", "arrays"):
        assert rows_of(
            report_files.read_json(spark, str(tmp_path / json_format), SCHEMA)
        ) == rows_of(tricky)

    pages = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("arrays/part-*"))
    ]
    lines = [
        json.loads(line)
        for path in tmp_path.glob("lines/part-*")
        for line in path.read_text().splitlines()
    ]
    assert [[row["id"] for row in page] for page in pages] == [
        list(range(10)),
        list(range(10, len(EDGE_CASE_STRINGS))),
    ]
    assert (
        pages[0][0] == {"id": 0, "text": None, "money": None, "last": None}
        and pages[0][0] in lines
    )


def test_read_json_accepts_mixed_formats_and_rejects_truncated_files(spark, tmp_path):
    (tmp_path / "an array.json").write_text('\n [{"id": 1},\n{"id": 2}]')
    (tmp_path / "lines.json").write_text('{"id": 3}\n{"id": 4}\n')
    assert rows_of(report_files.read_json(spark, str(tmp_path), "id int")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    (tmp_path / "cut.json").write_text('{"id": 5}\n{"id"')
    with pytest.raises(SPARK_ERRORS, match="cut.json"):
        report_files.read_json(spark, str(tmp_path), "id int").collect()


def test_lines_are_numbered_per_file_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    files = {
        "big a+b%.csv": [f"line {number}" * (number % 3) for number in range(300)],
        "dos.csv": ["h", "", "x"],
        "z.csv.gz": ["h", "y"],
    }
    for name, lines in files.items():
        content = "".join(
            line + ("\r\n" if name == "dos.csv" else "\n") for line in lines
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert rows_of(read_lines(session, str(tmp_path))) == expected


def test_large_export_is_written_as_multiple_parts_and_preserves_line_numbers(
    large_scale_spark, tmp_path
):
    lines = [("big.csv", line_no, f"line {line_no}") for line_no in range(1, 400)] + [
        ("gapped.csv", 3, "third")
    ]
    write_lines(
        large_scale_spark.createDataFrame(lines, TEXT_LINES_SCHEMA),
        str(tmp_path / "out"),
    )
    assert len(list(tmp_path.glob("out/*big.csv/part-*"))) > 1
    blank_lines = [("gapped.csv", 1, ""), ("gapped.csv", 2, "")]
    assert rows_of(read_lines(large_scale_spark, str(tmp_path / "out"))) == sorted(
        lines + blank_lines
    )


@pytest.mark.parametrize(
    ("pattern", "names"),
    [
        ("", ["town=a b/x.csv", "town=c/x.csv"]),
        ("/*", ["town=a b/x.csv", "town=c/x.csv"]),
        ("/town=c/*.csv", ["x.csv"]),
        ("/town=c/x.csv", ["x.csv"]),
    ],
)
def test_file_names_are_relative_to_input_directory(spark, tmp_path, pattern, names):
    for partition_dir in ("town=a b", "town=c"):
        (tmp_path / partition_dir).mkdir()
        (tmp_path / partition_dir / "x.csv").write_text("header\nrow\n")
    expected = [(name, *line) for name in names for line in ((1, "header"), (2, "row"))]
    assert rows_of(read_lines(spark, f"{tmp_path}{pattern}")) == expected


def test_read_lines_raises_when_input_splits_change(spark, tmp_path):
    session = spark.newSession()
    (tmp_path / "x.csv").write_text("a line\n" * 100)
    lines_df = read_lines(session, str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    with pytest.raises(SPARK_ERRORS, match="changed while"):
        lines_df.collect()


def test_edge_case_export_names_round_trip(spark, tmp_path):
    lines = [
        ("", 1, "a"),
        ("007", 1, "a"),
        ("7", 1, "b"),
        ("_x/y", 1, "c"),
        ("é😀", 1, "d"),
    ]
    write_lines(spark.createDataFrame(lines, TEXT_LINES_SCHEMA), str(tmp_path / "out"))
    assert rows_of(read_lines(spark, str(tmp_path / "out"))) == lines


def test_interrupted_write_is_not_published(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publishing(tag="run-1") as committed_path:
        spark.range(1).write.parquet(committed_path)
    with pytest.raises(InterruptedError), folder.publishing(
        tag="run-2"
    ) as aborted_path:
        spark.range(2).write.parquet(aborted_path)
        raise InterruptedError
    assert (
        folder.current().path == committed_path
        and folder.has("run-1")
        and not folder.has("run-2")
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(RuntimeError), folder.publishing(tag="slow"), folder.publishing(
        tag="fast"
    ):
        pass
    assert [version.tag for version in folder.versions()] == ["fast"]


def test_tag_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError), VersionedFolder(spark, tmp_path).publishing(
        tag="../elsewhere"
    ):
        pass


def test_append_is_idempotent_per_batch_tag(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint")
    assert rows_of(table.read()) == []
    for tag in ("first", "second", "second"):
        table.append(spark.range(1), tag)
    assert rows_of(table.read()) == [(0,), (0,)]


def test_upserts_replace_all_rows_for_a_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "key string, value int").coalesce(1)

    monkeypatch.setattr(stored_tables, "MAX_PENDING_CHANGES", 2)
    table = KeyedTable(
        tmp_path,
        ["key"],
        make_df(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), ("c", 5)),
    )
    table.upsert(make_df(("a", 10), ("d", 11)))
    table.upsert(
        make_df((None, 12), ("c", None), ("d", None)), remove_if=F.col("value").isNull()
    )
    table.upsert(make_df(("d", 13)))

    assert [version.kind for version in table.folder.versions()] == [
        "changes",
        "changes",
        "compacted",
        "changes",
    ]
    assert rows_of(table.read()) == [
        (None, 12),
        ("a", 10),
        ("b", 3),
        ("b", 3),
        ("d", 13),
    ]
    assert rows_of(table.read(as_of=1)) == [
        (None, 4),
        ("a", 10),
        ("b", 3),
        ("b", 3),
        ("c", 5),
        ("d", 11),
    ]
    assert rows_of(table.changes_since(1).rows) == [(None, 12), ("d", 13)]


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(tmp_path, ["id"], spark.range(0))
    table.replace(spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        table.upsert(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert rows_of(table.read()) == [(0,), (1,)]


def test_deleting_stale_paths_preserves_current_data_and_expires_history(
    spark, tmp_path
):
    table = KeyedTable(tmp_path, ["id"], spark.range(1))
    table.upsert(spark.range(1, 2))
    table.compact()
    table.upsert(spark.range(2, 3))
    (tmp_path / "notes.txt").write_text("not a version")

    marker_path, data_path = table.folder.stale_paths()
    os.remove(marker_path)
    shutil.rmtree(data_path)
    assert rows_of(table.read()) == [(0,), (1,), (2,)]
    assert table.changes_since(1) is None and rows_of(table.changes_since(2).rows) == [
        (2,)
    ]
    with pytest.raises(ValueError, match="no longer kept"):
        table.read(as_of=1)


def test_changes_merge_per_bucket_without_rewriting_base_files(
    large_scale_spark, tmp_path, monkeypatch
):
    def make_df(start, end, note):
        return large_scale_spark.range(start, end).select(
            "id", F.md5(F.concat("id", F.lit(note))).alias("note")
        )

    monkeypatch.setattr(stored_tables, "MAX_PENDING_CHANGES", 2)
    table = KeyedTable(tmp_path, ["id"], make_df(0, 0, ""), buckets=4)
    table.replace(make_df(0, 5000, "old"))
    base_file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/part-*")
    }
    table.upsert(make_df(4990, 5010, "new"))
    assert not is_shuffled(executed_plan(table.read_with_outcomes(since=1)), "_key")
    assert not is_shuffled(
        executed_plan(table.read(as_of=1, only=make_df(7, 9, ""))), "note"
    )

    for row_id in (1, 2):
        table.upsert(make_df(row_id, row_id + 1, "newer"), remove_if=F.col("id") == 1)
    assert [layer.kind for layer in table.folder.layers()] == [
        "full",
        "merged",
        "changes",
    ]
    assert (
        len(list(tmp_path.glob("*5-changes-*/part-*"))) == 1
        and table.read().count() == 5009
    )
    assert len(base_file_mtimes) == 4 and base_file_mtimes == {
        path: path.stat().st_mtime_ns for path in base_file_mtimes
    }

    # Corrupt the other buckets' files to verify bucket pruning: a single-key lookup must not open them.
    bucket_suffix = next(tmp_path.glob("*5-changes-*/part-*")).name.rpartition("_")[2]
    for path in base_file_mtimes:
        if not path.name.endswith(bucket_suffix):
            path.write_text("spoiled")
    reopened_table = KeyedTable(tmp_path, ["id"], make_df(0, 0, ""))
    assert rows_of(reopened_table.read(only=make_df(2, 3, ""))) == rows_of(
        make_df(2, 3, "newer")
    )


def test_read_with_outcomes_scans_base_once_without_sort_or_shuffle(
    large_scale_spark, tmp_path
):
    table = KeyedTable(tmp_path, ["id"], large_scale_spark.range(0), buckets=4)
    table.replace(large_scale_spark.range(100))
    table.upsert(large_scale_spark.range(90, 110))
    with temporarily(large_scale_spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(table.read_with_outcomes(since=1))
    assert sum("FileScan" in line and "0000000001-full-" in line for line in plan) == 1
    assert not any(" Sort " in line or " Exchange " in line for line in plan)


@pytest.mark.parametrize(
    "is_stored, sorted_scans", [(True, "true"), (True, "false"), (False, "true")]
)
def test_read_with_outcomes_handles_duplicate_null_and_deleted_keys(
    spark, tmp_path, is_stored, sorted_scans
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", sorted_scans)

    def make_df(*pairs):
        return frame(session, list(pairs), "key string, value int")

    initial_rows = [
        (None, 1),
        (None, 2),
        ("a", 3),
        ("a", 3),
        ("b", None),
        ("b", 4),
        ("b", 4),
        ("c", 5),
        ("c", 6),
    ]
    table = KeyedTable(tmp_path, ["key"], make_df(*initial_rows), buckets=2)
    if is_stored:
        table.replace(table.initial)
    base_version = table.version()
    unchanged_rows = [(*row, "kept") for row in initial_rows]
    assert rows_of(table.read_with_outcomes(base_version)) == unchanged_rows
    table.upsert(make_df())
    assert rows_of(table.read_with_outcomes(base_version)) == unchanged_rows

    table.upsert(
        make_df((None, 7), ("a", None), ("c", 0), ("d", None), ("e", 0)),
        remove_if=F.col("value") == 0,
    )
    for since_version in (base_version, base_version + 1):
        assert rows_of(table.read_with_outcomes(since_version)) == [
            (None, 7, "replaced"),
            ("a", None, "replaced"),
            ("b", None, "kept"),
            ("b", 4, "kept"),
            ("b", 4, "kept"),
            ("d", None, "inserted"),
        ]
    assert (
        session.conf.get("spark.sql.legacy.bucketedTableScan.outputOrdering")
        == sorted_scans
    )


def test_read_with_outcomes_handles_multiple_files_per_bucket(spark, tmp_path):
    table = KeyedTable(tmp_path, ["id"], spark.range(0), buckets=2)
    with temporarily(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        table.replace(spark.range(20).union(spark.range(20)))
        table.upsert(spark.range(10, 30))
    counts_df = table.read_with_outcomes(since=1).groupBy("outcome").count()
    assert rows_of(counts_df) == [("inserted", 10), ("kept", 20), ("replaced", 10)]


def test_bucket_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sizing, "PARQUET_BYTES_PER_TASK", 8000)
    df = materialize(spark.range(3000 * cores).select(F.xxhash64("id").alias("id")))
    table = KeyedTable(tmp_path, ["id"], df)
    table.replace(df)
    assert len(list(tmp_path.glob("*/part-*"))) >= 3 * cores
    assert rows_of(table.read()) == rows_of(df)


def test_appended_batches_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_PENDING_CHANGES", 2)
    table = AppendTable(
        spark, tmp_path, "id bigint, parity int", partition_by=["parity"]
    )
    for batch_id in (0, 1, 2, 0, 3):
        table.append(
            spark.range(batch_id, batch_id + 1).withColumn("parity", F.col("id") % 2),
            f"batch{batch_id}",
        )
    assert len(table.folder.layers()) == 2 and rows_of(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
