"""Publish and read reports, each stored in its own folder under a common root."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.operators import ratios, reports
from spendlens.operators.attribution import Books, roll_up
from spendlens.operators.roster import add_roster_ordinals
from spendlens.plans.concurrency import run_concurrently, map_concurrently
from spendlens.plans.scratch import materialize, tidied
from spendlens.schemas import MONEY, MONEY_TOTAL, ROSTER_FIELDS, to_ddl
from spendlens.session import bounded_tasks
from spendlens.sources.report_files import (
    read_csv,
    read_json,
    write_csv,
    write_json_lines,
)
from spendlens.sources.versions import VersionedFolder

# Called with a report's name and the path of its files before they are published; raising aborts the publish.
ValidationHook = Callable[[str, str], None]


@dataclass(frozen=True)
class ReportLayout:
    """A report's schema, file format and additive money column, if it has one."""

    schema: str
    file_format: str = "csv"
    money: str | None = "total"


_ENTITY = "entity_id bigint, entity string"

LAYOUTS = {
    "schools": ReportLayout(
        to_ddl({"entity_id": "bigint", "ordinal": "bigint", **ROSTER_FIELDS}),
        money=None,
    ),
    "years": ReportLayout(f"{_ENTITY}, year int, total {MONEY_TOTAL}"),
    "months": ReportLayout(f"{_ENTITY}, year int, month_num int, total {MONEY_TOTAL}"),
    "avg": ReportLayout(
        f"{_ENTITY}, headcount int, total {MONEY_TOTAL}, per_head bigint, per_payment bigint, per_year bigint",
        "json",
    ),
    "simple": ReportLayout(
        f"{_ENTITY}, category string, year int, month_num int, amount {MONEY}",
        money="amount",
    ),
    "descs": ReportLayout(f"{_ENTITY}, category string, total {MONEY_TOTAL}"),
    "normalized": ReportLayout(f"{_ENTITY}, category string, ratio double", money=None),
}


class Publication:
    """Writes and reads the reports named in :data:`LAYOUTS` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, single_file: bool = False):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.single_file = single_file

    def folder(self, name: str) -> VersionedFolder:
        """Return the report's versioned folder."""
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def write(
        self,
        name: str,
        rows: DataFrame,
        run_id: str | None = None,
        inspect: ValidationHook | None = None,
    ) -> None:
        """Atomically publish ``rows`` as the report's new version. Readers never see a partial write."""
        layout = LAYOUTS[name]
        write_files = write_json_lines if layout.file_format == "json" else write_csv
        with self.folder(name).publishing(tag=run_id) as path:
            write_files(
                rows.select(*StructType.fromDDL(layout.schema).names),
                path,
                self.single_file,
            )
            if inspect is not None:
                inspect(name, path)

    def read(self, name: str) -> DataFrame:
        """Read the report's current version with its declared schema."""
        layout = LAYOUTS[name]
        path = self.folder(name).current().path
        if layout.file_format == "json":
            return read_json(self.spark, path, layout.schema, arrays=False)
        return read_csv(self.spark, path, layout.schema)

    def unfinished(
        self, run_id: str | None, names: Iterable[str] = LAYOUTS
    ) -> list[str]:
        """Return the reports in ``names`` that the run has not yet published, or all of them if ``run_id`` is None."""
        return [
            name
            for name in names
            if run_id is None or not self.folder(name).has(run_id)
        ]

    def publish(
        self,
        books: Books,
        names: Iterable[str] = LAYOUTS,
        run_id: str | None = None,
        inspect: ValidationHook | None = None,
    ) -> list[str]:
        """Compute and publish the named reports concurrently, and return the names of those written.

        Reports already published under ``run_id`` are skipped, so calling again with the
        same id resumes an interrupted run. Without an id every report is replaced.
        """
        pending = self.unfinished(run_id, names)
        with tidied(self.spark):
            builders = _report_builders(books, pending)
            map_concurrently(
                self.spark,
                lambda name: self.write(name, builders[name](), run_id, inspect),
                pending,
            )
        return pending


def _report_builders(
    books: Books, pending: list[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report. Aggregates shared by pending reports are computed only once."""

    def materialize_if(is_reused: bool, df: DataFrame) -> DataFrame:
        return materialize(df) if is_reused else df

    period_reports = {"years", "months", "avg"}.intersection(pending)
    period_cols = ["year", "month_num"] if "months" in pending else ["year"]
    # Monthly totals have too many rows to share a scan: the larger shuffles would outweigh the savings.
    if (
        period_reports
        and "months" not in pending
        and {"descs", "normalized"}.intersection(pending)
    ):
        by_period, by_category = _spend_by_year_and_by_category(books)
    else:
        by_period, by_category = run_concurrently(
            books.ledger.sparkSession,
            lambda: materialize_if(
                len(period_reports) > 1, _aggregate_spend(books, *period_cols)
            ),
            lambda: materialize_if(
                "normalized" in pending, _aggregate_spend(books, "category")
            ),
        )
    by_year = by_period
    if "months" in pending:
        by_year = materialize_if(
            {"years", "avg"} <= period_reports,
            roll_up(by_period, *reports.ENTITY_COLUMNS, "headcount", "year"),
        )
    return {
        "schools": lambda: add_roster_ordinals(books.entities),
        "years": lambda: by_year,
        "months": lambda: by_period,
        "avg": lambda: reports.summarize(by_year),
        "simple": lambda: reports.simple_entries(books),
        "descs": lambda: by_category,
        "normalized": lambda: ratios.normalize(by_category),
    }


def _aggregate_spend(books: Books, *grain: str) -> DataFrame:
    return books.spend(*grain).select(
        *reports.ENTITY_COLUMNS, "headcount", *grain, "payments", "total"
    )


def _spend_by_year_and_by_category(books: Books) -> tuple[DataFrame, DataFrame]:
    """Aggregate spend by year and by category in a single scan.

    As with grouping sets, each row counts once per grouping, with the other grouping's column set to null.
    """
    is_yearly = F.col("is_yearly")
    exploded_df = books.ledger.withColumn(
        "is_yearly", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "year": F.when(is_yearly, F.col("year")),
            "category": F.when(~is_yearly, F.col("category")),
        }
    )
    with bounded_tasks(books.ledger, growth=2):
        totals_df = materialize(
            _aggregate_spend(
                books.with_ledger(exploded_df), "is_yearly", "year", "category"
            )
        )
    return totals_df.where(is_yearly).drop("is_yearly", "category"), totals_df.where(
        ~is_yearly
    ).drop("is_yearly", "year")
