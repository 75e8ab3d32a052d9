"""Run the spending jobs and the ready-made queries from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.jobs import chart_series, loading, raw_files, verification
from spendlens.jobs.comparison import look_up_schools
from spendlens.jobs.publication import LAYOUTS, Publication
from spendlens.jobs.site import JSON_EXPORTS, publish_site
from spendlens.operators.attribution import (
    SCHOOLS_SCOPE,
    SCOPE_CONFIG_KEY,
    Books,
    Scope,
)
from spendlens.operators.trends import OPEN_YEAR
from spendlens.plans import scratch
from spendlens.queries.catalog import all_queries
from spendlens.schemas import TABLE_SCHEMAS
from spendlens.session import build_session, size_shuffles, temporarily
from spendlens.sources.report_files import write_csv, write_json_lines
from spendlens.sources.stored_tables import empty_table
from spendlens.sources.tables import read_table
from spendlens.sources.text_files import read_lines
from spendlens.sources.versions import VersionedFolder
from spendlens.streaming import ledger, schools
from spendlens.streaming.replay import read_parquet_stream

WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "parquet": lambda rows, path: rows.write.parquet(path),
    "csv": write_csv,
    "json": write_json_lines,
}
LEDGER_STREAMS = {
    "ingest": ledger.LedgerIngest,
    "latest": ledger.LatestLines,
    "weekly": ledger.WeeklySpend,
}
SCHOOL_STREAMS = {
    "monthly": schools.MonthlyTotals,
    "summary": schools.EntitySummary,
    "unmatched": schools.UnmatchedPrograms,
    "alerts": schools.SpendAlerts,
}


def reports(spark: SparkSession, args: Namespace) -> None:
    """Turn raw ledger and roster files into the cleaned roster and all spending reports."""
    publication = raw_files.run_spending_reports(
        spark,
        args.ledger,
        args.roster,
        args.crosswalk,
        args.output,
        department=args.department,
        blocked_terms=args.block,
        run_id=args.run_id,
        strict=args.strict,
        ids_by_position=args.ids_by_position,
        single_file=args.single_file,
    )
    _print_output_paths(publication, list(LAYOUTS))


def verify(spark: SparkSession, args: Namespace) -> None:
    """Read published reports back, and fail if they disagree for any entity."""
    reconciled = verification.reconcile_reports(Publication(spark, args.reports))
    disagreeing = scratch.materialize(reconciled.where(~F.col("agrees")))
    if not disagreeing.isEmpty():
        disagreeing.show(truncate=False)
        raise SystemExit(f"The reports disagree for {disagreeing.count()} entities")
    print("The reports agree")


def charts(spark: SparkSession, args: Namespace) -> None:
    """Write every school's two chart series beside the published reports."""
    publication = Publication(spark, args.reports)
    chart_series.export_series(publication)
    _print_output_paths(publication, chart_series.SERIES)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Show the figures, history and category profile of one or two schools from the published reports."""
    if args.requests:
        requests = spark.read.schema(TABLE_SCHEMAS["entity_pairs"]).parquet(
            args.requests
        )
    else:
        requests = (args.school, args.other) if args.other else args.school
    answers = look_up_schools(spark, args.reports, requests, args.open_year)
    _write_or_show(
        (
            answers
            if args.output
            else answers.orderBy("pair_id", F.desc("measure"), "year", "category")
        ),
        args,
    )


def site(spark: SparkSession, args: Namespace) -> None:
    """Publish all that the comparison page loads, and count the schools that it cannot show in full."""
    schools = publish_site(spark, args.reports, args.output, args.single_file)
    _print_output_paths(
        Publication(spark, args.output), [*JSON_EXPORTS, *chart_series.SERIES]
    )
    for status, count in sorted(
        schools.where(F.col("status") != "ok").groupBy("status").count().collect()
    ):
        logging.warning("%d schools have the status %s", count, status)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load raw ledger files into a typed table."""
    typed, rejected = loading.load_exports(
        read_lines(spark, args.ledger), args.output, strict=not args.lenient
    )
    print(f"{typed.count()} lines loaded, {rejected.count()} rejected")


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile raw ledger files by program, period and size of amount."""
    sections, rejected = raw_files.profile_exports(spark, args.ledger, args.department)
    _write_or_show(sections.orderBy("section", "sort_pos"), args)
    print(f"{rejected} lines rejected")


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows that load from raw roster files."""
    _write_or_show(raw_files.preview_roster(spark, args.roster, args.rows), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    with temporarily(
        spark,
        {SCOPE_CONFIG_KEY: Scope(args.department, tuple(args.block)).as_setting()},
    ):
        _write_or_show(all_queries()[args.name](spark, args.data), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored result current from the Parquet files that arrive in a folder."""
    if args.name in LEDGER_STREAMS:
        job = LEDGER_STREAMS[args.name](spark, args.output)
    elif args.data is None:
        raise SystemExit(f"The {args.name} stream needs --data")
    else:
        crosswalk, entities = (
            read_table(spark, args.data, name) for name in ("crosswalk", "entities")
        )
        scope = Scope(args.department, tuple(args.block))
        books = Books(
            empty_table(spark, TABLE_SCHEMAS["ledger"]), crosswalk, entities, scope
        )
        job = SCHOOL_STREAMS[args.name](books, args.output)
    schema = TABLE_SCHEMAS["ledger_lines" if args.name == "ingest" else "ledger"]
    job.start(
        read_parquet_stream(spark, args.inbox, schema), args.interval
    ).awaitTermination()
    job.read().show(truncate=False)


def current(spark: SparkSession, args: Namespace) -> None:
    """Print the folder that holds a report's current files, for tools that do not know of versions."""
    print(VersionedFolder(spark, args.folder).current().path)


def stale(spark: SparkSession, args: Namespace) -> None:
    """List what a report's or table's folder no longer needs, for your own clean-up."""
    for path in VersionedFolder(spark, args.folder).stale_paths():
        print(path)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        WRITERS[args.format](rows, args.output)
    else:
        rows.show(args.rows, truncate=False)


def _print_output_paths(publication: Publication, names: Sequence[str]) -> None:
    for name in names:
        print(f"{name}\t{publication.folder(name).current().path}")


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="spendlens", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    options = {
        "ledger": {"required": True, "help": "folder of raw ledger exports"},
        "roster": {"required": True, "help": "folder of raw roster exports"},
        "crosswalk": {
            "required": True,
            "help": "Parquet or .csv table of alias and entity_id",
        },
        "reports": {"required": True, "help": "output folder of the reports command"},
        "inbox": {"required": True, "help": "folder in which Parquet files arrive"},
        "output": {"required": True, "help": "folder to publish in"},
        "department": {
            "default": SCHOOLS_SCOPE.department,
            "help": "exact name of the school department",
        },
        "block": {
            "nargs": "*",
            "default": SCHOOLS_SCOPE.blocked_terms,
            "help": "terms that mark a central office",
        },
        "run-id": {"help": "name of this run; repeat it to finish a stopped one"},
        "single-file": {
            "action": "store_true",
            "help": "write each report as one file",
        },
        "strict": {
            "action": "store_true",
            "help": "fail on a bad line instead of quarantining it",
        },
        "ids-by-position": {
            "action": "store_true",
            "help": "number a roster without ids from 0 in name order",
        },
        "lenient": {
            "action": "store_true",
            "help": "quarantine bad lines instead of failing",
        },
        "interval": {
            "help": "keep running with a batch per interval, such as '5 minutes'"
        },
    }

    def add(
        run: Callable[[SparkSession, Namespace], None],
        *names: str,
        shows_rows: bool = False,
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in names:
            command.add_argument(f"--{name}", **options[name])
        if shows_rows:
            command.add_argument(
                "--rows", type=int, default=10, help="how many rows to show"
            )
            command.add_argument(
                "--output", help="write the result to this new folder instead"
            )
            command.add_argument("--format", choices=WRITERS, default="parquet")
        return command

    switches = ["strict", "ids-by-position", "single-file"]
    add(
        reports,
        "ledger",
        "roster",
        "crosswalk",
        "output",
        "department",
        "block",
        "run-id",
        *switches,
    )
    add(verify, "reports")
    add(charts, "reports")
    add(site, "reports", "output", "single-file")
    command = add(compare, "reports", shows_rows=True)
    command.set_defaults(rows=200)
    asked = command.add_mutually_exclusive_group(required=True)
    asked.add_argument("--school", help="a display name")
    asked.add_argument(
        "--requests", help="Parquet table of pair_id, left_name and right_name"
    )
    command.add_argument(
        "--with", dest="other", help="the display name of a second school"
    )
    command.add_argument(
        "--open-year",
        type=int,
        default=OPEN_YEAR,
        help="first year to leave out of the history",
    )
    add(current).add_argument("folder")
    add(stale).add_argument("folder")
    add(load, "ledger", "output", "lenient")
    add(profile, "ledger", "department", shows_rows=True).set_defaults(rows=200)
    add(preview, "roster", shows_rows=True)
    command = add(query, "department", "block", shows_rows=True)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    command.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    command = add(stream, "inbox", "output", "department", "block", "interval")
    command.add_argument("name", choices=[*LEDGER_STREAMS, *SCHOOL_STREAMS])
    command.add_argument("--data", help="folder with the crosswalk and entities tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:<29}{inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    inputs = [
        getattr(args, option, None)
        for option in ("ledger", "roster", "reports", "inbox", "data")
    ]
    if any(inputs):
        size_shuffles(spark, next(filter(None, inputs)))
    with scratch.tidied(spark):
        args.run(spark, args)
