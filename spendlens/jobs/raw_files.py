"""Jobs that read folders of raw ledger and roster exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.jobs.loading import quarantine
from spendlens.jobs.publication import Publication
from spendlens.operators import ingest
from spendlens.operators.attribution import SCHOOLS_SCOPE, Books, Scope
from spendlens.operators.profiling import ledger_profile
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.scratch import materialize, self_tidying, tidied
from spendlens.schemas import TABLE_SCHEMAS
from spendlens.sources.report_files import read_csv
from spendlens.sources.text_files import read_lines

logger = logging.getLogger(__name__)

REPORTED_COLUMNS = ["dept_name", "program", "category", "year", "month_num", "amount"]


def run_spending_reports(
    spark: SparkSession,
    ledger_path: str,
    roster_path: str,
    crosswalk_path: str,
    output_path: str,
    department: str = SCHOOLS_SCOPE.department,
    blocked_terms: Sequence[str] = SCHOOLS_SCOPE.blocked_terms,
    *,
    run_id: str | None = None,
    strict: bool = False,
    ids_by_position: bool = False,
    single_file: bool = False,
) -> Publication:
    """Process raw exports into the cleaned roster, all six spending reports and a quarantine under ``output_path``.

    Args:
        crosswalk_path: A table of ``alias`` and ``entity_id``: Parquet, or CSV if the path ends in ``.csv``.
        run_id: Run identifier. Reuse it to resume an interrupted run without recomputing published reports.
        strict: Fail on an invalid ledger line instead of quarantining it.
        ids_by_position: For a roster without ids, use each building's 0-based position in name order as its id.
        single_file: Write each report as one file.
    """
    publication = Publication(spark, output_path, single_file)
    if not publication.unfinished(run_id):
        return publication
    with tidied(spark):
        validated_df, entities = run_concurrently(
            spark,
            lambda: _validate_exports(spark, ledger_path),
            lambda: _load_entities(spark, roster_path, ids_by_position),
        )
        if strict:
            ingest.require_all_accepted(validated_df)
        quarantine(ingest.rejected(validated_df), f"{publication.root}/quarantine")

        scope = Scope(department, tuple(blocked_terms))
        ledger = validated_df.where(F.col("reason").isNull()).select(*REPORTED_COLUMNS)
        books = Books(ledger, _read_crosswalk(spark, crosswalk_path), entities, scope)
        publication.publish(books, run_id=run_id)
    return publication


def profile_exports(
    spark: SparkSession, path: str, department: str = SCHOOLS_SCOPE.department
) -> tuple[DataFrame, int]:
    """Return the profile of the valid lines under ``path`` and the number of rejected lines."""
    profile_df = _build_profile(spark, path, department)
    rejected_count = profile_df.where(F.col("section") == "rejected").first().payments
    logger.log(
        logging.WARNING if rejected_count else logging.INFO,
        "%d rejected lines left out of the profile",
        rejected_count,
    )
    return profile_df.where(F.col("section") != "rejected"), rejected_count


def preview_roster(spark: SparkSession, path: str, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` parsed rows of the roster exports under ``path``."""
    return ingest.preview(ingest.load_roster(read_lines(spark, path)), num_rows)


def _read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv(spark, path, TABLE_SCHEMAS["crosswalk"], multi_line=False)
    return spark.read.schema(TABLE_SCHEMAS["crosswalk"]).parquet(path)


def _load_entities(spark: SparkSession, path: str, ids_by_position: bool) -> DataFrame:
    parsed_df = ingest.load_roster(read_lines(spark, path))
    return materialize(
        ingest.assign_positional_ids(parsed_df)
        if ids_by_position
        else ingest.get_latest_entities(parsed_df)
    )


def _validate_exports(spark: SparkSession, path: str) -> DataFrame:
    return materialize(
        ingest.select_storage_columns(
            ingest.validate_ledger_lines(read_lines(spark, path)), REPORTED_COLUMNS
        )
    )


@self_tidying
def _build_profile(spark: SparkSession, path: str, department: str) -> DataFrame:
    validated_df = ingest.validate_ledger_lines(read_lines(spark, path))
    return ledger_profile(
        validated_df, Scope(department), is_rejected=F.col("reason").isNotNull()
    )
