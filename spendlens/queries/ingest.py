"""Queries that load raw ledger and roster lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.money import parse_amount
from spendlens.jobs import loading, raw_files
from spendlens.operators import ingest
from spendlens.operators.attribution import Scope
from spendlens.plans.scratch import new_scratch_path
from spendlens.queries.common import (
    LEDGER_LINES_SQL,
    ROSTER_LINES_SQL,
    restore_text_files,
    format_output,
    publish_from_raw_files,
    sql_books,
    sql_rounded,
    sql_split,
)
from spendlens.schemas import LINE_POSITION_COLUMNS
from spendlens.sources.tables import read_table
from spendlens.sources.text_files import read_lines


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of ledger exports as numbered lines, skipping each file's header."""
    return ingest.drop_headers(
        read_lines(spark, restore_text_files(spark, data_dir, "ledger_lines"))
    )


SCAN_LINES_SQL = "SELECT file_name, line_no, line FROM ledger_lines WHERE line_no <> 1"


def ingest_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ragged ledger and roster lines into fields, preserving quoted commas and tolerating stray quotes."""
    ledger, roster = (
        read_table(spark, data_dir, f"{source}_lines").withColumn(
            "source", F.lit(source)
        )
        for source in ("ledger", "roster")
    )
    return ingest.split_lines(ledger.unionByName(roster)).select(
        "source",
        *LINE_POSITION_COLUMNS,
        F.size("fields").alias("field_count"),
        F.array_join("fields", "|").alias("fields"),
    )


INGEST_DELIMITED_SQL = f"""
SELECT source, file_name, line_no, len(f)::INT AS field_count, array_to_string(f, '|') AS fields
FROM (SELECT 'ledger' AS source, * FROM ({sql_split("ledger_lines")})
      UNION ALL SELECT 'roster', * FROM ({sql_split("roster_lines")}))"""


def ingest_repair_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger lines repaired by merging extra fields back into the vendor name."""
    repaired_lines = ingest.validate_ledger_lines(
        read_table(spark, data_dir, "ledger_lines")
    ).where(F.col("repaired"))
    return repaired_lines.select(
        *LINE_POSITION_COLUMNS,
        "field_count",
        "vendor",
        "category",
        "dept_name",
        "program",
    )


INGEST_REPAIR_OVERFLOW_SQL = f"""
WITH {LEDGER_LINES_SQL}
SELECT file_name, line_no, len(f)::INT AS field_count, vendor, category, dept_name, program
FROM typed_lines WHERE repaired"""


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger line's raw amount text and parsed value, which is null if parsing fails."""
    amount_text = F.col("amount")
    lines = ingest.extract_ledger_fields(read_table(spark, data_dir, "ledger_lines"))
    return format_output(
        lines.select(
            *LINE_POSITION_COLUMNS,
            amount_text.alias("amount_text"),
            parse_amount(amount_text).alias("amount"),
        )
    )


PARSE_AMOUNTS_SQL = f"""
WITH {LEDGER_LINES_SQL}
SELECT file_name, line_no, if(len(f) >= 16, f[-1], NULL) AS amount_text,
       if(len(f) >= 16, amount, NULL)::DOUBLE AS amount
FROM typed_lines"""


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger exports in non-strict mode into a stored table with 16 typed columns."""
    lines = read_table(spark, data_dir, "ledger_lines")
    ledger, _ = loading.load_exports(
        lines, new_scratch_path(spark, "load"), strict=False
    )
    return format_output(ledger)


INGEST_LEDGER_SQL = (
    f"WITH {LEDGER_LINES_SQL} SELECT * REPLACE (amount::DOUBLE AS amount) FROM loaded"
)


def quarantine_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid ledger lines with their rejection reasons so they can be corrected."""
    validated_lines = ingest.validate_ledger_lines(
        read_table(spark, data_dir, "ledger_lines")
    )
    return loading.quarantine(
        ingest.rejected(validated_lines), new_scratch_path(spark, "quarantine")
    )


QUARANTINE_LEDGER_LINES_SQL = f"""
WITH {LEDGER_LINES_SQL}
SELECT file_name, line_no, line, len(f)::INT AS field_count, reason, bad_column
FROM judged_lines WHERE reason IS NOT NULL"""


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and control totals for each ledger export before it is loaded."""
    return format_output(
        ingest.audit_export_files(read_table(spark, data_dir, "ledger_lines"))
    )


EXPORT_FILE_AUDIT_SQL = f"""
WITH {LEDGER_LINES_SQL},
marked AS (
    SELECT *, voucher IS NOT NULL AND row_number() OVER (
        PARTITION BY voucher, voucher_line, distribution_line ORDER BY file_name DESC, line_no DESC) > 1 AS restated
    FROM loaded)
SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines, count(amount) AS accepted,
       count(*) FILTER (line_no <> 1 AND amount IS NULL) AS rejected, count(*) FILTER (marked.repaired) AS repaired,
       count(*) FILTER (restated) AS superseded, coalesce(sum(amount), 0)::DOUBLE AS total,
       min(year) AS first_year, max(year) AS last_year
FROM ledger_lines LEFT JOIN marked USING (file_name, line_no) GROUP BY file_name"""


def filter_min_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep roster lines with at least the minimum number of fields for a building record."""
    return ingest.filter_by_min_fields(
        read_table(spark, data_dir, "roster_lines")
    ).drop("fields")


FILTER_MIN_FIELDS_SQL = (
    f"WITH {ROSTER_LINES_SQL} SELECT file_name, line_no, line FROM wide_lines"
)


def ingest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entity ID and seven typed columns from the raw roster, dropping lines with too few fields."""
    return ingest.load_roster(read_table(spark, data_dir, "roster_lines"))


INGEST_ENTITIES_SQL = f"WITH {ROSTER_LINES_SQL} SELECT * FROM loaded_roster"


def preview_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten rows loaded from the raw roster files."""
    return raw_files.preview_roster(
        spark, restore_text_files(spark, data_dir, "roster_lines")
    )


PREVIEW_ENTITIES_SQL = f"""
WITH {ROSTER_LINES_SQL}
SELECT (row_number() OVER (ORDER BY file_name, line_no))::INT AS sort_pos, *
FROM loaded_roster QUALIFY sort_pos <= 10"""


def ledger_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw ledger files: program totals, rows per period, amount magnitudes, and zero and small payments."""
    exports_dir = restore_text_files(spark, data_dir, "ledger_lines")
    profile, _ = raw_files.profile_exports(
        spark, exports_dir, Scope.of(spark).department
    )
    return profile


LEDGER_PROFILE_JOB_SQL = f"""
WITH {LEDGER_LINES_SQL},
department AS (SELECT * FROM loaded WHERE dept_name = 'Education'),
sections AS (
    SELECT 'program' AS section, program, count(*) AS payments, {sql_rounded("sum(amount)")} AS total
    FROM department GROUP BY program
    UNION ALL BY NAME SELECT 'period' AS section, month_num, year, count(*) AS payments FROM loaded GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'magnitude' AS section, sign(amount)::INT AS amount_sign,
           if(amount > 0, len(list_filter(range(-1, 16), lambda e: amount >= (10 ** e)::DECIMAL(18,2))) - 2, NULL)::INT
               AS magnitude,
           count(*) AS payments
    FROM department GROUP BY amount_sign, magnitude
    UNION ALL BY NAME SELECT 'entries' AS section, count(*) AS payments FROM department
    UNION ALL BY NAME SELECT 'zero' AS section, count(*) AS payments FROM department WHERE amount = 0
    UNION ALL BY NAME SELECT 'small' AS section, count(*) AS payments FROM department WHERE amount > 0 AND amount < 1)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY program NULLS FIRST, month_num, year, amount_sign, magnitude)
           AS sort_pos,
       program, month_num, year, amount_sign, magnitude, payments, total
FROM sections"""


def spending_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports from the raw ledger and roster files and return the published summary."""
    return format_output(publish_from_raw_files(spark, data_dir).read("avg"))


SPENDING_REPORTS_JOB_SQL = f"""
WITH {LEDGER_LINES_SQL}, {ROSTER_LINES_SQL}, {sql_books("loaded", "edition")}
SELECT * REPLACE (total::DOUBLE AS total) FROM summary"""
