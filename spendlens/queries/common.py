"""Shared helpers for the built-in queries, including output formatting and reference SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendlens.jobs.publication import Publication
from spendlens.jobs.raw_files import run_spending_reports
from spendlens.operators.attribution import Books, Scope
from spendlens.plans.concurrency import map_concurrently
from spendlens.plans.scratch import new_scratch_path, tidied
from spendlens.sources.tables import read_table, table_path
from spendlens.sources.text_files import write_lines


def format_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default) and cast decimals to doubles. Apply last to keep money arithmetic exact."""
    selected = df.select(*columns) if columns else df
    decimal_columns = [
        field.name
        for field in selected.schema
        if isinstance(field.dataType, DecimalType)
    ]
    return selected.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def publish_to_scratch(
    spark: SparkSession, data_dir: str, *report_names: str
) -> Publication:
    """Publish the named reports for ``data_dir`` to a new scratch path."""
    store = Publication(spark, new_scratch_path(spark, "reports"))
    store.publish(Books.open(spark, data_dir), report_names)
    return store


def restore_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore the original text exports from a table of archived lines and return their directory."""
    output_dir = new_scratch_path(spark, table)
    write_lines(read_table(spark, data_dir, table), output_dir)
    return output_dir


def publish_from_raw_files(spark: SparkSession, data_dir: str) -> Publication:
    """Run the main job on the ledger and roster exports in ``data_dir``, publishing to a new scratch path."""
    output_dir = new_scratch_path(spark, "reports")
    scope = Scope.of(spark)
    with tidied(spark):
        export_dirs = map_concurrently(
            spark,
            lambda table: restore_text_files(spark, data_dir, table),
            ["ledger_lines", "roster_lines"],
        )
        crosswalk_path = table_path(data_dir, "crosswalk")
        return run_spending_reports(
            spark,
            *export_dirs,
            crosswalk_path,
            output_dir,
            scope.department,
            scope.blocked_terms,
        )


def sql_rounded(amount: str, divisor: str = "1") -> str:
    """Return SQL that rounds a quotient to the nearest integer, with ties toward positive infinity."""
    numerator = f"(({amount} * 100)::HUGEINT + 50::HUGEINT * {divisor})"
    denominator = f"(100::HUGEINT * {divisor})"
    return f"CASE WHEN {divisor} > 0 THEN ({numerator} // {denominator} - ({numerator} % {denominator} < 0)::INT)::BIGINT END"


def sql_stripped(name: str) -> str:
    """Return SQL that removes asterisks and leading and trailing whitespace from a name."""
    return rf"regexp_replace(replace({name}, '*', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def sql_cleaned(name: str) -> str:
    """Return SQL that normalizes a roster name."""
    return rf"regexp_replace({sql_stripped(name)}, '(High|Middle|Elementary)$', '\1 School')"


def sql_displayed(name: str) -> str:
    """Return SQL that formats a name for display."""
    return f"regexp_replace({name}, '/', ' ')"


def sql_blocked(name: str) -> str:
    """Return a SQL predicate that checks whether a name contains a blocklisted central-office term."""
    return (
        f"coalesce(regexp_matches({name}, 'AcadSup|HQ|Superintendent|Officer'), false)"
    )


def sql_lowered(text: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def sql_signature(text: str) -> str:
    """Return SQL that keeps only ASCII letters and digits and lowercases the result."""
    return f"lower(regexp_replace({text}, '[^A-Za-z0-9]', '', 'g'))"


def sql_split(table: str) -> str:
    """Return SQL that splits a table's non-header CSV lines into the field list ``f``."""
    return f"""
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: if(regexp_full_match(x, '"(?:[^"]|"")*"'), replace(x[2:-2], '""', '"'), x)) AS f
    FROM {table} WHERE line_no <> 1"""


def sql_number(text: str, data_type: str = "INT", pattern: str = "[+-]?[0-9]+") -> str:
    """Return SQL that casts text to a number if it fully matches ``pattern``."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(ltrim({text}, '$') AS {data_type}) END"


def sql_books(ledger: str = "ledger", entities: str = "entities") -> str:
    """Return CTEs for the attributed payments and standard reports over the given ledger and roster tables."""
    return f"""
roster AS (SELECT * REPLACE ({sql_cleaned("entity")} AS entity) FROM {entities}),
scoped AS (SELECT * FROM {ledger} WHERE dept_name = 'Education' AND NOT {sql_blocked("program")}),
paid AS (
    SELECT scoped.*, roster.*
    FROM scoped JOIN crosswalk ON program = alias JOIN roster USING (entity_id)),
summary AS (
    SELECT entity_id, entity, headcount, sum(amount) AS total,
           {sql_rounded("sum(amount)", "headcount")} AS per_head,
           {sql_rounded("sum(amount)", "count(*)")} AS per_payment,
           {sql_rounded("sum(amount)", "count(DISTINCT year)")} AS per_year
    FROM paid GROUP BY entity_id, entity, headcount),
yearly AS (SELECT entity_id, entity, year, sum(amount) AS total FROM paid GROUP BY ALL),
monthly AS (SELECT entity_id, entity, year, month_num, sum(amount) AS total FROM paid GROUP BY ALL),
categories AS (SELECT entity_id, entity, category, sum(amount) AS total FROM paid GROUP BY ALL),
ratios AS (
    SELECT *, count(*) OVER peer AS peers,
           (total * count(*) OVER peer)::DOUBLE / nullif(sum(total) OVER peer, 0)::DOUBLE AS ratio
    FROM categories WINDOW peer AS (PARTITION BY category)),
normalized AS (
    SELECT entity_id, entity, category, ratio FROM ratios
    QUALIFY peers > 5 AND max(ratio) OVER (PARTITION BY category) <= 10)"""


BOOKS_SQL = sql_books()

ENTRY_DATE_SQL = """CASE WHEN regexp_full_match(entered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND entered >= '0001'
                     THEN try_cast(entered AS DATE) END"""

_AMOUNT_PATTERN = "[$]?[+-]?[0-9]{1,16}([.][0-9]{1,2})?"
_DEGREES_PATTERN = "[+-]?[0-9]+([.][0-9]+)?"

LEDGER_LINES_SQL = f"""
typed_lines AS (
    SELECT file_name, line_no, nullif(f[1], '') AS voucher,
           {sql_number("f[2]")} AS voucher_line, {sql_number("f[3]")} AS distribution_line,
           nullif(f[4], '') AS entered, {sql_number("f[5]")} AS month_num, {sql_number("f[6]")} AS fiscal_month,
           nullif(f[7], '') AS month_name, {sql_number("f[8]")} AS year, {sql_number("f[9]")} AS fiscal_year,
           nullif(array_to_string(f[10:-7], ','), '') AS vendor, {sql_number("f[-6]")} AS account,
           nullif(f[-5], '') AS category, nullif(f[-4], '') AS dept, nullif(f[-3], '') AS dept_name,
           nullif(f[-2], '') AS program, {sql_number("f[-1]", "DECIMAL(18,2)", _AMOUNT_PATTERN)} AS amount,
           len(f) > 16 AS repaired, line, f
    FROM ({sql_split("ledger_lines")})),
judged_lines AS (
    SELECT *,
           CASE WHEN len(f) < 16 THEN NULL
                WHEN voucher_line IS NULL THEN 'voucher_line'
                WHEN distribution_line IS NULL THEN 'distribution_line'
                WHEN month_num IS NULL THEN 'month_num'
                WHEN fiscal_month IS NULL THEN 'fiscal_month'
                WHEN year IS NULL THEN 'year'
                WHEN fiscal_year IS NULL THEN 'fiscal_year'
                WHEN account IS NULL THEN 'account'
                WHEN amount IS NULL THEN 'amount' END AS bad_column,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(f) < 16 THEN 'short'
                WHEN bad_column = 'amount' THEN 'bad_amount'
                WHEN bad_column IS NOT NULL THEN 'bad_integer' END AS reason
    FROM typed_lines),
loaded AS (SELECT * EXCLUDE (line, f, bad_column, reason) FROM judged_lines WHERE reason IS NULL)"""

ROSTER_LINES_SQL = f"""
wide_lines AS (
    SELECT * FROM ({sql_split("roster_lines")}) WHERE len(list_filter(f[31:], lambda x: x <> '')) > 0),
loaded_roster AS (
    SELECT file_name, line_no, {sql_number("f[1]", "BIGINT")} AS entity_id,
           nullif(f[3], '') AS entity, nullif(f[6], '') AS address,
           {sql_number("f[8]", "DOUBLE", _DEGREES_PATTERN)} AS latitude,
           {sql_number("f[9]", "DOUBLE", _DEGREES_PATTERN)} AS longitude,
           {sql_number("f[27]")} AS headcount, nullif(f[10], '') AS entity_type, nullif(f[11], '') AS band
    FROM wide_lines),
edition AS (
    SELECT * EXCLUDE (file_name, line_no) FROM loaded_roster WHERE entity_id IS NOT NULL AND entity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY file_name DESC, line_no DESC) = 1)"""
