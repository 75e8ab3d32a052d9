"""Helpers for building small test tables. All names, addresses and payments in the tests are fictional."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens import Books
from spendlens.schemas import (
    LEDGER_FIELDS,
    ROSTER_FIELDS,
    TABLE_SCHEMAS,
    TEXT_LINES_SCHEMA,
)

LEDGER_HEADER = ",".join(LEDGER_FIELDS)


def make_payment(amount: str | int = "10.00", **fields: object) -> dict[str, object]:
    """Build a valid ledger row for the program ``Oak``, with ``fields`` overriding the defaults."""
    return {
        "voucher": "V1",
        "voucher_line": 1,
        "distribution_line": 1,
        "entered": "2015-03-05",
        "month_num": 3,
        "fiscal_month": 9,
        "month_name": "March",
        "year": 2015,
        "fiscal_year": 2015,
        "vendor": "Acme",
        "account": 52,
        "category": "Books",
        "dept": "101",
        "dept_name": "Education",
        "program": "Oak",
        "amount": Decimal(amount),
        "loaded_at": datetime(2015, 3, 6),
        **fields,
    }


def make_export_line(amount: str = "$10.00", **fields: object) -> str:
    """Format a ``make_payment`` row as a CSV line of a ledger export, without adding quotes."""
    row = {**make_payment(**fields), "amount": amount}
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in LEDGER_FIELDS
    )


def make_building(
    entity_id: int, entity: str, headcount: int | None = 10, **fields: object
) -> dict[str, object]:
    """Build a roster row. The remaining attributes are null unless set in ``fields``."""
    return {
        **dict.fromkeys(ROSTER_FIELDS),
        "entity_id": entity_id,
        "entity": entity,
        "headcount": headcount,
        **fields,
    }


def make_roster_line(
    entity_id: object,
    entity: str,
    headcount: object = 10,
    width: int = 34,
    **optional_fields: str,
) -> str:
    """Build a CSV line of a roster export with ``width`` fields."""
    fields = ["x"] * 34
    fields[0], fields[2], fields[26] = str(entity_id), entity, str(headcount)
    for name, position in {
        "address": 5,
        "latitude": 7,
        "longitude": 8,
        "entity_type": 9,
        "band": 10,
    }.items():
        fields[position] = optional_fields.get(name, "")
    return ",".join(fields[:width])


def make_arrow_table(rows: list, ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries, using a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    """Build a DataFrame via Arrow. Unlike one created from a list, it is scanned without starting Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return frame(spark, rows, TABLE_SCHEMAS[name]).coalesce(2)


def make_lines_df(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Build a DataFrame of numbered text lines, prepending the ledger header to each file."""
    numbered_lines = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate([LEDGER_HEADER, *lines], 1)
    ]
    return frame(spark, numbered_lines, TEXT_LINES_SCHEMA).coalesce(2)


def books(
    spark: SparkSession,
    payments: list[dict],
    buildings: list[dict],
    aliases: list | None = None,
) -> Books:
    """Build a ``Books`` instance. If ``aliases`` is omitted, each building's name is used as its alias."""
    if aliases is None:
        aliases = [(row["entity"], row["entity_id"]) for row in buildings]
    ledger_df = table(spark, "ledger", payments)
    entities_df = table(spark, "entities", buildings)
    return Books(ledger_df, table(spark, "crosswalk", aliases), entities_df)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def executed_plan(df: DataFrame) -> list[str]:
    """Run the query and return its final physical plan, one operator per line."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
        .splitlines()
    )


def is_shuffled(plan: list[str], scanned_column: str) -> bool:
    """Return whether there is a shuffle downstream of any file scan that reads ``scanned_column``."""

    def get_depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    scan_indices = [
        index
        for index, line in enumerate(plan)
        if "FileScan" in line and f"{scanned_column}#" in line
    ]
    assert scan_indices
    ancestors = []
    for index in scan_indices:
        depth = get_depth(plan[index])
        for line in reversed(plan[:index]):
            if get_depth(line) < depth:
                depth = get_depth(line)
                ancestors.append(line)
    return any(" Exchange " in line for line in ancestors)
