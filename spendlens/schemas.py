"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# The fields of a ledger export, in file order.
LEDGER_FIELDS = {
    "voucher": "string",
    "voucher_line": "int",
    "distribution_line": "int",
    "entered": "string",
    "month_num": "int",
    "fiscal_month": "int",
    "month_name": "string",
    "year": "int",
    "fiscal_year": "int",
    "vendor": "string",
    "account": "int",
    "category": "string",
    "dept": "string",
    "dept_name": "string",
    "program": "string",
    "amount": MONEY,
}

# The stored ledger also records each row's load timestamp.
LEDGER_COLUMNS = {**LEDGER_FIELDS, "loaded_at": "timestamp_ntz"}

ROSTER_FIELDS = {
    "entity_id": "bigint",
    "entity": "string",
    "address": "string",
    "latitude": "double",
    "longitude": "double",
    "headcount": "int",
    "entity_type": "string",
    "band": "string",
}

ROSTER_ATTRIBUTES = [name for name in ROSTER_FIELDS if name != "entity_id"]

# The business key of a ledger line, and the source position of a raw text line.
LINE_KEY_COLUMNS = ["voucher", "voucher_line", "distribution_line"]
LINE_POSITION_COLUMNS = ["file_name", "line_no"]


def to_ddl(fields: Mapping[str, str]) -> str:
    """Render a name-to-type mapping as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


TEXT_LINES_SCHEMA = "file_name string, line_no bigint, line string"

TABLE_SCHEMAS = {
    "ledger": to_ddl(LEDGER_COLUMNS),
    "contract_ledger": to_ddl(LEDGER_COLUMNS),
    "ledger_lines": TEXT_LINES_SCHEMA,
    "entities": to_ddl(ROSTER_FIELDS),
    "roster_lines": TEXT_LINES_SCHEMA,
    "crosswalk": "alias string, entity_id bigint",
    "alias_edits": "edit_id bigint, alias string, entity_id bigint, edit_kind string, edited_at timestamp_ntz",
    "entity_pairs": "pair_id bigint, left_name string, right_name string",
}
