"""Parse tables of raw CSV lines (``file_name``, ``line_no``, ``line``) into typed ledger and roster rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.delimited import (
    merge_extra_fields,
    has_min_fields,
    parse_field,
    split_fields,
)
from spendlens.functions.money import or_zero, parse_amount, sum_if
from spendlens.functions.names import clean_name
from spendlens.plans.ordering import top_n, get_latest_rows, add_row_numbers
from spendlens.plans.projection import with_columns_once
from spendlens.plans.scratch import materialize
from spendlens.plans.sizing import spread
from spendlens.schemas import (
    LEDGER_FIELDS,
    LINE_KEY_COLUMNS,
    LINE_POSITION_COLUMNS,
    MONEY,
    ROSTER_FIELDS,
)

# Zero-based positions of the fields loaded from the wide roster export.
ROSTER_POSITIONS = {
    "entity_id": 0,
    "entity": 2,
    "address": 5,
    "latitude": 7,
    "longitude": 8,
    "entity_type": 9,
    "band": 10,
    "headcount": 26,
}
ROSTER_MIN_FIELDS = 31

ACCEPTED_COLUMNS = [*LINE_POSITION_COLUMNS, *LEDGER_FIELDS, "repaired"]
REJECTED_COLUMNS = [
    *LINE_POSITION_COLUMNS,
    "line",
    "field_count",
    "reason",
    "bad_column",
]


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the header line of every file."""
    return lines.where(F.col("line_no") != 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and split each line into a ``fields`` array."""
    return drop_headers(lines).withColumn("fields", split_fields(F.col("line")))


def extract_ledger_fields(lines: DataFrame) -> DataFrame:
    """Return data lines with ``field_count`` and the 16 ledger fields as strings (null for short lines).

    Extra unquoted commas are assumed to be part of the vendor name.
    """
    names = list(LEDGER_FIELDS)
    aligned = split_lines(spread(lines)).select(
        *lines.columns,
        F.size("fields").alias("field_count"),
        merge_extra_fields(F.col("fields"), len(names), names.index("vendor")).alias(
            "fields"
        ),
    )
    return aligned.withColumns(
        {name: F.get("fields", position) for position, name in enumerate(names)}
    ).drop("fields")


def validate_ledger_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line and add a rejection ``reason``, null for valid lines. Supports streaming input."""
    parsed_columns = {
        name: (
            parse_amount(F.col(name))
            if data_type == MONEY
            else parse_field(F.col(name), data_type)
        )
        for name, data_type in LEDGER_FIELDS.items()
    }
    numeric_columns = [
        name for name, data_type in LEDGER_FIELDS.items() if data_type != "string"
    ]
    extra_fields = F.col("field_count") - len(LEDGER_FIELDS)
    bad_column = F.when(
        extra_fields >= 0,
        F.coalesce(*(F.when(F.col(name).isNull(), name) for name in numeric_columns)),
    )
    reason = (
        F.when(F.coalesce("line", F.lit("")) == "", "blank")
        .when(extra_fields < 0, "short")
        .when(F.col("bad_column") == "amount", "bad_amount")
        .when(F.col("bad_column").isNotNull(), "bad_integer")
    )
    parsed = with_columns_once(extract_ledger_fields(lines), parsed_columns)
    return parsed.withColumn("bad_column", bad_column).withColumns(
        {"reason": reason, "repaired": extra_fields > 0}
    )


def accepted(judged: DataFrame) -> DataFrame:
    """Return the typed rows that passed :func:`validate_ledger_lines`."""
    return judged.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(judged: DataFrame) -> DataFrame:
    """Return the raw lines that failed :func:`validate_ledger_lines`, with their rejection reasons."""
    return judged.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def select_storage_columns(
    judged: DataFrame, columns: Sequence[str] = tuple(ACCEPTED_COLUMNS)
) -> DataFrame:
    """Select ``columns`` and rejection details from validated lines, keeping raw text only for rejected lines."""
    projected = judged.select(*dict.fromkeys([*columns, *REJECTED_COLUMNS]))
    return projected.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def require_all_accepted(judged: DataFrame) -> None:
    """Raise a ``ValueError`` identifying the first rejected line, if any."""
    bad_row = rejected(judged).orderBy(*LINE_POSITION_COLUMNS).first()
    if bad_row is not None:
        raise ValueError(
            f"Cannot load {bad_row.file_name} line {bad_row.line_no} ({bad_row.reason}): {bad_row.line!r}"
        )


def audit_export_files(lines: DataFrame) -> DataFrame:
    """Compute control counts and totals per export file, including the number of superseded lines."""
    is_valid = F.col("reason").isNull()
    validated = materialize(
        validate_ledger_lines(lines).select(
            "file_name", *LINE_KEY_COLUMNS, "year", "amount", "repaired", "reason"
        )
    )
    is_valid_with_key = is_valid & F.col("voucher").isNotNull()
    controls = validated.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if(is_valid).alias("accepted"),
        F.count_if(~is_valid).alias("rejected"),
        F.count_if(is_valid & F.col("repaired")).alias("repaired"),
        F.count_if(is_valid_with_key).alias("superseded"),
        sum_if(is_valid, "amount").alias("total"),
        F.min(F.when(is_valid, F.col("year"))).alias("first_year"),
        F.max(F.when(is_valid, F.col("year"))).alias("last_year"),
    )
    # All but the latest line per key are superseded, so subtract one from each key's last file.
    latest_lines = (
        validated.where(is_valid_with_key)
        .groupBy(*LINE_KEY_COLUMNS)
        .agg(F.max("file_name").alias("file_name"))
    )
    adjustments = latest_lines.select("file_name", F.lit(-1).alias("superseded"))
    headers = lines.where(F.col("line_no") == 1).select("file_name")
    combined = controls.unionByName(adjustments, allowMissingColumns=True).unionByName(
        headers, allowMissingColumns=True
    )
    additive_columns = [
        "data_lines",
        "accepted",
        "rejected",
        "repaired",
        "superseded",
        "total",
    ]
    return combined.groupBy("file_name").agg(
        *(or_zero(F.sum(name)).alias(name) for name in additive_columns),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def filter_by_min_fields(
    lines: DataFrame, min_fields: int = ROSTER_MIN_FIELDS
) -> DataFrame:
    """Split data lines and keep those with at least ``min_fields`` fields, dropping footnotes and comma-only rows."""
    split = with_columns_once(
        drop_headers(lines), {"fields": split_fields(F.col("line"))}
    )
    return split.where(has_min_fields(F.col("fields"), min_fields))


def load_roster(lines: DataFrame, min_fields: int = ROSTER_MIN_FIELDS) -> DataFrame:
    """Parse roster lines with enough fields into typed rows. Names are not cleaned and invalid numbers become null."""
    columns = [
        parse_field(F.get("fields", ROSTER_POSITIONS[name]), data_type).alias(name)
        for name, data_type in ROSTER_FIELDS.items()
    ]
    return filter_by_min_fields(lines, min_fields).select(
        *LINE_POSITION_COLUMNS, *columns
    )


def has_id_and_name() -> Column:
    """Return a predicate for roster rows with a non-null id and name."""
    return F.col("entity_id").isNotNull() & F.col("entity").isNotNull()


def get_latest_entities(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster by ``entity_id``, keeping the last row in file order that has an id and a name."""
    return get_latest_rows(
        roster.where(has_id_and_name()), ["entity_id"], LINE_POSITION_COLUMNS
    ).select(*ROSTER_FIELDS)


def assign_positional_ids(roster: DataFrame) -> DataFrame:
    """Drop roster rows with a null name and assign zero-based ids ordered by cleaned name."""
    order = [clean_name(F.col("entity")), *LINE_POSITION_COLUMNS]
    return add_row_numbers(
        roster.dropna(subset="entity"), order, "entity_id", start=0
    ).select(*ROSTER_FIELDS)


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows in file order, numbered in ``sort_pos``."""
    return top_n(df, LINE_POSITION_COLUMNS, num_rows, "sort_pos").select(
        "sort_pos", *df.columns
    )
