"""Field parsing for ragged CSV lines, which Spark's CSV reader would truncate to the schema's width."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching iterative, so very long fields cannot overflow the stack.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'

NUMBER_PATTERNS = {
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?[0-9]+(?:\.[0-9]+)?\z",
}


def split_fields(line: Column) -> Column:
    """Split a line on commas into an array of fields, including empty and trailing ones.

    A properly quoted field is unquoted and its commas are preserved. Any other field is read verbatim
    up to the next comma, so an unbalanced quote never consumes the following fields.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({QUOTED_FIELD}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"^{QUOTED_FIELD}\z")
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def merge_extra_fields(fields: Column, width: int, merge_index: int) -> Column:
    """Return exactly ``width`` fields, joining any extras with commas into the field at 0-based ``merge_index``.

    Returns null if there are too few fields.
    """
    num_extra = F.size(fields) - width
    num_trailing = width - merge_index - 1
    merged = F.array(F.array_join(F.slice(fields, merge_index + 1, num_extra + 1), ","))
    repaired = F.concat(
        F.slice(fields, 1, merge_index),
        merged,
        F.slice(fields, num_extra + merge_index + 2, num_trailing),
    )
    return F.when(num_extra == 0, fields).when(num_extra > 0, repaired)


def has_min_fields(fields: Column, min_count: int) -> Column:
    """Check whether there are at least ``min_count`` fields, ignoring trailing empty ones."""
    return F.array_join(F.slice(fields, min_count, F.size(fields)), "") != ""


def parse_field(text: Column, data_type: str) -> Column:
    """Cast a field without trimming it. Empty strings and numbers not in plain decimal notation become null."""
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    return F.when(text.rlike(NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
