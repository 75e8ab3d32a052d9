"""CSV and JSON readers and writers that round-trip data losslessly.

Commas, quotes, line breaks, surrounding whitespace and decimal precision are preserved, and nulls stay
distinct from empty strings. The output path must not already exist.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import SortOrder, add_row_numbers
from spendlens.plans.projection import with_columns_once
from spendlens.plans.scratch import materialize, tidied

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline files are not splittable and are each read by a single task, so cap the rows per file.
ROWS_PER_CSV_FILE = 2_000_000
ROWS_PER_JSON_ARRAY = 50_000


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV part files with headers. ``single_file`` coalesces to one file and suits only small reports."""
    writer = (
        rows.coalesce(1).write
        if single_file
        else rows.write.option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
    )
    writer.options(**CSV_DIALECT).csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with headers, failing on a malformed row or a header that does not match the schema.

    The schema is inferred if omitted. With ``multi_line=False``, any line ending is accepted and
    large files are split across tasks.
    """
    # By default Spark reads a quoted empty string as null. A random nullValue that matches no data prevents that.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=multi_line, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    line_ending = "\n" if multi_line else None
    return reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        lineSep=line_ending,
    )


def write_json_lines(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one JSON object per line, including null fields."""
    (rows.coalesce(1) if single_file else rows).write.json(path, ignoreNullFields=False)


def write_json_arrays(
    rows: DataFrame,
    path: str,
    order: SortOrder,
    rows_per_file: int | None = ROWS_PER_JSON_ARRAY,
) -> None:
    """Sort and paginate rows, writing one JSON array per file for a web page to load.

    ``rows_per_file=None`` writes a single file and suits only small reports. Empty input produces an empty array.
    """
    with tidied(rows.sparkSession):
        numbered_df = add_row_numbers(rows, order, "_position", start=0)
        page_rows = F.sort_array(
            F.collect_list(F.struct("_position", F.struct(*rows.columns).alias("row")))
        )["row"]
        page_json = F.to_json(
            page_rows, {"ignoreNullFields": "false", "pretty": "true"}
        ).alias("json")
        if rows_per_file is None or numbered_df.isEmpty():
            pages_df = numbered_df.agg(page_json)
        else:
            page_number = F.floor(F.col("_position") / rows_per_file).alias("page")
            pages_df = numbered_df.groupBy(page_number).agg(page_json).orderBy("page")
        pages_df.select("json").write.option("maxRecordsPerFile", 1).text(path)


def read_json(
    spark: SparkSession, path: str, schema: str, arrays: bool | None = None
) -> DataFrame:
    """Read JSON array files if ``arrays`` is True, or JSON Lines if False. If None, detect the format per file."""
    if arrays is not None:
        return spark.read.json(path, schema=schema, multiLine=arrays, mode="FAILFAST")

    # Neither read mode can parse the other format, so filter each to its own files before checking for corrupt records.
    file_path = F.col("_metadata.file_path").alias("_file")
    corrupt_record = F.col("_malformed")
    array_files_df = materialize(
        spark.read.text(path)
        .where(F.col("value").rlike(r"^\s*\["))
        .select(file_path)
        .distinct()
    )
    reader = spark.read.schema(f"{schema}, _malformed string").option(
        "columnNameOfCorruptRecord", "_malformed"
    )
    json_arrays_df, json_lines_df = (
        lookup_join(
            reader.json(path, multiLine=is_array).select("*", file_path),
            array_files_df,
            ["_file"],
            how,
        )
        for is_array, how in ((True, "left_semi"), (False, "left_anti"))
    )
    is_valid = F.when(corrupt_record.isNull(), True).otherwise(
        F.raise_error(F.concat(F.lit("Malformed JSON in "), "_file"))
    )
    validated_df = with_columns_once(
        json_arrays_df.unionByName(json_lines_df), {"_is_sound": is_valid}
    )
    return validated_df.where("_is_sound").drop("_file", "_malformed", "_is_sound")
