"""Read and write folders of raw text exports as DataFrames of ``file_name``, ``line_no`` and ``line``.

An export is either a plain file, named by its path relative to the input folder, or a partition folder
``file_name=NAME`` with a percent-encoded name, whose part files are concatenated in name order.
"""

from __future__ import annotations

import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero
from spendlens.functions.names import decode_uri_component, encode_uri_component
from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize
from spendlens.schemas import LINE_POSITION_COLUMNS
from spendlens.sources import filesystem

LINES_PER_RUN = 100_000
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of every export under ``path``, numbered from 1 within its export.

    Large files are read in parallel blocks, without copying any lines. A first scan only counts the lines
    per block. A line's number is its position in its block plus the line count of the preceding blocks.
    """
    # Pin the split count: it defaults to the number of cores, which autoscaling can change between the two scans.
    if spark.conf.get(MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    line = F.col("value")
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("id"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )
    block_id = F.xxhash64("part", "offset").alias("block")
    preceding = (
        Window.partitionBy("file_name")
        .orderBy("part", "offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = materialize(
        raw_lines.groupBy("part", "offset")
        .agg(F.count("*").alias("lines"), F.min("id").alias("first_id"))
        .withColumn("file_name", _export_name(spark, path, F.col("part")))
        .select(
            block_id,
            "file_name",
            "first_id",
            "lines",
            or_zero(F.sum("lines").over(preceding)).alias("lines_before"),
        )
    )
    position = F.col("id") - F.col("first_id")
    line_no = F.when(
        (position >= 0) & (position < F.col("lines")),
        F.col("lines_before") + position + 1,
    ).otherwise(
        F.raise_error(
            "The exports, or the settings that split them, changed while they were being read"
        )
    )
    joined = lookup_join(
        raw_lines.select(block_id, "id", "line"), block_stats, ["block"], "left"
    )
    return joined.select("file_name", line_no.alias("line_no"), "line")


def _export_name(spark: SparkSession, path: str, file_path: Column) -> Column:
    """Derive the export name from a file path. The input folder is ``path`` up to its first wildcard."""
    fs, hadoop_path = filesystem.resolve(spark, path)
    segments = filter(None, fs.makeQualified(hadoop_path).toUri().getPath().split("/"))
    depth = len(
        list(takewhile(lambda segment: not re.search(r"[*?[{]", segment), segments))
    )
    relative_path = F.regexp_replace(
        file_path, rf"^[^:/]+:(//[^/]*)?/([^/]+/){{0,{depth}}}", ""
    )
    partition_pattern = "/file_name=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/[^/]+$"
    # The name is encoded three times: before writing, by Spark as a partition folder name, and as part of a URI.
    name = decode_uri_component(
        decode_uri_component(
            decode_uri_component(F.regexp_extract(file_path, partition_pattern, 1))
        )
    )
    return F.when(file_path.rlike(partition_pattern), name).otherwise(
        decode_uri_component(relative_path)
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Restore archived lines as text exports in a new folder. Missing lines are written as blank lines."""
    filled = lines.unionByName(_generate_missing_lines(lines))
    encoded = filled.withColumn("file_name", encode_uri_component(F.col("file_name")))
    ordered = encoded.repartitionByRange(*LINE_POSITION_COLUMNS).sortWithinPartitions(
        *LINE_POSITION_COLUMNS
    )
    ordered.select("file_name", "line").write.partitionBy("file_name").text(
        path, lineSep="\n"
    )


def _generate_missing_lines(lines: DataFrame) -> DataFrame:
    """Generate blank lines for gaps in an export's numbering, so that existing lines keep their numbers."""
    files_with_gaps = (
        lines.groupBy("file_name")
        .agg(F.max("line_no").alias("last"), F.count("*").alias("present"))
        .where(F.col("present") < F.col("last"))
    )
    if files_with_gaps.isEmpty():
        return lines.limit(0)
    chunks = files_with_gaps.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "last", F.lit(LINES_PER_RUN)))
    )
    line_numbers = F.sequence(
        "first", F.least(F.col("first") + LINES_PER_RUN - 1, F.col("last"))
    )
    expected = chunks.repartition("file_name", "first").select(
        "file_name", F.explode(line_numbers).alias("line_no")
    )
    return expected.join(lines, LINE_POSITION_COLUMNS, "left_anti").withColumn(
        "line", F.lit("")
    )
