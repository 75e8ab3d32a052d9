"""Data points for each school's two charts, stored for efficient lookup by school."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.jobs.publication import Publication
from spendlens.operators.compare import filter_profiled_history, with_display_name
from spendlens.plans.concurrency import map_concurrently

SERIES = ("cats", "history")
POINTS_SCHEMA = "entity_id bigint, display_name string, category string, year int, point_value double"


def export_series(publication: Publication, target: Publication | None = None) -> None:
    """Build ``cats`` and ``history`` from the normalized and yearly reports; publish alongside them or to ``target``.

    Partitioning by entity would create millions of small files. Sorting the Parquet output by
    ``entity_id`` instead lets a lookup skip all but one row group.
    """
    normalized_df = publication.read("normalized")
    sources = {
        "cats": (normalized_df, "category", "ratio"),
        "history": (
            filter_profiled_history(publication.read("years"), normalized_df),
            "year",
            "total",
        ),
    }

    def write_series(series: str) -> None:
        report_df, axis_col, value_col = sources[series]
        points_df = with_display_name(report_df).select(
            "entity_id",
            "display_name",
            axis_col,
            F.col(value_col).cast("double").alias("point_value"),
        )
        with (target or publication).folder(series).publishing() as path:
            points_df.orderBy("entity_id", axis_col).write.parquet(path)

    map_concurrently(publication.spark, write_series, SERIES)


def read_series(publication: Publication, entity_id: int | None = None) -> DataFrame:
    """Read the exported data points, optionally filtered to one entity."""
    categories_df, history_df = (
        publication.spark.read.schema(POINTS_SCHEMA)
        .parquet(publication.folder(series).current().path)
        .select(
            "entity_id",
            "display_name",
            F.lit(series).alias("series"),
            "category",
            "year",
            "point_value",
        )
        for series in SERIES
    )
    points_df = categories_df.unionByName(history_df)
    return (
        points_df
        if entity_id is None
        else points_df.where(F.col("entity_id") == entity_id)
    )
