"""Build the comparison page's data files using only the published reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.jobs import chart_series
from spendlens.jobs.publication import LAYOUTS, Publication
from spendlens.operators import compare
from spendlens.plans.concurrency import run_concurrently
from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize, tidied
from spendlens.sources.report_files import (
    ROWS_PER_JSON_ARRAY,
    read_json,
    write_json_arrays,
)

# Maps each JSON output folder to its schema and sort column.
JSON_EXPORTS = {
    "summary": (LAYOUTS["avg"].schema, "entity_id"),
    "feed": (
        "entity_id bigint, sort_pos bigint, display_name string, headcount int, "
        "per_head_label string, per_year_label string",
        "sort_pos",
    ),
    "manifest": (
        "entity_id bigint, display_name string, file_name string, category_link string, history_link string",
        "entity_id",
    ),
}


def publish_site(
    spark: SparkSession, reports_path: str, site_path: str, single_file: bool = False
) -> DataFrame:
    """Publish the summary, page feed and asset manifest as JSON arrays, and both chart series, under ``site_path``.

    Overwrites any existing site. With ``single_file``, each JSON export is written as one file.
    Returns the result of :func:`read_site`.
    """
    source = Publication(spark, reports_path)
    target = Publication(spark, site_path)
    summary = source.read("avg")
    transforms = {
        "summary": lambda df: df,
        "feed": compare.page_feed,
        "manifest": compare.asset_manifest,
    }

    def write_export(name: str) -> None:
        _, sort_column = JSON_EXPORTS[name]
        with target.folder(name).publishing() as path:
            write_json_arrays(
                transforms[name](summary),
                path,
                [sort_column],
                None if single_file else ROWS_PER_JSON_ARRAY,
            )

    with tidied(spark):
        run_concurrently(
            spark,
            partial(chart_series.export_series, source, target),
            *(partial(write_export, name) for name in JSON_EXPORTS),
        )
    return read_site(spark, site_path)


def read_site(spark: SparkSession, site_path: str) -> DataFrame:
    """Read the published site into one row per school, with chart point counts and a ``status``.

    The status is ``shadowed`` if the page would instead show a school with the same display name and a
    lower id, ``no_charts`` if the school has no category profile, and ``ok`` otherwise.
    """
    store = Publication(spark, site_path)
    summary, feed, manifest = (
        read_json(spark, store.folder(name).current().path, schema, arrays=True)
        for name, (schema, _) in JSON_EXPORTS.items()
    )
    count_columns = {"category_points": "cats", "history_points": "history"}
    point_counts = (
        chart_series.read_series(store)
        .groupBy("entity_id")
        .agg(
            *(
                F.count_if(F.col("series") == series).alias(name)
                for name, series in count_columns.items()
            )
        )
    )
    name_counts = feed.groupBy("display_name").agg(
        F.min("entity_id").alias("shown_id"), F.count("*").alias("holders")
    )
    status = (
        F.when(F.col("shown_id") < F.col("entity_id"), "shadowed")
        .when(F.col("category_points") == 0, "no_charts")
        .otherwise("ok")
    )
    return (
        lookup_join(
            feed,
            materialize(name_counts.where(F.col("holders") > 1)),
            ["display_name"],
            "left",
        )
        .join(summary.drop("headcount"), "entity_id")
        .join(manifest.drop("display_name"), "entity_id")
        .join(point_counts, "entity_id", "left")
        .fillna(0, list(count_columns))
        .select(
            *[
                "entity_id",
                "sort_pos",
                "display_name",
                "headcount",
                "total",
                "per_head",
                "per_payment",
                "per_year",
            ],
            *[
                "per_head_label",
                "per_year_label",
                "file_name",
                "category_link",
                "history_link",
                *count_columns,
            ],
            status.alias("status"),
        )
    )
