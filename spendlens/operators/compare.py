"""Datasets for the charts and the school comparison page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import format_money
from spendlens.functions.names import display_name, encode_uri_component
from spendlens.plans.joins import lookup_join, lookup_join_many
from spendlens.plans.ordering import add_row_numbers
from spendlens.plans.scratch import materialize

SIDES = ("left", "right")

# Paths where the comparison page expects each school's two charts.
CATEGORY_CHARTS = "pics/category/v2/"
HISTORY_CHARTS = "pics/history/v2/"
CHART_EXTENSION = ".png"


def with_display_name(report: DataFrame) -> DataFrame:
    """Add a ``display_name`` column derived from ``entity``."""
    return report.withColumn("display_name", display_name(F.col("entity")))


def with_money_labels(summary: DataFrame) -> DataFrame:
    """Add ``per_head_label`` and ``per_year_label`` to a summary."""
    return summary.withColumns(
        {
            f"{name}_label": format_money(F.col(name))
            for name in ("per_head", "per_year")
        }
    )


def with_display_order(report: DataFrame) -> DataFrame:
    """Add ``display_name`` and a 1-based ``sort_pos`` ordered by it, using case only to break ties."""
    return add_row_numbers(
        with_display_name(report),
        [F.upper("display_name"), "display_name", "entity_id"],
        "sort_pos",
    )


def page_feed(summary: DataFrame) -> DataFrame:
    """Build the page's school list: display names with sort positions, headcounts and formatted amounts."""
    return with_money_labels(with_display_order(summary)).select(
        "entity_id",
        "sort_pos",
        "display_name",
        "headcount",
        "per_head_label",
        "per_year_label",
    )


def asset_manifest(
    report: DataFrame,
    category_base: str = CATEGORY_CHARTS,
    history_base: str = HISTORY_CHARTS,
    extension: str = CHART_EXTENSION,
) -> DataFrame:
    """Return the chart file name and both chart links for each row of a per-entity report."""
    encoded_name = encode_uri_component(F.col("display_name"))
    return with_display_name(report).select(
        "entity_id",
        "display_name",
        F.concat("display_name", F.lit(extension)).alias("file_name"),
        F.concat(F.lit(category_base), encoded_name, F.lit(extension)).alias(
            "category_link"
        ),
        F.concat(F.lit(history_base), encoded_name, F.lit(extension)).alias(
            "history_link"
        ),
    )


def requested_names(pairs: DataFrame) -> DataFrame:
    """Return the distinct ``display_name`` values from both sides of the comparison pairs."""
    return pairs.select(
        F.explode(F.array("left_name", "right_name")).alias("display_name")
    ).distinct()


def filter_by_display_names(report: DataFrame, names: DataFrame) -> DataFrame:
    """Filter a report to entities whose display name is in ``names``."""
    return lookup_join(
        with_display_name(report), names, ["display_name"], "left_semi"
    ).select(*report.columns)


def reported_entities(report: DataFrame) -> DataFrame:
    """Return the distinct entities in a report."""
    return report.select("entity_id", "entity").distinct()


def filter_profiled_history(yearly: DataFrame, normalized: DataFrame) -> DataFrame:
    """Filter yearly totals to entities that have a category profile."""
    return yearly.join(
        normalized.select("entity_id").distinct(), "entity_id", "left_semi"
    )


def _look_up_sides(pairs: DataFrame, records: DataFrame, how: str) -> DataFrame:
    """Join entity records by display name as ``left`` and ``right`` structs, using the lowest id for duplicate names."""
    lowest_id_record = F.min_by(
        F.struct(*records.drop("entity").columns), "entity_id"
    ).alias("record")
    name_lookup = materialize(
        with_display_name(records).groupBy("display_name").agg(lowest_id_record)
    )
    return lookup_join_many(
        pairs,
        {f"{side}_name": name_lookup.toDF(f"{side}_name", side) for side in SIDES},
        how,
    )


def compare_summaries(summary: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return both schools' summary metrics for each pair, with nulls for an unmatched name."""
    summary_columns = ["entity_id", "headcount", "per_head", "per_year"]
    joined = _look_up_sides(pairs, summary.select("entity", *summary_columns), "left")
    columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in SIDES
        for name in summary_columns
    ]
    return joined.select("pair_id", "left_name", "right_name", *columns)


def compare_series(
    entities: DataFrame, points: DataFrame, pairs: DataFrame, axis: str, value: str
) -> DataFrame:
    """Align two schools' series on ``axis`` for each pair whose names are both in ``entities``.

    ``points`` has one ``value`` per ``entity_id`` and year or category. Each series is collected into a
    small map, so pairs are joined once per side and the exploded result is never shuffled.
    """
    # Wrap the key in a struct so that a null category can be a map key.
    series = points.groupBy("entity_id").agg(
        F.collect_list(F.struct(F.struct(axis), value)).alias("points")
    )
    records = entities.join(series, "entity_id", "left").select(
        "entity_id",
        "entity",
        F.map_from_entries(F.coalesce("points", F.array())).alias("series"),
    )

    def get_series(side: str) -> Column:
        return F.col(side)["series"]

    keys = F.explode(F.array_union(*(F.map_keys(get_series(side)) for side in SIDES)))
    values = [
        F.try_element_at(get_series(side), F.col("tick")).alias(f"{side}_{value}")
        for side in SIDES
    ]
    return (
        _look_up_sides(pairs, records, "inner")
        .withColumn("tick", keys)
        .select("pair_id", f"tick.{axis}", *values)
    )


def compare_schools(
    summary: DataFrame, yearly: DataFrame, normalized: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compare each pair by ``measure``: three summary metrics, ``history`` by year and ``cats`` by category.

    A side's value is null if its name is null or unmatched, or if only the other side has that metric.
    Each school's metrics are collected into one map, so the exploded result is never shuffled.
    """

    def make_key(
        measure: Column | str,
        year: Column | None = None,
        category: Column | None = None,
    ) -> Column:
        fields = F.struct(F.lit(measure), F.lit(year), F.lit(category))
        return fields.cast("struct<measure: string, year: int, category: string>")

    def to_map_entries(report: DataFrame, key: Column, value: str) -> DataFrame:
        return report.select(
            "entity_id", F.struct(key, F.col(value).cast("double")).alias("point")
        )

    metrics = ["headcount", "per_head", "per_year"]
    series = (
        to_map_entries(
            summary.unpivot("entity_id", metrics, "measure", "value"),
            make_key(F.col("measure")),
            "value",
        )
        .union(to_map_entries(yearly, make_key("history", year=F.col("year")), "total"))
        .union(
            to_map_entries(
                normalized, make_key("cats", category=F.col("category")), "ratio"
            )
        )
        .groupBy("entity_id")
        .agg(F.map_from_entries(F.collect_list("point")).alias("series"))
    )
    joined = _look_up_sides(
        pairs, summary.select("entity_id", "entity").join(series, "entity_id"), "left"
    )
    keys = (
        F.coalesce(F.map_keys(f"{side}.series"), F.array(*map(make_key, metrics)))
        for side in SIDES
    )
    return joined.withColumn("tick", F.explode(F.array_union(*keys))).select(
        "pair_id",
        "tick.*",
        *(F.col(f"{side}.entity_id").alias(f"{side}_entity_id") for side in SIDES),
        *(
            F.try_element_at(f"{side}.series", "tick").alias(f"{side}_value")
            for side in SIDES
        ),
    )
