"""Exact geospatial radius aggregation that avoids enumerating all point pairs in dense areas."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize

EARTH_RADIUS_KM = 6371.0
COORDINATE_COLUMNS = ["latitude", "longitude"]
AXES = ["x", "y", "z"]

# Cells with more points than the threshold use one bounding box and are subdivided by the factor along each axis.
DENSE_CELL_THRESHOLD = 16
SUBDIVISION_FACTOR = 4


def sum_within_radius(
    locations: DataFrame, radius_km: float, measures: Sequence[str]
) -> DataFrame:
    """For each distinct latitude and longitude, sum ``measures`` over all locations in range, including itself.

    Locations are converted to 3D Cartesian points, which avoids special cases at the poles and the date line,
    and bucketed into grid cells. Dense cells fully inside the radius contribute pre-aggregated totals, and
    those fully outside are pruned. Only cells that cross the boundary are subdivided, level by level.
    """
    chord_km = (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    points = materialize(
        locations.groupBy(*COORDINATE_COLUMNS)
        .agg(*sum_exprs)
        .withColumns(_cartesian_coordinates())
    )

    cell_size = 2 * chord_km
    cell_points = points.withColumn("parent", _grid_cell(cell_size))
    probes = points.select(
        *COORDINATE_COLUMNS,
        *AXES,
        F.explode(_candidate_cells(cell_size)).alias("parent"),
    )
    min_dist_sq, max_dist_sq = _squared_distance_bounds()
    partial_sums = []
    while True:
        cell_size /= SUBDIVISION_FACTOR
        cell_points = cell_points.withColumn("cube", _grid_cell(cell_size))
        dense_cells = materialize(_dense_cell_bounding_boxes(cell_points, sum_exprs))
        sparse_points = lookup_join(
            cell_points, dense_cells.select("cube"), ["cube"], "left_anti"
        )
        boxes = dense_cells.unionByName(_point_bounding_boxes(sparse_points, measures))

        # The tolerance stops subdivision of boxes that are too small to split at double precision.
        crosses_boundary = max_dist_sq > chord_km**2 * (1 + 1e-12)
        matches = materialize(
            lookup_join(probes, boxes, ["parent"])
            .where(min_dist_sq <= chord_km**2)
            .groupBy(
                *COORDINATE_COLUMNS,
                *AXES,
                F.when(crosses_boundary, F.col("cube")).alias("rim_cube"),
            )
            .agg(*sum_exprs)
        )
        partial_sums.append(
            matches.where(F.col("rim_cube").isNull()).select(
                *COORDINATE_COLUMNS, *measures
            )
        )
        probes = matches.where(F.col("rim_cube").isNotNull()).select(
            *COORDINATE_COLUMNS, *AXES, F.col("rim_cube").alias("parent")
        )
        if probes.isEmpty():
            return (
                reduce(DataFrame.unionByName, partial_sums)
                .groupBy(*COORDINATE_COLUMNS)
                .agg(*sum_exprs)
            )
        dense_points = lookup_join(
            cell_points, dense_cells.select("cube"), ["cube"], "left_semi"
        )
        cell_points = materialize(dense_points.withColumn("parent", F.col("cube")))


def _cartesian_coordinates() -> dict[str, Column]:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_KM,
        "y": F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_KM,
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }


def _grid_cell(cell_size: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / cell_size).alias(axis) for axis in AXES))


def _candidate_cells(cell_size: float) -> Column:
    """Return the eight cells that a sphere of diameter ``cell_size`` centered on the point can intersect."""
    min_index = {axis: F.floor(F.col(axis) / cell_size - 0.5) for axis in AXES}
    return F.array(
        *(
            F.struct(
                *(
                    (min_index[axis] + offset).alias(axis)
                    for axis, offset in zip(AXES, offsets)
                )
            )
            for offsets in product((0, 1), repeat=len(AXES))
        )
    )


def _dense_cell_bounding_boxes(
    points: DataFrame, sum_exprs: Sequence[Column]
) -> DataFrame:
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in AXES]
    upper_bounds = [F.max(axis).alias(f"high_{axis}") for axis in AXES]
    cells = points.groupBy("parent", "cube").agg(
        *lower_bounds, *upper_bounds, *sum_exprs, F.count("*").alias("_spots")
    )
    return cells.where(F.col("_spots") > DENSE_CELL_THRESHOLD).drop("_spots")


def _point_bounding_boxes(points: DataFrame, measures: Sequence[str]) -> DataFrame:
    bounds = [
        F.col(axis).alias(f"{bound}_{axis}")
        for bound in ("low", "high")
        for axis in AXES
    ]
    return points.select("parent", "cube", *bounds, *measures)


def _squared_distance_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum squared distances from a probe point to a bounding box."""
    min_dist_sq = max_dist_sq = F.lit(0.0)
    for axis in AXES:
        below = F.col(f"low_{axis}") - F.col(axis)
        above = F.col(axis) - F.col(f"high_{axis}")
        near_delta = F.greatest(below, above, F.lit(0.0))
        far_delta = F.least(below, above)
        min_dist_sq = min_dist_sq + near_delta * near_delta
        max_dist_sq = max_dist_sq + far_delta * far_delta
    return min_dist_sq, max_dist_sq
