"""Approximate nearest neighbour search by cosine similarity, using windows along shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.hilbert import KEY_BYTES, HilbertCurves
from spendlens.llm.tasks import Batches, Columns, binary_array, map_batches
from spendlens.plans.joins import lookup_join
from spendlens.plans.ordering import add_row_numbers, top_n_per_group
from spendlens.plans.scratch import materialize, self_tidying

SEARCH_RESULT_SCHEMA = "query bigint, point bigint, vec_id bigint, score double"
VECTORS_PER_BATCH = 512

# Limits task size: each group's queries come from at most this many segments.
SEGMENTS_PER_BAND = 16


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    ``window`` is the number of positions searched on either side of a query on each curve.
    If None, it is calibrated to reach ``target_recall`` against an exact search for up to
    ``calibration_queries`` queries. The grid is fitted on at most ``fit_rows`` vectors.
    All vectors are indexed and are compared in segments of ``segment_rows``.
    """

    curves: int = 16
    window: int | None = None
    target_recall: float = 0.97
    calibration_queries: int = 256
    fit_rows: int = 4096
    segment_rows: int = 2048
    seed: int = 0


@self_tidying
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours for each query, excluding its own id.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Each curve's keys are range-partitioned
    and sorted. Candidates in a query's window on each curve are ranked by exact cosine similarity
    in double precision, and the top results are merged across curves.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id.

    Rows are dropped if the id is null or the vector is null, zero, or contains a null or non-finite
    component. Shorter vectors are padded with zeros. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Identical vectors are indexed and searched as a single point.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = materialize(_clean_embeddings(queries))
    points = materialize(
        _deduplicate_vectors(_clean_embeddings(vectors), valid_queries, k + 1)
    )
    dimensions, has_queries = points.agg(
        F.max(F.size("embedding")), F.max("is_asked")
    ).first()
    if not has_queries:
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )

    positions = materialize(_places(points, dimensions, settings))
    window = settings.window or max(
        4 * k, _calibrate_window(points, positions, dimensions, k, settings)
    )
    candidates = _search_windows(
        points.join(positions, "point"),
        dimensions,
        k + 1,
        window,
        settings.segment_rows,
    )
    merged = _top_k_per_query(
        candidates.groupBy("query", "vec_id").agg(F.max("score").alias("score")), k + 1
    )
    neighbours = merged.groupBy(F.col("query").alias("point")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias(
            "nearest"
        )
    )
    results = lookup_join(
        valid_queries,
        materialize(points.join(neighbours, "point").select("embedding", "nearest")),
        ["embedding"],
    )
    top_k_excluding_self = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["vec_id"] != F.col("vec_id")),
        1,
        k,
    )
    return results.select(
        F.col("vec_id").alias("query_id"), F.posexplode(top_k_excluding_self)
    ).select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")


def _clean_embeddings(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _deduplicate_vectors(
    candidates: DataFrame, queries: DataFrame, top_k: int
) -> DataFrame:
    """Return one point per distinct vector, keeping its ``top_k`` smallest ids since ties go to the smaller id."""
    top_candidates = top_n_per_group(
        candidates, ["embedding"], ["vec_id"], top_k, "copy"
    ).drop("copy")
    return (
        top_candidates.unionByName(
            queries.select("embedding"), allowMissingColumns=True
        )
        .groupBy("embedding")
        .agg(
            F.collect_list("vec_id").alias("vec_ids"),
            F.max(F.col("vec_id").isNull()).alias("is_asked"),
        )
        .withColumn("point", F.monotonically_increasing_id())
    )


def _sample_points(points: DataFrame, rows: int) -> pa.Table:
    return points.orderBy(F.xxhash64("embedding")).limit(rows).toArrow()


def _places(points: DataFrame, dimensions: int, settings: SearchSettings) -> DataFrame:
    """Compute each point's position on every curve (``places``), numbered consecutively across curves."""
    num_curves = settings.curves
    curves = HilbertCurves(
        _Vectors(_sample_points(points, settings.fit_rows), dimensions).units(),
        num_curves,
        settings.seed,
    )

    def compute_curve_keys(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_BATCH):
                chunk = batch[start : start + VECTORS_PER_BATCH]
                keys = curves.keys(_Vectors(chunk, dimensions).units())
                row_idx, curve_idx = np.divmod(np.arange(len(keys)), num_curves)
                binary_keys = binary_array(
                    np.arange(len(keys) + 1) * KEY_BYTES, keys.ravel()
                )
                yield chunk["point"].take(row_idx), chunk["tie"].take(
                    row_idx
                ), curve_idx, binary_keys

    with_tiebreaker = points.select(
        "point", "embedding", F.hash("embedding").alias("tie")
    )
    keyed = materialize(
        map_batches(
            with_tiebreaker,
            compute_curve_keys,
            "point bigint, tie int, curve bigint, key binary",
        )
    )
    numbered = add_row_numbers(keyed, ["curve", "key", "tie"], "place", start=0)
    return numbered.groupBy("point").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )


def _calibrate_window(
    points: DataFrame,
    positions: DataFrame,
    dimensions: int,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the smallest window that reaches the target recall against an exact search for sampled queries."""
    sampled_queries = _sample_points(
        points.where("is_asked"), settings.calibration_queries
    )

    def exact_search(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield _find_nearest(
                sampled_queries, pa.table(batch), dimensions, k + 1
            ).to_pydict().values()

    ground_truth = _top_k_per_query(
        map_batches(points, exact_search, SEARCH_RESULT_SCHEMA).where("query != point"),
        k,
    )
    with_positions = ground_truth.join(positions, "point").join(
        positions.toDF("query", "query_places"), "query"
    )
    min_gap = F.array_min(
        F.zip_with("places", "query_places", lambda a, b: F.abs(a - b))
    )
    gaps = with_positions.select(min_gap).toArrow()[0].to_numpy()
    return (
        int(np.quantile(gaps, settings.target_recall, method="higher"))
        if len(gaps)
        else 0
    )


def _search_windows(
    indexed_points: DataFrame,
    dimensions: int,
    top_k: int,
    window: int,
    segment_rows: int,
) -> DataFrame:
    """Return each query's ``top_k`` matches in every curve segment that its window overlaps.

    Each group holds one segment's candidates and one band's queries, which bounds both sides and avoids skew.
    """
    position = F.col("place")
    band_rows = segment_rows * SEGMENTS_PER_BAND

    def explode_buckets(rows: int, radius: int) -> Column:
        return F.explode(
            F.sequence(
                F.floor((position - radius) / rows), F.floor((position + radius) / rows)
            )
        )

    def assign_groups(rows: DataFrame, is_query: bool) -> DataFrame:
        exploded = rows.select(
            "point",
            "embedding",
            "vec_ids",
            F.posexplode("places").alias("curve", "place"),
        )
        return (
            exploded.withColumn(
                "segment", explode_buckets(segment_rows, window if is_query else 0)
            )
            .withColumn("band", explode_buckets(band_rows, 0 if is_query else window))
            .withColumn("is_asked", F.lit(is_query))
        )

    def search_segment(group: pa.Table) -> pa.Table:
        is_query = group["is_asked"]
        return _find_nearest(
            group.filter(is_query),
            group.filter(pc.invert(is_query)),
            dimensions,
            top_k,
            window,
        )

    search_input = assign_groups(
        indexed_points.where(F.size("vec_ids") > 0), False
    ).unionByName(assign_groups(indexed_points.where("is_asked"), True))
    return search_input.groupBy("curve", "segment", "band").applyInArrow(
        search_segment, SEARCH_RESULT_SCHEMA
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["query"], [F.desc("score"), "vec_id"], k, "rank"
    )


class _Vectors:
    """Embeddings as doubles, each scaled by a power of two to avoid overflow while preserving cosine similarity."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, dimensions: int):
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        values = np.zeros((len(rows), dimensions))
        values[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
            rows["embedding"]
        ).to_numpy()
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def _find_nearest(
    queries: pa.Table,
    points: pa.Table,
    dimensions: int,
    top_k: int,
    window: int | None = None,
) -> pa.Table:
    """Return the ``top_k`` most similar ids for each query, optionally limited to points within ``window`` positions."""
    vec_ids = pc.list_flatten(points["vec_ids"]).to_numpy()
    points = points.take(pc.list_parent_indices(points["vec_ids"]))
    query_vectors = _Vectors(queries, dimensions)
    point_vectors = _Vectors(points, dimensions)
    query_units = query_vectors.units()
    point_units = point_vectors.units()
    candidate_pairs = [np.zeros((0, 2), np.int64)]
    for start in range(0, len(queries) if len(points) else 0, VECTORS_PER_BATCH):
        chunk = slice(start, start + VECTORS_PER_BATCH)
        approx_scores = query_units[chunk] @ point_units.T
        if window is not None:
            approx_scores[
                np.abs(
                    queries["place"].to_numpy()[chunk, None]
                    - points["place"].to_numpy()
                )
                > window
            ] = -np.inf
        cutoff_idx = max(len(points) - top_k, 0)
        candidate_pairs.append(
            np.argwhere(
                approx_scores
                > np.partition(approx_scores, cutoff_idx)[:, [cutoff_idx]] - 1e-13
            )
            + [start, 0]
        )

    # Matrix multiplication rounding depends on shape, so rescore each pair to get identical scores across tasks.
    query_idx, point_idx = np.concatenate(candidate_pairs).T
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), VECTORS_PER_BATCH):
        chunk = slice(start, start + VECTORS_PER_BATCH)
        scores[chunk] = (
            query_vectors.values[query_idx[chunk]]
            * point_vectors.values[point_idx[chunk]]
        ).sum(axis=1)
    scores /= query_vectors.norms[query_idx] * point_vectors.norms[point_idx]
    order = np.lexsort([vec_ids[point_idx], -scores, query_idx])
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < top_k
    ]
    columns = [
        queries["point"].take(query_idx[top_idx]),
        points["point"].take(point_idx[top_idx]),
        vec_ids[point_idx[top_idx]],
        scores[top_idx],
    ]
    return pa.table(columns, names=["query", "point", "vec_id", "score"])
