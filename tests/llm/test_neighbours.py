"""Tests comparing Hilbert curve nearest-neighbour search with a brute-force reference."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from spendlens.llm.hilbert import hilbert_keys
from spendlens.llm.neighbours import SearchSettings, nearest_neighbours
from tests.builders import frame, rows_of
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "vec_id bigint, embedding array<double>").coalesce(2)
    )


def recall(embeddings: np.ndarray, neighbours: list[tuple], k: int = 5) -> float:
    """Return recall@k, asserting that scores are exact cosine similarities. Ids are row indices into ``embeddings``."""
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    hits = []
    for query_id, _, neighbour_id, score in neighbours:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        assert (
            score == pytest.approx(similarities[neighbour_id], abs=1e-12)
            and neighbour_id != query_id
        )
        similarities[query_id] = -2
        hits.append(neighbour_id in np.argsort(-similarities, kind="stable")[:k])
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(keys)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_search_window_widens_for_random_vectors_with_duplicates(large_scale_spark):
    embeddings = np.random.default_rng(1).standard_normal((3000, 48))
    embeddings[::3] = embeddings[0]
    vectors_df = make_vectors_df(
        large_scale_spark, list(enumerate(embeddings.tolist()))
    )
    settings = SearchSettings(segment_rows=64, calibration_queries=60)
    neighbours = rows_of(
        nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 10 = 0"), settings=settings
        )
    )
    assert [row[:2] for row in neighbours] == list(
        product(range(0, 3000, 10), range(1, 6))
    )
    assert recall(embeddings, [row for row in neighbours if row[0] % 3]) >= 0.9
    assert [row[2] for row in neighbours if row[0] == 2970] == [0, 3, 6, 9, 12]


def test_narrow_window_gives_high_recall_for_low_rank_embeddings(spark):
    rng = np.random.default_rng(2)
    embeddings = rng.standard_normal((4000, 4)) @ rng.standard_normal((4, 32))
    vectors_df = make_vectors_df(spark, list(enumerate(embeddings.tolist())))
    neighbours = rows_of(
        nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 40 = 0"),
            settings=SearchSettings(window=8),
        )
    )
    assert len(neighbours) == 500 and recall(embeddings, neighbours) >= 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (5, [1e300, 0.0]),
        (4, [2.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, -1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert rows_of(neighbours_df) == [
        (1, 1, 4, 1.0),
        (1, 2, 5, 1.0),
        (1, 3, 2, 0.0),
        (1, 4, 3, 0.0),
    ]
    for empty_df in (
        nearest_neighbours(vectors_df.limit(0), vectors_df),
        nearest_neighbours(vectors_df, vectors_df.limit(0)),
    ):
        assert empty_df.dtypes == neighbours_df.dtypes and empty_df.isEmpty()
