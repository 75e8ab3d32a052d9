"""Find each school's approximate nearest neighbours by cosine similarity of category profiles.

Profiles are sorted by random-hyperplane LSH signature, which places similar profiles close together
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Each sort order is
split into equal-sized blocks, so work per entity is constant however many signatures collide.
The highest similarities across several sort orders are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.plans.ordering import add_row_numbers, top_n_per_group
from spendlens.plans.scratch import materialize, self_tidying
from spendlens.sources.stored_tables import empty_table

PLANES_PER_ORDER = 48
PROFILES_PER_BATCH = 256
NEIGHBOURS_SCHEMA = "entity_id bigint, peer_id bigint, similarity double"


@self_tidying
def nearest_profiles(
    normalized: DataFrame,
    peers: int = 5,
    block_size: int = 1024,
    orders: int | None = None,
) -> DataFrame:
    """Return each entity's ``peers`` nearest neighbours by cosine similarity of their category ratios.

    The search is approximate, but the similarities are exact. Increasing ``orders`` improves recall;
    by default it grows logarithmically with the roster size.
    """
    profiles = materialize(_to_unit_vectors(normalized))
    num_profiles = profiles.count()
    if num_profiles < 2:
        return empty_table(
            normalized.sparkSession,
            "entity_id bigint, place int, peer_id bigint, similarity double",
        )
    num_blocks = max(
        1, min(math.ceil(num_profiles / block_size), num_profiles // (peers + 1))
    )
    orders = orders or (
        1 if num_blocks == 1 else math.ceil(2 + 2 * math.log2(num_blocks))
    )

    signatures = materialize(_lsh_signatures(profiles, num_profiles, orders))
    exploded = signatures.select(
        "entity_id", F.posexplode("codes").alias("order", "code")
    )
    numbered = add_row_numbers(
        exploded,
        ["order", "code", F.xxhash64("order", "entity_id"), "entity_id"],
        "position",
        start=0,
    )
    block_id = F.expr(
        f"cast(position as decimal(19)) * {num_blocks} div {num_profiles}"
    )
    candidates = _top_peers_per_block(
        numbered.select("entity_id", block_id.alias("block")).join(
            profiles, "entity_id"
        ),
        peers,
    )
    deduplicated = candidates.groupBy("entity_id", "peer_id").agg(
        F.round(F.max("similarity"), 12).alias("similarity")
    )
    top_peers = top_n_per_group(
        deduplicated, ["entity_id"], [F.desc("similarity"), "peer_id"], peers, "place"
    )
    return top_peers.select("entity_id", "place", "peer_id", "similarity")


def _to_unit_vectors(normalized: DataFrame) -> DataFrame:
    """Build an L2-normalized sparse vector per entity, with category hashes in ``axes`` and values in ``weights``."""
    entries = F.sort_array(
        F.collect_list(F.struct(F.xxhash64("category").alias("axis"), "ratio"))
    )
    grouped = normalized.where(F.col("ratio") != 0).groupBy("entity_id")
    return grouped.agg(
        entries.alias("entries"), F.sqrt(F.sum(F.pow("ratio", 2))).alias("length")
    ).select(
        "entity_id",
        F.col("entries.axis").alias("axes"),
        F.transform("entries.ratio", lambda value: value / F.col("length")).alias(
            "weights"
        ),
    )


def _lsh_signatures(profiles: DataFrame, num_profiles: int, orders: int) -> DataFrame:
    """Compute one LSH signature per entity and sort order. Each bit records the profile's side of one hyperplane.

    Normal vector components are seeded by the category hash, so every category contributes. The hyperplanes
    pass through the centroid of all profiles, which keeps the signatures balanced.
    """
    num_planes = orders * PLANES_PER_ORDER
    bit_values = 1 << np.arange(PLANES_PER_ORDER)

    def project(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[pd.Series, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), PROFILES_PER_BATCH):
                chunk = batch[start : start + PROFILES_PER_BATCH]
                axes, vectors = _to_dense_matrix(chunk)
                normals = [
                    np.random.default_rng(axis).standard_normal(num_planes)
                    for axis in axes.view(np.uint64)
                ]
                yield chunk["entity_id"], vectors @ np.array(normals)

    def sum_projections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(
            (projections.sum(axis=0) for _, projections in project(batches)),
            np.zeros(num_planes),
        )
        yield pd.DataFrame({"plane": range(num_planes), "height": total})

    totals = (
        profiles.mapInPandas(sum_projections, "plane int, height double")
        .groupBy("plane")
        .sum("height")
        .collect()
    )
    centroid = np.round([total / num_profiles for _, total in sorted(totals)], 6)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, projections in project(batches):
            bits = (projections > centroid).reshape(len(ids), orders, -1)
            yield pd.DataFrame({"entity_id": ids, "codes": list(bits @ bit_values)})

    return profiles.mapInPandas(encode, "entity_id bigint, codes array<bigint>")


def _to_dense_matrix(profiles: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct axes used by ``profiles`` and a dense matrix with one row per profile and one column per axis."""
    axes, column_indices = np.unique(
        np.concatenate(profiles["axes"].to_numpy()), return_inverse=True
    )
    vectors = np.zeros((len(profiles), len(axes)))
    row_indices = np.repeat(np.arange(len(profiles)), profiles["axes"].map(len))
    vectors[row_indices, column_indices] = np.concatenate(
        profiles["weights"].to_numpy()
    )
    return axes, vectors


def _top_peers_per_block(blocked_profiles: DataFrame, peers: int) -> DataFrame:
    """Return each entity's top ``peers`` neighbours by cosine similarity within its block."""

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("entity_id")
        ids = block["entity_id"].to_numpy()
        k = min(peers, len(block) - 1)
        _, vectors = _to_dense_matrix(block)
        similarity_matrix = vectors @ vectors.T
        np.fill_diagonal(similarity_matrix, -np.inf)
        top_indices = np.argpartition(-similarity_matrix, k - 1, axis=1)[:, :k]
        similarity = np.take_along_axis(similarity_matrix, top_indices, axis=1).ravel()
        return pd.DataFrame(
            {
                "entity_id": ids.repeat(k),
                "peer_id": ids[top_indices].ravel(),
                "similarity": similarity,
            }
        )

    return blocked_profiles.groupBy("block").applyInPandas(
        search_block, NEIGHBOURS_SCHEMA
    )
