"""SimHash near-duplicate detection, using an exact search over single-wildcard variants of a few segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tasks import (
    Batches,
    Columns,
    document_key,
    map_batches,
    map_text_column,
    unique_column_name,
)
from spendlens.plans.components import with_components
from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize, self_tidying

BITS = 64
SHINGLE_SEED = 42
SHINGLES_PER_STEP = 50_000
BLOCK_SIZE = 512


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    for _ in range(0, n_shingles, SHINGLES_PER_STEP):
        hash_batch = np.fromiter(islice(hashes, SHINGLES_PER_STEP), np.uint64)
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


@self_tidying
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. No match is missed.

    Null and blank texts have fingerprint 0, which matches like any other, and long texts are hashed in
    full. Duplicate rows are preserved. A row with a null id can connect other rows but never supplies
    the component id; rows that share an id are distinguished by text. Empty input returns no rows.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


@self_tidying
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each of the :func:`near_duplicate_groups` to one row with the smallest id, keeping all columns."""
    key_col = unique_column_name(docs, "key")
    duplicate_keys = materialize(
        _with_group_representatives(docs, shingle_words, max_distance)
        .groupBy(
            F.col("key").alias(key_col),
            (F.col("key") == F.col("leader")).alias("leads"),
        )
        .count()
        .where("NOT leads OR count > 1")
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    tied_keys = duplicate_keys.where("leads").select(key_col)
    deduped = lookup_join(
        keyed_docs, duplicate_keys.select(key_col), [key_col], "left_anti"
    )
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            lookup_join(keyed_docs, tied_keys, [key_col], "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: list[str]) -> list[int]:
        return [fingerprint(text, shingle_words) for text in texts]

    simhash = map_text_column(docs.sparkSession, compute_fingerprints, "bigint")
    hashes = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    min_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
    vertices = materialize(
        hashes.groupBy("fingerprint").agg(
            min_key.alias("key"), F.count("*").alias("rows")
        )
    )
    components = materialize(
        with_components(
            vertices, "fingerprint", find_near_duplicate_edges(vertices, max_distance)
        )
    )

    # Most documents are singletons and represent themselves, so only groups with multiple rows are joined back.
    groups = components.groupBy("component").agg(
        min_key.alias("leader"), F.sum("rows").alias("size")
    )
    representatives = materialize(groups.where("size > 1"))
    lookup = materialize(
        lookup_join(components, representatives, ["component"], narrow=True).select(
            "fingerprint", "leader"
        )
    )
    return lookup_join(hashes, lookup, ["fingerprint"], "left", narrow=True).withColumn(
        "leader", F.coalesce("leader", "key")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` giving the same components as all pairs of distinct fingerprints within ``max_distance``.

    When two such fingerprints are split into ``max_distance // 2 + 1`` segments, some segment differs
    in at most one bit. They therefore share a signature: the exact segment, or the segment with one
    bit replaced by a wildcard. That bit is 0 on the left side of the join and 1 on the right, so a
    pair matches only once per segment.

    Fingerprints with the same segment value are grouped into blocks. A skewed value is split into
    multiple blocks, which salt the join, and a pair of blocks emits fewer edges than it has members.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    blocks = materialize(_blocks(fingerprints, max_distance // 2 + 1, block_size))
    join_keys = ["wildcard", "variant"]
    left = _signatures(blocks, 0).withColumnsRenamed(
        {"block": "salt", "members": "left"}
    )
    skewed_keys = materialize(
        left.where("salt > 0").groupBy(*join_keys).agg(F.max("salt").alias("last_salt"))
    )
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("last_salt", F.lit(0))))
    right = (
        lookup_join(_signatures(blocks, 1), skewed_keys, join_keys, "left")
        .withColumn("salt", salts)
        .drop("last_salt")
    )

    def is_within_distance(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)).between(1, max_distance)

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            block_pairs = zip(
                batch["left"].to_numpy(False), batch["members"].to_numpy(False)
            )
            yield _to_star_edges(
                np.hstack(
                    [
                        _to_star_edges(_close_pairs(a, b, max_distance))
                        for a, b in block_pairs
                    ]
                )
            )

    # Nearly all blocks are tiny and collide by chance, so filter out those false positives inside the join.
    is_large = F.size("left") + F.size("members") > 8
    may_match = is_large | F.exists(
        "left", lambda a: F.exists("members", lambda b: is_within_distance(a, b))
    )
    is_canonical_pair = (F.col("wildcard") >= 0) | (F.col("salt") <= F.col("block"))
    candidates = left.join(right, [*join_keys, "salt"]).where(
        is_canonical_pair & may_match
    )
    return map_batches(
        candidates.select("left", "members"), verify_candidates, "a bigint, b bigint"
    )


def _blocks(fingerprints: DataFrame, n_segments: int, block_size: int) -> DataFrame:
    """Group fingerprints by segment and value, hash-bucketed into blocks of up to roughly ``block_size``."""
    segment_structs = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(high - low).alias("width"),
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", BITS - high), BITS - high + low
            ).alias("value"),
        )
        for low, high in pairwise(
            BITS * index // n_segments for index in range(n_segments + 1)
        )
    ]
    segments = fingerprints.select("fingerprint", F.inline(F.array(*segment_structs)))
    skewed_keys = materialize(
        segments.groupBy("low", "value").count().where(F.col("count") > block_size)
    )
    block_id = F.coalesce(
        F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / block_size)), F.lit(0)
    )
    return (
        lookup_join(segments, skewed_keys, ["low", "value"], "left")
        .groupBy("low", "width", "value", block_id.cast("int").alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _signatures(blocks: DataFrame, bit_value: int) -> DataFrame:
    """Explode each block into its exact value (negative ``wildcard``) and one variant per bit equal to ``bit_value``."""
    position = F.col("place")
    variants = blocks.withColumn(
        "place", F.explode(F.sequence(F.lit(-1), F.col("width") - 1))
    )
    masked_bit = F.when(position < 0, 0).otherwise(
        F.expr("value & shiftleft(1L, place)")
    )
    return variants.where(
        (position < 0) | ((masked_bit != 0) == bool(bit_value))
    ).select(
        F.when(position < 0, -1 - F.col("low"))
        .otherwise(F.col("low") + position)
        .alias("wildcard"),
        F.col("value").bitwiseXOR(masked_bit).alias("variant"),
        "block",
        "members",
    )


def _close_pairs(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    left_indices, right_indices = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    return np.stack([left[left_indices], right[right_indices]])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
