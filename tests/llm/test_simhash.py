"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from spendlens.llm import simhash
from tests.builders import rows_of
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    edge_case_texts,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(component) for node, component in components.items()}


def brute_force_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_PER_STEP", 7)
    texts = [
        *edge_case_texts(200, 60),
        *(random_text(n_words, n_words) for n_words in range(30)),
    ]
    assert list(map(simhash.fingerprint, texts)) == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("max_distance", [1, 4, 5])
def test_connected_components_match_brute_force_with_skewed_segments(
    large_scale_spark, max_distance
):
    rng = random.Random(max_distance)

    def flip_random_bits(bits: int, count: int, top_bits: int = 64) -> int:
        return to_signed_int64(
            bits ^ sum(1 << 63 - bit for bit in rng.sample(range(top_bits), count))
        )

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        flip_random_bits(centre, count)
        for centre in centres
        for count in (0, rng.randint(1, 6))
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 9), top_bits)
        for top_bits in (21, 64)
        for _ in range(200)
    }
    fingerprints_df = large_scale_spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, max_distance, block_size=16
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, max_distance)
    )


def test_deduplication_keeps_one_row_per_group_including_edge_cases(spark):
    base_text = random_text(1, 400)
    rows = [
        *((n, f"{base_text} {random_text(n, n % 12)}") for n in range(10, 70)),
        (None, base_text),
        *edge_case_rows(),
    ]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    components = reference_components(
        fingerprints, brute_force_close_pairs(set(fingerprints), 4)
    )

    def get_component_id(value: int) -> int | None:
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[value] and doc_id is not None
        ]
        return min(ids, default=None)

    docs_df = make_documents_df(spark, rows)
    expected = [
        (doc_id, value, get_component_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert len(components[fingerprints[0]]) > 5 and rows_of(
        simhash.near_duplicate_groups(docs_df)
    ) == sort_rows(expected)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    expected_deduped = {
        row
        for row, value in zip(rows, fingerprints)
        if row[0] == get_component_id(value)
    }
    assert deduped_df.columns == docs_df.columns and rows_of(
        deduped_df, "doc_id", "text"
    ) == sort_rows(list(expected_deduped))


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
