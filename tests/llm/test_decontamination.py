"""Tests for benchmark decontamination, comparing greedy string tiling with a brute-force reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from spendlens.llm import decontamination, words
from spendlens.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    greedy_tiles,
)
from tests.builders import frame, rows_of
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "item_id bigint, text string").coalesce(1)
    )


def brute_force_tiles(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(item_start: int, doc_start: int) -> int:
        pairs = [*zip(item[item_start:], doc[doc_start:]), (None, None)]
        return next(
            length for length, (a, b) in enumerate(pairs) if a is None or a != b
        )

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i, a in enumerate(item)
            for j, b in enumerate(doc)
            if a == b
        ]
        item_start, doc_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))


def test_word_hash_ignores_position_case_and_punctuation(monkeypatch):
    monkeypatch.setattr(words, "WORDS_PER_STEP", 3)
    tokenized = words.Words(["", "Été, “été”—ÉTÉ", "?", "😀 ete été"])
    assert tokenized.counts.tolist() == [0, 3, 0, 2] and tokenized.span(3, 2) == (2, 9)
    assert (tokenized.hashes() == tokenized.hashes()[0]).tolist() == [
        True,
        True,
        True,
        False,
        True,
    ]
    assert (
        tokenized.shingles(2)[0].tolist() == [0, 1, 3]
        and not tokenized.shingles(9)[0].size
    )


@pytest.mark.parametrize("min_match", [1, 3])
def test_greedy_tiles_match_brute_force_on_repetitive_sequences(min_match):
    rng = random.Random(min_match)
    for _ in range(150):
        item, doc = (
            rng.choices(range(1, rng.randint(2, 4)), k=rng.randint(0, max_length))
            for max_length in (20, 30)
        )
        actual = greedy_tiles(
            np.array(item, np.uint64), np.array(doc, np.uint64), min_match
        )
        assert actual == brute_force_tiles(item, doc, min_match)


def test_join_finds_all_pairs_when_items_share_a_template(large_scale_spark):
    rng = random.Random(3)
    template = random_text(500, 8)
    items = [f"{template} {random_text(n, 3 + n)}".split() for n in range(14)]

    def sample_excerpts() -> list[str]:
        source = rng.choice(items)
        starts = [rng.randrange(len(source)) for _ in range(3)]
        return [
            word
            for start in starts
            for word in [*source[start : start + rng.randint(2, 12)], "filler"]
        ]

    docs = [sample_excerpts() + template.split() * (n % 3 == 0) for n in range(90)]
    expected = [
        (doc_id, item_id, coverage)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(tile[2] for tile in brute_force_tiles(item, doc, 4))
            / len(item)
        )
        >= 0.5
    ]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, texts))) for texts in (docs, items)
    )
    matches_df = benchmark_matches(
        make_documents_df(large_scale_spark, doc_rows),
        make_benchmark_df(large_scale_spark, item_rows),
    )
    assert len(expected) > 100 and rows_of(matches_df.drop("tiles")) == expected


def test_detects_and_drops_reordered_contamination_among_edge_case_rows(spark):
    sentences = [random_text(seed, 6) for seed in (1, 2, 3)]
    item = ". ".join(sentences)
    reordered = f"😀 {sentences[2].upper()}! Then: {sentences[0]}\nand {sentences[1]}"
    contaminated_rows = [
        (1, reordered),
        (1, reordered),
        (None, item),
        (2, f"{random_text(9, 50_000)} {item}"),
    ]
    clean_rows = [*edge_case_rows(), (1, f"{sentences[0]} " * 5)]
    docs_df = make_documents_df(spark, contaminated_rows + clean_rows)
    benchmark_df = make_benchmark_df(
        spark, [(7, item), (7, item), (8, None), (9, ""), (None, "Then")]
    )

    matches_df = benchmark_matches(docs_df, benchmark_df)
    assert rows_of(matches_df.drop("tiles")) == [
        (None, 7, 1.0),
        (1, 7, 1.0),
        (2, 7, 1.0),
    ]
    tile_texts = [
        reordered[tile.start : tile.end]
        for tile in matches_df.where("doc_id = 1").first().tiles
    ]
    assert [re.sub(r"\s", " ", text.lower()) for text in tile_texts] == sentences
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and rows_of(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_document_containing_entire_benchmark_is_tiled_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 100_000)
    items = [
        " ".join(f"item{item_id}word{position}" for position in range(20))
        for item_id in range(1500)
    ]
    docs = ["\n".join(items), "; ".join(reversed(items))]
    matches_df = benchmark_matches(
        make_documents_df(spark, list(enumerate(docs))),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    tiles = rows_of(
        matches_df.selectExpr("doc_id", "item_id", "inline(tiles)"),
        "doc_id",
        "item_id",
        "start",
        "end",
    )
    assert [docs[doc_id][start:end] for doc_id, _, start, end in tiles] == items * 2


def test_tiles_do_not_span_words_missing_from_item(spark):
    docs_df = make_documents_df(spark, [(1, "a b c d other words e f g h")])
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d e f g h")])
    assert list(map(tuple, benchmark_matches(docs_df, benchmark_df).first().tiles)) == [
        (0, 4, 0, 7),
        (4, 4, 20, 27),
    ]


def test_empty_documents_or_benchmark_produce_no_matches(spark):
    docs_df = make_documents_df(spark, [(1, random_text(1, 9))])
    benchmark_df = make_benchmark_df(spark, [(1, random_text(1, 9))])
    assert benchmark_matches(docs_df.limit(0), benchmark_df).isEmpty()
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
