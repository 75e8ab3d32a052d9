"""Detect benchmark contamination in documents using greedy string tiling, which also catches reordered passages."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.tasks import (
    DOCUMENT_KEY_TYPE,
    Batches,
    Columns,
    document_key,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    unique_column_name,
    sanitize_text,
)
from spendlens.llm.words import RollingHash, Words
from spendlens.plans.joins import lookup_join, lookup_join_many
from spendlens.plans.scratch import materialize, self_tidying

# A 2^27-bit bitmap (16 MB regardless of benchmark size) filters out most corpus seeds before the join.
FILTER_BITS = 27

# A seed found in more items than this is treated as template text, such as "which of the following".
TEMPLATE_ITEMS = 8

# A document may contain an entire benchmark, so it is processed once per item block of about this many bytes.
ITEM_BLOCK_BYTES = 1024 * 1024


class Tile(NamedTuple):
    """A run of words shared by an item and a document: its start index in each, and its length."""

    item_word: int
    doc_word: int
    words: int


@self_tidying
def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that has leaked into it.

    An item has leaked if tiles of at least ``min_match`` words, in any order, cover ``min_coverage``
    of its words, ignoring case and punctuation. Documents are joined to items on seeds, the hashes
    of word n-grams of length ``min_match``. Every pair whose seeds could reach the threshold is then
    tiled, so there are no false negatives. Items are processed in blocks and tiled only against the
    passages containing their seeds, so a document with many items is not rescanned for each one.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``, longest first. Each tile has its
    starting word index in the item, its length in words, and its code point span in the document.

    On either side, texts that are null, empty or shorter than ``min_match`` words never match. Long
    texts are not truncated. Ids may be null, and rows are deduplicated by id and text. If either
    input is empty, the result is empty.
    """
    return _find_matches(docs, benchmark, min_match, min_coverage).select(
        "doc.doc_id", "item.item_id", "coverage", "tiles"
    )


@self_tidying
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the documents flagged by :func:`benchmark_matches`, preserving all columns."""
    key_col = unique_column_name(docs, "doc")
    contaminated = materialize(
        _find_matches(docs, benchmark, min_match, min_coverage).select(
            F.col("doc").alias(key_col)
        )
    )
    return lookup_join(
        docs.withColumn(key_col, document_key()), contaminated, [key_col], "left_anti"
    ).drop(key_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    item_key = F.struct(
        F.col("item_id").cast("long").alias("item_id"),
        F.xxhash64(sanitize_text()).alias("digest"),
    )
    items = benchmark.select(
        item_key.alias("item"), sanitize_text().alias("item_text")
    ).distinct()
    item_type = items.schema["item"].dataType.simpleString()
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))

    def compute_tiles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            blocks, documents = batch["items"], (
                _IndexedDocument(text, min_match) for text in batch["text"].to_pylist()
            )
            results = (
                doc.cover(row["item_text"])
                for doc, block in zip(documents, blocks)
                for row in block.as_py()
            )
            coverage, tiles = map(list, zip(*results))
            yield batch["doc"].take(
                blocks.value_parent_indices()
            ), blocks.flatten().field("item"), coverage, tiles

    candidates = _candidate_pairs(
        texts, _item_seeds(items, item_type, min_match), min_match, min_coverage
    )
    pairs = lookup_join(
        texts,
        _item_blocks(lookup_join(candidates, materialize(items), ["item"])),
        ["doc"],
    )
    tiles_type = "array<struct<item_word: int, words: int, start: bigint, end: bigint>>"
    tiled = map_batches(
        pairs,
        compute_tiles,
        f"doc {DOCUMENT_KEY_TYPE}, item {item_type}, coverage double, tiles {tiles_type}",
    )
    return materialize(
        tiled.where(F.col("coverage") >= min_coverage).dropDuplicates(["doc", "item"])
    )


def _item_seeds(items: DataFrame, item_type: str, min_match: int) -> DataFrame:
    """Return the item's word count (``words``) and the covered word indexes (``covers``) per ``item`` and ``seed``."""

    def extract_seeds(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "item_text"):
            words = Words(batch["item_text"].to_pylist())
            starts, seeds = words.shingles(min_match)
            row_indices = words.owner[starts]
            positions = starts - lengths_to_offsets(words.counts)[row_indices]
            yield batch["item"].take(row_indices), words.counts[
                row_indices
            ], seeds.view(np.int64), positions

    seed_positions = map_batches(
        items,
        extract_seeds,
        f"item {item_type}, words bigint, seed bigint, place bigint",
    )
    covered_indexes = _union_word_indexes(
        F.sequence("place", F.col("place") + (min_match - 1))
    )
    return materialize(
        seed_positions.groupBy("item", "words", "seed").agg(
            covered_indexes.alias("covers")
        )
    )


def _union_word_indexes(word_indexes: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(word_indexes)))


def _candidate_pairs(
    texts: DataFrame, seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return (``doc``, ``item``) pairs whose seed coverage, an upper bound on tile coverage, meets the threshold.

    Template seeds would pair a document with every item, so they are assumed to match and excluded
    from the join, except for items where they alone reach ``min_coverage``.
    """
    meets_coverage = F.col("covered") / F.col("words") >= min_coverage
    template_seeds = materialize(
        seeds.groupBy("seed").count().where(F.col("count") > TEMPLATE_ITEMS)
    )
    template_coverage = materialize(
        lookup_join(seeds, template_seeds, ["seed"], "left_semi")
        .groupBy("item", "words")
        .agg(F.size(_union_word_indexes(F.col("covers"))).alias("covered"))
        .where(~meets_coverage)
        .select("item", F.col("covered").alias("granted"))
    )
    target_seeds = materialize(
        lookup_join_many(
            seeds, {"seed": template_seeds, "item": template_coverage}, "left"
        )
        .where(F.col("count").isNull() | F.col("granted").isNull())
        .select(
            "seed",
            "item",
            "words",
            "covers",
            F.coalesce("granted", F.lit(0)).alias("granted"),
        )
    )
    return materialize(
        lookup_join(
            materialize(_document_seeds(texts, target_seeds, min_match)),
            target_seeds,
            ["seed"],
        )
        .groupBy("doc", "item", "words", "granted")
        .agg(
            (F.size(_union_word_indexes(F.col("covers"))) + F.col("granted")).alias(
                "covered"
            )
        )
        .where(meets_coverage)
        .select("doc", "item")
    )


def _document_seeds(
    texts: DataFrame, target_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return each document's distinct seeds that pass a bitmap filter of ``target_seeds`` (allows false positives)."""
    slots = target_seeds.select(
        F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("slot")
    )
    sparse_bitmap = (
        slots.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))"))
        .toArrow()
    )
    bitmap_indices, bitmasks = (column.to_numpy() for column in sparse_bitmap.columns)

    def extract_seeds(batches: Batches) -> Iterator[Columns]:
        bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        bitmap[bitmap_indices] = bitmasks
        for batch in slice_batches(batches, "text"):
            words = Words(batch["text"].to_pylist())
            starts, seeds = words.shingles(min_match)
            slot = (seeds >> np.uint64(64 - FILTER_BITS)).view(np.int64)
            hits = np.flatnonzero(bitmap[slot >> 6] >> (slot & 63) & 1)
            row_indices, unique_seeds = np.unique(
                [words.owner[starts[hits]], seeds[hits].view(np.int64)], axis=1
            )
            yield batch["doc"].take(row_indices), unique_seeds

    return map_batches(texts, extract_seeds, f"doc {DOCUMENT_KEY_TYPE}, seed bigint")


def _item_blocks(pairs: DataFrame) -> DataFrame:
    """Group the ``items`` of each ``doc`` into blocks of ``ITEM_BLOCK_BYTES`` of text, plus at most one extra item."""
    cumulative_bytes = F.sum(F.octet_length("item_text")).over(
        Window.partitionBy("doc").orderBy("item")
    )
    blocks = pairs.withColumn(
        "block", F.floor(cumulative_bytes / ITEM_BLOCK_BYTES)
    ).groupBy("doc", "block")
    return materialize(
        blocks.agg(F.collect_list(F.struct("item", "item_text")).alias("items")).drop(
            "block"
        )
    )


class _IndexedDocument:
    """A document with a sorted seed index, for finding the passages it shares with an item without a full scan."""

    def __init__(self, text: str, min_match: int):
        self._words = Words([text])
        self._min_match = min_match
        self._hashes = self._words.hashes()
        _, seeds = _TilingState(self._hashes).windows(min_match)
        self._places = np.argsort(seeds)
        self._seeds = seeds[self._places]

    def cover(self, item: str) -> tuple[float, list[tuple[int, int, int, int]]]:
        """Return the fraction of the item covered by tiles, and the tiles with their code point spans in this text."""
        item_words = Words([item]).hashes()
        shared_indexes = self._shared_words(item_words)
        # Insert a sentinel that is not in the item at each gap, so that no tile can span a gap.
        sentinel = np.setdiff1d(
            np.arange(len(item_words) + 1, dtype=np.uint64), item_words
        )[0]
        gaps = np.flatnonzero(np.diff(shared_indexes) > 1) + 1
        tiles = greedy_tiles(
            item_words,
            np.insert(self._hashes[shared_indexes], gaps, sentinel),
            self._min_match,
        )
        doc_positions = np.insert(shared_indexes, gaps, 0)
        tile_spans = [
            (
                tile.item_word,
                tile.words,
                *self._words.span(doc_positions[tile.doc_word], tile.words),
            )
            for tile in tiles
        ]
        return sum(tile.words for tile in tiles) / len(item_words), tile_spans

    def _shared_words(self, item_words: np.ndarray) -> np.ndarray:
        """Return the indexes of document words covered by the item's seeds. Only these can be part of a tile."""
        item_seeds = np.unique(_TilingState(item_words).windows(self._min_match)[1])
        lows, highs = (
            np.searchsorted(self._seeds, item_seeds, side) for side in ("left", "right")
        )
        offsets = lengths_to_offsets(highs - lows)
        starts = self._places[
            np.arange(offsets[-1]) + np.repeat(lows - offsets[:-1], highs - lows)
        ]
        return np.unique(starts[:, None] + np.arange(self._min_match))


class _TilingState:
    """A rolling hash of one text's words, and a mask of the words already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self._running = RollingHash(words)
        self.marked = np.zeros(len(words), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Karp-Rabin hash of every window of ``length`` unmarked words."""
        cumulative_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return starts, self._running.of(starts, starts + length)


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked match until none of at least ``min_match`` words remains.

    Ties are broken by earliest position in the item, then in the document. The match length is found
    by binary search, so even texts of a single repeated word take near-linear time.
    """
    item = _TilingState(item_words)
    doc = _TilingState(doc_words)

    def is_too_long(length: int) -> bool:
        return not np.isin(item.windows(length)[1], doc.windows(length)[1]).any()

    tiles = []
    lengths = range(min_match, min(len(item_words), len(doc_words)) + 1)
    while cutoff := bisect_left(lengths, True, key=is_too_long):
        length, lengths = lengths[cutoff - 1], lengths[: cutoff - 1]
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item.windows(
            length
        ), doc.windows(length)
        is_shared = np.isin(doc_hashes, item_hashes)
        starts_by_hash = defaultdict(deque)
        for doc_start, window_hash in zip(
            doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
        ):
            starts_by_hash[window_hash].append(doc_start)
        for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            item_slice = slice(item_start, item_start + length)
            while starts_by_hash.get(window_hash) and not item.marked[item_slice].any():
                doc_start = starts_by_hash[window_hash].popleft()
                doc_slice = slice(doc_start, doc_start + length)
                if not doc.marked[doc_slice].any() and np.array_equal(
                    item_words[item_slice], doc_words[doc_slice]
                ):
                    item.marked[item_slice] = doc.marked[doc_slice] = True
                    tiles.append(Tile(item_start, doc_start, length))
    return tiles
