"""Tokenize documents with the tokenizers library and compute their offsets in the global token stream."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.tasks import (
    Batches,
    Columns,
    binary_array,
    flat_bytes,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    sanitize_text,
)
from spendlens.plans.joins import lookup_join

TEXT_BYTES_PER_STEP = 2 * 1024 * 1024
REMEMBERED_FRAGMENTS = 320_000

# Pre-tokenizer pattern for the lowercase BPE vocabulary with end-of-word suffixes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

LATIN_LETTERS = [
    char for char in map(chr, [*range(0x80), *range(0xC0, 0x100)]) if char.isalpha()
]
PLAIN_WORD = re.compile(f" ?[{''.join(LATIN_LETTERS)}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default ``$TOKENIZER_DIR``). It must exist on every node."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that produces the same ids as the tokenizers library at a fraction of the cost.

    Texts are split at guaranteed token boundaries, and each distinct fragment is encoded once
    and cached. Tokenizers with unrecognized splitting rules receive whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_between_words(json.loads(self._tokenizer.to_str()))
        self._known: dict[bytes, bytes] = {}
        if self._may_cut:
            self._spelling = {
                ord(letter): self._spelled(letter) for letter in LATIN_LETTERS
            }
            self._spelling[ord(" ")] = self._spelled(" a")[:-1]

    def _spelled(self, word: str) -> str:
        """Return the word after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        normalized = word if normalizer is None else normalizer.normalize_str(word)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and concatenated token ids of the texts, appending ``end_id`` to each text."""
        offsets, data = flat_bytes(texts)
        is_boundary = (
            _word_boundaries(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = binary_array(boundaries, data).dictionary_encode()
        encoded_fragments = self._ids_of(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_offsets, id_bytes = flat_bytes(
            pa.array(encoded_fragments, pa.large_binary()).take(fragments.indices)
        )
        token_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // 4
        return token_offsets + np.arange(len(token_offsets)), np.insert(
            id_bytes.view(np.uint32), token_offsets[1:], end_id
        )

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        cache = self._known
        tokenize = self._tokenizer.model.tokenize
        if len(cache) > REMEMBERED_FRAGMENTS:
            # Evict the newest quarter of the cache, since common words tend to be cached first.
            for _ in range(len(cache) - REMEMBERED_FRAGMENTS * 3 // 4):
                cache.popitem()
        encoded = list(map(cache.get, fragments))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            text = fragments[index].decode()
            if self._may_cut and PLAIN_WORD.fullmatch(text):
                ids = [token.id for token in tokenize(text.translate(self._spelling))]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            encoded[index] = array("I", ids).tobytes()
            if len(text) <= 32:
                cache[fragments[index]] = encoded[index]
        return encoded


def _splits_between_words(config: dict) -> bool:
    """Return whether the tokenizer is known to split at every boundary found by :func:`_word_boundaries`."""
    normalizers = (config["normalizer"] or {"normalizers": []}).get(
        "normalizers", [config["normalizer"]]
    )
    pre_tokenizers = (config["pre_tokenizer"] or {"pretokenizers": []}).get(
        "pretokenizers", [config["pre_tokenizer"]]
    )
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
    return (
        all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            for step in normalizers
        )
        and pre_tokenizers
        in (
            [byte_level | {"use_regex": True}],
            [word_split, byte_level | {"use_regex": False}],
        )
        and all(
            re.fullmatch(r"<[\w|]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that are token boundaries regardless of the wider context.

    These are: between a Latin letter and a space, newline or symbol below "0"; between any visible
    ASCII character and a space or newline; and between such a newline and an ASCII letter.
    """

    def is_ascii_letter(byte: np.ndarray) -> np.ndarray:
        return (byte | 0x20) - np.uint8(ord("a")) < 26

    candidates = np.flatnonzero(data[2:-1] < ord("0"))
    lead = data[candidates]
    before = data[1:][candidates]
    current = data[2:][candidates]
    after = data[3:][candidates]
    # Characters with lead byte 0xC3 are all letters, except the multiplication and division signs.
    follows_letter = is_ascii_letter(before) | (
        (lead == 0xC3) & (before | 0x20 != 0xB7)
    )
    is_newline = current == ord("\n")
    is_split = follows_letter | (
        (before > 0x20) & (before < 0x7F) & (is_newline | (current == ord(" ")))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:][candidates] = is_split
    is_boundary[3:][candidates[is_split & is_newline & is_ascii_letter(after)]] = True
    return is_boundary


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the per-process encoder, whose fragment cache is reused across tasks."""
    return Encoder(path)


def tokenize_batches(
    batches: Batches, tokenizer_path: str, end_id: int, id_type: str = "<u4"
) -> Iterator[Columns]:
    """Tokenize :func:`select_texts` batches into document ids, token counts and binary arrays of ``id_type``."""
    for batch in slice_batches(batches, "text", TEXT_BYTES_PER_STEP):
        offsets, ids = encoder_for(tokenizer_path).encode(batch["text"], end_id)
        yield batch["doc_id"], np.diff(offsets), binary_array(
            offsets, ids.astype(id_type, copy=False)
        )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def token_ids(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_type: str = "<u4"
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``, a binary array that ends with ``end_id``."""

    def tokenize(batches: Batches) -> Iterator[Columns]:
        return tokenize_batches(batches, tokenizer_path, end_id, id_type)

    return map_batches(
        select_texts(docs), tokenize, "doc_id bigint, n_tokens bigint, ids binary"
    )


class PartitionCounter:
    """First pass of a distributed prefix sum: assigns each row its ``part`` and ``start_in_part``."""

    def __init__(self):
        self._part = TaskContext.get().partitionId()
        self._total = 0

    def place(self, n_tokens: np.ndarray) -> Columns:
        """Return the partition id and partition-local offset columns for the task's next batch."""
        offsets = self._total + lengths_to_offsets(n_tokens)
        self._total = offsets[-1]
        return np.full(len(n_tokens), self._part, np.int32), offsets[:-1]


def compute_partition_offsets(df: DataFrame) -> DataFrame:
    """Compute partition start offsets from materialized token counts. Only one total per partition is collected."""
    totals = (
        df.groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("part")
    )
    offsets = pa.table(
        {
            "part": totals["part"],
            "part_start": lengths_to_offsets(totals["n_tokens"].to_numpy())[:-1],
        }
    )
    return df.sparkSession.createDataFrame(offsets)


def with_global_offset(
    df: DataFrame, partition_offsets: DataFrame, name: str
) -> DataFrame:
    """Replace ``part`` and ``start_in_part`` with the global token offset (second pass of the prefix sum)."""
    joined = lookup_join(df, partition_offsets, ["part"]).withColumn(
        name, F.col("part_start") + F.col("start_in_part")
    )
    return joined.drop("part", "part_start", "start_in_part")
