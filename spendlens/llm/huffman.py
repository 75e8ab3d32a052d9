"""Canonical, length-limited Huffman coding of token ids, vectorised over batches of records."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendlens.llm.tasks import binary_array, flat_bytes, lengths_to_offsets

# The decoder reads four bytes at a time, and up to seven of those bits belong to the previous code.
MAX_SUPPORTED_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_SUPPORTED_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_SUPPORTED_CODE_BITS} and leave room for {len(used_ids)} ids"
        )
    lengths = np.zeros(len(counts), np.int64)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_frequency[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class EncodedBatch(NamedTuple):
    """Each record's bitstream (MSB first, padded to a byte boundary) and the bit offsets of its blocks."""

    bits: pa.Array
    checkpoints: pa.ListArray


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then token id."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths.astype(np.uint8)
        self.block_tokens = block_tokens
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._shares = 1 << (self._width - lengths[self._ids].astype(np.int64))
        self._leading_codes = np.zeros(len(lengths), np.uint64)
        self._leading_codes[self._ids] = lengths_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)

    def encode(self, offsets: np.ndarray, ids: np.ndarray) -> EncodedBatch:
        """Encode the records in ``ids``, delimited by ``offsets``. Records must be non-empty."""
        lengths = self.lengths.take(ids)
        lengths[offsets[1:] - 1] += (
            -np.add.reduceat(lengths, offsets[:-1], dtype=np.uint8) & 7
        )
        bit_offsets = lengths_to_offsets(lengths)

        # Pack codes that start in the same 32-bit word into 64 bits; the low half carries into the next word.
        shifted = self._leading_codes.take(ids) >> (bit_offsets[:-1] & 31).view(
            np.uint64
        )
        word_idx = bit_offsets[:-1] >> 5
        packed = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(np.append(True, word_idx[1:] != word_idx[:-1]))
        )
        words = np.append(packed >> np.uint64(32), np.uint64(0))
        words[1:] |= packed
        bits = binary_array(
            bit_offsets[offsets] >> 3, words.astype(">u4").view(np.uint8)
        )

        block_offsets, record_idx, block_starts = self._blocks(np.diff(offsets))
        checkpoints = (
            bit_offsets[offsets[record_idx] + block_starts]
            - bit_offsets[offsets[record_idx]]
        )
        return EncodedBatch(
            bits, pa.ListArray.from_arrays(block_offsets.astype(np.int32), checkpoints)
        )

    def decode(self, encoded: EncodedBatch, n_tokens: np.ndarray) -> np.ndarray:
        """Decode records into a flat array of ids. Blocks are decoded in lockstep, with one table lookup per id."""
        byte_offsets, data = flat_bytes(encoded.bits)
        _, record_idx, block_starts = self._blocks(n_tokens)
        bit_offsets = (
            byte_offsets[record_idx] * 8 + encoded.checkpoints.flatten().to_numpy()
        )
        padded = np.append(data, np.zeros(3, np.uint8))
        sliding_words = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        entries = np.empty((self.block_tokens, len(bit_offsets)), np.int64)
        for entry in entries:
            window = sliding_words.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(
                window >> np.uint32(32 - self._width), out=entry, mode="clip"
            )
            bit_offsets += entry & 0xFF
        is_valid = (
            np.arange(self.block_tokens)
            < (n_tokens[record_idx] - block_starts)[:, None]
        )
        return (entries >> 8).astype("<u4").T[is_valid]

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-width bit window to ``id << 8 | length`` for its leading code."""
        return np.repeat(self._ids << 8 | self.lengths[self._ids], self._shares)

    def _blocks(
        self, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-record block offsets, plus each block's record index and token offset within that record."""
        n_blocks = -(-n_tokens // self.block_tokens)
        offsets = lengths_to_offsets(n_blocks)
        record_idx = np.repeat(np.arange(len(n_blocks)), n_blocks)
        return (
            offsets,
            record_idx,
            (np.arange(len(record_idx)) - offsets[record_idx]) * self.block_tokens,
        )
