"""Vectorized word hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from spendlens.llm.tasks import lengths_to_offsets

# 2^64 divided by the golden ratio. The multiplier must be odd to be invertible modulo 2^64.
MULTIPLIER = 0x9E3779B97F4A7C15

WORDS_PER_STEP = 1 << 17


class RollingHash:
    """Karp-Rabin rolling hash modulo 2^64. Hashes any slice of a numeric sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), MULTIPLIER, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])
        self._falling_powers = powers[::-1]
        self._unwind = np.uint64(pow(MULTIPLIER, -len(values), 1 << 64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return well-mixed hashes of the non-empty ranges ``[start, end)``."""
        polynomial = (
            (self._sums[end] - self._sums[start])
            * self._falling_powers[start]
            * self._unwind
        )
        return (polynomial ^ (polynomial >> np.uint64(32))) * np.uint64(MULTIPLIER)


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters, digits and marks to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LNM" else 0
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


class Words:
    """The ordered words of a batch of texts. A word is a case-insensitive run of letters, digits and marks.

    ``owner`` holds the index of each word's text, and ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: Sequence[str]):
        self._letters = _case_fold_table()[
            np.frombuffer(" ".join(texts).encode("utf-32-le"), "<u4")
        ]
        boundaries = np.flatnonzero(
            np.diff(self._letters != 0, prepend=False, append=False)
        )
        self._start = boundaries[::2]
        self._end = boundaries[1::2]
        self._text_start = lengths_to_offsets([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self._start, self._text_start))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def span(self, first_word: int, length: int) -> tuple[int, int]:
        """Return the code point span of ``length`` words starting at ``first_word``, relative to their text."""
        text_offset = self._text_start[self.owner[first_word]]
        return int(self._start[first_word] - text_offset), int(
            self._end[first_word + length - 1] - text_offset
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return np.concatenate(
            [np.zeros(0, np.uint64), *(hashes for _, hashes in self.terms(()))]
        )

    def terms(
        self, stem_lengths: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text indices, hashes) for whole words and for their proper prefixes of each stem length."""
        for first_word in range(0, len(self.owner), WORDS_PER_STEP):
            chunk = slice(first_word, first_word + WORDS_PER_STEP)
            offset = self._start[first_word]
            text_indices = self.owner[chunk]
            start = self._start[chunk] - offset
            end = self._end[chunk] - offset
            rolling_hash = RollingHash(self._letters[offset : offset + end[-1]])
            yield text_indices, rolling_hash.of(start, end)
            for length in sorted(stem_lengths):
                longer_words = np.flatnonzero(end - start > length)
                text_indices = text_indices[longer_words]
                start = start[longer_words]
                end = end[longer_words]
                yield text_indices, rolling_hash.of(start, start + length)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every ``length``-word shingle. Shingles never span texts."""
        end_text_indices = self.owner[length - 1 :]
        starts = np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)
        return starts, RollingHash(self.hashes()).of(starts, starts + length)
