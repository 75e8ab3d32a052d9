"""Detect and redact credentials, using regex patterns for known formats and entropy for unknown ones."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tasks import map_text_column, unique_column_name

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
LOWER_HEX = re.compile(r"[0-9a-f]{24,}")

# Prefilter: every secret other than an assignment falls within a match of this pattern.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
CONTEXT_LENGTH = 24

# Identifiers and paths have as much entropy as keys, but words make up at least this fraction of each of their windows.
WORD = re.compile(r"[A-Z]?(?<![a-z])(?=[a-z]*[aeiouy])[a-z]{3,20}(?![a-z])")
MIN_WORD_SHARE = 0.6


@dataclass(frozen=True)
class CharacterClass:
    """An entropy detection rule for one character set.

    A match of ``runs`` is flagged if any window has at least ``min_bits`` of entropy per character.
    It must also contain every ``required`` pattern, which excludes words and plain numbers. If
    ``spells_names`` is set, matches that are word-like throughout are skipped.
    """

    kind: str
    runs: str
    required: tuple[str, ...]
    window: int
    min_bits: float
    spells_names: bool = False


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", r"[0-9A-Fa-f]{24,}", (r"\d", r"[A-Fa-f]"), 24, 3.0),
    CharacterClass(
        "entropy_base32", r"[A-Z0-9]{20,}|[a-z0-9]{20,}", (r"\d\D+\d\D+\d",), 20, 3.5
    ),
    CharacterClass(
        "entropy_base64",
        r".+",
        (r"[a-z][A-Z]", r"[A-Z][A-Z0-9]|\d[A-Za-z]"),
        20,
        3.9,
        spells_names=True,
    ),
)

# Known high-entropy false positives. Each pattern is searched for in the candidate and its preceding
# context, and the match must overlap the candidate.
ALLOW_LIST = (
    r"(?i)example|sample|placeholder|dummy|changeme|xxxxxx",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)abcdefgh|01234567|12345678",
    r"(?i)\b(commit|checksum|digest|md5|sha-?(1|256|384|512))\W{1,3}\w",
    r";base64,.",
)


class Span(NamedTuple):
    """The location of a secret as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (see :func:`secret_spans`), without a shuffle.

    Null or empty texts have no spans, and long texts are scanned in full. Every input row produces
    an output row, including duplicates and rows with null ids. Empty input returns no rows.
    """

    def scan(texts: list[str]) -> list[list[Span]]:
        return [secret_spans(text, classes, allow_list) for text in texts]

    spans = map_text_column(
        docs.sparkSession,
        scan,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging adjacent or overlapping spans.

    All rows and columns are preserved, and null texts or texts without secrets are unchanged. If
    ``length_column`` exists in ``docs``, it is updated to the new length of each redacted text.
    """

    def redact(texts: list[str]) -> list[str | None]:
        return [
            _redact_text(text, secret_spans(text, classes, allow_list), marker)
            for text in texts
        ]

    temp_col = unique_column_name(docs, "redacted")
    updates = {"text": F.coalesce(temp_col, "text")}
    if length_column in docs.columns:
        updates[length_column] = F.coalesce(F.length(temp_col), length_column)
    return (
        docs.withColumn(temp_col, map_text_column(docs.sparkSession, redact, "string"))
        .withColumns(updates)
        .drop(temp_col)
    )


def _redact_text(text: str, spans: list[Span], marker: str) -> str | None:
    if not spans:
        return None
    segments, cursor = [], 0
    for span in spans:
        if span.start > cursor or not segments:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return marker.join([*segments, text[cursor:]])


def secret_spans(
    text: str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> list[Span]:
    """Return secret spans sorted by start offset, then by kind: ``assign``, ``access``, ``hex``, ``classes``.

    The first three kinds are regex matches and are always reported. The classes add matches with a
    high-entropy window, unless the candidate is allow-listed or earlier spans already cover the match.
    """
    assignments = ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    spans = [
        Span("assign", *match.span())
        for match in assignments
        if len(match[2]) >= MIN_ASSIGNED_LENGTH
    ]
    candidates = [match.span() for match in CANDIDATE.finditer(text)]
    for kind, pattern in (("access", ACCESS_KEY), ("hex", LOWER_HEX)):
        spans += [
            Span(kind, *match.span())
            for bounds in candidates
            for match in pattern.finditer(text, *bounds)
        ]

    entropy_spans = [
        span
        for bounds in candidates
        for span in _high_entropy_spans(text, *bounds, classes, allow_list)
    ]
    if entropy_spans:
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for span in entropy_spans:
            if 0 in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return sorted(spans, key=lambda span: span.start)


def _high_entropy_spans(
    text: str,
    start: int,
    end: int,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> list[Span]:
    spans = [
        Span(char_class.kind, start + match.start(), start + match.end())
        for char_class in classes
        for match in re.finditer(char_class.runs, text[start:end])
        if all(re.search(pattern, match[0]) for pattern in char_class.required)
        and not (char_class.spells_names and _is_word_like(match[0], char_class.window))
        and any(
            entropy >= char_class.min_bits
            for entropy in window_entropies(match[0], char_class.window)
        )
    ]
    context_length = min(start, CONTEXT_LENGTH)
    allowed_matches = (
        match
        for pattern in allow_list
        for match in re.finditer(pattern, text[start - context_length : end])
    )
    return (
        []
        if spans and any(match.end() > context_length for match in allowed_matches)
        else spans
    )


def _is_word_like(text: str, window: int) -> bool:
    masked = WORD.sub(lambda word: " " * len(word[0]), text)
    window_starts = range(len(text) - window + 1)
    return all(
        masked.count(" ", start, start + window) >= MIN_WORD_SHARE * window
        for start in window_starts
    )


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window from left to right.

    Entropy is log2(n) - sum(c * log2(c)) / n over the character counts c, so each step updates only two terms.
    """
    increments = _entropy_increments(window)
    counts = Counter()
    weighted_sum = 0.0
    for index, incoming_char in enumerate(text):
        if index >= window:
            outgoing_char = text[index - window]
            counts[outgoing_char] -= 1
            weighted_sum -= increments[counts[outgoing_char]]
        weighted_sum += increments[counts[incoming_char]]
        counts[incoming_char] += 1
        if index >= window - 1:
            yield math.log2(window) - weighted_sum / window


@cache
def _entropy_increments(window: int) -> list[float]:
    """Return the increase in c * log2(c) from each count c to c + 1."""
    return [
        0.0,
        *(
            (count + 1) * math.log2(count + 1) - count * math.log2(count)
            for count in range(1, window)
        ),
    ]
