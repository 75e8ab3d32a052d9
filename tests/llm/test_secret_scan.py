"""Tests for secret scanning against reference implementations. All credentials here are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    secret_spans,
    window_entropies,
)
from tests.builders import rows_of
from tests.llm.corpus import make_documents_df, sort_rows, edge_case_rows, random_text

RANDOM_KEY = "q7ZtK2mXv9RbW4nLc8YdH3sJf6Ug"

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference():
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "toKen",
        "AKIA",
        "Q7Z9K2M4",
        "0a1b2c3d4e5f",
        "example",
    ]
    fragments += " =:'\"é😀.x"
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(2000)]
    actual = [
        [span for span in secret_spans(text) if span.kind in PATTERNS] for text in texts
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {span.kind for spans in actual for span in spans} == set(PATTERNS)


def test_rolling_entropy_matches_per_window_entropy():
    text = "".join(random.Random(2).choices("aaabbcdefgh", k=500))
    window_counts = [Counter(text[start : start + 20]).values() for start in range(481)]
    expected = [
        -sum(count / 20 * math.log2(count / 20) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_full_span_of_random_keys_with_high_recall(alphabet):
    rng = random.Random(3)
    texts = [f"é use {''.join(rng.choices(alphabet, k=40))}." for _ in range(300)]
    assert (
        sum((6, 46) in [span[1:] for span in secret_spans(text)] for text in texts)
        >= 294
    )


@pytest.mark.parametrize(
    "name",
    [
        "AbstractHTTPRequestHandlerFactoryImpl",
        "getXMLHttpRequestObjectFromWindow",
        "org/en/latest/UserGuide/HTTPClientOptions2b",
        "src/main/java/org/acme/JSONParserFactoryUTF8",
    ],
)
def test_identifiers_and_paths_are_flagged_only_when_they_contain_a_key(name):
    assert secret_spans(name) == []
    assert [span.kind for span in secret_spans(f"{name}/{RANDOM_KEY}/{name}")] == [
        "entropy_base64"
    ]


def test_detects_high_entropy_substring_in_low_entropy_string():
    assert secret_spans("z" * 200 + RANDOM_KEY + "z" * 200) == [
        ("entropy_base64", 0, 428)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean /usr/local/lib/python3/site-packages",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "id 3F2B8C1D-9E4A-47D6-B05C-7A1E6F2D9C83",
        f"integrity sha256-{RANDOM_KEY}",
        f"data:image/png;base64,{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ],
)
def test_words_and_allow_listed_strings_are_not_flagged(text):
    assert secret_spans(text) == []


def test_allow_list_is_configurable_and_does_not_suppress_pattern_matches():
    assert secret_spans(f"for example {RANDOM_KEY}") and not secret_spans(
        RANDOM_KEY, allow_list=["^q7Z"]
    )
    assert secret_spans("token=example") == [("assign", 0, 13)]


def test_scans_edge_case_rows_and_redacts_only_secrets(spark):
    filler = random_text(1, 50_000)
    text = f"😀 {filler} token = '{'0a1b' * 6}' {RANDOM_KEY}"
    docs_df = make_documents_df(spark, [*edge_case_rows(), (1, text)]).withColumn(
        "n_chars", F.lit(-1)
    )
    start = len(filler) + 3
    spans = [
        ("assign", start, start + 33),
        ("hex", start + 9, start + 33),
        ("entropy_base64", start + 35, len(text)),
    ]
    assert rows_of(find_secrets(docs_df)) == sort_rows(
        [(1, spans), *((doc_id, []) for doc_id, _ in edge_case_rows())]
    )

    redacted_df = redact_secrets(docs_df, length_column="n_chars")
    redacted_text = f"😀 {filler} [REDACTED]' [REDACTED]"
    expected = sort_rows(
        [
            (1, redacted_text, len(redacted_text)),
            *((*row, -1) for row in edge_case_rows()),
        ]
    )
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and rows_of(redacted_df, "doc_id", "text", "n_chars") == expected
    )
    assert find_secrets(docs_df.limit(0)).isEmpty()
