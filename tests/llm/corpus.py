"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import struct
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.token_ids import tokenizer_file
from tests.builders import frame

BYTE_TOKENIZER = tokenizer_file("byte_bpe_50k.json")
WORD_TOKENIZER = tokenizer_file("word_bpe_49k.json")

SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "lé",
    "mi",
    "no",
    "pü",
    "ra",
    "si",
    "to",
    "vu",
    "wa",
    "zo",
]

# Text fragments that tokenizers and word splitters are most likely to mishandle.
EDGE_CASE_FRAGMENTS = [
    *"'srlvetaA1!.,<=é×ßİ北😀 \n\t\0\x1c\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}",
    *[
        " ",
        "re",
        "ll",
        "the",
        "tion",
        "aaaa",
        "23",
        "|>",
        "<|end",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key doc item page site fingerprint component leader count score spans redacted ids n_tokens start part first "
    "window chunk steps toxic draw example family point rank weak rewritten sentence_ids licenses seed KEY_"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words that has little overlap with texts from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_texts(num_texts: int, max_fragments: int) -> list[str]:
    rng = random.Random(num_texts)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(num_texts)
    ]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, duplicates, a null id and an id with two texts."""
    long_text = random_text(900, 60_000) + " " + "x" * 3000
    duplicate_row = (905, random_text(901, 30))
    texts = [None, "", " \n\t", long_text, "İ北😀 ß\0 <|endoftext|>"]
    return [
        *enumerate(texts, 900),
        duplicate_row,
        duplicate_row,
        (None, random_text(902, 20)),
        (906, random_text(903, 9)),
        (906, random_text(904, 9)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame of up to three partitions, with extra columns that collide with operator columns."""
    return with_conflicting_columns(
        frame(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed_ids)]
