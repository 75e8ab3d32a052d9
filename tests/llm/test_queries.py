"""Tests for the built-in corpus queries on realistic test data."""

from __future__ import annotations

import hashlib
import html
import re
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendlens.llm import queries
from spendlens.llm.__main__ import main
from tests.builders import rows_of
from tests.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, reference_token_ids
from tests.llm.test_neighbours import recall
from tests.llm.test_secret_scan import pattern_spans
from tests.llm.test_simhash import (
    brute_force_close_pairs,
    reference_components,
    plain_fingerprint,
)
from tests.test_lost_executors import build_with_executor_losses


def read_column_by_id(
    data_dir: str, table_name: str, column_name: str
) -> dict[int, object]:
    """Return a column's values keyed by the table's ID, in ascending ID order."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


@pytest.fixture(scope="module")
def byte_ids(texts):
    return {
        doc_id: reference_token_ids(BYTE_TOKENIZER, text)
        for doc_id, text in texts.items()
    }


@pytest.fixture
def run(spark, data_dir):
    def run_query(query, schema_prefix: str) -> list[tuple]:
        result_df = query(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        return rows_of(result_df)

    return run_query


def test_hilbert_neighbours(run, data_dir):
    embeddings = np.array(
        list(read_column_by_id(data_dir, "embeddings", "embedding").values())
    )
    neighbours = run(
        queries.hilbert_neighbours,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    assert (
        len(neighbours) == 5 * len(embeddings[::50])
        and recall(embeddings, neighbours) >= 0.9
    )


def test_toxicity_scores(run, texts, data_dir):
    scored = run(
        queries.toxicity_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert [row[:2] for row in scored] == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in texts
    ]
    labels = read_column_by_id(data_dir, "labels", "toxic")
    assert (
        np.mean(
            [
                labels[n] == predicted
                for n, held_out, _, predicted in scored
                if held_out and n in labels
            ]
        )
        >= 0.95
    )


def test_benchmark_leaks(run, texts, data_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        item_id: normalize(text)
        for item_id, text in read_column_by_id(data_dir, "benchmark", "text").items()
    }
    docs = {doc_id: normalize(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, item_id)
        for doc_id, doc in docs.items()
        for item_id, item in items.items()
        if item in doc
    ]
    assert (
        expected
        and [
            row[:2]
            for row in run(queries.benchmark_leaks, "doc_id bigint, item_id bigint")
        ]
        == expected
    )


def test_license_findings(run, texts):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0-only": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    actual = {
        row[0]: set(row[1])
        for row in run(
            queries.license_findings, "doc_id bigint, licenses array<string>"
        )
    }
    assert actual == {
        n: {name for name, phrase in phrases.items() if phrase in text}
        for n, text in texts.items()
    }


def test_packed_pieces(run, byte_ids):
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    pieces = run(queries.packed_pieces, ", ".join(f"{name} bigint" for name in columns))
    assert all(
        crc == checksum([*byte_ids[n], 1][start : start + length])
        for n, start, length, crc, *_ in pieces
    )
    offsets, lengths = zip(
        *sorted((piece[5] * 2048 + piece[6], piece[2]) for piece in pieces)
    )
    assert list(accumulate(lengths, initial=0)) == [
        *offsets,
        sum(len(ids) + 1 for ids in byte_ids.values()),
    ]


def test_simhash_groups(run, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    components = reference_components(
        fingerprints.values(), brute_force_close_pairs(set(fingerprints.values()), 4)
    )
    component_ids = {
        components[value]: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{value % 2**64:016x}", component_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        run(
            queries.simhash_groups,
            "doc_id bigint, fingerprint string, component_id bigint",
        )
        == expected
    )


def test_secret_findings(run, texts):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    for row, (doc_id, text) in zip(
        run(queries.secret_findings, schema), texts.items(), strict=True
    ):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in pattern_spans(text)
        )
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        assert row == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_document_token_counts(run, texts, byte_ids):
    expected = [
        (n, len(texts[n].encode()), len(ids), len(ids) > 1024)
        for n, ids in byte_ids.items()
    ]
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    assert run(queries.document_token_counts, schema) == expected


def test_token_file_contents(run, texts):
    ids = [[*reference_token_ids(WORD_TOKENIZER, text), 2] for text in texts.values()]
    expected = list(
        zip(
            texts,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(checksum, ids),
        )
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    assert run(queries.token_file_contents, schema) == expected


def test_page_main_text(run, data_dir):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    urls = read_column_by_id(data_dir, "pages", "url")
    articles = map(
        extract_article, read_column_by_id(data_dir, "pages", "html").values()
    )
    expected = [(*page, text, len(text)) for page, text in zip(urls.items(), articles)]
    assert (
        run(
            queries.page_main_text,
            "page_id bigint, url string, text string, n_chars bigint",
        )
        == expected
    )


def test_cli_writes_query_result(data_dir, texts, tmp_path):
    main(["secret_findings", "--data", data_dir, "--output", str(tmp_path / "found")])
    assert pq.read_table(tmp_path / "found").num_rows == len(texts)


@pytest.mark.parametrize(
    "query",
    [queries.simhash_groups, queries.packed_pieces, queries.token_file_contents],
)
def test_results_are_unchanged_after_executor_loss(spark, data_dir, query):
    assert rows_of(build_with_executor_losses(spark, query, data_dir)) == rows_of(
        query(spark, data_dir)
    )
