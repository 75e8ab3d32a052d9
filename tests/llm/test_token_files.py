"""Tests for Huffman codes against a brute-force reference, and round-trip tests for token files."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from spendlens.llm.huffman import EncodedBatch, HuffmanCode, code_lengths
from spendlens.llm.tasks import lengths_to_offsets
from spendlens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    WORD_TOKENIZER,
    make_documents_df,
    sort_rows,
    reference_token_ids,
    edge_case_rows,
    random_text,
    unpack_token_ids,
)


@pytest.mark.parametrize("max_bits", [3, 4, 7])
def test_length_limited_prefix_code_is_optimal(max_bits):
    rng = np.random.default_rng(max_bits)
    for size in [*range(1, 9)] * 4:
        counts = 3 ** rng.integers(0, 7, size)
        candidates = combinations_with_replacement(range(1, max_bits + 1), size)
        min_cost = min(
            np.sort(counts)[::-1] @ candidate
            for candidate in candidates
            if (0.5 ** np.array(candidate)).sum() <= 1
        )
        *lengths, unused_symbol_length = code_lengths(np.append(counts, 0), max_bits)
        assert (
            counts @ lengths == min_cost
            and max(lengths) <= max_bits
            and unused_symbol_length == 0
        )
        assert (0.5 ** np.array(lengths)).sum() <= 1


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="room for 5 ids"):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical_and_records_are_byte_aligned():
    encoded = HuffmanCode(np.array([3, 1, 0, 3, 2]), 2).encode(
        np.array([0, 4, 5]), np.array([1, 4, 0, 3, 4])
    )
    assert encoded.bits.to_pylist() == [
        bytes([0b0_10_110_11, 0b1_0000000]),
        bytes([0b10_000000]),
    ]
    assert encoded.checkpoints.to_pylist() == [[0, 3], [0]]


@pytest.mark.parametrize("max_bits", [6, 25])
def test_records_round_trip_and_blocks_decode_independently(max_bits):
    rng = np.random.default_rng(0)
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits), 16)
    n_tokens = np.array([100, 1, 15, 16, 17, *rng.integers(1, 5, 300)])
    ids = rng.integers(0, 40, n_tokens.sum())
    encoded = code.encode(lengths_to_offsets(n_tokens), ids)
    assert (
        code.lengths.max() == max_bits and (code.decode(encoded, n_tokens) == ids).all()
    )
    fourth_block = EncodedBatch(
        encoded.bits[:1], pa.array([[encoded.checkpoints[0][3].as_py()]])
    )
    assert (code.decode(fourth_block, np.array([16])) == ids[48:64]).all()


def test_files_contain_all_rows_sorted_by_doc_id(large_scale_spark, tmp_path):
    rows = [
        *((n * 37 % 100 - 50, random_text(n, n)) for n in range(100)),
        *edge_case_rows(),
    ]
    write_token_files(
        make_documents_df(large_scale_spark, rows),
        str(tmp_path),
        WORD_TOKENIZER,
        end_id=2,
        block_tokens=32,
    )
    actual = (
        read_token_files(large_scale_spark, str(tmp_path)).orderBy("start").collect()
    )
    expected = sort_rows(
        [
            (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 2])
            for doc_id, text in rows
        ]
    )
    assert (
        sort_rows([(row.doc_id, unpack_token_ids(row.ids)) for row in actual])
        == expected
    )
    assert [row.start for row in actual] == lengths_to_offsets(
        [row.n_tokens for row in actual]
    )[:-1].tolist()

    parts = [pq.read_table(part) for part in sorted(tmp_path.glob("records/part-*"))]
    records = pa.concat_tables(parts).to_pydict()
    assert len(parts) > 1 and records["doc_id"] == [row.doc_id for row in actual] == [
        row[0] for row in expected
    ]
    assert 8 * sum(map(len, records["bits"])) < 9 * sum(records["n_tokens"])


@pytest.mark.parametrize("count", [0, 3])
def test_empty_or_null_input_round_trips_and_overwrite_is_rejected(
    spark, tmp_path, count
):
    docs_df = make_documents_df(spark, [(n, None) for n in range(count)])
    write_token_files(docs_df, str(tmp_path), WORD_TOKENIZER, end_id=2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), WORD_TOKENIZER, end_id=3)
    assert [
        unpack_token_ids(row.ids)
        for row in read_token_files(spark, str(tmp_path)).collect()
    ] == [[2]] * count
