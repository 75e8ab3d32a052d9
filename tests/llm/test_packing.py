"""Tests for tokenization and sequence packing, using the tokenizers library as the reference."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from spendlens.llm import token_ids
from spendlens.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    make_documents_df,
    reference_token_ids,
    edge_case_rows,
    random_text,
    edge_case_texts,
    unpack_token_ids,
)


def assert_matches_reference_tokenizer(path: str, texts: list[str]) -> None:
    encoder = token_ids.Encoder(path)
    for batch in (
        pa.array(texts),
        pa.array(texts, pa.large_string())[7:],
        pa.array([""]),
    ):
        offsets, ids = encoder.encode(batch, end_id=1)
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            [*reference_token_ids(path, text), 1] for text in batch.to_pylist()
        ]


@pytest.mark.parametrize("remembered", [10, 1_000_000])
@pytest.mark.parametrize("path", [BYTE_TOKENIZER, WORD_TOKENIZER], ids=["byte", "word"])
def test_cached_fragment_encoding_matches_full_text_encoding(
    monkeypatch, path, remembered
):
    monkeypatch.setattr(token_ids, "REMEMBERED_FRAGMENTS", remembered)
    latin_text = " ".join(
        f"{chr(code)} a{chr(code)}. {chr(code)}b" for code in range(0x250)
    )
    assert_matches_reference_tokenizer(
        path, [*edge_case_texts(3000, 16), latin_text, random_text(1, 3000).title()]
    )


def test_nonstandard_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    with open(BYTE_TOKENIZER) as config_file:
        config = json.load(config_file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_matches_reference_tokenizer(
        str(tmp_path / "prefixed.json"), edge_case_texts(200, 16)
    )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    large_scale_spark,
):
    rows = [*((n, random_text(n, n * 3)) for n in range(40)), *edge_case_rows()]
    pieces_df = pack_documents(
        make_documents_df(large_scale_spark, rows),
        BYTE_TOKENIZER,
        end_id=1,
        sequence_length=100,
    )
    reconstructed, position = [], 0
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (
            divmod(position, 100) == (piece.sequence_id, piece.offset)
            and 0 < piece.length <= 100 - piece.offset
        )
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(unpack_token_ids(piece.ids))
        position += piece.length
    expected = [
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    assert reconstructed == [(doc_id, len(ids), ids) for doc_id, ids in expected]


@pytest.mark.parametrize(
    ("count", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, count, last):
    pieces_df = pack_documents(
        make_documents_df(spark, [(n, "") for n in range(count)]),
        BYTE_TOKENIZER,
        1,
        sequence_length=8,
    )
    sequences = (
        assemble_sequences(pieces_df, sequence_length=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [unpack_token_ids(sequence.ids) for sequence in sequences] == [[1] * 8, last]
    assert [piece.doc_id for piece in sequences[1].boundaries] == list(range(8, count))


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents_df(spark, []), BYTE_TOKENIZER, end_id=1
    ).isEmpty()
