"""Tests for the compiled transducer and its prefix scan, using the tokenizers library as the reference."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm.token_counts import chunk_token_offsets, count_tokens
from spendlens.llm.transducer import END, START, CountingTransducer, transducer_for
from tests.builders import rows_of
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    make_documents_df,
    sort_rows,
    reference_token_ids,
    edge_case_rows,
    random_text,
    edge_case_texts,
)

# Texts with no split points, where a token boundary can depend on all preceding characters.
LONG_UNSPLIT_TEXTS = [
    "a" * 1501,
    "=" * 1300,
    " " * 1200 + "x",
    "0" * 1111,
    "北京😀" * 400,
    random_text(1, 300).replace(" ", ""),
]


def library_count(text: str | None) -> int:
    return len(reference_token_ids(BYTE_TOKENIZER, text))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text())
def test_token_count_matches_reference_for_arbitrary_text(text):
    assert transducer_for(BYTE_TOKENIZER).run(START, [*text, END]) == (
        START,
        library_count(text),
    )


def test_edge_case_counts_match_reference_with_transition_cache_eviction():
    transducer = CountingTransducer(BYTE_TOKENIZER, kept_transitions=500)
    texts = edge_case_texts(3000, 16) + LONG_UNSPLIT_TEXTS
    assert [transducer.run(START, [*text, END])[1] for text in texts] == list(
        map(library_count, texts)
    )


def test_candidate_states_from_preceding_context_include_true_state():
    transducer = transducer_for(BYTE_TOKENIZER)
    for text in [*LONG_UNSPLIT_TEXTS, "".join(edge_case_texts(200, 16))]:
        for boundary in range(900, 907):
            assert transducer.run(START, text[:boundary])[0] in transducer.states_after(
                text[boundary - 512 : boundary]
            )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CountingTransducer(WORD_TOKENIZER)


def test_multilevel_prefix_scan_is_exact_with_small_chunks_and_insufficient_context(
    large_scale_spark,
):
    texts = [*edge_case_texts(60, 60), *(text[:200] for text in LONG_UNSPLIT_TEXTS)]
    docs_df = make_documents_df(large_scale_spark, list(enumerate(texts)))
    transducer = transducer_for(BYTE_TOKENIZER)
    chunks = chunk_token_offsets(
        docs_df, BYTE_TOKENIZER, chunk_chars=7, context_chars=20, fan_in=4
    ).collect()
    assert len(chunks) == sum(max(1, -(-len(text) // 7)) for text in texts)
    assert all(
        row.tokens_before
        == transducer.run(START, texts[row.doc_id][: row.chunk * 7])[1]
        for row in chunks
    )
    totals = {
        row.doc_id: row.tokens_before + row.tokens for row in chunks if row.is_last
    }
    assert totals == dict(enumerate(map(library_count, texts)))


def test_count_tokens_handles_edge_cases_and_deduplicates_rows(spark):
    docs_df = make_documents_df(spark, edge_case_rows() * 2)
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in set(edge_case_rows())
    ]
    assert rows_of(count_tokens(docs_df, BYTE_TOKENIZER)) == sort_rows(expected)
    assert count_tokens(docs_df.limit(0), BYTE_TOKENIZER).isEmpty()
