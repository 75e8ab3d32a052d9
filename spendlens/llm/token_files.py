"""A compact file format for a tokenized corpus: Huffman-encoded token ids in document order.

The output directory holds three Parquet tables, so Spark's commit protocol protects it from executor loss:

- ``records``, sorted by ascending ``doc_id``: a document's ``n_tokens``, its encoded ``bits``, the bit
  offset of each block as ``checkpoints``, and its ``part`` and ``start_in_part`` in the token stream.
  Each block can be decoded independently.
- ``parts``: the global token offset of each partition.
- ``code``, written last: a single row with the code length of every token id, which fully defines a
  canonical Huffman code, and the number of tokens per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.huffman import EncodedBatch, HuffmanCode, code_lengths
from spendlens.llm.tasks import (
    Batches,
    Columns,
    binary_array,
    flat_bytes,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from spendlens.llm.token_ids import (
    PartitionCounter,
    compute_partition_offsets,
    token_ids,
    with_global_offset,
)
from spendlens.plans.scratch import materialize, replace_materialized, tidied

ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, bits binary, checkpoints array<bigint>"
)
RECORDS_SCHEMA = f"{ENCODED_SCHEMA}, part int, start_in_part bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_tokens: int = 128,
) -> None:
    """Tokenize documents and write their token ids to a new directory at ``path``, using one shared Huffman code.

    The code is built from corpus-wide token frequencies. Only encoded data is shuffled for the sort.

    A null or empty text is stored as just ``end_id``, and long texts span multiple blocks. Every row
    is written: null document ids sort first, and ties are broken by a hash of the encoded tokens.
    Empty input produces a directory that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    vocab_size = (
        max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    with tidied(spark):
        tokenized_docs = materialize(
            token_ids(docs, tokenizer_path, end_id, id_dtype.str)
        )
        code = HuffmanCode(
            code_lengths(
                _count_ids(tokenized_docs, id_dtype, vocab_size), max_code_bits
            ),
            block_tokens,
        )
        encoded_docs = replace_materialized(
            tokenized_docs, _encode(tokenized_docs, id_dtype, code)
        )
        sorted_docs = encoded_docs.orderBy("doc_id", F.xxhash64("bits"))
        map_batches(sorted_docs, _count_in_part, RECORDS_SCHEMA).write.parquet(
            f"{path}/records"
        )
    compute_partition_offsets(_read_records(spark, path)).write.parquet(f"{path}/parts")
    header = pa.table(
        {"lengths": [code.lengths.tobytes()], "block_tokens": [block_tokens]}
    )
    spark.createDataFrame(header).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and little-endian 32-bit ``ids``."""
    header = spark.read.parquet(f"{path}/code").first()
    code = HuffmanCode(np.frombuffer(header.lengths, np.uint8), header.block_tokens)

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "bits"):
            n_tokens = batch["n_tokens"].to_numpy()
            ids = code.decode(
                EncodedBatch(batch["bits"], batch["checkpoints"]), n_tokens
            )
            yield batch["doc_id"], batch["start"], n_tokens, binary_array(
                lengths_to_offsets(n_tokens), ids
            )

    records = with_global_offset(
        _read_records(spark, path), spark.read.parquet(f"{path}/parts"), "start"
    )
    return map_batches(
        records, decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORDS_SCHEMA).parquet(f"{path}/records")


def _count_ids(
    tokenized_docs: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Each task, and the final aggregation, emits at most one row per id."""

    def count_ids(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                flat_bytes(batch["ids"])[1].view(id_dtype), minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        tokenized_docs.select("ids"), count_ids, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _encode(
    tokenized_docs: DataFrame, id_dtype: np.dtype, code: HuffmanCode
) -> DataFrame:
    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids"):
            offsets, data = flat_bytes(batch["ids"])
            yield batch["doc_id"], batch["n_tokens"], *code.encode(
                offsets // id_dtype.itemsize, data.view(id_dtype)
            )

    return map_batches(tokenized_docs, encode, ENCODED_SCHEMA)


def _count_in_part(batches: Batches) -> Iterator[Columns]:
    counter = PartitionCounter()
    for batch in batches:
        yield *batch.columns, *counter.place(batch["n_tokens"].to_numpy())
