"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tasks import Batches, Columns, map_batches
from spendlens.llm.token_ids import (
    PartitionCounter,
    tokenize_batches,
    compute_partition_offsets,
    select_texts,
    with_global_offset,
)
from spendlens.plans.scratch import materialize

ID_BYTES = 4


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one row per piece.

    The first pass tokenizes each partition once and materializes it with running token counts. Prefix
    sums over the partition totals give global offsets, and the second pass splits at multiples of
    ``sequence_length``. Tokens are never shuffled, and every sequence except the last is full.
    Documents are packed in input order, so sort or shuffle ``docs`` first to control it.

    Returns ``doc_id``; the piece's ``start`` within its document and its ``length``; ``doc_tokens``;
    ``sequence_id`` and the ``offset`` within that sequence; and ``ids``, as little-endian 32-bit integers.

    Null or empty text yields only ``end_id``, and long text spans multiple sequences. Every row is
    packed, including duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")

    def tokenize_and_count(batches: Batches) -> Iterator[Columns]:
        counter = PartitionCounter()
        for doc_ids, n_tokens, ids in tokenize_batches(batches, tokenizer_path, end_id):
            yield doc_ids, n_tokens, ids, *counter.place(n_tokens)

    schema = (
        "doc_id bigint, n_tokens bigint, ids binary, part int, start_in_part bigint"
    )
    tokenized = materialize(map_batches(select_texts(docs), tokenize_and_count, schema))
    with_offsets = with_global_offset(
        tokenized, compute_partition_offsets(tokenized), "first"
    )

    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("n_tokens")
    window_starts = F.sequence(
        doc_start - doc_start % sequence_length,
        doc_end - 1,
        F.lit(sequence_length).cast("long"),
    )
    piece_start = F.greatest(doc_start, "window")
    start_in_doc = piece_start - doc_start
    length = F.least(doc_end, F.col("window") + sequence_length) - piece_start
    return with_offsets.withColumn("window", F.explode(window_starts)).select(
        "doc_id",
        start_in_doc.alias("start"),
        length.alias("length"),
        F.col("n_tokens").alias("doc_tokens"),
        F.expr(f"window div {sequence_length}").alias("sequence_id"),
        (piece_start - F.col("window")).alias("offset"),
        F.substr(
            "ids",
            (start_in_doc * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``ids`` and document ``boundaries``.

    A short sequence is padded to ``sequence_length``, unless its own length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded = F.rpad(
        ids, sequence_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )
