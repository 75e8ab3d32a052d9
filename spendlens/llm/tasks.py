"""Helpers for running Python functions inside Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from spendlens.plans.shipping import ship_package

# Vectorised functions allocate several array elements per input byte, so their input is sliced to about this size.
SLICE_BYTES = 256 * 1024

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence | np.ndarray | pa.Array]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield sequences of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain memory freed by earlier ones.
        pa.default_memory_pool().release_unused()
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = func.__name__
    return df.mapInArrow(run, schema)


def map_text_column(
    spark: SparkSession, func: Callable[[list[str]], Sequence], result_type: str
) -> Column:
    """Return an Arrow UDF column that applies ``func`` to batches of ``text``, producing one value per row."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[start:end].to_pylist())
            for start, end in _slice_bounds(texts, SLICE_BYTES)
        ]
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters and projections.
    return F.arrow_udf(run, result_type).asNondeterministic()(sanitize_text())


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a non-null join key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("digest"),
    )


DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding up to ``target_bytes`` of a string or binary column, plus at most one row."""
    for batch in batches:
        for start, end in _slice_bounds(batch[column], target_bytes):
            yield batch[start:end]


def _slice_bounds(values: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    offsets, _ = flat_bytes(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(values)])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based offsets and a zero-copy view of the data in a string or binary array without nulls."""
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offset_buffer, data = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets
