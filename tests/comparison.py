"""Comparing a DataFrame with the result of SQL run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa

from spendlens.schemas import TABLE_SCHEMAS
from spendlens.sources.tables import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process database with the folder's tables as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL over the folder's tables and any further ones."""
    with connect(data_dir) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Same columns, types and rows in any order. Doubles may differ in their last digits."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_first = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in exact_first]
    actual = actual.sort_by(order)
    expected = expected.sort_by(order)
    for field in exact_first:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            same = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-12,
                atol=1e-12,
                equal_nan=True,
            )
            same &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            same = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        wrong = np.flatnonzero(~same)[:2]
        assert (
            same.all()
        ), f"{field.name}: {actual.take(wrong).to_pylist()} != {expected.take(wrong).to_pylist()}"
