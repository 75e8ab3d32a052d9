"""Projections that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    A single-row generator produces the same columns but is not inlined by the optimizer.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(record))
    )
