"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendlens.queries import (
    attribution,
    audits,
    comparison,
    ingest,
    learning,
    merges,
    peers,
    profiling,
    publishing,
    reports,
    restatements,
    roster,
    streams,
    trends,
    vendors,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    roster,
    attribution,
    reports,
    profiling,
    peers,
    trends,
    comparison,
    publishing,
    merges,
    restatements,
    audits,
    vendors,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each query module, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
