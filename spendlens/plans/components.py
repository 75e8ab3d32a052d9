"""Connected components by graph contraction, with an iteration count logarithmic in component size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.plans.joins import lookup_join_many
from spendlens.plans.scratch import materialize, self_tidying, replace_materialized


@self_tidying
def with_components(rows: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add a ``component`` id shared by all rows whose ``node`` ids are connected.

    ``links`` is an edge list with bigint columns ``a`` and ``b``. Each iteration merges every node into
    its neighbourhood's representative, so the graph shrinks geometrically and no component has to fit
    in a single task.
    """
    mappings: list[DataFrame] = []
    links = materialize(_deduplicate_edges(links))
    while not links.isEmpty():
        representatives = materialize(_select_representatives(links, len(mappings)))
        mappings.append(representatives)
        links = replace_materialized(
            links, _deduplicate_edges(_relabel_nodes(links, representatives, "a", "b"))
        )

    rows = rows.withColumn("component", F.col(node))
    if not mappings:
        return rows
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = materialize(
            _relabel_nodes(mappings.pop(), final_mapping, "leader")
        )
    return _relabel_nodes(rows, final_mapping, "component")


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    ordered = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _select_representatives(links: DataFrame, iteration: int) -> DataFrame:
    # Alternate orderings: id order contracts a star around its lowest id in one step; hash order halves long chains.
    def sort_key(column: str) -> Column:
        return F.xxhash64(column, F.lit(iteration)) if iteration % 2 else F.col(column)

    candidate = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(F.col("b"))
    return (
        links.select(
            F.explode(F.array("a", "b")).alias("node"), candidate.alias("nominee")
        )
        .groupBy("node")
        .agg(F.min_by("nominee", sort_key("nominee")).alias("leader"))
    )


def _relabel_nodes(
    rows: DataFrame, representatives: DataFrame, *columns: str
) -> DataFrame:
    """Replace the node ids in ``columns`` with their representatives, leaving unmapped ids unchanged."""
    joined = lookup_join_many(
        rows,
        {name: representatives.toDF(name, f"_new_{name}") for name in columns},
        "left",
        narrow=True,
    )
    return joined.withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in columns}
    ).select(*rows.columns)
