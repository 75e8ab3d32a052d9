"""Extract the main text of web pages using a site style tree (based on Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each node represents all elements at the same path.
Boilerplate repeated across a site has low layout and text entropy, and is removed from every page.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.page_tree import (
    ARTICLE,
    FORM,
    FURNITURE,
    PLAIN,
    Node,
    Page,
    hash_text,
    parse_page,
)
from spendlens.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    sanitize_text,
)
from spendlens.plans.joins import lookup_join
from spendlens.plans.scratch import materialize, self_tidying

HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"

# Style entropy is weighted by 1 - ATTENUATION ** styles, so it counts more for nodes with more styles.
ATTENUATION = 0.9

# Ads and comments vary between pages just as articles do, and small sites repeat too little to reveal
# boilerplate. A node's importance is therefore weighted by its region in the page's own markup.
REGION_WEIGHTS = {ARTICLE: 4.0, PLAIN: 1.0, FURNITURE: 0.25}

# A form may wrap a whole page, and an article may be only a teaser. Text in these regions is therefore
# down-weighted only if one article is longer than all of it combined. Otherwise it is treated as plain.
UNMARKED_REGIONS = (PLAIN, FORM)
OUTSIDE_ARTICLE_WEIGHT = 0.25

NODES_TYPE = (
    "array<struct<node: bigint, parent: bigint, label: string, style: bigint, weight: double,"
    " blocks: array<struct<block: bigint, chars: bigint>>>>"
)


@self_tidying
def extract_main_text(pages: DataFrame, min_importance: float = 0.4) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, one block per line.

    A node's text is dropped if its importance in the :func:`site_style_tree`, weighted by markup
    and link density, is below ``min_importance``. A subtree with no important nodes is thus pruned
    entirely. The longest article node is always kept, however often the site duplicates it.

    Null or empty HTML produces empty text, and long or malformed HTML is parsed in full. A page
    without a host is treated as its own site. Every input row produces an output row, including
    duplicates and rows with null ids. Empty input returns no rows.
    """
    keyed_pages = _with_page_keys(pages)
    outlines = materialize(_build_outlines(keyed_pages))
    scores = materialize(
        _merge(outlines)
        .where("importance < 1 AND content IS NOT NULL")
        .select("node", "importance")
    )
    # Importance is at most 1, so nodes whose weight is already below the threshold can skip the join.
    candidates = outlines.select("page", F.inline("nodes")).where(
        F.col("weight") >= min_importance
    )
    noise = materialize(
        lookup_join(candidates.select("page", "node", "weight"), scores, ["node"])
        .where(F.col("importance") * F.col("weight") < min_importance)
        .groupBy("page")
        .agg(F.collect_set("node").alias("noise"))
    )

    def extract_page_text(html: str, site: str, noise_keys: list[int] | None) -> str:
        page = parse_page(html, site)
        content_keys = {
            node.key
            for node, weight in _node_weights(page).items()
            if weight >= min_importance
        }.difference(noise_keys or ())
        return "\n".join(
            block for node, block in page.blocks if node.key in content_keys
        )

    def prune(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            texts = map(
                extract_page_text,
                *(batch[name].to_pylist() for name in ("html", "site", "noise")),
            )
            yield batch["page_id"], batch["url"], list(texts)

    return map_batches(
        lookup_join(keyed_pages, noise, ["page"], "left"),
        prune,
        "page_id bigint, url string, text string",
    )


@self_tidying
def site_style_tree(pages: DataFrame) -> DataFrame:
    """Return one row per ``site`` and ``node``, with its ``parent``, ``label`` and counts of ``pages`` and ``styles``.

    ``presentation`` is the entropy of the node's styles. ``content`` is one minus the mean entropy of
    its text blocks' distribution across pages, or null if it has no text. Both range from 0 to 1, as
    does the combined ``importance`` score. Duplicate pages are counted once.
    """
    return _merge(materialize(_build_outlines(_with_page_keys(pages))))


def _with_page_keys(pages: DataFrame) -> DataFrame:
    host = F.nullif(
        F.lower(F.regexp_extract(sanitize_text("url"), HOST_PATTERN, 1)), F.lit("")
    )
    site = F.coalesce(host, F.xxhash64("html").cast("string"))
    pages_with_site = pages.select(
        F.col("page_id").cast("long"), "url", "html", site.alias("site")
    )
    return pages_with_site.withColumns(
        {"page": F.xxhash64("site", "html"), "html": sanitize_text("html")}
    )


def _build_outlines(keyed_pages: DataFrame) -> DataFrame:
    """Parse each page into nodes with hashed styles and blocks, plus a ``digest`` for deduplication."""

    def parse_outlines(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            parsed_pages = list(
                map(parse_page, batch["html"].to_pylist(), batch["site"].to_pylist())
            )
            nodes = list(map(_outline_nodes, parsed_pages))
            yield batch["page"], batch["site"], list(
                map(_page_digest, parsed_pages)
            ), nodes

    schema = f"page bigint, site string, digest bigint, nodes {NODES_TYPE}"
    outlines = map_batches(
        keyed_pages.select("page", "site", "html"), parse_outlines, schema
    )
    return outlines.withColumn("row", F.monotonically_increasing_id())


def _outline_nodes(page: Page) -> list[tuple]:
    weights = _node_weights(page)
    return [
        (
            node.key,
            node.parent and node.parent.key,
            node.label,
            hash_text(" ".join(node.style)),
            weights.get(node),
            [(hash_text(block), len(block)) for block in dict.fromkeys(node.blocks)],
        )
        for node in page.nodes
    ]


def _page_digest(page: Page) -> int:
    regions = (
        (ARTICLE, PLAIN) if _has_main_article(page) else (ARTICLE, *UNMARKED_REGIONS)
    )
    content_text = "\n".join(
        block for node, block in page.blocks if node.region in regions
    )
    return hash_text(content_text, page.nodes[0].key)


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    row_key = F.struct("page", "row")
    digest_groups = outlines.groupBy("digest").agg(
        F.min(row_key).alias("first"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        outlines, materialize(digest_groups.where("copies > 1")), ["digest"], "left"
    )
    return joined.where(F.col("first").isNull() | (F.col("first") == row_key))


def _merge(outlines: DataFrame) -> DataFrame:
    """Merge outlines into the site style tree. Every step is an aggregation, so no task collects a whole host."""
    nodes = _deduplicate_pages(outlines).select("site", F.inline("nodes"))
    count, n_pages = F.col("count"), F.col("pages")
    group_keys = ["node", "site", "parent", "label"]
    style_stats = (
        nodes.groupBy(*group_keys, "style")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("styles"),
            F.sum(count * F.log(count)).alias("sameness"),
        )
    )
    text_stats = (
        nodes.select("node", F.inline("blocks"))
        .groupBy("node", "block")
        .agg(F.count("*").alias("count"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg((F.sum(F.col("chars") * F.log(count)) / F.sum("chars")).alias("spread"))
    )
    # Add-one smoothing: a small sample of pages is not proof that a block appears on every page.
    content = 1 - F.col("spread") / F.log(n_pages + 1)
    presentation = F.when(n_pages == 1, 1.0).otherwise(
        1 - F.col("sameness") / (n_pages * F.log(n_pages))
    )
    style_diversity = (1 - F.pow(F.lit(ATTENUATION), "styles")) * presentation
    importance = 1 - (1 - F.coalesce(content, F.lit(0.0))) * (1 - style_diversity)
    scores = {
        "presentation": presentation,
        "content": content,
        "importance": importance,
    }
    rounded = (F.round(score, 6).alias(name) for name, score in scores.items())
    return style_stats.join(text_stats, "node", "left").select(
        "site", "node", "parent", "label", "pages", "styles", *rounded
    )


def _has_main_article(page: Page) -> bool:
    """Return whether any single article is longer than all non-link text in the unmarked regions."""
    article_roots = {}
    article_chars = Counter()
    unmarked_chars = 0
    for node in page.nodes:
        if node.region == ARTICLE:
            article_roots[node] = article_roots.get(node.parent, node)
            article_chars[article_roots[node]] += sum(map(len, node.blocks))
        elif node.region in UNMARKED_REGIONS:
            unmarked_chars += max(sum(map(len, node.blocks)) - node.linked_chars, 0)
    return max(article_chars.values(), default=0) > unmarked_chars


def _node_weights(page: Page) -> dict[Node, float]:
    """Return a markup-based weight for each node that contains text."""
    char_counts = {
        node: sum(map(len, node.blocks)) for node in page.nodes if node.blocks
    }
    longest_article_node = max(
        (node for node in char_counts if node.region == ARTICLE),
        key=char_counts.get,
        default=None,
    )
    has_article = _has_main_article(page)

    def compute_weight(node: Node) -> float:
        if node.region not in UNMARKED_REGIONS:
            return (
                math.inf
                if node is longest_article_node
                else REGION_WEIGHTS[node.region]
            )
        return (
            OUTSIDE_ARTICLE_WEIGHT
            if has_article
            else REGION_WEIGHTS[PLAIN] * (1 - node.linked_chars / char_counts[node])
        )

    return {node: compute_weight(node) for node in char_counts}
