"""Parse a web page into a tree of layout elements, each with the text blocks it directly contains."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import xxhash

PLAIN = "plain"
ARTICLE = "article"
FURNITURE = "furniture"
FORM = "form"

# Layout elements, which become tree nodes.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table td "
    "th ul".split()
)
# Elements that only delimit text blocks.
TEXT_TAGS = frozenset(
    "address blockquote body br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())

# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Markers that also apply to inline elements, where "comment" or "header" usually just styles code or a heading link.
INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts hidden promo sponsor sponsored".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_CONTENT_TAGS = "script|style|title|textarea|noscript|noembed|noframes|template|iframe|select|datalist"
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_NON_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CONTROL_TAGS = frozenset("audio button canvas svg video".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_MARKER_ATTRIBUTE = re.compile(r"\s(?:class|id|style|hidden)\b", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[A-Za-z][a-z])(?=[A-Z][a-z]{2})")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Node:
    """An HTML element. Elements at the same path share a ``key`` across all pages of a site.

    ``style`` is the sequence of child labels, and ``region`` is the region type inferred from the markup.
    """

    key: int
    parent: Node | None
    tag: str
    label: str
    region: str
    style: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    linked_chars: int = 0
    child_counts: dict[str, int] = field(default_factory=dict)


class Page(NamedTuple):
    """A parsed page: its nodes in pre-order, and its ``(node, text)`` blocks in document order."""

    nodes: list[Node]
    blocks: list[tuple[Node, str]]


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


@lru_cache(maxsize=4096)
def _parse_label_and_markers(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label, stripped of digits that vary between pages, and the markers of its purpose."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = re.sub(
        r"\d+", "", " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
    ).split()
    name_parts = (
        re.split(r"[-_]+", f"{name}-{_CAMEL_CASE_BOUNDARY.sub('-', name)}".lower())
        for name in names
    )
    markers = {
        word for parts in name_parts if _is_semantic_name(tag, parts) for word in parts
    } & BOILERPLATE_WORDS
    if tag in BOILERPLATE_TAGS:
        markers.add(tag)
    if "hidden" in attrs or re.search(
        r"display\s*:\s*none", attrs.get("style", "").lower()
    ):
        markers.add("hidden")
    if tag == "main" or attrs.get("role", "").lower() == "main":
        markers = {"main"}
    return ".".join([tag, *names]).lower(), frozenset(markers)


def _is_semantic_name(tag: str, words: list[str]) -> bool:
    """Check if a name describes the element's role, unlike "has-sidebar", "content-sidebar" or an article's "tag-menu"."""
    is_topic = tag == "article" and words[0] in ("category", "tag")
    return not (
        is_topic
        or words[:2] == ["content", "sidebar"]
        or {"has", "with", "no"} & set(words)
    )


def _is_non_content(tag: str, attributes: str) -> bool:
    """Check if an inline element is a control, an advert or hidden, so that its text should be skipped."""
    if tag in _CONTROL_TAGS:
        return True
    may_have_markers = tag not in _VOID_TAGS and _MARKER_ATTRIBUTE.search(attributes)
    return bool(
        may_have_markers
        and _parse_label_and_markers(tag, attributes)[1] & INLINE_BOILERPLATE_WORDS
    )


def _decode_char_references(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Python rejects integers with thousands of digits, and eight digits already exceed any code point.
    """
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _classify_region(tag: str, markers: frozenset[str], parent_region: str) -> str:
    if "main" in markers:
        return ARTICLE
    # An article's own header contains its title, and some sites wrap the whole page in a form.
    if (
        parent_region == FURNITURE
        or markers
        and not (parent_region == ARTICLE and markers == {"header"})
    ):
        return FURNITURE
    return {"article": ARTICLE, "form": FORM}.get(tag, parent_region)


def parse_page(markup: str, site: str) -> Page:
    """Parse HTML as leniently as a browser: unclosed elements end with their parent, and stray end tags are ignored.

    Comments, scripts, styles, the title and form controls are skipped. So are inline adverts and
    hidden inline elements, which are implicitly closed at the end of their block. Within a block,
    character references are decoded and each run of whitespace is collapsed to one space.
    """
    node = Node(hash_text(site), None, "", "page", PLAIN)
    page, open_tags = Page([node], []), Counter()
    parts = iter(_MARKUP.split(markup))
    text_buffer = [_decode_char_references(next(parts).lstrip("\N{BYTE ORDER MARK}"))]
    in_link = False
    skipped_tags = []

    def flush_block() -> None:
        if block := " ".join("".join(text_buffer).split()):
            node.blocks.append(block)
            page.blocks.append((node, block))
        text_buffer.clear()

    def close_element(tag: str) -> Node:
        current = node
        while current.tag != tag:
            open_tags[current.tag] -= 1
            current = current.parent
        open_tags[tag] -= 1
        return current.parent

    for _, raw_tag, attributes, text in zip(parts, parts, parts, parts):
        if raw_tag:
            is_end_tag = raw_tag[0] == "/"
            tag = raw_tag[is_end_tag:].lower()
            if tag in TEXT_TAGS or tag in LAYOUT_TAGS:
                skipped_tags.clear()
                if text_buffer:
                    flush_block()
                if is_end_tag:
                    node = (
                        close_element(tag)
                        if open_tags.get(tag)
                        and (tag in LAYOUT_TAGS or tag == node.tag)
                        else node
                    )
                elif tag != "br":
                    if node.tag == "p" or node.tag == tag in TEXT_TAGS:
                        node = close_element(node.tag)
                    label, markers = _parse_label_and_markers(tag, attributes)
                    node.style.append(label)
                    if tag in LAYOUT_TAGS or markers and tag not in ("body", "hr"):
                        occurrence = node.child_counts[label] = (
                            node.child_counts.get(label, 0) + 1
                        )
                        key = hash_text(f"{label} {occurrence}", node.key)
                        node = Node(
                            key,
                            node,
                            tag,
                            label,
                            _classify_region(tag, markers, node.region),
                        )
                        page.nodes.append(node)
                        open_tags[tag] += 1
            elif is_end_tag:
                if skipped_tags[-1:] == [tag]:
                    skipped_tags.pop()
            elif not attributes.endswith("/"):
                if (
                    skipped_tags[-1] == tag
                    if skipped_tags
                    else _is_non_content(tag, attributes)
                ):
                    skipped_tags.append(tag)
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
        if text and not skipped_tags:
            text_buffer.append(_decode_char_references(text))
            if in_link:
                node.linked_chars += len(text.strip())
    flush_block()
    return page
