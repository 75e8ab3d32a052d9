"""Tests for main text extraction on synthetic HTML pages."""

from __future__ import annotations

import pytest

from spendlens.llm.page_tree import FURNITURE, PLAIN, parse_page
from spendlens.llm.site_style import extract_main_text, site_style_tree
from tests.builders import frame, rows_of
from tests.llm.corpus import sort_rows, random_text, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "page_id bigint, url string, html string").coalesce(2)
    )


def make_article_paragraphs(seed: int) -> list[str]:
    return [
        random_text(seed, 5),
        *(random_text(seed * 10 + index + 1000, 30) for index in range(seed % 4 + 1)),
        "The end.",
    ]


def make_unmarked_page(seed: int) -> str:
    """Build a page whose boilerplate can be identified only by its repetition across pages."""
    return (
        f"<body><div class=x><div>Welcome to our gazette</div><div>{'<p>'.join(make_article_paragraphs(seed))}</div></div>"
        f"<div><p>Printed daily since long ago by the gazette's owners<p>No. {seed}</div>"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;amp;\n <b>b</b>c&nbsp;&#x1F600; &lt;p&gt;<br>d",
            ["a &amp; bc 😀 <p>", "d"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no -->a<!-- open',
            ["a"],
        ),
        (
            "<p title='a > b' class=c>1 < 2</div></p></p>it's<img alt=\"x\"><a href=",
            ["1 < 2", "it's"],
        ),
        (
            "<div><ul><li>a<li>b</div>c<button><svg><text>x</text></svg>Go</button>d",
            ["a", "b", "cd"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"&#{'1' * 5000};<p>&#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER}", "A"]),
        (
            'a <span class="adSlot">x<span>y</span>z</span>b <i STYLE="DISPLAY: none">x</i><img hidden>c',
            ["a b c"],
        ),
        (
            '<p><span class="comment">kept</span><b hidden>x<p><video>No video</video>next',
            ["kept", "next"],
        ),
    ],
    ids=[
        "references",
        "unseen",
        "broken",
        "unclosed",
        "deep",
        "long numbers",
        "inline",
        "inline ends",
    ],
)
def test_html_parsing_matches_browser_behaviour(markup, blocks):
    assert [block for _, block in parse_page(markup, "site").blocks] == blocks


def test_repeated_boilerplate_is_removed_per_host(large_scale_spark):
    rows = [
        (n, f"http{'s' * (n % 2)}://Gazette.example/{n}", make_unmarked_page(n))
        for n in range(20)
    ]
    rows += [
        (n, "http://gazette.example/copy", make_unmarked_page(0)) for n in range(20, 60)
    ]
    pages_df = pages(
        large_scale_spark, [*rows, (99, "http://other.example", make_unmarked_page(1))]
    )
    texts = dict(rows_of(extract_main_text(pages_df), "page_id", "text"))
    assert texts.pop(99).startswith("Welcome to our gazette\n")
    assert texts == {
        n: "\n".join(make_article_paragraphs(n if n < 20 else 0)) for n in range(60)
    }

    tree_df = (
        site_style_tree(pages_df)
        .where("site = 'gazette.example'")
        .dropna(subset="content")
    )
    banner, footer, body = tree_df.orderBy("importance").collect()
    assert (banner.pages, banner.styles, banner.presentation, body.styles) == (
        20,
        1,
        0,
        4,
    )
    assert (
        banner.importance < footer.importance < 0.2
        and body.importance > body.content > 0.9
    )


def test_removes_varying_boilerplate_by_markup_and_keeps_duplicated_article(spark):
    def make_page(n: int) -> str:
        return f"""<form><div class="has-sidebar"><header>{random_text(n, 3)}</header><div class=a1>{random_text(n, 4)}</div>
            <article><header><h1>Title {n}</h1></header><p>{random_text(7, 200)}<p class="ad">{random_text(n, 5)}<p>Last
            <div>Tell your friends</div><section id=comments><article>{random_text(n, 300)}</article></section></article>
            <aside>{random_text(n, 6)}</aside><div hidden>{random_text(n, 7)}</div>"""

    texts = rows_of(
        extract_main_text(
            pages(spark, [(n, "//a.example", make_page(n)) for n in range(9)])
        ),
        "text",
    )
    assert texts == [(f"Title {n}\n{random_text(7, 200)}\nLast",) for n in range(9)]


def test_style_tree_finds_main_text_beside_teaser_or_inside_form(spark):
    rows = [
        (n, "//a.example", f"{make_unmarked_page(n)}<article>Next: part {n}</article>")
        for n in range(20)
    ]
    rows += [
        (n, "//b.example", f"<form>{make_unmarked_page(n)}</form>")
        for n in range(20, 40)
    ]
    texts = dict(rows_of(extract_main_text(pages(spark, rows)), "page_id", "text"))
    assert texts == {
        n: "\n".join(make_article_paragraphs(n) + [f"Next: part {n}"] * (n < 20))
        for n in range(40)
    }


@pytest.mark.parametrize(
    "name",
    ["cookieBanner", "sideBar", "AdSlot", "NAV", "hasSidebar", "readMore", "xAdQz"],
)
def test_camel_case_class_names_are_split_into_words(name):
    [(node, _)] = parse_page(f'<div class="{name}">text</div>', "site").blocks
    assert node.region == (
        PLAIN if name in ("hasSidebar", "readMore", "xAdQz") else FURNITURE
    )


def test_keeps_blog_post_despite_boilerplate_keywords_in_topic_and_layout_classes(
    spark,
):
    page = """<div class="content-sidebar-wrap"><div class="category-menu">Soups</div>
        <article class="post category-social-media tag-menu"><h1>Title</h1><p>Body<ins class="adsbygoogle">Buy</ins>
        <ol class="commentlist"><li>First!</ol><div id="disqus_thread">Second!</div></article>
        <div class="sidebar-content">Archive</div></div>"""
    assert rows_of(
        extract_main_text(pages(spark, [(1, "//a.example", page)])), "text"
    ) == [("Title\nBody",)]


def test_edge_case_pages_produce_one_output_row_each(spark):
    lines = [random_text(n, 20) for n in range(5000)]
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "not a url", "plain  text", "plain text"),
        *[(3, "http://a.example", "<ul><li><a href=/>Home</a></ul><p>twice", "twice")]
        * 2,
        *((4, None, f"<div>same</div><p>{n}", f"same\n{n}") for n in range(3)),
        (5, "http://b.example", "<p>".join(lines), "\n".join(lines)),
    ]
    pages_df = pages(spark, [case[:3] for case in cases])
    assert rows_of(extract_main_text(pages_df)) == sort_rows(
        [(*case[:2], case[3]) for case in cases]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
