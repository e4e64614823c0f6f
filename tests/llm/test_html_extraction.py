"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

import html
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    build_site_style_tree,
)
from tallyhouse.llm.page_tree import parse_page
from tests.compare import assert_same_rows, to_tuples
from tests.helpers import get_query_plan
from tests.llm.corpus import add_conflicting_columns, words

SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
# With no semantic tags or class names, boilerplate can only be detected by comparing pages.
NON_SEMANTIC_TEMPLATE = """<body><div>Welcome to our site</div><div><div>{advert}</div>
    <div><div>{title}</div>{paragraphs}<div class=x>Tell your friends about this</div></div></div>
    <div><p>All rights are reserved by the publisher of these pages</p><div>{stamp}</div></div>"""
SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head>
    <body class="has-sidebar"><form><header><h1>Logo</h1></header>
    <div class="cookie-bar">{stamp}</div>
    <ul><li><a href="/a">{stamp}</a><li><a href='/b>'>Second link</a></ul>
    <div class="with-sidebar"><main><article><header><h1>{title}</h1></header>{paragraphs}
    <div id="adSlot3">{advert}</div><script>document.write("</p>")</script>
    <section class="comments"><article><p>{comment}</p></article></section></article></main>
    <aside>{comment}</aside></div><footer>{stamp}</footer></form></body></html>"""


def generate_site_pages(template: str, host: str, num_pages: int) -> list[tuple]:
    """Generate a ``(url, html, article text)`` tuple for each page of a site."""
    rng, pages = random.Random(host), []
    for page_num in range(num_pages):
        blocks = [
            " ".join(words(rng, rng.randint(4, 40))) for _ in range(rng.randint(2, 5))
        ]
        if page_num % 3 == 0:
            blocks.append("A sentence that many articles quote")
        page = template.format(
            title=blocks[0],
            paragraphs="".join(f"<p>{block}" for block in blocks[1:]),
            advert=f"Buy the product number {page_num % 3} today",
            stamp=f"at {page_num}",
            comment=" ".join(words(rng, 200)),
        )
        pages.append(
            (f"https://user@{host}:80/{page_num}?q#top", page, "\n".join(blocks))
        )
    return pages


def create_pages_df(spark, pages):
    records = [
        {"page_id": i // 2, "url": page[0], "html": page[1]}
        for i, page in enumerate(pages)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)


def extract_article_text(page: str) -> str:
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(fragment).split())
        for fragment in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


def test_query_extracts_all_sample_articles(spark, sample_dir):
    pages = to_tuples(pq.read_table(f"{sample_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    result_df = queries.page_texts(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("sizes", [{}, {"broadcast_bytes": 0, "block_bytes": 20_000}])
def test_entropy_removes_boilerplate_without_markup_hints(spark, sizes):
    pages = generate_site_pages(
        NON_SEMANTIC_TEMPLATE, "large.example", 40
    ) + generate_site_pages(
        NON_SEMANTIC_TEMPLATE.replace("div", "section"), "b.example", 30
    )
    pages += pages[:1] * 60
    pages_df = add_conflicting_columns(
        create_pages_df(spark, pages), "text", "block", "node", "features"
    )
    extracted_df = extract_main_text(pages_df, use_markup=False, **sizes)
    assert extracted_df.columns == pages_df.columns
    assert_same_rows(extracted_df.select("url", "html", "text"), pages)


def test_node_importance_reflects_text_and_layout_entropy(spark):
    layouts = ["<p>same", "<p>same<ul></ul>"]
    pages = [
        ("//a.example", f"<div>{layouts[i % 2]}</div><h2>own {i}") for i in range(20)
    ]
    stats_by_node = {
        node: stats
        for node, *stats in to_tuples(
            build_site_style_tree(create_pages_df(spark, pages))
        )
    }
    stats_by_tag = {
        node.tag: stats_by_node[node.key]
        for node in parse_page(pages[1][1], "a.example").nodes
    }
    assert (
        stats_by_tag["p"] == [20, 0, 0]
        and stats_by_tag["h2"] == [20, 1, 0]
        and stats_by_tag["ul"][0] == 10
    )
    assert stats_by_tag["div"][2] == pytest.approx(0.315, abs=0.001)


def test_uses_markup_hints_when_pages_cannot_be_compared(spark):
    long_text = "word " * 300_000
    pages = [
        *generate_site_pages(SEMANTIC_TEMPLATE, "single.example", 1),
        *generate_site_pages(SEMANTIC_TEMPLATE, "many.example", 12),
        *(
            (
                "//a.example",
                f"<article><h1>News</h1><p>Day {i}<div>Tell all",
                f"News\nDay {i}",
            )
            for i in range(12)
        ),
        (None, None, ""),
        ("", "", ""),
        (None, "<nav>menu</nav><footer>end</footer>", ""),
        *[("no host/", "the same bare text", "the same bare text")] * 12,
        ("https://long.example", f"<p>{long_text}", long_text.strip()),
    ]
    assert_same_rows(
        extract_main_text(create_pages_df(spark, pages)).drop("page_id"), pages
    )


def test_handles_empty_input(spark):
    assert extract_main_text(create_pages_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b&#233;&#x41;&nbsp;\n c</p>", "a &lt; béA c"),
        ("<P>un<B>bro</I>ken<p>next</div></p>tail", "unbroken\nnext\ntail"),
        ("1 < 2 <!-- <p>no</p> --> and <3", "1 < 2 and <3"),
        (
            "<p title='a>b' class=\"x\">text<br>more<script>never closed <p>",
            "text\nmore",
        ),
        (
            "<p>say<button>Go</button><svg><text>x</text></svg> it<span hidden>no</span>",
            "say it",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>", "a\nb\nc\nd\ne"),
        (
            "<p>See <a href=x>this</a> for more<div style='display: none'>no",
            "See this for more",
        ),
        (
            "<div><h1>Title</h1><p>A longer body</p></div><div>Remark</div>",
            "Title\nA longer body",
        ),
        (
            "<article><p>Read these<ul><li><a href=x>A source</a></ul>",
            "Read these\nA source",
        ),
        (
            "<div class=no-sidebar><main><p>The body of it</main><p>Notice",
            "The body of it",
        ),
        pytest.param("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep", id="deep"),
    ],
)
def test_extracts_text_from_malformed_html(page, text):
    assert extract_page_text(parse_page(page, "site"), {}, use_markup=True) == text
