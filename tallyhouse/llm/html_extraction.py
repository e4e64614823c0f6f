"""Extract the main text of web pages with a site style tree.

The trees of a host's pages are merged by aggregating on node keys, so no task has to hold an entire
site. A node's content score is high if its text varies across pages, and its presentation score is
high if the layout of its children does. Subtrees that are far less important than the main text are
then pruned from each page.

Variation alone cannot detect reader comments, rotating ads, or boilerplate on single-page hosts.
Markup is therefore used too: boilerplate markup lowers a subtree's importance, and article markup
raises the importance of its prose.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    log,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm import batches
from tallyhouse.llm.page_tree import TEXT_BLOCK_TAGS, Node, Page, parse_page

# Tags, and words in classes, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header hidden masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that identify a header as part of the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Words in names such as "has-comments", which describe nearby content and not the element itself.
_STATE_WORDS = frozenset("has no with without".split())
# The importance multiplier for nodes marked as boilerplate.
BOILERPLATE_WEIGHT = 0.1
# The fraction of a subtree's gap to full importance that a varied layout can close.
PRESENTATION_WEIGHT = 0.2
# A subtree is pruned if its importance is below this fraction of the main text's.
NOISE_RATIO = 0.55
# Text repeated at the same node in more pages than this counts entirely as template text.
TEMPLATE_PAGES = 8
# The score of template text. It is above 0 so that an all-template page still keeps its article.
_MIN_CONTENT_SCORE = 0.2
# The minimum score for prose in an <article>, such as a headline that many pages share.
_MIN_ARTICLE_CONTENT_SCORE = 0.6
_PROSE_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "dl header hgroup ol table tbody td th thead ul".split()
)

_HOST_PATTERN = re.compile(
    r"\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", re.IGNORECASE
)
_FEATURES_SCHEMA = (
    "copy long, features array<struct<node: long, feature: long, chars: int>>"
)


class NodeStyle(NamedTuple):
    """How much a node's own text and the layout of its children vary across its site."""

    content: float
    presentation: float


_DEFAULT_STYLE = NodeStyle(1.0, 0.0)


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Score each ``node`` that appears in two or more of a host's pages.

    ``content`` is 1 minus the length-weighted entropy of the distribution of the node's texts over
    its pages. ``presentation`` is the entropy of its layouts. Both range from 0 to 1. Duplicate
    pages count once.
    """
    features = batches.with_batch_columns(
        pages.select("html", "url"), ["html", "url"], _describe, _FEATURES_SCHEMA
    )
    deduped = features.groupBy("copy").agg(F.min("features").alias("features"))
    feature_counts = (
        deduped.select(inline("features")).groupBy("node", "feature", "chars").count()
    )

    count = col("count")
    is_layout = col("chars") == 0
    page_count = F.sum(when(is_layout, count))
    scale = log(least(page_count, lit(TEMPLATE_PAGES)) + 1)
    weight = count * col("chars")
    weighted_entropy = F.sum(weight * log(least(count, lit(TEMPLATE_PAGES + 1))))
    layout_entropy = (
        log(page_count) - F.sum(when(is_layout, count * log(count))) / page_count
    )
    nodes = feature_counts.groupBy("node").agg(
        page_count.alias("pages"),
        F.round(
            1 - coalesce(try_divide(weighted_entropy, F.sum(weight)), lit(0)) / scale, 6
        ),
        F.round(least(layout_entropy / scale, lit(1.0)), 6),
    )
    return nodes.filter("pages > 1").toDF("node", "pages", "content", "presentation")


def extract_main_text(
    pages: DataFrame,
    use_markup: bool = True,
    broadcast_bytes: int = batches.BROADCAST_BYTES,
    block_bytes: int = batches.BLOCK_BYTES,
) -> DataFrame:
    """Add a ``text`` column with the article's blocks from ``html``, in order, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty
    ``html`` gives an empty string. A page with no host in its ``url`` is treated as its own site.
    All rows and columns are preserved, except that an existing ``text`` column is replaced. If
    ``use_markup`` is false, element names are ignored.

    Pages are not shuffled if the style trees of all sites total at most ``broadcast_bytes``.
    Otherwise each block of pages is joined to the nodes that it needs.
    """
    input_cols = ["html", "url"]
    tree, metrics = batches.materialize_with_metrics(
        build_site_style_tree(pages).drop("pages"), "styles"
    )
    if metrics.rows * 24 <= broadcast_bytes:
        get_styles = batches.broadcast_per_worker(
            pages.sparkSession, tree.toArrow(), _StyleLookup
        )
        return batches.with_batch_columns(
            pages,
            input_cols,
            _make_text_extractor(get_styles, use_markup),
            "text string",
        )

    def make_block_extractor(style_table: pa.Table) -> batches.BatchFunction:
        styles = _StyleLookup(style_table)
        return _make_text_extractor(lambda: styles, use_markup)

    block_id = batches.hash_block_id(
        batches.estimate_block_count(pages, "html", block_bytes), "page_id", *input_cols
    )
    blocks = pages.select(block_id.alias("block"), *input_cols)
    features = batches.with_batch_columns(
        blocks, input_cols, _describe, _FEATURES_SCHEMA
    )
    block_nodes = features.select(
        "block", explode("features.node").alias("node")
    ).distinct()
    block_styles = block_nodes.join(tree.hint("merge"), "node")
    return batches.with_cogrouped_columns(
        pages, input_cols, block_id, block_styles, make_block_extractor, "text string"
    )


def extract_page_text(
    page: Page, styles: Mapping[Node, NodeStyle], use_markup: bool
) -> str:
    """Extract a page's main text, given the styles of its nodes found in the site style tree."""
    boilerplate = _find_boilerplate_nodes(page) if use_markup else set()
    article_nodes = _select_subtrees(
        page, lambda node: use_markup and node.tag == "article"
    )
    prose_nodes = _find_prose_nodes(page) if use_markup else set()
    chars = dict.fromkeys(page.nodes, 0)
    scores = dict.fromkeys(page.nodes, 0.0)
    for block in page.blocks:
        node, size = block.node, len(block.text)
        # High link density suggests a menu. Articles are exempt, as they may have many links too.
        link_factor = 1 if node in article_nodes else 1 - (block.linked / size) ** 2
        min_score = (
            _MIN_ARTICLE_CONTENT_SCORE if node in prose_nodes else _MIN_CONTENT_SCORE
        )
        content_score = max(
            styles.get(node, _DEFAULT_STYLE).content * link_factor, min_score
        )
        chars[node] += size
        scores[node] += (
            size * content_score * (BOILERPLATE_WEIGHT if node in boilerplate else 1)
        )
    importance = {node: scores[node] / size for node, size in chars.items() if size}
    if not (candidates := [node for node in importance if node not in boilerplate]):
        return ""

    main_node = max(candidates, key=lambda node: chars[node] * importance[node] ** 4)
    threshold = NOISE_RATIO * importance[main_node]
    content_nodes = {node for node, score in importance.items() if score >= threshold}
    # Keep the headline and the main text, however much noise surrounds them.
    headlines = [
        node
        for node in page.nodes
        if use_markup and node.tag == "h1" and node in content_nodes
    ]
    protected = {
        ancestor
        for node in (main_node, *headlines[:1])
        for ancestor in _self_and_ancestors(node)
    }
    to_prune = (
        _find_low_importance_nodes(page, styles, chars, scores, threshold) - protected
    )
    content_nodes -= _select_subtrees(page, to_prune.__contains__)
    if use_markup:
        content_nodes &= _find_article_scope(
            page, main_node, headlines[0] if headlines else page.nodes[0]
        )
    return "\n".join(block.text for block in page.blocks if block.node in content_nodes)


def _find_low_importance_nodes(
    page: Page,
    styles: Mapping[Node, NodeStyle],
    own_chars: Mapping[Node, int],
    own_scores: Mapping[Node, float],
    threshold: float,
) -> set[Node]:
    """Return the nodes whose subtree importance, from text and layout, is below ``threshold``."""
    chars = dict(own_chars)
    scores = dict(own_scores)
    low_importance = set()
    for node in page.nodes[:0:-1]:
        boost = PRESENTATION_WEIGHT * styles.get(node, _DEFAULT_STYLE).presentation
        scores[node] += boost * (chars[node] - scores[node])
        if scores[node] < threshold * chars[node]:
            low_importance.add(node)
        chars[node.parent] += chars[node]
        scores[node.parent] += scores[node]
    return low_importance


def _find_article_scope(page: Page, main_node: Node, headline: Node) -> set[Node]:
    """Return the <article> subtree around the main text, or else the one with the headline too."""
    ancestors = list(_self_and_ancestors(main_node))
    articles = [node for node in ancestors if node.tag == "article"]
    containers = set(_self_and_ancestors(headline)) | {
        node for node in ancestors if node.tag == "main"
    }
    candidates = (
        node
        for node in ancestors
        if node in containers and node.tag not in TEXT_BLOCK_TAGS
    )
    scope = (
        articles[-1]
        if articles
        else page.nodes[0] if main_node is headline else next(candidates)
    )
    # An article may continue in siblings with the same label. Skip plain divs, which all match.
    include_siblings = scope.parent and scope.label != "div"
    sections = set(scope.parent.children[scope.label]) if include_siblings else {scope}
    return _select_subtrees(page, sections.__contains__)


def _find_prose_nodes(page: Page) -> set[Node]:
    """Return <article> nodes with their headlines and unnamed paragraphs, lists and tables."""
    prose_nodes = set()
    for node in page.nodes:
        is_prose = node.tag in ("h1", "header") or (
            node.tag in _PROSE_TAGS and not node.words
        )
        if node.tag == "article" or (is_prose and node.parent in prose_nodes):
            prose_nodes.add(node)
    return prose_nodes


def _find_boilerplate_nodes(page: Page) -> set[Node]:
    """Return the nodes in subtrees that the markup identifies as boilerplate."""
    article_nodes = _select_subtrees(page, lambda node: node.tag in ("article", "main"))
    containers = {tag: set() for tag in ("main", "article", "h1")}
    chars = dict.fromkeys([None, *page.nodes], 0)
    for block in page.blocks:
        chars[block.node] += len(block.text) - block.linked
    for node in reversed(page.nodes):
        chars[node.parent] += chars[node]
        for tag, tag_containers in containers.items():
            if node.tag == tag or node in tag_containers:
                tag_containers.update((node, node.parent))

    def is_boilerplate(node: Node) -> bool:
        if not (node.words or node.tag in BOILERPLATE_TAGS):
            return False
        markers = BOILERPLATE_WORDS.intersection(node.words) | (
            BOILERPLATE_TAGS & {node.tag}
        )
        if markers == {"header"} and (
            node in article_nodes or _ARTICLE_WORDS.intersection(node.words)
        ):
            return False
        if node.tag in BOILERPLATE_TAGS - {"form"}:
            return True
        if _STATE_WORDS.intersection(node.words) and 2 * chars[node] > chars[None]:
            return False
        # A form, or an element with a name like "content-sidebar", may wrap the article itself.
        has_body = node in containers["article"] or 2 * chars[node] > chars[None]
        return bool(markers) and not (
            node in containers["main"] or (node in containers["h1"] and has_body)
        )

    return _select_subtrees(page, is_boilerplate)


def _select_subtrees(page: Page, predicate: Callable[[Node], bool]) -> set[Node]:
    """Return the nodes that match ``predicate`` and all their descendants."""
    selected = set()
    for node in page.nodes:
        if node.parent in selected or predicate(node):
            selected.add(node)
    return selected


def _self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _parse_pages(htmls: pa.Array, urls: pa.Array) -> Iterator[Page]:
    for html, url in zip(
        htmls.fill_null("").to_pylist(), urls.fill_null("").to_pylist()
    ):
        yield parse_page(html, _HOST_PATTERN.match(url)[1].lower() or html)


def _describe(htmls: pa.Array, urls: pa.Array) -> list[list]:
    """Return each page's deduplication hash and the layout and text features of its nodes."""
    page_hashes, features = [], []
    for page in _parse_pages(htmls, urls):
        texts = [
            (block.node.key, _hash(block.text), len(block.text))
            for block in page.blocks
        ]
        layouts = [(node.key, _hash(" ".join(node.layout)), 0) for node in page.nodes]
        boilerplate = _find_boilerplate_nodes(page)
        content_texts = [
            text
            for text, block in zip(texts, page.blocks)
            if block.node not in boilerplate
        ]
        page_hashes.append(_hash(repr(content_texts or texts or layouts)))
        features.append([*layouts, *dict.fromkeys(texts)])
    return [page_hashes, features]


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text) >> 1


class _StyleLookup:
    """Looks up node styles by key in the output of `build_site_style_tree`."""

    def __init__(self, tree: pa.Table) -> None:
        sorted_tree = tree.sort_by("node")
        self._keys = sorted_tree["node"].to_numpy()
        self._values = np.column_stack(
            [sorted_tree[name].to_numpy() for name in NodeStyle._fields]
        )

    def of(self, page: Page) -> dict[Node, NodeStyle]:
        if not len(self._keys):
            return {}
        keys = np.array([node.key for node in page.nodes])
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        rows = zip(
            page.nodes,
            self._values[indices].tolist(),
            (self._keys[indices] == keys).tolist(),
        )
        return {node: NodeStyle(*values) for node, values, found in rows if found}


def _make_text_extractor(
    get_styles: Callable[[], _StyleLookup], use_markup: bool
) -> batches.BatchFunction:
    def extract_texts(htmls: pa.Array, urls: pa.Array) -> list[list[str]]:
        return [
            [
                extract_page_text(page, get_styles().of(page), use_markup)
                for page in _parse_pages(htmls, urls)
            ]
        ]

    return extract_texts
