"""Lenient HTML parser that builds a tree of block-level elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Body text elements. All siblings with the same label are merged into one node.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote figure figcaption".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    """address article aside caption center details dialog div dl fieldset footer form header
    hgroup main menu nav ol section summary table tbody td tfoot th thead ul""".split()
)
# Inline elements whose content is not prose, and elements that have no content.
_IGNORED_CONTENT_TAGS = frozenset("audio button canvas object select svg video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block-level tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Name segments with a letter after a digit are treated as auto-generated and carry no meaning.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![^\W_])(?=[^\W_]*\d[a-z])[^\W_]+", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A block-level element. ``key`` hashes its DOM path and is stable across a site's pages."""

    parent: Node | None
    tag: str
    # Words from the class, id and role attributes, plus "hidden" if the element is not displayed.
    words: tuple[str, ...] = ()
    label: str = ""
    ordinal: int = 0
    key: int = 0
    # Children grouped by label, and their labels in order with consecutive duplicates collapsed.
    children: dict[str, list[Node]] = field(default_factory=dict)
    layout: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """The text between block-level tags, with the number of characters inside links."""

    node: Node
    text: str
    linked: int


@dataclass(slots=True)
class Page:
    """A parsed page: its nodes, parents before children, and its text blocks in document order."""

    nodes: list[Node]
    blocks: list[Block]


def parse_page(html: str, site: str) -> Page:
    """Parse an HTML page, skipping scripts, styles, comments and the content of controls."""
    builder = _PageBuilder()
    parts = iter(_MARKUP_PATTERN.split(html))
    builder.add_text(next(parts))
    for _, closing, tag, attributes, text in zip(parts, parts, parts, parts, parts):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()

    root, *descendants = builder.page.nodes
    root.key = xxh3_64_intdigest(site) >> 1
    for node in descendants:
        path_segment = (
            f"{node.label} {node.ordinal} of {len(node.parent.children[node.label])}"
        )
        node.key = xxh3_64_intdigest(path_segment, node.parent.key) >> 1
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self._node = Node(None, "")
        self.page = Page([self._node], [])
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0
        # The nodes where the current link and ignored element opened, and the ignored tag.
        self._link_in: Node | None = None
        self._mute_in: Node | None = None
        self._mute_tag = ""

    def add_text(self, text: str) -> None:
        if not self._mute_in:
            self._texts.append(text := unescape(text))
            if self._link_in:
                self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.page.blocks.append(
                    Block(self._node, text, min(self._linked, len(text)))
                )
            self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._node.tag == "p" or self._node.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            self._enter(tag, _extract_name_words(attributes) if attributes else ())
        elif tag == "a":
            self._link_in = self._node if "href" in attributes.lower() else None
        elif tag in ("br", "hr"):
            self.end_block()
        elif not (self._mute_in or tag in _VOID_TAGS or attributes.endswith("/")):
            if tag in _IGNORED_CONTENT_TAGS or (
                tag == "span" and "hidden" in _extract_name_words(attributes)
            ):
                self._mute_in, self._mute_tag = self._node, tag

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            depth = self._open[tag]
            while depth and self._open[tag] == depth:
                self._leave()
        elif tag == "a":
            self._link_in = None
        elif tag == self._mute_tag:
            self._mute_in = None

    def _enter(self, tag: str, words: tuple[str, ...]) -> None:
        parent = self._node
        label = ".".join((tag, *words))
        if not parent.layout or parent.layout[-1] != label:
            parent.layout.append(label)
        siblings = parent.children.setdefault(label, [])
        if not (siblings and tag in TEXT_BLOCK_TAGS):
            siblings.append(Node(parent, tag, words, label, len(siblings)))
            self.page.nodes.append(siblings[-1])
        self._node = siblings[-1]
        self._open[tag] += 1

    def _leave(self) -> None:
        closed_node, self._node = self._node, self._node.parent
        self._open[closed_node.tag] -= 1
        if self._link_in is closed_node:
            self._link_in = None
        if self._mute_in is closed_node:
            self._mute_in = None


def _extract_name_words(attributes: str) -> tuple[str, ...]:
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(
                map(
                    str.lower,
                    _NAME_WORD_PATTERN.findall(_GENERATED_NAME_PATTERN.sub("", value)),
                )
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            words.add("hidden")
    return tuple(sorted(words))
