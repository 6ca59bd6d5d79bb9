"""Parse HTML into a tree of block elements and their text, and align two such trees."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import chain, groupby
from typing import NamedTuple

# Block-level tags by role: text content, layout containers and boilerplate.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address details summary"
    " table caption thead tbody tfoot tr th".split()
)
CONTAINER_TAGS = frozenset("div section article main td center".split())
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead"
    " banner footer contentinfo sidebar aside complementary widget related recommended share social"
    " notice cookie cookies consent alert alertdialog dialog modal popup newsletter subscribe"
    " signup login search ad ads advert adverts advertisement promo sponsor sponsored comment"
    " comments reply replies".split()
)

# Names like "has-sidebar", "tag-social" or "post-header" contain a keyword but are not boilerplate.
_MISLEADING_NAME = re.compile(
    r"\b(has|with|no|tag|category)[-_]|^(article|entry|post)[-_]+header"
)

# Deeper elements are attached at this depth, as in browsers. No text is lost.
MAX_DEPTH = 64

_BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dt", "dd"], {"dt", "dd"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# These are not valid code points, and the longest exceed Python's integer parsing limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")

# (tag, class name, child shapes)
Shape = tuple[str, str, tuple]


class TagAttributes(NamedTuple):
    """Element properties parsed from an opening tag."""

    name: str
    is_hidden: bool
    is_furniture: bool
    is_article: bool


@lru_cache(maxsize=4096)
def _parse_tag_attributes(tag: str, attributes: str) -> TagAttributes:
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = [
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    ]
    relevant_names = (name for name in names if not _MISLEADING_NAME.search(name))
    is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
        re.findall("[a-z]+", " ".join(relevant_names))
    )
    return TagAttributes(
        name=re.sub(r"\d+", "", names[0]) if names else "",
        is_hidden="hidden" in values
        or "display:none" in values.get("style", "").replace(" ", ""),
        is_furniture=is_boilerplate and not re.fullmatch(r"h\d|main", tag),
        is_article=tag == "article" or values.get("itemprop") == "articlebody",
    )


@dataclass(eq=False, slots=True)
class Node:
    """A block element."""

    tag: str
    markup: TagAttributes
    parent: Node | None
    children: list[Node] = field(default_factory=list)
    is_furniture: bool = False
    shape: Shape = ()
    kinds: Sequence[list[Node]] = ()
    """Child nodes, with one group per child of ``shape``."""
    place: int = 0
    """Preorder position in the page's shape, shared by equivalent siblings."""

    def lineage(self) -> Iterator[Node]:
        """Yield this node and its ancestors."""
        node = self
        while node:
            yield node
            node = node.parent


class Block(NamedTuple):
    """A run of text between block tags."""

    node: Node
    text: str
    n_plain: int
    """Approximate number of characters outside links."""


class Page:
    """A page's element tree and text blocks, minus marked boilerplate. Accepts malformed HTML."""

    def __init__(self, html: str) -> None:
        self.root = Node("body", _parse_tag_attributes("body", ""), None)
        self.blocks: list[Block] = []
        self._open, self._n_open = [self.root], Counter()
        self._by_tag: dict[str, list[Node]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_linked = 0
        self._read(html)
        self._spare_wrappers()
        self.places: list[list[Node]] = []
        """The nodes at each position of the shape, in preorder."""
        self._shape(self.root)
        self._number([self.root])
        content_nodes = {
            node for nodes in self.places for node in nodes if not node.is_furniture
        }
        self.blocks = [block for block in self.blocks if block.node in content_nodes]

    def _read(self, html: str) -> None:
        parts = ["", "", "", "", *_MARKUP.split(_OVERLONG_CHAR_REF.sub("&#0", html))]
        in_link, hidden_tag = False, ""
        for closing, tag, attributes, text in zip(*(parts[i::5] for i in range(1, 5))):
            tag = tag.lower() if tag else ""
            if tag in _BLOCK_TAGS or tag == "hr":
                self._end_block()
                in_link, hidden_tag = in_link and not closing, ""
                if closing:
                    self._close(tag)
                elif tag != "hr":
                    self._begin(tag, _parse_tag_attributes(tag, attributes))
            elif tag == "a":
                in_link = not closing
            elif tag == "br":
                self._pieces.append(" ")
            elif closing:
                hidden_tag = "" if tag == hidden_tag else hidden_tag
            elif (
                attributes
                and tag not in _VOID_TAGS
                and _parse_tag_attributes(tag, attributes).is_hidden
            ):
                hidden_tag = hidden_tag or tag
            if text and not hidden_tag:
                self._pieces.append(unescape(text))
                self._n_linked += in_link * len(text)
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces:
            # bytes.split() splits only on ASCII whitespace, which is what HTML collapses.
            text = b" ".join("".join(self._pieces).encode().split()).decode()
            if text and not text.isspace():
                self.blocks.append(
                    Block(self._open[-1], text, max(len(text) - self._n_linked, 0))
                )
            self._pieces, self._n_linked = [], 0

    def _begin(self, tag: str, markup: TagAttributes) -> None:
        while (
            open_tag := self._open[-1].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(open_tag)
        parent = self._open[min(len(self._open), MAX_DEPTH) - 1]
        node = Node(
            tag, markup, parent, is_furniture=markup.is_furniture or markup.is_hidden
        )
        parent.children.append(node)
        self._by_tag[tag].append(node)
        self._open.append(node)
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            self._n_open[self._open.pop().tag] -= 1

    def _around(self, tag: str) -> set[Node]:
        """Return all elements with this tag and their ancestors."""
        return {ancestor for node in self._by_tag[tag] for ancestor in node.lineage()}

    def _spare_wrappers(self) -> None:
        """Clear false-positive boilerplate flags on article headers and content wrappers."""
        flagged_with_h1 = [node for node in self._around("h1") if node.is_furniture]
        with_paragraphs = self._around("p") if flagged_with_h1 else set()
        for node in [*flagged_with_h1, *self._by_tag["header"]]:
            if re.search("header|masthead|banner", node.tag + node.markup.name):
                content_flags = (
                    ancestor.markup.is_article or ancestor.tag == "main"
                    for ancestor in node.lineage()
                )
                node.is_furniture = node.markup.is_hidden or not any(content_flags)
            elif node.tag in CONTAINER_TAGS or node.tag == "form":
                node.is_furniture = node.markup.is_hidden or node not in with_paragraphs
        for node in self._around("main"):
            node.is_furniture = node.markup.is_hidden

    def _shape(self, node: Node) -> Shape:
        """Compute the shape of a subtree, collapsing repeated sibling patterns.

        Consecutive siblings with the same shape form a run and share one position. Runs are also
        merged if they have the same shape and the same preceding shape, so any number of
        alternating headings and paragraphs produces the same compact shape.
        """
        if node.is_furniture:
            node.children = []
        child_groups, prev_shape = defaultdict(list), None
        for shape, run in groupby(node.children, self._shape):
            child_groups[prev_shape, shape] += run
            prev_shape = shape
        node.kinds = list(child_groups.values())
        node.shape = (
            node.tag,
            node.markup.name,
            tuple(shape for _, shape in child_groups),
        )
        return node.shape

    def _number(self, equivalent_nodes: list[Node]) -> None:
        for node in equivalent_nodes:
            node.place = len(self.places)
        self.places.append(equivalent_nodes)
        for child_groups in zip(*(node.kinds for node in equivalent_nodes)):
            self._number([*chain(*child_groups)])


def size_of(shape: Shape) -> int:
    """Return the number of positions in a shape."""
    return 1 + sum(map(size_of, shape[2]))


def _match(left: Shape, right: Shape) -> tuple[int, list[tuple[int, int]]]:
    """Return the best alignment's weight and position pairs. Matching classes count double."""
    if left[0] != right[0]:
        return 0, []
    if left == right:
        return 2 * size_of(left), [
            (position, position) for position in range(size_of(left))
        ]
    # Each DP cell holds its weight and a linked list of matched children for backtracking.
    prev_row, left_offset = [(0, None)] * (len(right[2]) + 1), 1
    right_sizes = list(map(size_of, right[2]))
    for left_child in left[2]:
        row, right_offset = [(0, None)], 1
        for i, right_child in enumerate(right[2]):
            weight, pairs = _match(left_child, right_child)
            match_cell = prev_row[i][0] + weight, (
                prev_row[i][1],
                left_offset,
                right_offset,
                pairs,
            )
            row.append(
                max(prev_row[i + 1], row[i], match_cell, key=lambda cell: cell[0])
            )
            right_offset += right_sizes[i]
        prev_row, left_offset = row, left_offset + size_of(left_child)
    (weight, backpointer), alignment = prev_row[-1], [(0, 0)]
    while backpointer:
        backpointer, left_offset, right_offset, pairs = backpointer
        alignment += [
            (left_offset + left_pos, right_offset + right_pos)
            for left_pos, right_pos in pairs
        ]
    return weight + 1 + (left[1] == right[1]), alignment


@lru_cache(maxsize=1024)
def align(shape: Shape, template: Shape) -> list[int]:
    """Map each position in ``shape`` to its position in ``template``, or -1 if unmatched.

    Uses simple tree matching (Yang, 1991), which finds the largest mapping that preserves both
    ancestry and sibling order.
    """
    mapping = dict(_match(shape, template)[1])
    return [mapping.get(position, -1) for position in range(size_of(shape))]
