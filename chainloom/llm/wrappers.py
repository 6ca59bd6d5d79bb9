"""Extract the main text of web pages using per-host wrapper induction.

A host's most frequent page shape is its template. Each page is aligned to the template by simple
tree matching, which assigns each text block a slot. Spark then aggregates over all pages of the
host. Text that appears in the same slot on most pages is constant and treated as boilerplate. The
slot with the most variable text is the content slot.

Ads, comments and teasers also vary. They are removed because they fall outside the content slot or
are identified by their markup. These are also the only signals for a host with a single page.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
)
from xxhash import xxh3_64_intdigest

from chainloom.llm.batches import Batches, map_batches, slice_batches
from chainloom.llm.dom import TEXT_TAGS, Block, Node, Page, Shape, align, size_of
from chainloom.llm.frames import store, clean_text_column
from chainloom.operators.placement import broadcast_if_small
from chainloom.sources.scratch import release

# Text is boilerplate if it appears on at least this fraction of a host's pages (minimum two).
BOILERPLATE_THRESHOLD = 0.8

# Text inside article markup requires more pages, since two could be versions of the same article.
ARTICLE_EVIDENCE_PAGES = 3

# Weight multiplier for text inside article markup when selecting the content.
ARTICLE_WEIGHT = 4

# Minimum fraction of template slots that a page must have to match its host's template.
MIN_ALIGNED_SHARE = 0.6

_OUTLINE_TYPE = (
    "ARRAY<STRUCT<place: INT, holder: INT, text_hash: BIGINT, weight: DOUBLE>>"
)


@lru_cache(maxsize=1024)
def _parse_shape(text: str) -> Shape:
    def to_tuple(tag: str, name: str, children: list) -> Shape:
        return tag, name, tuple(to_tuple(*child) for child in children)

    return to_tuple(*json.loads(text))


def _text_hash(block: Block) -> int:
    return xxh3_64_intdigest(block.text) >> 1


def _find_container(node: Node) -> Node:
    """Return the nearest element, at or above ``node``, that groups text blocks."""
    while node.tag in TEXT_TAGS or node.tag == "header":
        node = node.parent
    return node


def _find_article(node: Node) -> Node | None:
    return next(
        (ancestor for ancestor in node.lineage() if ancestor.markup.is_article), None
    )


def _block_weight(page: Page, block: Block) -> float:
    """Return a block's contribution to its container's score.

    The weight is averaged over repeated sibling containers, such as comments.
    """
    container = _find_container(block.node)
    boost = ARTICLE_WEIGHT if _find_article(container) else 1
    return (
        boost
        * block.n_plain
        / (len(page.places[container.place]) if container.children else 1)
    )


def _extract_outlines(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "html"):
        shapes, outlines = [], []
        for page in map(Page, batch["html"].to_pylist()):
            weights = Counter()
            for block in page.blocks:
                container_pos = _find_container(block.node).place
                weights[
                    block.node.place, container_pos, _text_hash(block)
                ] += _block_weight(page, block)
            shapes.append(json.dumps(page.root.shape))
            outlines.append(
                [(*block_key, weight) for block_key, weight in weights.items()]
            )
        yield [batch["host"], shapes, outlines]


def _align_shapes(batches: Batches) -> Iterator[list]:
    for batch in batches:
        pairs = zip(batch["shape"].to_pylist(), batch["template"].to_pylist())
        yield [
            batch["host"],
            batch["shape"],
            [align(*map(_parse_shape, pair)) for pair in pairs],
        ]


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = pages["url"].cast("string")
    host = lower(regexp_extract(url, r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(
        pages["page_id"].cast("long"),
        url,
        nullif(host, lit("")).alias("host"),
        clean_text_column(pages, "html"),
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``n_pages``, ``template``, ``content_slot`` and ``constants``.

    Pages are deduplicated by shape and text, and pages without a host are ignored. The size of
    ``constants`` is bounded by the average page size, since each constant appears on most pages.
    """
    host_pages = _with_hosts(pages).filter("host IS NOT NULL").select("host", "html")
    parsed = map_batches(
        host_pages,
        _extract_outlines,
        f"host STRING, shape STRING, blocks {_OUTLINE_TYPE}",
    )
    outlines = store(parsed.filter("size(blocks) > 0").distinct())
    shape_counts = store(outlines.groupBy("host", "shape").count())
    templates = store(
        shape_counts.groupBy("host").agg(
            F.sum("count").alias("n_pages"),
            expr("max(struct(count, length(shape), shape)).shape AS template"),
        )
    )
    shape_pairs = shape_counts.join(broadcast_if_small(templates), "host")
    schema = "host STRING, shape STRING, slots ARRAY<INT>"
    alignments = store(map_batches(shape_pairs, _align_shapes, schema))

    blocks = outlines.join(broadcast_if_small(alignments), ["host", "shape"]).select(
        "host", "slots", inline("blocks")
    )
    text_stats = store(
        blocks.groupBy("host", expr("slots[place] AS slot"), "text_hash")
        .agg(
            count("*").alias("n"),
            expr("max(slots[holder]) AS holder"),
            expr("sum(bigint(ceil(weight))) AS weight"),
        )
        .join(broadcast_if_small(templates.drop("template")), "host")
        .withColumn(
            "is_constant",
            expr(f"n_pages > 1 AND n >= {BOILERPLATE_THRESHOLD} * n_pages"),
        )
    )
    constants = (
        text_stats.filter("is_constant")
        .groupBy("host")
        .agg(expr("collect_list(array(slot, text_hash)) AS constants"))
    )
    content_slots = (
        text_stats.filter("NOT is_constant AND holder >= 0")
        .groupBy("host", "holder")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("host")
        .agg(expr("min(struct(-weight, holder)).holder AS content_slot"))
    )
    wrappers = store(
        templates.join(content_slots, "host", "left").join(constants, "host", "left")
    )
    release(outlines, shape_counts, templates, alignments, text_stats)
    return wrappers


def _remove_boilerplate(
    blocks: list[Block], slots: list[int], wrapper: dict
) -> list[Block]:
    """Drop the host's boilerplate, but keep article blocks if its pages may be the same article."""
    constants = set(map(tuple, wrapper["constants"]))
    boilerplate = {
        block
        for block in blocks
        if (slots[block.node.place], _text_hash(block)) in constants
    }
    article_blocks = {block for block in blocks if _find_article(block.node)}
    same_title = any(block.node.tag == "h1" for block in article_blocks & boilerplate)
    if (
        same_title
        or article_blocks <= boilerplate
        or wrapper["n_pages"] < ARTICLE_EVIDENCE_PAGES
    ):
        boilerplate -= article_blocks
    return [block for block in blocks if block not in boilerplate]


def _is_article_section(node: Node) -> bool:
    """Return whether an element is one of several sections of an article."""
    siblings = node.parent.children if node.parent else []
    prefix = slice(2 if node.markup.name else 3)
    return (
        node.tag == "section"
        or sum(sibling.shape[prefix] == node.shape[prefix] for sibling in siblings) > 1
    )


def _select_content_blocks(
    page: Page, blocks: list[Block], content_positions: set[int]
) -> list[Block]:
    """Select article blocks around the host's content slot, or else the top-scoring container."""
    scores = Counter()
    for block in blocks:
        scores[_find_container(block.node)] += _block_weight(page, block)
    root = max(scores, key=lambda node: (node.place in content_positions, scores[node]))
    title_idx = [i for i, block in enumerate(blocks) if block.node.tag == "h1"]
    if article := _find_article(root):
        root = article
    elif _is_article_section(root) and not any(
        root in blocks[i].node.lineage() for i in title_idx
    ):
        root = _find_container(root.parent)

    # Exclude nested articles, which are comments or teasers.
    content_idx = [
        i
        for i, block in enumerate(blocks)
        if root in block.node.lineage() and _find_article(block.node) is article
    ]
    if set(title_idx).isdisjoint(content_idx) and (
        prior_titles := [i for i in title_idx if i < content_idx[0]]
    ):
        header = _find_container(blocks[prior_titles[-1]].node)
        lead_range = range(prior_titles[-1], content_idx[0])
        content_idx[:0] = [
            i for i in lead_range if _find_container(blocks[i].node) is header
        ]
    return _remove_link_lists([blocks[i] for i in content_idx], root)


def _remove_link_lists(blocks: list[Block], root: Node) -> list[Block]:
    """Drop link-dense lists and containers inside ``root``. Keep titles, which may be links."""

    def get_group(block: Block) -> Node:
        return (
            block.node.parent if block.node.tag == "li" else _find_container(block.node)
        )

    n_plain, n_total = Counter(), Counter()
    for block in blocks:
        n_plain[get_group(block)] += block.n_plain
        n_total[get_group(block)] += len(block.text)
    link_lists = {
        node
        for node in n_total
        if node.tag != "td" and 5 * n_plain[node] < n_total[node]
    } - {root}
    return [
        block
        for block in blocks
        if get_group(block) not in link_lists or block.node.tag == "h1"
    ]


def _is_slot_empty(page: Page, positions: set[int], blocks: list[Block]) -> bool:
    """Return whether the page has elements at these positions and none of them contain text."""
    nodes = {
        node for pos in positions for node in page.places[pos] if not node.is_furniture
    }
    return bool(nodes) and all(
        nodes.isdisjoint(block.node.lineage()) for block in blocks
    )


def _extract_page_text(row: dict) -> str:
    """Extract a page's article text.

    Return an empty string if the page fully matches its template and the content slot is empty.
    """
    page = Page(row["html"])
    blocks, content_positions = page.blocks, set()
    if row["template"]:
        template = _parse_shape(row["template"])
        slots = align(page.root.shape, template)
        if row["constants"]:
            blocks = _remove_boilerplate(blocks, slots, row)
        if sum(slot >= 0 for slot in slots) >= MIN_ALIGNED_SHARE * size_of(template):
            content_positions = {
                pos for pos, slot in enumerate(slots) if slot == row["content_slot"]
            }
        if -1 not in slots and _is_slot_empty(page, content_positions, blocks):
            return ""
    return (
        "\n".join(
            block.text
            for block in _select_content_blocks(page, blocks, content_positions)
        )
        if blocks
        else ""
    )


def _extract(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "html"):
        yield [
            batch["page_id"],
            batch["url"],
            list(map(_extract_page_text, batch.to_pylist())),
        ]


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the article ``text`` extracted from ``html``.

    ``wrappers`` is a materialized result of :func:`induce_wrappers`, possibly from an earlier
    crawl. The text contains the article's blocks in page order, one per line, with character
    references decoded and whitespace collapsed. It is empty if the page has no article, e.g. when
    ``html`` is null. Pages with an unknown host or no URL are extracted using only their markup.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives
    empty output.
    """
    joined = _with_hosts(pages).join(broadcast_if_small(wrappers), "host", "left")
    return map_batches(joined, _extract, "page_id BIGINT, url STRING, text STRING")
