"""Detect documents that contain a benchmark item, including fragmented or reordered copies.

The benchmark's seeds (token n-grams of the minimum tile length) are hashed into an index that is
broadcast to every task. If a document shares enough seeds with an item to be a candidate match,
greedy string tiling computes the actual coverage. The corpus is never shuffled. A benchmark too
large to broadcast at once is processed in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, octet_length

from chainloom.llm.batches import Batches, expand_counts, map_batches, slice_batches
from chainloom.llm.frames import (
    ROW_KEY,
    row_key,
    store,
    clean_text_column,
    exclude_by_row_key,
)
from chainloom.llm.tiling import greedy_string_tiling
from chainloom.llm.words import Words, ngram_hashes, rolling_hashes
from chainloom.operators.ordered import OrderedRows, running_sum

BLOCK_BYTES = 1 << 23

_IS_TOKEN_BYTE = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
# Latin-1 punctuation and spaces, plus the general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_OVERLAP_SCHEMA = f"key {ROW_KEY}, item_id BIGINT, coverage DOUBLE, n_tiles INT"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a benchmark item. Tokens are lowercased alphanumeric runs."""

    min_match: int = 4
    """Minimum tile length in tokens. Shorter items never match."""
    min_coverage: float = 0.5
    """Minimum fraction of the item's tokens that tiles must cover."""
    min_tokens: int = 10
    """Minimum number of tokens that tiles must also cover. Shorter items must be fully covered."""
    passage_tokens: int = 50
    """A single tile of at least this many tokens is a match, regardless of coverage."""

    def needed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the number of covered tokens required to match items of the given lengths."""
        coverage_tokens = np.ceil(np.round(lengths * self.min_coverage, 9))
        return np.maximum(coverage_tokens, np.minimum(lengths, self.min_tokens))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Sharp s uppercases to "SS", so case-fold it to "ss" to match uppercase copies.
    folded = pc.replace_substring_regex(pc.utf8_lower(texts), "ß", "ss")
    words = Words.of(
        pc.replace_substring_regex(folded, _UNICODE_PUNCTUATION, " "), _IS_TOKEN_BYTE
    )
    return words.hashes(), words.bounds


class _SeedIndex:
    """Inverted index from seed hashes to items, for one block of the benchmark."""

    def __init__(self, items: pa.Table, overlap: OverlapConfig) -> None:
        self.width = overlap.min_match
        self.passage = overlap.passage_tokens
        self.item_ids = items["item_id"].to_pylist()
        self.tokens, self.bounds = _tokens(items["text"].combine_chunks())
        self.needed = overlap.needed(np.diff(self.bounds))
        hashes, counts = ngram_hashes(self.tokens, self.bounds, self.width)
        order = np.argsort(hashes)
        seeds, posting_starts = np.unique(hashes[order], return_index=True)
        self.seeds = pd.Index(seeds)
        self.posting_bounds = np.r_[posting_starts, len(hashes)]
        self.posted_items = expand_counts(counts)[0][order]

    def candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items that could reach a match threshold given these distinct seeds."""
        seed_indices, offsets = expand_counts(
            self.posting_bounds[seeds + 1] - self.posting_bounds[seeds]
        )
        postings = self.posted_items[self.posting_bounds[seeds][seed_indices] + offsets]
        items, n_seeds = np.unique(postings, return_counts=True)
        may_have_passage = n_seeds + self.width > self.passage
        return items[may_have_passage | (n_seeds * self.width >= self.needed[items])]

    def found_in(self, tokens: np.ndarray, seeds: np.ndarray) -> Iterator[tuple]:
        """Yield the id, coverage and tile count of each item found in a document."""
        # Tokens outside all seeds cannot be in a tile. Keep one per run as a separator.
        token_mask = np.convolve(seeds >= 0, np.ones(self.width + 1, bool))[
            : len(tokens)
        ]
        for item in self.candidates(np.unique(seeds[seeds >= 0])):
            pattern = self.tokens[self.bounds[item] : self.bounds[item + 1]]
            tiles = greedy_string_tiling(pattern, tokens[token_mask], self.width)
            n_covered = sum(tile.length for tile in tiles)
            if n_covered >= self.needed[item] or any(
                tile.length >= self.passage for tile in tiles
            ):
                yield self.item_ids[item], n_covered / len(pattern), len(tiles)


def _search_block(batches: Batches, block: Broadcast) -> Iterator[list]:
    index: _SeedIndex = block.value
    for batch in slice_batches(batches):
        tokens, bounds = _tokens(batch["text"])
        seeds = index.seeds.get_indexer(rolling_hashes(tokens, index.width))
        hits = np.flatnonzero(seeds >= 0)
        rows = np.searchsorted(bounds, hits, "right") - 1
        matches = []
        for row in np.unique(rows[hits + index.width <= bounds[rows + 1]]):
            start, stop = bounds[row], bounds[row + 1]
            items = index.found_in(
                tokens[start:stop], seeds[start : stop - index.width + 1]
            )
            matches += [(batch["key"][row].as_py(), *item) for item in items]
        if matches:
            yield list(zip(*matches))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in tables of at most ``block_bytes`` of text plus one item."""
    items = benchmark.select(
        col("item_id").cast("long"), clean_text_column(benchmark)
    ).distinct()
    with_sizes = items.withColumn("size", octet_length("text") + 8)
    with_offsets = (
        OrderedRows.of(with_sizes, [], items.columns)
        .measure(end=running_sum("size"))
        .rows
    )
    with_blocks = store(
        with_offsets.selectExpr("item_id", "text", f"end div {block_bytes} AS block")
    )
    for (block,) in with_blocks.select("block").distinct().collect():
        yield with_blocks.where(col("block") == block).toArrow()


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``coverage`` and ``n_tiles`` for each matching document ``key`` and ``item_id``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Duplicate rows in either
    input count once, null texts match nothing, and null ids are preserved.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(row_key(docs).alias("key"), clean_text_column(docs))
    match_dfs = [map_batches(texts.limit(0), lambda batches: (), _OVERLAP_SCHEMA)]
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        block = sc.broadcast(_SeedIndex(items, overlap))
        match_dfs.append(
            store(
                map_batches(texts, partial(_search_block, block=block), _OVERLAP_SCHEMA)
            )
        )
        block.destroy()
    return reduce(DataFrame.union, match_dfs).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row.

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by
    the lowest id. They are null and 0 for a clean document. Null and empty texts are clean, as are
    all documents if the benchmark is empty. Duplicate rows are flagged individually, other columns
    are ignored, and empty input returns no rows.
    """
    match_summary = (
        find_benchmark_overlaps(docs, benchmark, overlap)
        .groupBy("key")
        .agg(
            count("*").alias("n"),
            expr("min(struct(-coverage, item_id, coverage)) AS best"),
        )
    )
    flagged = docs.select(row_key(docs).alias("key")).join(
        store(match_summary), "key", "left"
    )
    return flagged.selectExpr(
        "key.doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0D) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` flags, preserving all columns of ``docs``."""
    return exclude_by_row_key(docs, find_benchmark_overlaps(docs, benchmark, overlap))
