"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from chainloom.llm.words import rolling_hashes


class Tile(NamedTuple):
    """A contiguous token span shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of its unmarked tokens (those not yet covered by a tile)."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)

    def windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and hashes of windows containing only unmarked tokens."""
        n_free = np.concatenate([[0], np.cumsum(self.free)])
        starts = np.flatnonzero(n_free[length:] - n_free[:-length] == length)
        return starts.tolist(), rolling_hashes(self.tokens, length)[starts].tolist()


def _mark_tiles(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    """Mark matches of the given length as tiles, left to right, skipping overlaps."""
    starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(*text.windows(length)):
        starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(*pattern.windows(length)):
        pattern_span = slice(start, start + length)
        while starts_by_hash[window_hash] and pattern.free[pattern_span].all():
            text_start = starts_by_hash[window_hash].popleft()
            text_span = slice(text_start, text_start + length)
            if text.free[text_span].all() and np.array_equal(
                pattern.tokens[pattern_span], text.tokens[text_span]
            ):
                pattern.free[pattern_span] = text.free[text_span] = False
                tiles.append(Tile(start, text_start, length))
    return tiles


def greedy_string_tiling(
    pattern_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common span of unmarked tokens, down to length ``min_match``.

    The longest match is found by binary search on length, with one rolling-hash pass per probe.
    """
    pattern = _TokenSequence(pattern_tokens)
    text = _TokenSequence(text_tokens)

    def has_no_match(length: int) -> bool:
        return set(pattern.windows(length)[1]).isdisjoint(text.windows(length)[1])

    tiles = []
    lengths = range(min_match, min(len(pattern_tokens), len(text_tokens)) + 1)
    while n_feasible := bisect_left(lengths, True, key=has_no_match):
        tiles += _mark_tiles(pattern, text, lengths[n_feasible - 1])
        lengths = lengths[: n_feasible - 1]
    return tiles
