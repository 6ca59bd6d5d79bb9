"""Bounded longest common prefixes (LCP) of a shard of strings via the Burrows-Wheeler transform."""

import numpy as np

from chainloom.llm.batches import expand_counts
from chainloom.llm.words import rolling_hashes

# Sentinel that terminates each string. Byte b is encoded as symbol b + 1.
END = 0

# Two ranks and a position are packed into one 64-bit sort key.
_FIELD_BITS = 21
MAX_SYMBOLS = (1 << _FIELD_BITS) - 1


def concatenate(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode the strings ``data[offsets[i]:offsets[i + 1]]`` as symbols, each ending in ``END``."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END)


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(values) + 1`` marking the boundaries of equal-value runs."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that still tie."""
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"a shard may have at most {MAX_SYMBOLS} symbols")
    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int32)
    rows = suffixes = np.arange(n)
    depth = 4
    keys = rolling_hashes(np.pad(symbols + 1, (0, depth - 1)), depth, base=512).view(
        np.int64
    )
    while len(rows):
        packed = np.sort(keys << _FIELD_BITS | suffixes)
        suffixes = packed & MAX_SYMBOLS
        is_boundary = _changes(packed >> _FIELD_BITS)
        new_ranks = np.maximum.accumulate(rows * is_boundary[:-1]) + 1
        suffix_array[rows], rank[suffixes] = suffixes, new_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = new_ranks[tied] << _FIELD_BITS | rank[np.minimum(suffixes + depth, n)]
        depth *= 2
    return suffix_array


def compute_bounded_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Compute the LCP length, capped at ``limit``, at all n + 1 suffix array boundaries.

    Uses the interval expansion of Beller, Gog, Ohlebusch and Schnattinger (2013). Suffixes sharing
    a prefix form an interval, which is extended backward by each BWT symbol in that interval. In
    breadth-first order, the first interval to end at a boundary corresponds to the shortest prefix
    that distinguishes the two adjacent suffixes. Only those intervals are extended further, so the
    work is linear, and any boundary still unvisited after ``limit`` levels has an LCP of at least
    ``limit``. Prefixes never include ``END``, whose rows are initialised as separate intervals.
    """
    n = len(symbols)
    bwt = symbols[suffix_array - 1]
    lf_mapping = np.empty(n, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(n)
    run_changes = _changes(bwt)
    run_bounds = np.flatnonzero(run_changes)
    run_ids = np.cumsum(run_changes, dtype=np.int32) - 1

    first_symbol_changes = _changes(symbols[suffix_array])
    first_symbol_changes[: np.count_nonzero(symbols == END)] = True
    lcp = np.where(first_symbol_changes, 0, limit).astype(np.int32)
    bounds = np.flatnonzero(first_symbol_changes)
    starts, ends = bounds[:-1], bounds[1:]
    for length in range(1, limit):
        if not len(starts):
            break
        # LF-mapping keeps each run contiguous and places it next to other runs of the same symbol.
        first_runs = run_ids[starts]
        parents, run_offsets = expand_counts(run_ids[ends - 1] - first_runs + 1)
        runs = first_runs[parents] + run_offsets
        segment_starts = np.maximum(run_bounds[runs], starts[parents])
        sizes = np.minimum(run_bounds[runs + 1], ends[parents]) - segment_starts
        packed = np.sort(
            lf_mapping[segment_starts] << _FIELD_BITS | np.arange(len(segment_starts))
        )
        segment_ids = packed & MAX_SYMBOLS
        targets = packed >> _FIELD_BITS
        splits = np.flatnonzero(
            _changes((parents << 9 | bwt[segment_starts])[segment_ids])
        )
        starts = targets[splits[:-1]]
        ends = (targets + sizes[segment_ids])[splits[1:] - 1]
        unvisited = lcp[ends] == limit
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp


def flag_repeated_starts(
    symbols: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Flag the positions that start a repeated substring of ``length`` symbols.

    A substring is repeated if the ``weights`` at all of its start positions sum to more than one.
    """
    sa = build_suffix_array(symbols)
    bounds = np.flatnonzero(compute_bounded_lcp(symbols, sa, length) < length)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[sa] = np.repeat(
        np.add.reduceat(weights[sa], bounds[:-1]) > 1, np.diff(bounds)
    )
    return is_repeated
