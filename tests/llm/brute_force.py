"""Brute-force reference implementations of near-duplicate and substring deduplication for small corpora."""

from collections import Counter
from itertools import combinations, groupby

from tests.llm.corpus import split_words


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def are_near_duplicates(left, right):
    return 5 * len(left & right) >= 4 * (len(left) + len(right) - len(left & right))


def cluster_by_all_pairs(rows):
    """Return (doc ID, cluster ID, degree) per row, and the row indices in each row's cluster."""
    shingle_sets = [shingles(text) for _, text, _ in rows]
    degrees = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if are_near_duplicates(shingle_sets[a], shingle_sets[b]):
            degrees.update((a, b))
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row[0], cluster_ids[i], degrees[i]) for i, row in enumerate(rows)
    ], clusters


def find_repeats_by_all_windows(rows, length):
    """Yield (doc ID, size in bytes, removed spans, retained bytes) for each row."""
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes
