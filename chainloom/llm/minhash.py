"""Shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainloom.llm.batches import chunk_by_size
from chainloom.llm.words import Words, mix64, ngram_hashes

VALUES_PER_BAND = 4
VALUES_PER_PRUNING_STEP = 32

# Approximate size of each bit matrix used to compute exact intersection sizes.
_MATRIX_BYTES = 1 << 23


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching criteria: Jaccard similarity over lowercased word shingles."""

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    """Allowed probability, at each search step, of missing a pair that meets the threshold."""

    def __post_init__(self) -> None:
        if not (
            0.3 <= self.threshold < 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "need a threshold in [0.3, 1), a tolerance in (0, 1) and a shingle"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as a rational number, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1 << 20)

    @cached_property
    def n_values(self) -> int:
        """The signature length that keeps the LSH false negative rate within ``tolerance``."""
        n_bands = log(self.tolerance) / log(1 - self.threshold**VALUES_PER_BAND)
        return VALUES_PER_PRUNING_STEP * ceil(
            n_bands * VALUES_PER_BAND / VALUES_PER_PRUNING_STEP
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching values a pair needs to pass each pruning step.

        Under a uniform prior, m matches among n values give the similarity a Beta(m + 1, n - m + 1)
        posterior, whose mass above t equals the Binomial(n + 1, t) CDF at m.
        """
        t, min_matches = self.exact_threshold, []
        for n in range(
            VALUES_PER_PRUNING_STEP + 1, self.n_values + 2, VALUES_PER_PRUNING_STEP
        ):
            posteriors = accumulate(
                comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n + 1)
            )
            min_matches.append(
                next(m for m, p in enumerate(posteriors) if p >= self.tolerance)
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes, padding short texts to one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        pad_counts = np.maximum(self.shingle_words - np.diff(words.bounds), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
        bounds = words.bounds + np.r_[0, np.cumsum(pad_counts)]
        shingles, counts = ngram_hashes(padded, bounds, self.shingle_words)
        sorted_hashes = map(np.sort, np.split(mix64(shingles), np.cumsum(counts)[:-1]))
        return [
            row[np.concatenate([[True], row[1:] != row[:-1]])] for row in sorted_hashes
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set, with a 16-bit value per permutation."""
        elements = np.concatenate(sets).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        seeds = (
            mix64(np.arange(1, self.n_values + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        min_hashes, permuted = [], np.empty_like(elements)
        for factor, offset in seeds:
            np.multiply(elements, factor | 1, out=permuted)
            permuted += offset
            min_hashes.append(np.minimum.reduceat(permuted, starts))
        return mix64(np.column_stack(min_hashes).astype(np.uint64)).astype("<u2")

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that may still meet the threshold after comparing full signatures.

        Uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). The first step prunes most pairs.
        """
        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            values = signatures[
                :, step * VALUES_PER_PRUNING_STEP : (step + 1) * VALUES_PER_PRUNING_STEP
            ]
            matches += np.bitwise_count(
                np.packbits(values[left] == values[right]).view(np.uint32)
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def verify(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold."""
        sizes = np.array(list(map(len, sets)))
        overlaps = _intersection_sizes(sets, sizes, left, right)
        t = self.exact_threshold
        return (
            overlaps * t.denominator
            >= (sizes[left] + sizes[right] - overlaps) * t.numerator
        )


def _intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size using bitsets of elements found in multiple sets."""
    _, elements, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[elements] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    cols, bits = np.divmod((np.cumsum(counts > 1) - 1)[elements[is_shared]], 64)
    n_cols = cols.max(initial=0) + 1
    step = max(_MATRIX_BYTES // 8 // len(sets), 1)
    overlaps = np.zeros(len(left), np.int64)
    for start in range(0, n_cols, step):
        mask = (cols >= start) & (cols < start + step)
        matrix = np.zeros((len(sets), min(step, n_cols - start)), np.uint64)
        np.add.at(
            matrix, (rows[mask], cols[mask] - start), 1 << bits[mask].astype(np.uint64)
        )
        for pairs in chunk_by_size(
            np.full(len(left), matrix[0].nbytes), _MATRIX_BYTES // 8
        ):
            intersection = matrix[left[pairs]] & matrix[right[pairs]]
            overlaps[pairs] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return overlaps
