"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chainloom.llm.batches import expand_counts, flatten

# Lookup table of word bytes: anything except ASCII whitespace.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span ``data[starts[i]:ends[i]]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    span_idx, chunk_idx = expand_counts((lengths + 7) >> 3)
    bytes_left = lengths[span_idx] - 8 * chunk_idx
    excess_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
    chunks = uint64_view[ends[span_idx] - bytes_left] << excess_bits
    return np.add.reduceat(
        mix64(mix64(chunks) + bytes_left.view(np.uint64)),
        np.flatnonzero(chunk_idx == 0),
    )


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word i is ``data[starts[i]:ends[i]]``; text t contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of the byte values selected by ``word_byte_mask``."""
        data, text_offsets = flatten(texts)
        is_word_byte = word_byte_mask.take(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_idx = np.flatnonzero(is_word_byte[boundaries[:-1]])
        starts = boundaries[start_idx]
        return cls(
            data,
            starts,
            boundaries[start_idx + 1],
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_RATIO
) -> np.ndarray:
    """Compute the Karp-Rabin hash modulo 2^64 of each window of ``width`` values, by doubling."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < width:
        return values[:0]
    hashes, span = values, 1
    for bit in bin(width)[3:]:
        hashes = hashes[:-span] * np.uint64(pow(base, span, 1 << 64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + values[span:]
            span += 1
    return hashes


def ngram_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int, base: int = GOLDEN_RATIO
) -> tuple[np.ndarray, np.ndarray]:
    """Return the :func:`rolling_hashes` that cross no text boundary, and their count per text."""
    hashes = rolling_hashes(values, width, base)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([counts, lengths - counts]).ravel()
    valid_mask = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return hashes[valid_mask[: len(hashes)]], counts
