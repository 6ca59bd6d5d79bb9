"""Elias-Fano encoding of sorted integers, with constant-time random access.

n values below U take about ``2 + log2(U / n)`` bits each. The low bits of each value are
bit-packed. The high bits are unary-coded: value i sets bit ``i + (value >> n_low_bits)``.
Reading value i is a select query (find the i-th set bit), which scans from a sampled position.
"""

from dataclasses import dataclass
from struct import Struct

import numpy as np

SAMPLE_EVERY = 256

# Header fields: value count, low bits per value, and size of the unary part in bytes.
_HEADER = Struct("<IBI")


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of up to 2^30 unsigned 64-bit integers."""

    count: int
    n_low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray
    """Position in ``high`` of every ``SAMPLE_EVERY``-th set bit, starting with the first."""

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty sorted array."""
        values = values.astype(np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be sorted")
        n_low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = _unpack(values.view(np.uint8)).reshape(-1, 64)[:, :n_low_bits]
        positions = (values >> n_low_bits).astype(np.int64) + np.arange(len(values))
        high = np.zeros(positions[-1] + 1, np.uint8)
        high[positions] = 1
        samples = positions[::SAMPLE_EVERY].astype("<u4")
        return cls(len(values), n_low_bits, _pack(low), _pack(high), samples)

    @classmethod
    def read(cls, buffer: memoryview) -> tuple["EliasFano", memoryview]:
        """Deserialize the sequence at the start of ``buffer``; return it and the unread bytes."""
        count, n_low_bits, n_high_bytes = _HEADER.unpack_from(buffer)
        sizes = [_HEADER.size, -(-count * n_low_bits // 8), n_high_bytes]
        ends = np.cumsum([*sizes, 4 * -(-count // SAMPLE_EVERY)])
        _, low, high, samples, _ = np.split(np.frombuffer(buffer, np.uint8), ends)
        return (
            cls(count, n_low_bits, low, high, samples.view("<u4")),
            buffer[ends[-1] :],
        )

    def __bytes__(self) -> bytes:
        header = _HEADER.pack(self.count, self.n_low_bits, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding from the preceding sample."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values {start} to {stop - 1} among {self.count}")
        start_sample = start // SAMPLE_EVERY
        stop_sample = -(-stop // SAMPLE_EVERY)
        first_bit = int(self.samples[start_sample])
        last_byte = (
            int(self.samples[stop_sample]) // 8 + 1
            if stop_sample < len(self.samples)
            else None
        )
        bits = _unpack(self.high[first_bit // 8 : last_byte])[first_bit % 8 :]
        positions = (
            first_bit + np.flatnonzero(bits)[start % SAMPLE_EVERY :][: stop - start]
        )
        high = (positions - np.arange(start, stop)).astype(np.uint64)

        first_bit = start * self.n_low_bits
        n_bits = (stop - start) * self.n_low_bits
        bits = _unpack(self.low[first_bit // 8 : (first_bit + n_bits + 7) // 8])[
            first_bit % 8 :
        ]
        low = np.zeros((stop - start, 64), np.uint8)
        low[:, : self.n_low_bits] = bits[:n_bits].reshape(stop - start, self.n_low_bits)
        return (high << self.n_low_bits) | _pack(low).view("<u8")
