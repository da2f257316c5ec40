"""Elias-Fano coding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each, with random access."""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

SAMPLE_INTERVAL = 256
_HEADER = struct.Struct("<IBI")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit integers.

    The ``low_bits`` lowest bits of each value are bit-packed in ``low``. For the value at index ``i``, the
    remaining high bits plus ``i`` give the position of a set bit in ``high``. To find that bit without scanning
    the whole bit vector, ``samples`` stores the 32-bit position of every ``SAMPLE_INTERVAL``-th set bit.
    """

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of fewer than 2**30 values."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("The values must not decrease")
        size = len(values)
        low_bits = max((int(values.max(initial=0)) // max(size, 1)).bit_length() - 1, 0)
        low = np.zeros((size, low_bits), bool)
        for bit in range(low_bits):
            low[:, bit] = values >> np.uint64(bit) & _ONE
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        high = np.zeros(positions.max(initial=0) + 1, bool)
        high[positions] = True
        return cls(
            size,
            low_bits,
            _pack_bits(low.ravel()),
            _pack_bits(high),
            positions[::SAMPLE_INTERVAL].astype("<u4"),
        )

    def __len__(self) -> int:
        return self.size

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, reading only their own words and those from the preceding sample on."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.size)):
            raise IndexError(f"There are only {self.size} values")
        word_index, shift = np.divmod(
            indices.astype(np.uint64) * np.uint64(self.low_bits), np.uint64(64)
        )
        next_word_bits = (
            self.low.take(word_index.astype(np.int64) + 1, mode="clip")
            << _ONE
            << (np.uint64(63) - shift)
        )
        low = (self.low[word_index] >> shift | next_word_bits) & np.uint64(
            (1 << self.low_bits) - 1
        )
        return (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_bits
        ) | low

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the ``i``-th set bit in ``high`` for each ``i`` in ``indices``."""
        sample_index, remaining = np.divmod(indices, SAMPLE_INTERVAL)
        word_index, shift = np.divmod(
            self.samples[sample_index].astype(np.uint64), np.uint64(64)
        )
        bits = self.high[word_index] >> shift << shift
        while len(pending := np.flatnonzero(remaining >= np.bitwise_count(bits))):
            remaining[pending] -= np.bitwise_count(bits[pending])
            word_index[pending] += _ONE
            bits[pending] = self.high[word_index[pending]]

        positions = word_index.astype(np.int64) * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper_half = remaining >= lower_popcount
            remaining[in_upper_half] -= lower_popcount[in_upper_half]
            bits[in_upper_half] >>= np.uint64(half_width)
            positions[in_upper_half] += half_width
        return positions

    def to_bytes(self) -> bytes:
        """Serialize a header (``size``, ``low_bits``, word count of ``high``) and the three arrays, little-endian."""
        header = _HEADER.pack(self.size, self.low_bits, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize the output of :meth:`to_bytes`, leaving the stream positioned just after it."""
        size, low_bits, num_high_words = _HEADER.unpack(stream.read(_HEADER.size))
        num_low_words = size * low_bits // 64 + 1
        num_samples = -(-size // SAMPLE_INTERVAL)
        low = np.frombuffer(stream.read(8 * num_low_words), "<u8", num_low_words)
        high = np.frombuffer(stream.read(8 * num_high_words), "<u8", num_high_words)
        return cls(
            size,
            low_bits,
            low,
            high,
            np.frombuffer(stream.read(4 * num_samples), "<u4", num_samples),
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(
        "<u8"
    )
