"""Elias-Fano encoding of a non-decreasing sequence, with random access and search on the encoded data.

Each value's low bits are stored verbatim. Its high bits, plus its index, give the position of a set bit in a bit
vector. This takes about ``2 + log2(max_value / length)`` bits per value. All lookups are vectorized.
"""

from functools import cached_property

import numpy as np

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table for the position of a byte's k-th set bit, indexed by 8 * byte + k.
_SELECT_IN_BYTE = (
    np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").astype(np.uint8).ravel()
)
_HEADER_BYTES = 16


def encode(values: np.ndarray) -> bytes:
    """Encode a sorted array of non-negative integers."""
    values = values.astype("<i8")
    max_value = int(values.max(initial=0))
    low_width = min(56, max(0, (max_value // max(1, len(values))).bit_length() - 1))
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=low_width, bitorder="little"
    )
    high_bits = np.zeros(len(values) + (max_value >> low_width) + 1, bool)
    high_bits[(values >> low_width) + np.arange(len(values))] = True
    lows, highs = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (low_bits, high_bits)
    )
    # Pad so that the last low bits can be read as part of a full 64-bit word.
    return np.array([len(values), low_width], "<i8").tobytes() + lows + bytes(8) + highs


class EliasFano:
    """A view over a buffer produced by ``encode``, which may be memory-mapped."""

    def __init__(self, buffer: np.ndarray):
        self.size, self._low_width = np.frombuffer(
            buffer[:_HEADER_BYTES], "<i8"
        ).tolist()
        low_bytes = (self.size * self._low_width + 7) // 8
        self._low_words = np.ndarray(
            (low_bytes + 1,), "<i8", buffer, _HEADER_BYTES, strides=(1,)
        )
        self._highs = buffer[_HEADER_BYTES + low_bytes + 8 :]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, self._ones_before, 0) - indices
        ) << self._low_width | self._lows(indices)

    def find(
        self, targets: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the index of each target within ``[begin, end)``, or -1 if it is not found.

        The target's high bits identify the bucket of values that share them. That bucket is then binary searched
        using only the low bits.
        """
        zero_count = int(self._zeros_before[-1])
        high = targets >> self._low_width
        low = targets & ((1 << self._low_width) - 1)
        bucket = np.minimum(high, zero_count - 1)
        stop = np.minimum(
            self._select(bucket, self._zeros_before, 255) - bucket, end
        ) * (high < zero_count)
        prev_bucket = np.maximum(bucket - 1, 0)
        start = np.maximum(
            (self._select(prev_bucket, self._zeros_before, 255) - prev_bucket)
            * (bucket > 0),
            begin,
        )

        result = np.full(len(targets), -1)
        active = np.flatnonzero(start < stop)
        start = start[active]
        stop = stop[active]
        low = low[active]
        while len(active):
            middle = (start + stop) >> 1
            difference = self._lows(middle) - low
            hits = np.flatnonzero(difference == 0)
            result[active[hits]] = middle[hits]
            start = np.where(difference <= 0, middle + 1, start)
            stop = np.where(difference >= 0, middle, stop)
            remaining = np.flatnonzero(start < stop)
            active = active[remaining]
            start = start[remaining]
            stop = stop[remaining]
            low = low[remaining]
        return result

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.append(
            np.int32(0), np.cumsum(np.bitwise_count(self._highs), dtype=np.int32)
        )

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return (
            np.arange(0, 8 * len(self._ones_before), 8, dtype=np.int32)
            - self._ones_before
        )

    def _select(
        self, ranks: np.ndarray, prefix_counts: np.ndarray, xor_mask: int
    ) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, or of the unset bits if ``xor_mask`` is 255."""
        byte = np.searchsorted(prefix_counts, ranks.astype(np.int32), "right") - 1
        return (
            8 * byte
            + _SELECT_IN_BYTE[
                8 * (self._highs[byte] ^ xor_mask).astype(np.int64)
                + ranks
                - prefix_counts[byte]
            ]
        )

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_width
        return self._low_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._low_width) - 1
        )
