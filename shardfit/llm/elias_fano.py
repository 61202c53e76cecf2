"""Elias-Fano encoding of sorted integers, with vectorized lookups directly on the encoded data."""

from __future__ import annotations

import numpy as np

from shardfit.llm.arrays import lengths_to_offsets

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = np.uint64(0x8080808080808080)
# Lookup table for the position of the k-th set bit of a byte, indexed by 8 * byte + k.
_SELECT_IN_BYTE = np.array(
    [([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.uint8
).ravel()
# Values per batch, chosen so that temporary arrays fit in the CPU cache.
_STEP = 2**15


def encode(values: np.ndarray) -> np.ndarray:
    """Encode one or more non-negative, non-decreasing integers in about ``2 + log2(max_value / count)`` bits each.

    The output words hold a header, the packed low bits of each value, and the high bits in unary: each
    bucket of equal high bits is written as a zero followed by a one per value.
    """
    values = values.astype(np.uint64)
    count, max_value = len(values), int(values[-1])
    width = min(max((max_value // count).bit_length() - 1, 0), 56)
    indices = np.arange(count, dtype=np.uint64)

    low = np.zeros(count * width // 64 + 2, np.uint64)
    bit_offsets = indices * width
    low_bits = values & np.uint64(2**width - 1)
    np.add.at(low, (bit_offsets >> 6).view(np.int64), low_bits << (bit_offsets & 63))
    np.add.at(
        low,
        (bit_offsets >> 6).view(np.int64) + 1,
        low_bits >> 1 >> (63 - (bit_offsets & 63)),
    )
    high = np.zeros(((max_value >> width) + count + 2) // 64 * 64 + 64, bool)
    high[((values >> width) + indices + 1).view(np.int64)] = True
    header = np.array([count, max_value, width, len(low)], np.uint64)
    return np.concatenate(
        [header, low, np.packbits(high, bitorder="little").view(np.uint64)]
    )


class EliasFano:
    """A zero-copy view of the output of :func:`encode`. It adds only cumulative bit counts per word of high bits."""

    def __init__(self, words: np.ndarray):
        self.count, self._greatest, self._width, n_low = words[:4].tolist()
        self._low = np.ndarray(8 * n_low - 7, "<u8", words[4 : 4 + n_low], strides=1)
        self._high = words[4 + n_low :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def access(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        values = np.empty(len(indices), np.int64)
        for start in range(0, len(indices), _STEP):
            batch = indices[start : start + _STEP]
            values[start : start + _STEP] = (
                self._select(batch, ones=True) - batch - 1
            ) << self._width | self._low_bits(batch)
        return values

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``count`` if none), and whether it is an exact match."""
        indices = np.empty(len(targets), np.int64)
        is_equal = np.empty(len(targets), bool)
        for start in range(0, len(targets), _STEP):
            batch = np.minimum(targets[start : start + _STEP], self._greatest + 1)
            bucket, low_bits = batch >> self._width, batch & (2**self._width - 1)
            lo, bucket_end = (
                self._select(rank, ones=False) - rank for rank in (bucket, bucket + 1)
            )
            hi = bucket_end.copy()
            active = np.arange(len(batch))
            while len(active := active[lo[active] < hi[active]]):
                mid = (lo[active] + hi[active]) >> 1
                is_below = self._low_bits(mid) < low_bits[active]
                lo[active[is_below]], hi[active[~is_below]] = (
                    mid[is_below] + 1,
                    mid[~is_below],
                )
            indices[start : start + _STEP], is_equal[start : start + _STEP] = lo, (
                lo < bucket_end
            ) & (self._low_bits(lo) == low_bits)
        return indices, is_equal

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7) & (
            2**self._width - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the ones (or zeros) with the given ranks in the high bits, using Vigna's broadword select."""
        word_ranks = self._ones_before if ones else self._zeros_before
        index = np.searchsorted(word_ranks, ranks, "right") - 1
        word = self._high[index] if ones else ~self._high[index]
        rank = (ranks - word_ranks[index]).view(np.uint64)
        byte_sums = (
            np.bitwise_count(word.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        bit_offset = (
            np.bitwise_count(
                (rank * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - byte_sums & _BYTE_HIGH_BITS
            ).astype(np.uint64)
            << 3
        )
        lookup_index = (word >> bit_offset & 255) << 3 | rank - (
            byte_sums << 8 >> bit_offset & 255
        )
        return (
            64 * index
            + bit_offset.view(np.int64)
            + _SELECT_IN_BYTE[lookup_index.view(np.int64)]
        )
