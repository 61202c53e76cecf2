"""Tokenize a text column into 64-bit word and shingle hashes without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardfit.llm.arrays import mix, lengths_to_offsets, is_run_start, ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def is_not_blank(character: str) -> bool:
    """Return whether the character is anything other than ASCII whitespace."""
    return character not in " \t\n\v\f\r"


def is_alphanumeric(character: str) -> bool:
    """Return whether the character is a Unicode letter, mark or number."""
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True)
class WordSpans:
    """Word spans in ``data``, the texts' UTF-8 bytes. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def heads(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each given word, packed into an integer; see :func:`hash_prefixes`."""
        return _load_uint64(self.data, self.starts[word_idx], self.lengths[word_idx])

    def code_points(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets from the start of the given texts."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_starts[text_idx]
        return (
            positions
            - text_starts
            - (
                np.searchsorted(continuation_idx, positions)
                - np.searchsorted(continuation_idx, text_starts)
            )
        )


def split_words(texts: pa.Array, is_word_char: Callable[[str], bool]) -> WordSpans:
    """Split texts into maximal runs of characters matching ``is_word_char``. Texts must be non-null, valid UTF-8."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    raw = padded.buffers()[2][: text_offsets[-1]].to_pybytes() + b" " * 8
    data = np.frombuffer(raw, np.uint8)
    lookup_table = bytes(byte >= 0x80 or is_word_char(chr(byte)) for byte in range(256))
    is_word_byte = np.frombuffer(bytearray(raw.translate(lookup_table)), bool)

    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    multibyte_chars = _load_uint64(data, lead_idx, widths)
    delimiters = [
        code
        for code in np.unique(multibyte_chars).tolist()
        if not is_word_char(code.to_bytes(4, "little").decode()[0])
    ]
    is_delimiter = np.isin(multibyte_chars, delimiters)
    is_word_byte[ranges(lead_idx[is_delimiter], widths[is_delimiter])] = False

    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    return WordSpans(
        data,
        text_offsets[:-1] + 1,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, text_offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, eight bytes at a time."""
    hashes = (
        mix(_load_uint64(data, starts, lengths))
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_idx] - 1) // 8
    block_offsets = 8 * ranges(1, n_extra_blocks)
    blocks = _load_uint64(
        data,
        np.repeat(starts[long_idx], n_extra_blocks) + block_offsets,
        np.repeat(lengths[long_idx], n_extra_blocks) - block_offsets,
    )
    hashes[long_idx] += np.add.reduceat(
        mix(mix(blocks) + block_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        lengths_to_offsets(n_extra_blocks)[:-1],
    )
    return mix(hashes)


def hash_prefixes(prefixes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the packed ``prefixes`` with at least ``size`` bytes, and the hashes of those bytes.

    The words must not contain zero bytes.
    """
    data = np.pad(prefixes, (0, 1)).view(np.uint8)
    long_idx = np.flatnonzero(data[size - 1 :: 8])
    return long_idx, hash_spans(data, 8 * long_idx, np.full(len(long_idx), size))


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start position as a little-endian integer."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def build_shingle_sets(
    texts: pa.Array,
    n_words: int,
    is_word_char: Callable[[str], bool],
    shorter_sizes: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each lower-cased text's ``n_words``-word shingles, and per-text offsets.

    A text with fewer words has a single shingle of all its words, and a text without words has none. Shingles of
    each size in ``shorter_sizes`` are also included, and hash the same as a text containing only those words.
    """
    words = split_words(pc.utf8_lower(texts), is_word_char)
    lengths = np.diff(words.offsets)
    shingle_sizes = [n_words, *shorter_sizes]
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n_words), 0)
    rolling_hashes = np.zeros((len(shingle_sizes), len(padded)), np.uint64)
    for shingle_size, row in zip(shingle_sizes, rolling_hashes):
        for shift in range(n_words):
            row *= _HASH_MULTIPLIER
            if shift < shingle_size:
                row[: len(padded) - shift] += padded[shift:]
    counts = np.maximum(lengths[:, None] - shingle_sizes + 1, 0)
    counts[:, 0] = np.maximum(counts[:, 0], lengths > 0)
    starts = (words.offsets[:-1] + n_words * np.arange(len(lengths)))[:, None] + len(
        padded
    ) * np.arange(len(shingle_sizes))
    hashes = mix(rolling_hashes.ravel()[ranges(starts.ravel(), counts.ravel())])
    n_shingles = counts.sum(axis=1)
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = is_run_start(hashes)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]
