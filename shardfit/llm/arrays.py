"""Helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_KEY_LENGTH = 64


class BoundedCache(dict):
    """The results of a function by argument. It skips long arguments and starts afresh when it is full."""

    def __init__(self, function: Callable, capacity: int):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Sized):
        result = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = result
        return result


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def find(ascending: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in ``wanted`` of the values that ``ascending`` holds, and where it first holds them."""
    at = np.searchsorted(ascending, wanted)
    found = np.flatnonzero(at < len(ascending))
    found = found[ascending[at[found]] == wanted[found]]
    return found, at[found]


def label_components(
    names: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node, the least name in its component. ``left`` and ``right`` are the positions of linked nodes."""
    root = np.arange(len(names))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := root[root], root):
            root = above
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    least = names.copy()
    np.minimum.at(least, root, names)
    return least[root]


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """One list for each pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def as_matrix(lists: pa.Array) -> np.ndarray:
    """A non-empty column of equally long lists, with one row for each."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks and would otherwise keep every peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a column into slices that exceed ``max_bytes`` by at most one text."""
    release_memory()
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    cuts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // max_bytes))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(texts)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Batches cut by :func:`text_slices` of one column."""
    return (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch[column], max_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer column so that no value of it spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:cut]])
            held = []
        held.append(batch[cut:])
    if held:
        yield pa.concat_batches(held)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """One batch for each value of an integer column by which the input is sorted."""
    for batch in rebatch_by_key(batches, key):
        starts = np.flatnonzero(is_run_start(batch[key].to_numpy()))
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )
