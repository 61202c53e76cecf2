"""Repeated aggregation over cached NumPy blocks, used by all iterative solvers.

Rows are packed once, within their partitions, into NumPy blocks that Spark caches. Each pass applies
a kernel to every block and sums the results. No rows are shuffled, however skewed the part sizes
are. The cache retains its lineage, so blocks lost with an executor are recomputed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# Input bytes a task buffers before packing a block. The JVM holds several copies of a block in transit.
BLOCK_BYTES = 2 * 2**20
# Maximum number of values one pass may return, which also bounds the parameters sent to tasks.
MAX_PASS_CELLS = 2**25
# Partial sums are collected directly up to this many values in total; above it, Spark reduces them first.
MAX_FETCHED_CELLS = 2**22
# Long sum vectors are transferred in slices of this many elements.
SLICE_CELLS = 2**15

_SLICES = "slice int, at binary, value binary"

Kernel = Callable[[int, Any], Iterable[tuple[int, np.ndarray]]]
ScatterKernel = Callable[
    [int, Any], Iterable[tuple[np.ndarray | int, np.ndarray | float]]
]


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix, raising on ragged, null or non-finite vectors."""
    values = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
    )
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    if (lengths != width).any() or not np.isfinite(values).all():
        raise ValueError(
            f"every vector must hold {width} finite numbers; validate the rows first"
        )
    return values.reshape(len(vectors), width)


def vectors(rows: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def labels_to_signs(labels: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Map label 1 to +1 and label 0 to -1, raising on any other label."""
    signs = 2.0 * labels.to_numpy(zero_copy_only=False) - 1.0
    if (np.abs(signs) != 1).any():
        raise ValueError("every label must be 0 or 1; validate the rows first")
    return signs


def deserialize_blocks(blocks: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, Any]]:
    """Yield the part ID and unpickled block for each row of :attr:`CachedBlocks.frame`."""
    for part, block in zip(blocks["part"].to_pylist(), blocks["block"]):
        yield part, pickle.loads(block.as_buffer())


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_by_part(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Split a table by its ``part`` column, preserving row order within each part."""
    part_ids = table["part"].to_numpy()
    parts, sizes = np.unique(part_ids, return_counts=True)
    if len(parts) > 1:
        table = table.take(np.argsort(part_ids, kind="stable"))
    for part, end, size in zip(parts.tolist(), np.cumsum(sizes), sizes):
        yield part, table.slice(end - size, size)


class CachedBlocks:
    """Context manager that caches ``columns`` as blocks, each holding rows from a single ``part``.

    A part is an integer grouping key for the sums, such as a shard, fold or month.
    ``pack_fn`` converts rows to a block, which is an array or a plain tuple of arrays and scalars.
    """

    def __init__(
        self,
        rows: DataFrame,
        part: Column | None,
        columns: list,
        pack_fn: Callable[[pa.Table], Any],
    ):
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                parts, blocks = zip(
                    *(
                        (key, pickle.dumps(pack_fn(group), 5))
                        for key, group in split_by_part(table)
                    )
                )
                yield pa.record_batch(
                    {"part": pa.array(parts, pa.int64()), "block": blocks}
                )

        keyed_df = rows.select(
            (lit(0) if part is None else part).cast("long").alias("part"), *columns
        )
        self.frame = keyed_df.mapInArrow(
            pack_partition, "part long, block binary"
        ).persist()
        self.n_tasks = self.frame.rdd.getNumPartitions()
        self._scattered_cells = 0

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self.frame.unpersist()

    def total(
        self, kernel: Kernel, n_cells: int, parts: Collection[int] | None = None
    ) -> dict[int, np.ndarray]:
        """Sum the ``(slot, vector)`` pairs from ``kernel(part, block)`` by slot, in one pass.

        ``n_cells`` is an upper bound on the number of values across all slots. Only blocks in ``parts`` are read.
        """
        if n_cells > MAX_PASS_CELLS:
            raise ValueError(
                f"a pass may return {MAX_PASS_CELLS} numbers, but this one needs {n_cells}"
            )

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = _sum_by_key(
                pair
                for batch in batches
                for block in deserialize_blocks(batch)
                for pair in kernel(*block)
            )
            if sums:
                yield pa.record_batch(
                    {"slot": pa.array(sums, pa.int64()), "sums": list(sums.values())}
                )

        partial_sums_df = self._of(parts).mapInArrow(
            sum_partition, "slot long, sums array<double>"
        )
        if n_cells * self.n_tasks <= MAX_FETCHED_CELLS:
            table = partial_sums_df.toArrow()
            return _sum_by_key(
                zip(
                    table["slot"].to_pylist(),
                    (sums.values.to_numpy() for sums in table["sums"]),
                )
            )
        return _sum_by_key_distributed(partial_sums_df)

    def scattered_total(
        self, kernel: ScatterKernel, n_cells: int, parts: Collection[int] | None = None
    ) -> np.ndarray:
        """Scatter-add ``(unique indices, values)`` pairs into a vector of length ``n_cells``, in one pass.

        Each task shares one buffer across its blocks and emits only the non-zero elements, one row per slice
        of the vector. Cost therefore scales with the number of entries rather than blocks times ``n_cells``.
        There may be many passes, so the limit on collecting partial sums applies cumulatively across them.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            updates = (
                pair
                for batch in batches
                for block in deserialize_blocks(batch)
                for pair in kernel(*block)
            )
            return _encode_sparse_slices(_scatter_add(updates, n_cells))

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_sparse_slices(
                _scatter_add(_decode_sparse_slices(batches), n_cells)
            )

        partial_sums_df = self._of(parts).mapInArrow(sum_partition, _SLICES)
        self._scattered_cells += n_cells * self.n_tasks
        if self._scattered_cells > MAX_FETCHED_CELLS and self.n_tasks > 1:
            n_reducers = min(math.ceil(n_cells / SLICE_CELLS), self.n_tasks)
            partial_sums_df = partial_sums_df.repartitionById(
                n_reducers, "slice"
            ).mapInArrow(merge_partition, _SLICES)
        return _scatter_add(
            _decode_sparse_slices(partial_sums_df.toArrow().to_batches()), n_cells
        )

    def _of(self, parts: Collection[int] | None) -> DataFrame:
        return (
            self.frame
            if parts is None
            else self.frame.filter(f"part IN ({', '.join(map(str, parts)) or 'NULL'})")
        )


def _scatter_add(
    updates: Iterable[tuple[np.ndarray | int, np.ndarray | float]], n_cells: int
) -> np.ndarray:
    sums = np.zeros(n_cells)
    for indices, values in updates:
        sums[indices] += values
    return sums


def _encode_sparse_slices(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice with its non-zero indices and values, skipping all-zero slices."""
    for slice_id, start in enumerate(range(0, len(sums), SLICE_CELLS)):
        idx = (start + np.flatnonzero(sums[start : start + SLICE_CELLS] != 0)).astype(
            np.int32
        )
        if len(idx):
            yield pa.record_batch(
                {
                    "slice": np.int32([slice_id]),
                    "at": [idx.tobytes()],
                    "value": [sums[idx].tobytes()],
                }
            )


def _decode_sparse_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for indices, values in (
        pair for batch in batches for pair in zip(batch["at"], batch["value"])
    ):
        yield np.frombuffer(indices.as_buffer(), np.int32), np.frombuffer(
            values.as_buffer(), float
        )


def _sum_by_key(pairs: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for slot, vector in pairs:
        sums[slot] = sums[slot] + vector if slot in sums else vector
    return sums


def _sum_by_key_distributed(partial_sums_df: DataFrame) -> dict[int, np.ndarray]:
    """Sum vectors element-wise in Spark to distribute the reduction. Zeros are filtered before the shuffle."""
    element_sums = (
        partial_sums_df.selectExpr(
            "slot", "size(sums) AS size", "posexplode(sums) AS (position, value)"
        )
        .filter("value != 0 OR position = 0")
        .groupBy("slot", "size", "position")
        .agg(F.sum("value").alias("value"))
        .withColumnRenamed("slot", "part")
        .toArrow()
    )
    return {
        slot: np.bincount(
            group["position"].to_numpy(),
            group["value"].to_numpy(),
            group["size"][0].as_py(),
        )
        for slot, group in split_by_part(element_sums)
    }
