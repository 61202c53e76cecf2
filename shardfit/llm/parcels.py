"""Exchange integer arrays between corpus blocks and model shards through Spark's shuffle.

Each block sorts its outgoing data, splits it at the shard boundaries, and sends each shard one compressed
*shuffle chunk*. This costs a few bytes per word, compared with tens of bytes for one row per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

SHUFFLE_CHUNK_SCHEMA = "shard int, block long, arrays array<binary>"


def pack_array(values: np.ndarray) -> bytes:
    """Compress non-negative or unsigned integers with zstd, after splitting them into byte planes."""
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return (len(values) << 8 | width).to_bytes(8, "little") + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack_array` into signed 64-bit integers."""
    count, width = _parse_header(packed)
    planes = np.frombuffer(
        pa.decompress(packed[8:], count * width, "zstd"), np.uint8
    ).reshape(width, count)
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def build_shuffle_chunks(
    shards: Sequence[int],
    blocks: Sequence[int],
    offsets: Sequence[int],
    arrays: Iterable,
) -> pa.RecordBatch:
    """Split equal-length arrays at ``offsets`` into one chunk per shard and block, omitting empty chunks."""
    arrays, is_non_empty = list(arrays), np.diff(offsets) > 0
    payloads = [
        [pack_array(values[start:stop]) for values in arrays]
        for start, stop in pairwise(offsets)
        if start < stop
    ]
    return pa.record_batch(
        {
            "shard": np.broadcast_to(shards, is_non_empty.shape)[is_non_empty].astype(
                np.int32
            ),
            "block": np.broadcast_to(blocks, is_non_empty.shape)[is_non_empty].astype(
                np.int64
            ),
            "arrays": pa.array(payloads, pa.list_(pa.binary())),
        }
    )


def unpack_shuffle_chunks(
    rows: Sequence[dict], column: str = "arrays"
) -> tuple[np.ndarray, list[int]]:
    """Concatenate one or more chunks into a matrix with one row per array. Also return each chunk's length."""
    matrices = [np.stack([unpack(packed) for packed in row[column]]) for row in rows]
    return np.hstack(matrices), [matrix.shape[1] for matrix in matrices]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because they can be large."""
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def batch_shuffle_chunks(
    batches: Iterable[pa.RecordBatch], target_length: int
) -> Iterator[list[dict]]:
    """Group chunks into lists, yielding each list once its total array length reaches ``target_length``."""
    buffer, total_length = [], 0
    for row in iter_rows(batches):
        buffer.append(row)
        total_length += _parse_header(row["arrays"][0])[0]
        if total_length >= target_length:
            yield buffer
            buffer, total_length = [], 0
    if buffer:
        yield buffer


def repartition_by_shard(
    df: DataFrame, n_shards: int, partitions_per_shard: int = 1
) -> DataFrame:
    """Spread each shard's chunks over its own dedicated partitions; with one per shard, partition i holds shard i."""
    salt = pmod(F.hash("block"), lit(partitions_per_shard))
    return df.repartitionById(
        n_shards * partitions_per_shard, col("shard") + n_shards * salt
    )


def _parse_header(packed: bytes) -> tuple[int, int]:
    return divmod(int.from_bytes(packed[:8], "little"), 256)
