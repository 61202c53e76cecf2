"""Logical sharding: a ``shard`` column that does not depend on partitioning or cluster size.

Exact-size shards are assigned without a global sort. Passes over only the sort keys find the
boundary key at each split offset, and each row is then assigned a shard by comparison with those few keys.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    element_at,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shardfit.functions.draws import random_bits
from shardfit.functions.literals import constant_array, encode
from shardfit.functions.scalar import ColumnOrName
from shardfit.operators.ranges import (
    Boundaries,
    running_totals,
    sample_boundaries,
    sort_key,
)
from shardfit.operators.sampling import DEFAULT_SEED
from shardfit.runtime import cached, create_local_df, get_parallelism

MAX_EXACT_SHARDS = 2**16
# Maximum number of rows with the same sort key that are ranked in a single task.
TIED_ROWS_PER_TASK = 2**16
_MAX_PUSHED_KEYS = 10


class OrderedSplits(NamedTuple):
    """Rows with their split index, the total row count, and the 0-based start offset of each split after the first."""

    rows: DataFrame
    n_rows: int
    cuts: list[int]


def nulls_last(column: str) -> list[ColumnOrName]:
    """Return sort keys that order by ``column`` with nulls last."""
    return [isnull(column), column]


def shard_start_offsets(n_rows: int, n_shards: int) -> list[int]:
    """Return the start offsets of shards 1 and up. Each has ``n_rows // n_shards`` rows; the last adds the remainder."""
    return (
        [shard * (n_rows // n_shards) for shard in range(1, n_shards)]
        if n_rows >= n_shards
        else []
    )


def random_shard(key: str, n_shards: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a shard by hashing ``key``. Sizes are only roughly equal, but assignments are stable as rows are added."""
    return pmod(random_bits("shard", seed, key), lit(n_shards)).cast("int")


def shard_by_order(
    df: DataFrame, n_shards: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a ``shard`` column that assigns contiguous, exact-size shards in the given order, nulls first.

    Returns an empty DataFrame if there are fewer rows than shards.
    """
    if not 1 <= n_shards <= MAX_EXACT_SHARDS:
        raise ValueError(
            f"exact shards number 1 to {MAX_EXACT_SHARDS}, got {n_shards}; see random_shard"
        )
    splits = split_by_order(
        df, order_by, lambda n_rows: shard_start_offsets(n_rows, n_shards), "shard"
    )
    return splits.rows if splits.n_rows >= n_shards else splits.rows.limit(0)


def shard_shuffled(
    df: DataFrame, n_shards: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``shard`` column that assigns exact-size shards in a reproducible random order of ``key``."""
    return shard_by_order(df, n_shards, [random_bits("shuffle", seed, key), key])


def split_by_order(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    get_offsets: Callable[[int], list[int]],
    output_col: str,
) -> OrderedSplits:
    """Split the ordered rows at the ascending offsets ``get_offsets(n_rows)``, adding the split index as ``output_col``."""
    with cached(df.select(sort_key(*order_by).alias("key")).select("key.*")) as keys_df:
        n_rows, split_points = _find_boundary_keys(keys_df, get_offsets)
    offsets = [p.position for p in split_points]
    boundaries = Boundaries([p.key for p in split_points], keys_df.schema)
    tied_points = {p.key: p for p in split_points if p.first < p.position}
    if not tied_points:
        return OrderedSplits(
            boundaries.locate(df, *order_by, name=output_col), n_rows, offsets
        )

    # Some offsets fall between rows with the same key. Compute exact positions for those rows only.
    tied_keys = constant_array(list(tied_points), keys_df.schema)
    tie_index = array_position(tied_keys, sort_key(*order_by)).cast("int")
    tied_df = df.withColumn("tie", tie_index).filter("tie > 0")
    if (
        isinstance(last_col := order_by[-1], str)
        and len(tied_points) <= _MAX_PUSHED_KEYS
    ):
        # Repeat the filter in a form that supports predicate pushdown, so the scan can skip row groups.
        values = tied_keys[keys_df.columns[-1]]
        tied_df = tied_df.filter(
            isnull(last_col)
            | col(last_col).isin([values[i] for i in range(len(tied_points))])
        )
    position = element_at(
        lit([p.first for p in tied_points.values()]), col("tie")
    ).cast("long") + col("place")
    offset_bounds = Boundaries(
        [json.dumps({"k0": offset}) for offset in offsets],
        StructType().add("k0", "long"),
    )
    ranked_df = offset_bounds.locate(
        _rank_within_ties(tied_df, [p.copies for p in tied_points.values()]),
        position,
        name=output_col,
    )
    untied_df = boundaries.locate(df.filter(tie_index == 0), *order_by, name=output_col)
    return OrderedSplits(
        untied_df.unionByName(ranked_df.select(untied_df.columns)), n_rows, offsets
    )


def _find_boundary_keys(
    keys_df: DataFrame, get_offsets: Callable[[int], list[int]]
) -> tuple[int, list[Row]]:
    """Return the row count and, per split ``position``, the ``key`` there, its ``first`` position and count (``copies``)."""
    ranged_df = sample_boundaries(keys_df, *keys_df.columns).locate(
        keys_df, *keys_df.columns
    )
    range_sizes = sorted(ranged_df.groupBy("key_range").count().collect())
    *range_starts, n_rows = accumulate((size for _, size in range_sizes), initial=0)
    offset_ranges = [
        (offset, bisect_right(range_starts, offset) - 1)
        for offset in get_offsets(n_rows)
    ]
    if not offset_ranges:
        return n_rows, []
    records = [
        (offset, range_sizes[i].key_range, range_starts[i])
        for offset, i in offset_ranges
    ]
    offsets_df = create_local_df(
        keys_df.sparkSession, records, "position long, key_range int, start long"
    )
    running_window = (
        Window.partitionBy("key_range")
        .orderBy(*keys_df.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    boundary_keys_df = (
        ranged_df.filter(
            f"key_range IN ({', '.join(str(key_range) for _, key_range, _ in records)})"
        )
        .groupBy("key_range", *keys_df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("before", F.sum("copies").over(running_window) - col("copies"))
        .join(broadcast(offsets_df), "key_range")
        .withColumn("first", expr("start + before"))
        .filter("first <= position AND position < first + copies")
        .select(
            "position",
            encode(sort_key(*keys_df.columns)).alias("key"),
            "first",
            "copies",
        )
    )
    return n_rows, sorted(boundary_keys_df.collect())


def _rank_within_ties(tied_df: DataFrame, tie_sizes: list[int]) -> DataFrame:
    """Add ``place``, the 0-based row number within each ``tie`` group, ordered by a hash of the row's content."""
    row_hash = xxhash64(*tied_df.columns)
    if max(tie_sizes) <= TIED_ROWS_PER_TASK:
        partitioned_df = tied_df.repartition(
            1 + sum(tie_sizes) // TIED_ROWS_PER_TASK, "tie"
        )
        return partitioned_df.withColumn(
            "place", row_number().over(Window.partitionBy("tie").orderBy(row_hash)) - 1
        )

    # Aggregate duplicate rows to counts instead of shuffling every copy, then explode them across many tasks.
    distinct_df = tied_df.groupBy(tied_df.columns).agg(count("*").alias("copies"))
    ranged_df = distinct_df.withColumns(
        {
            "key_range": shiftright(row_hash, 52),
            "order": struct(row_hash, *tied_df.columns),
        }
    )
    last_rank = "copies_before + copies - 1"
    return (
        running_totals(ranged_df, ["tie"], "order", ["copies"])
        .withColumn(
            "run",
            expr(
                f"explode(sequence(copies_before, {last_rank}, {TIED_ROWS_PER_TASK}))"
            ),
        )
        .repartition(
            max(get_parallelism(tied_df), sum(tie_sizes) // (16 * TIED_ROWS_PER_TASK)),
            "tie",
            "run",
        )
        .withColumn(
            "place",
            expr(
                f"explode(sequence(run, least(run + {TIED_ROWS_PER_TASK - 1}, {last_rank})))"
            ),
        )
    )
