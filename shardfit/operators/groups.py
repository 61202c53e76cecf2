"""Run an iterative fit per group of a table, handling skewed group sizes.

Groups are counted first. Those small enough for one task are shuffled once and fitted in memory,
thousands at a time. Larger groups stay distributed: they are fitted in multiple passes, in which
every task computes partial sums over its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    floor,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardfit.functions.literals import decode, encode
from shardfit.operators.joins import lookup_join
from shardfit.operators.ranges import sort_key
from shardfit.runtime import (
    checkpoint,
    create_local_df,
    new_run_dir,
    get_parallelism,
    union_all,
)
from shardfit.sources.tables import Table

# When there are many large groups, one task per group already saturates the cluster, so the
# per-task group size limit is raised by this factor.
HEADROOM_FACTOR = 16
# Maximum number of large groups fitted without a shuffle.
MAX_GROUPS_IN_PLACE = 32
# Above that limit, groups are repartitioned with a target partition size of this multiple of `task_rows`.
SHARE = 4


class GroupFitter(Protocol):
    """An algorithm with in-memory and distributed modes. Both return one value per group for each ``schema`` field."""

    schema: str
    # Maximum rows in a group fitted by a single task, and maximum number of groups fitted together.
    task_rows: int
    max_groups: int

    def in_task(self, table: pa.Table, sizes: np.ndarray) -> Sequence:
        """Fit the contiguous groups of an Arrow table."""

    def in_passes(self, rows: DataFrame, n_groups: int) -> Sequence:
        """Fit distributed groups, identified by the zero-based ``part`` column."""


def fit_groups(rows: DataFrame, by: Sequence[str], fitter: GroupFitter) -> DataFrame:
    """Fit each group and return one row with its keys and results. Null is a valid group key."""
    by = list(by)
    sizes = rows.groupBy(by).count().select(sort_key(*by).alias("group_key"), "count")
    size_summary = (
        sizes.groupBy(
            when(col("count") > fitter.task_rows, encode("group_key")).alias(
                "large_key"
            )
        )
        .agg(F.sum("count"))
        .orderBy("large_key")
        .limit(fitter.max_groups + 2)
    )
    large_sizes = dict(size_summary.collect())
    n_small_rows = large_sizes.pop(None, 0)
    if not large_sizes:
        return _fit_small_groups(rows, by, fitter, n_small_rows)
    if len(large_sizes) > fitter.max_groups:
        return _fit_large_groups_in_batches(rows, by, fitter, checkpoint(sizes))
    small_df = rows.join(
        _index_group_keys(rows, by, large_sizes),
        sort_key(*by) == col("group_key"),
        "anti",
    )
    return _fit_small_groups(small_df, by, fitter, n_small_rows).unionByName(
        _fit_large_groups(rows, by, fitter, large_sizes)
    )


def _index_group_keys(
    rows: DataFrame, by: list[str], sizes: dict[str, int]
) -> DataFrame:
    """Build a broadcast table of ``part, group_key, group_size, group_start`` for a bounded number of encoded keys."""
    records = zip(
        range(len(sizes)), sizes, sizes.values(), accumulate(sizes.values(), initial=0)
    )
    index_df = create_local_df(
        rows.sparkSession,
        records,
        "part int, group_key string, group_size long, group_start long",
    )
    key_type = rows.select(sort_key(*by)).schema[0].dataType
    return broadcast(index_df.withColumn("group_key", decode("group_key", key_type)))


def _fit_large_groups(
    rows: DataFrame, by: list[str], fitter: GroupFitter, sizes: dict[str, int]
) -> DataFrame:
    index_df = _index_group_keys(rows, by, sizes)
    group_rows = rows.join(index_df, sort_key(*by) == col("group_key"))
    if len(sizes) > MAX_GROUPS_IN_PLACE:
        # Without a shuffle, every task would hold a few rows of every group. Instead, give the groups consecutive
        # offset ranges, hash each row to an offset in its group's range, and split the offsets into equal
        # partitions. The hash includes the input partition ID so that duplicate rows do not all land together.
        n_rows = sum(sizes.values())
        n_tasks = max(
            get_parallelism(rows), math.ceil(n_rows / (SHARE * fitter.task_rows))
        )
        offset = col("group_start") + pmod(
            xxhash64(spark_partition_id(), *rows.columns), "group_size"
        )
        partition_id = floor(offset / math.ceil(n_rows / n_tasks)).cast("int")
        group_rows = (
            group_rows.withColumn("salt", partition_id)
            .repartitionById(n_tasks, "salt")
            .sortWithinPartitions("part")
        )
    results = _to_arrow_table(
        fitter.in_passes(group_rows, len(sizes)), StructType.fromDDL(fitter.schema)
    )
    fitted = rows.sparkSession.createDataFrame(
        results.append_column("part", [np.arange(len(sizes), dtype="i4")])
    )
    return (
        fitted.join(index_df, "part")
        .select("group_key.*", *results.column_names)
        .toDF(*by, *results.column_names)
    )


def _fit_large_groups_in_batches(
    rows: DataFrame, by: list[str], fitter: GroupFitter, sizes: DataFrame
) -> DataFrame:
    """Fit large groups in batches when too many to fit together. Their rows are staged once, partitioned by ``wave``."""
    spark = rows.sparkSession
    is_large = col("count") > HEADROOM_FACTOR * fitter.task_rows
    n_large_groups, n_small_rows = sizes.agg(
        count_if(is_large), F.sum(when(is_large, 0).otherwise(col("count")))
    ).first()
    if not n_large_groups:
        return _fit_small_groups(rows, by, fitter, n_small_rows)
    n_waves = 1 + 2 * n_large_groups // fitter.max_groups
    large_groups = sizes.where(is_large).withColumn(
        "wave", pmod(F.hash("group_key"), lit(n_waves))
    )
    tagged_df = lookup_join(
        rows.withColumn("group_key", sort_key(*by)),
        large_groups.drop("count"),
        ["group_key"],
        "left",
    )
    staging_table = Table(spark, new_run_dir(spark, "waves"), partition_by=["wave"])
    staging_table.replace(tagged_df.where("wave IS NOT NULL").drop("group_key"))

    fitted = [
        _fit_small_groups(
            tagged_df.where("wave IS NULL").select(rows.columns),
            by,
            fitter,
            n_small_rows,
        )
    ]
    for in_wave in (col("wave") == wave for wave in range(n_waves)):
        wave_rows = staging_table.read().where(in_wave).select(rows.columns)
        groups = (
            large_groups.where(in_wave).select(encode("group_key"), "count").collect()
        )
        fitted += [
            checkpoint(_fit_large_groups(wave_rows, by, fitter, dict(g)))
            for g in batched(groups, fitter.max_groups)
        ]
    return union_all(fitted)


def _to_arrow_table(results: Sequence, schema: StructType) -> pa.Table:
    return pa.table(list(results), names=schema.names).cast(to_arrow_schema(schema))


def _fit_small_groups(
    rows: DataFrame, by: list[str], fitter: GroupFitter, n_rows: int
) -> DataFrame:
    result_schema = StructType.fromDDL(fitter.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in _iter_complete_groups(batches, by, fitter.task_rows):
            for start in range(0, len(offsets) - 1, fitter.max_groups):
                bounds = offsets[start : start + fitter.max_groups + 1]
                fitted = _to_arrow_table(
                    fitter.in_task(table[bounds[0] : bounds[-1]], np.diff(bounds)),
                    result_schema,
                )
                keys = table.select(by).take(bounds[:-1])
                yield from pa.table(
                    keys.columns + fitted.columns, names=by + result_schema.names
                ).to_batches()

    # Set the partition count explicitly, or AQE would coalesce these small but compute-heavy partitions.
    n_tasks = max(get_parallelism(rows), n_rows // (HEADROOM_FACTOR * fitter.task_rows))
    partitioned_df = rows.repartition(n_tasks, *by).sortWithinPartitions(*by)
    return partitioned_df.mapInArrow(
        fit_partition, StructType([*rows.select(by).schema, *result_schema])
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], by: list[str], min_rows: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Buffer sorted batches and yield tables with the boundary offsets of their complete groups."""
    buffer, n_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_new_rows += len(batch)
        if n_new_rows >= min_rows:
            table = pa.Table.from_batches(buffer)
            offsets = _group_offsets(table, by)[:-1]
            yield table, offsets
            buffer = table[offsets[-1] :].to_batches()
            n_new_rows = 0
    if buffer:
        table = pa.Table.from_batches(buffer)
        yield table, _group_offsets(table, by)


def _group_offsets(table: pa.Table, by: list[str]) -> np.ndarray:
    codes = [
        table[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for name in by
    ]
    return np.concatenate(
        [[0], np.flatnonzero(np.diff(codes).any(axis=0)) + 1, [len(table)]]
    )
