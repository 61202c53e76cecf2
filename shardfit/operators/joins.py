"""Skew-tolerant strategies for joining rows with models."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    isnull,
    last,
    lead,
    lit,
    max_by,
    nvl,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shardfit.functions.literals import constant_array, encode
from shardfit.operators.ranges import sample_boundaries
from shardfit.runtime import checkpoint, create_local_df, union_all

# Maximum size of a single broadcast, measured as JSON text.
MAX_BROADCAST_BYTES = 16 * 2**20
# Target rows per salt bucket of a hot key, and the total bucket count above which the buckets grow instead.
HOT_KEY_ROWS = 2**18
MAX_HOT_PIECES = 2**18


def latest_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using map-side aggregation before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")


@dataclass(frozen=True)
class ModelBatch:
    """A batch of model rows small enough to embed in a query plan."""

    encoded: list[str]
    schema: StructType

    @cached_property
    def constant(self) -> Column:
        """The models as a constant array of structs."""
        return constant_array(self.encoded, self.schema)

    def numbers(self, spark: SparkSession) -> DataFrame:
        """Return one row per model with ``model_no``, its index in the batch."""
        return create_local_df(spark, zip(range(len(self.encoded))), "model_no int")

    def fields(self, names: Sequence[str]) -> list[Column]:
        """Return the named columns of the model indexed by each row's ``model_no``."""
        models = self.constant
        return [get(models[name], "model_no").alias(name) for name in names]

    def values(self, column: str) -> list:
        """Return each model's value for a column as a plain Python object."""
        return [json.loads(model).get(column) for model in self.encoded]

    def lengths(self, column: str) -> set[int]:
        """Return the distinct lengths of an array column, treating null as empty."""
        return {len(value or ()) for value in self.values(column)}


def map_model_batches(
    models: DataFrame, query: Callable[[ModelBatch], DataFrame]
) -> DataFrame:
    """Run ``query`` with every model in a table, without joining or shuffling the data it reads.

    Models are passed in batches of bounded size, usually just one. A larger table needs one scan
    per batch, and each result is checkpointed so that its models can be released. A stream cannot be
    checkpointed this way, so it is limited to one batch; streaming jobs score inside ``foreachBatch``.
    """
    results: list[DataFrame] = []
    for batch in _iter_model_batches(models):
        if results and results[-1].isStreaming:
            raise ValueError(
                "too many models for one streaming plan; apply them to each batch instead"
            )
        if results:
            results[-1] = checkpoint(results[-1])
        results.append(query(batch))
    return union_all(results)


def fits_in_model_batch(weights: str = "weights") -> Column:
    """Check whether a model's array is short enough to embed in a plan, allowing 25 characters per number."""
    return array_size(weights) < MAX_BROADCAST_BYTES // 26


def _iter_model_batches(models: DataFrame) -> Iterator[ModelBatch]:
    batch: list[str] = []
    batch_size = 0
    encoded = models.select(encode(struct("*")))
    for (model,) in (
        encoded.collect() if models.isLocal() else encoded.toLocalIterator()
    ):
        if batch and batch_size + len(model) > MAX_BROADCAST_BYTES:
            yield ModelBatch(batch, models.schema)
            batch, batch_size = [], 0
        batch.append(model)
        batch_size += len(model)
    yield ModelBatch(batch, models.schema)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a stored or checkpointed ``table`` that has at most one row per key.

    Broadcasts the table if its measured size is small enough; otherwise uses :func:`salted_join`.
    """
    size_bytes = table.agg(F.sum(octet_length(encode(struct("*"))))).first()[0]
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``rows`` to avoid skew.

    Each hot key is split into salt buckets in proportion to its row count, and its rows in ``table`` are replicated
    to every bucket. Null keys never match and are also salted. Only keys that exceed one bucket are broadcast, so
    there are fewer than ``MAX_HOT_PIECES``. Pass ``counts`` (the ``on`` columns and ``count``) to save a scan of ``rows``.
    """
    on = list(on)
    counts = rows.dropna(subset=on).groupBy(on).count() if counts is None else counts
    hot_keys = checkpoint(counts.filter(col("count") > HOT_KEY_ROWS))
    bucket_size = max(
        HOT_KEY_ROWS,
        math.ceil((hot_keys.agg(F.sum("count")).first()[0] or 0) / MAX_HOT_PIECES),
    )
    bucket_counts = hot_keys.filter(col("count") > bucket_size).select(
        *on, ceil(col("count") / bucket_size).alias("key_pieces")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(bucket_counts), on, "left")
            .withColumn("key_salt", salt)
            .drop("key_pieces")
        )

    # Salt by input partition ID, which spreads even duplicate rows and is deterministic across task retries.
    partition_id = spark_partition_id().cast("long")
    n_buckets = nvl("key_pieces", lit(1))
    row_salt = when(
        array_contains(array(*map(isnull, on)), True), partition_id
    ).otherwise(partition_id % n_buckets)
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(table, all_salts).hint("merge"), [*on, "key_salt"], how)
        .drop("key_salt")
    )


def asof_join(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    at: Column,
    valid_from: Column,
    strict: bool = False,
) -> DataFrame:
    """Add ``matched``: the row of ``versions`` with the same key and the latest ``valid_from`` at or before ``at``.

    With ``strict``, ``valid_from`` must be before ``at``. It must be unique within a key; pass
    structs to break ties. ``matched`` is null if no version qualifies or the key is null.

    Both sides are range-partitioned by (key, time) and merged in order, so a hot key is spread over
    many tasks and no row is ever paired with more than one version.
    """
    # The input partition ID breaks ties on key and time, so even duplicate rows are spread across ranges.
    # A retried task has the same partition ID, so the assignment is deterministic.
    left = rows.select(on, at, spark_partition_id(), struct("*")).toDF(
        "key", "time", "turn", "row"
    )
    right = versions.select(
        on, valid_from, lit(2**31 - 1 if strict else -1), struct("*")
    )
    right = right.toDF("key", "time", "turn", "version").filter(
        "key IS NOT NULL AND time IS NOT NULL"
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    sort_columns = ("key", "time", "turn")
    boundaries = sample_boundaries(combined, *sort_columns)

    # Carry each range's latest version forward into the key's later ranges until a newer version supersedes it.
    latest_per_range = latest_by(
        boundaries.locate(right, *sort_columns), ["key", "key_range"], ["time"]
    )
    next_range = lead("key_range").over(Window.partitionBy("key").orderBy("key_range"))
    carried_forward = (
        boundaries.locate(latest_per_range, "key", name="last_range")
        .withColumn("until", coalesce(next_range, "last_range"))
        .filter("until > key_range")
        .selectExpr(
            *sort_columns,
            "version",
            "explode(sequence(key_range + 1, until)) AS key_range",
        )
    )
    fill_window = (
        Window.partitionBy("key_range", "key")
        .orderBy("time", "turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        boundaries.locate(combined, *sort_columns)
        .unionByName(carried_forward, allowMissingColumns=True)
        .select(
            "row", last("version", ignorenulls=True).over(fill_window).alias("matched")
        )
        .filter("row IS NOT NULL")
        .select("row.*", "matched")
    )
