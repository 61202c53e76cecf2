"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
)

from shardfit.functions.scalar import ColumnOrName, as_column
from shardfit.llm.arrays import iter_text_slices
from shardfit.operators.joins import salted_join
from shardfit.runtime import checkpoint, get_parallelism, ensure_min_partitions

# Bytes of text that a task processes at a time, which bounds the size of its temporary arrays.
CHUNK_BYTES = 2**20
# Maximum size of a broadcast join table, in 8-byte values.
MAX_BROADCAST_VALUES = 2**21

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def clean_text(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the id and :func:`clean_text`, so input columns cannot collide with an operator's internal ones."""
    return docs.select(
        col(id_column).cast("long").alias(id_column), clean_text().alias("text")
    )


def prepare_for_udf(docs: DataFrame) -> DataFrame:
    """Ensure enough partitions to use every core, and cap the session's Arrow batch size unless it is already set.

    Spark's default is 64 MB, and several copies of a batch are held off-heap and in each Python worker.
    """
    conf = docs.sparkSession.conf
    conf.set(_BATCH_BYTES, conf.get(_BATCH_BYTES, None) or "8m")
    return ensure_min_partitions(docs)


def make_text_udf(
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column. Each task builds one kernel and calls it on chunks of bounded size."""
    chunk_bytes = CHUNK_BYTES

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in filter(len, batches):
            yield pa.concat_arrays(
                [kernel(texts[chunk]) for chunk in iter_text_slices(texts, chunk_bytes)]
            )

    # Mark as nondeterministic so the optimiser does not duplicate the call in every filter on its result.
    text_udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda text="text": text_udf(clean_text(text))


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return checkpoint(rows.select("*"))
    finally:
        conf.set(_FREE_SHUFFLES, previous_value)


def repartition_and_sort(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, keeping enough tasks for CPU-heavy work on small data."""
    n_partitions = max(
        get_parallelism(rows),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(n_partitions, key).sortWithinPartitions(key, *order)


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, and keep the groups that satisfy ``having``.

    Unlike a window, this avoids sending a whole group to one task: the aggregates are combined map-side
    and joined back using up to 64 salts, derived from a hash of ``salt_by``. ``rows`` is read twice.
    """
    salted = rows.withColumn("salt", pmod(F.hash(salt_by), lit(64)))
    aggregated = salted.groupBy(key).agg(
        expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    exploded_salts = expr("explode(filter(sequence(0, 63), s -> getbit(salts, s) = 1))")
    salted_aggregates = aggregated.filter(having).withColumn("salt", exploded_salts)
    return salted.join(salted_aggregates.drop("salts"), [key, "salt"]).drop("salt")


def broadcast_join_if_small(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    values: Column | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, broadcasting the table if its measured size is small to avoid shuffling ``rows``.

    ``values`` is the number of array elements in each table row; all other columns must be fixed-width.
    Larger tables fall back to :func:`~shardfit.operators.joins.salted_join`, which receives ``counts``.
    """
    table = materialize(table)
    values_per_row = lit(len(table.columns)) + (0 if values is None else values)
    if (table.agg(F.sum(values_per_row)).first()[0] or 0) <= MAX_BROADCAST_VALUES:
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, counts)
