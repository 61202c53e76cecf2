"""Range partitioning for ordered computations without a global sort.

A window over a whole table, or over a heavily skewed group, runs in a single task. To avoid this,
the key space is first split into ranges of similar size. Windows then run within each range, and
only one aggregate row per range has to be combined across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, rand, struct
from pyspark.sql.types import StructType

from shardfit.functions.literals import constant_array, encode
from shardfit.functions.scalar import ColumnOrName, as_column, evaluate_once
from shardfit.runtime import get_parallelism

ROWS_PER_RANGE = 4096
RANGES_PER_TASK = 32
MAX_BOUNDARIES = 2**16 - 1


def sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct that sorts by the given columns, with nulls first and null-safe equality."""
    return struct(
        *(as_column(column).alias(f"k{i}") for i, column in enumerate(columns))
    )


@dataclass(frozen=True)
class Boundaries:
    """Ascending :func:`sort_key` values, each the inclusive lower bound of a range."""

    encoded: Sequence[str]
    key_type: StructType

    def locate(
        self, df: DataFrame, *key_cols: ColumnOrName, name: str = "key_range"
    ) -> DataFrame:
        """Add the range index as column ``name``: the number of boundaries at or below the row's key.

        Given only a key prefix, this is the last range that can contain keys with that prefix.
        The binary search is unrolled to one comparison per level, so it stays in generated code.
        """
        if not self.encoded:
            return df.withColumn(name, lit(0))
        depth = len(self.encoded).bit_length()
        key_type = self.key_type[: len(key_cols)]
        # Level 0 of the search tree holds every second boundary, level 1 every fourth, and so on up to the root.
        tree = [self.encoded[2**i - 1 :: 2 ** (i + 1)] for i in range(depth)]
        levels = [
            constant_array(level, key_type).alias(f"_level{i}")
            for i, level in enumerate(tree)
        ]
        steps = [
            f"2 * _node{i + 1} + if(get(_level{i}, _node{i + 1}) <= _key, 1, 0) AS _node{i}"
            for i in range(depth)
        ]
        root_df = df.select(
            "*",
            sort_key(*key_cols).alias("_key"),
            lit(0).alias(f"_node{depth}"),
            *levels,
        )
        return root_df.selectExpr("*", *reversed(steps)).select(
            *df.columns, evaluate_once(**{name: col("_node0")})
        )

    def opens_range(self, *key_cols: ColumnOrName) -> Column:
        """Return whether the row's key equals its range's lower bound. Requires ``key_range`` from :meth:`locate`."""
        lower_bound = get(
            constant_array(self.encoded, self.key_type), col("key_range") - 1
        )
        return lower_bound.eqNullSafe(sort_key(*key_cols))


def sample_boundaries(
    df: DataFrame, *key_cols: ColumnOrName, one_in: int | None = None
) -> Boundaries:
    """Sample boundaries that split ``df`` into ranges of similar size, as far as duplicate keys allow.

    Keys are sampled from about one in ``one_in`` rows, up to ``MAX_BOUNDARIES``. The sample
    affects only load balancing, never results.
    """
    n_tasks = max(
        get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    keys_df = df.select(sort_key(*key_cols).alias("key"), rand(0).alias("draw"))
    sampled_df = (
        keys_df.filter(col("draw") < 1 / (one_in or ROWS_PER_RANGE))
        .groupBy("key")
        .agg(F.min("draw").alias("draw"))
        .orderBy("draw")
        .limit(min(MAX_BOUNDARIES, RANGES_PER_TASK * n_tasks - 1))
    )
    encoded = sampled_df.orderBy("key").select(encode("key")).collect()
    return Boundaries([row[0] for row in encoded], keys_df.schema["key"].dataType)


def running_totals(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive cumulative sum and the group total of each column in ``value_cols``.

    The new columns are ``<value>_before`` and ``<value>_total``. ``order_col`` must be unique within a
    group, and ``ranged_df`` must have a ``key_range`` column that is non-decreasing in ``order_col``.
    """
    keyed_df = ranged_df.withColumn("cell", sort_key(*group_cols, "key_range"))
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("key_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        ranged_df.groupBy(*group_cols, "key_range")
        .agg(*(F.sum(c).alias(c) for c in value_cols))
        .select(
            sort_key(*group_cols, "key_range").alias("cell"),
            *(
                (F.sum(c).over(offset_window) - col(c)).alias(f"{c}_before")
                for c in value_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in value_cols),
        )
    )
    running_window = (
        Window.partitionBy("cell")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{c}_before": col(f"{c}_before") + F.sum(c).over(running_window) - col(c)
        for c in value_cols
    }
    return keyed_df.join(offsets_df, "cell").withColumns(totals).drop("cell")
