"""Deterministic sampling keys for rows without a unique ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from shardfit.runtime import get_parallelism

# Maximum number of duplicates of one row that a task generates in a single chunk.
COPIES_PER_RUN = 2**16


def with_sampling_keys(df: DataFrame, key_col: str, content: Column) -> DataFrame:
    """Set ``key_col`` to a hash of ``content`` and the row's zero-based index among its duplicates.

    Duplicates are therefore sampled independently, and the keys do not depend on row order or partitioning.
    Duplicates are counted rather than shuffled, and a heavily duplicated row is expanded across many tasks.
    """
    counts_df = (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_run", lit(0).cast("long"))
    )
    overflow_df = (
        counts_df.filter(col("_copies") > COPIES_PER_RUN)
        .withColumn(
            "_run",
            expr(
                f"explode(sequence({COPIES_PER_RUN}L, _copies - 1, {COPIES_PER_RUN}L))"
            ),
        )
        .repartition(get_parallelism(df), content, "_run")
    )
    duplicate_idx = expr(
        f"explode(sequence(_run, least(_run + {COPIES_PER_RUN}, _copies) - 1))"
    )
    exploded_df = counts_df.unionByName(overflow_df).withColumn(
        "_number", duplicate_idx
    )
    return exploded_df.withColumn(key_col, xxhash64(content, "_number")).drop(
        "_copies", "_run", "_number"
    )
