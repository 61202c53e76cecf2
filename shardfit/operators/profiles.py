"""Data profiling summaries for checking input before a fit. Each is one aggregation with map-side partial sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    posexplode,
    stddev_pop,
    when,
)

from shardfit.functions.scalar import is_finite
from shardfit.operators.validation import is_valid


def _mean_and_stddev(value: Column) -> list[Column]:
    # Merging partial aggregates can give a constant column a standard deviation of a few ULPs, so force it to 0.
    stddev = when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
    return [avg(value).alias("mean"), stddev.alias("stddev")]


def moments(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_values``, ``mean`` and population ``stddev`` of the finite values. Supports streaming."""
    value = when(is_finite(column), col(column))
    return df.groupBy(*by).agg(count(value).alias("n_values"), *_mean_and_stddev(value))


def feature_moments(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``mean``, population ``stddev`` and ``n_nonzero`` per ``feature_idx``. Expects valid rows."""
    value = col("value")
    return (
        df.select(*by, posexplode("features").alias("feature_idx", "value"))
        .groupBy(*by, "feature_idx")
        .agg(
            count("*").alias("n_rows"),
            *_mean_and_stddev(value),
            count_if(value != 0).alias("n_nonzero"),
        )
    )


def shape(df: DataFrame, n_features: int, by: Sequence[str] = ()) -> DataFrame:
    """Profile unvalidated rows: row count, min and max feature vector length, and valid and valid positive counts."""
    flagged_df = df.select(
        *by,
        "label",
        array_size("features").alias("width"),
        is_valid(n_features).alias("valid"),
    )
    return flagged_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        count_if("valid").alias("n_valid"),
        expr("count_if(valid AND label = 1) AS n_positive"),
    )


def profile_sparse_rows(parsed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row, feature and nonzero counts for sparse rows, where a null label marks an invalid row.

    ``last_is_bias`` is true if every valid row has the value 1 at the highest feature index.
    """
    last_index_sql = "try_element_at(feature_indices, -1)"
    bias_index_sql = f"if(try_element_at(feature_values, -1) = 1, {last_index_sql}, -1)"
    return parsed_df.groupBy(*by).agg(
        count("*").alias("n_lines"),
        count("label").alias("n_valid"),
        expr("count_if(label = 1) AS n_positive"),
        expr(f"coalesce(max({last_index_sql}), 0) AS n_features"),
        expr(
            "coalesce(sum(array_size(array_remove(feature_values, 0D))), 0) AS n_nonzero"
        ),
        expr(
            f"coalesce(min({bias_index_sql}) FILTER (WHERE label IS NOT NULL) = max({last_index_sql}), false) AS last_is_bias"
        ),
    )


def sparse_column_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute entry count, positive-label count, min, max and sum of absolute values per observed ``feature_index``."""
    return (
        df.select(
            *by,
            "label",
            "feature_values",
            posexplode("feature_indices").alias("at", "feature_index"),
        )
        .withColumn("value", get("feature_values", "at"))
        .groupBy(*by, "feature_index")
        .agg(
            count("*").alias("n_entries"),
            expr("count_if(label = 1) AS n_positive"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(F.abs("value")).alias("abs_sum"),
        )
    )
