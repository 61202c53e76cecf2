"""The logistic objective, gradient and Hessian of stored models, computed with native Spark aggregations.

These measure how far a model is from optimal on a table, overall or per group. All models share one
scan, and only their partial sums are shuffled. The intercept is treated as a constant last feature of 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    transform,
    when,
)

from shardfit.functions.scalar import log_loss, sigmoid
from shardfit.functions.vectors import l1_norm, sparse_entries, squared_norm
from shardfit.operators.joins import ModelBatch, fits_in_model_batch, map_model_batches
from shardfit.operators.models import to_long_format
from shardfit.operators.scoring import (
    model_key_columns,
    oversized_model_margins,
    sparse_margins,
    with_margins,
)
from shardfit.runtime import checkpoint, create_local_df, union_all


def _with_row_count(rows: DataFrame, by: Sequence[str], width: int) -> DataFrame:
    """Add ``n`` = 1 to each row. If ungrouped, append a dummy row with ``n`` = 0 so empty input still has a result."""
    counted_df = rows.select(*by, "label", "features", lit(1).alias("n"))
    if by:
        return counted_df
    dummy_df = create_local_df(
        rows.sparkSession,
        [(0.0, [0.0] * width, 0)],
        "label double, features array<double>, n int",
    )
    return counted_df.unionByName(dummy_df)


def _weighted_feature_sums(factor_col: str, width: int) -> Column:
    terms = [f"sum({factor_col} * features[{j}])" for j in range(width)]
    return expr(f"array({', '.join(terms)}, sum({factor_col}))")


def objective(
    rows: DataFrame,
    models: DataFrame,
    width: int,
    weight: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, the total loss ``nll``, ``ridge_objective`` and ``lasso_objective`` per model."""

    def aggregate_batch(batch: ModelBatch) -> DataFrame:
        sums_df = (
            with_margins(_with_row_count(rows, by, width), batch, width)
            .groupBy("model_no", *by)
            .agg(
                F.sum("n").alias("n_rows"),
                F.sum(col("n") * log_loss("margin", "label")).alias("nll"),
            )
        )
        return sums_df.select(*batch.fields(models.columns), *by, "n_rows", "nll")

    objective_cols = {
        "ridge_objective": col("nll") + 0.5 * weight * squared_norm("weights"),
        "lasso_objective": col("nll") + weight * l1_norm("weights"),
    }
    return (
        map_model_batches(models, aggregate_batch)
        .withColumns(objective_cols)
        .drop("weights")
    )


def gradient(
    rows: DataFrame,
    models: DataFrame,
    width: int,
    weight: float = 1.0,
    center: Sequence[float] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``loss_gradient`` and the penalised ``gradient`` per model and ``feature_idx``.

    The ridge penalty shrinks the weights towards ``center``, or towards zero if it is empty.
    """

    def aggregate_batch(batch: ModelBatch) -> DataFrame:
        sums_df = (
            with_margins(_with_row_count(rows, by, width), batch, width)
            .withColumn("residual", col("n") * (sigmoid("margin") - col("label")))
            .groupBy("model_no", *by)
            .agg(_weighted_feature_sums("residual", width).alias("loss_gradient"))
        )
        return sums_df.select(*batch.fields(models.columns), *by, "loss_gradient")

    center_value = (
        lit([float(value) for value in center])[col("feature_idx")]
        if len(center)
        else 0.0
    )
    penalised_gradient = col("loss_gradient") + weight * (col("weights") - center_value)
    return to_long_format(
        map_model_batches(models, aggregate_batch), "weights", "loss_gradient"
    ).select(
        *model_key_columns(models),
        *by,
        "feature_idx",
        "loss_gradient",
        penalised_gradient.alias("gradient"),
    )


def hessian(
    rows: DataFrame,
    models: DataFrame,
    width: int,
    weight: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``hessian`` of the total loss plus a ridge penalty per model, ``row_idx`` and ``col_idx``."""

    def aggregate_batch(batch: ModelBatch) -> DataFrame:
        # Aggregating one row per matrix row keeps the generated code size linear in the width.
        sums_df = (
            with_margins(_with_row_count(rows, by, width), batch, width)
            .withColumn(
                "curvature", col("n") * sigmoid("margin") * sigmoid(-col("margin"))
            )
            .withColumn("row_idx", explode(sequence(lit(0), lit(width))))
            .withColumn(
                "factor", expr("curvature * coalesce(get(features, row_idx), 1D)")
            )
            .groupBy("model_no", *by, "row_idx")
            .agg(_weighted_feature_sums("factor", width).alias("sums"))
        )
        return sums_df.select(
            *batch.fields(models.columns),
            *by,
            "row_idx",
            posexplode("sums").alias("col_idx", "sum"),
        )

    entry = col("sum") + when(expr("row_idx = col_idx"), weight).otherwise(0.0)
    entries_df = map_model_batches(models, aggregate_batch).filter(
        "greatest(row_idx, col_idx) < size(weights)"
    )
    return entries_df.select(
        *model_key_columns(models), *by, "row_idx", "col_idx", entry.alias("hessian")
    )


def sparse_gradient(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the mean loss ``gradient`` per model and observed ``feature_index``; index 0 is the intercept.

    Entries are pre-aggregated within each task, so very frequent indices do not skew the shuffle.
    """

    def aggregate_batch(batch: ModelBatch) -> DataFrame:
        residuals = transform(
            sparse_margins(batch), lambda margin: sigmoid(margin) - col("label")
        )
        sums_df = (
            rows.select(
                residuals.alias("residuals"), "feature_indices", "feature_values"
            )
            .select(
                "residuals", inline(sparse_entries("feature_indices", "feature_values"))
            )
            .select(
                "feature_index",
                "value",
                posexplode_outer("residuals").alias("model_no", "residual"),
            )
            .groupBy("model_no", "feature_index")
            .agg(*agg_exprs)
            .filter(
                col("feature_index")
                < array_size(get(batch.constant["weights"], "model_no"))
            )
        )
        return sums_df.select(*batch.fields(key_cols), "feature_index", "total", "n")

    def aggregate_oversized(margins_df: DataFrame) -> DataFrame:
        entries = inline(sparse_entries("feature_indices", "feature_values"))
        residual = (sigmoid("margin") - col("label")).alias("residual")
        return (
            margins_df.select("model_no", *key_cols, "n_weights", residual, entries)
            .filter("feature_index < n_weights")
            .groupBy("model_no", *key_cols, "feature_index")
            .agg(*agg_exprs)
            .drop("model_no")
        )

    key_cols = model_key_columns(models)
    agg_exprs = (expr("sum(residual * value) AS total"), count("*").alias("n"))
    batched_df = map_model_batches(
        models.filter(fits_in_model_batch()), aggregate_batch
    )
    sums_df = checkpoint(
        union_all(
            [
                batched_df,
                *map(aggregate_oversized, oversized_model_margins(rows, models)),
            ]
        )
    )
    # Every row has an intercept entry, so the maximum count equals the row count.
    return sums_df.select(
        *key_cols,
        "feature_index",
        (col("total") / sums_df.agg(F.max("n")).scalar()).alias("gradient"),
    )
