"""Score rows with model tables and evaluate the models on labelled data.

A model table has a ``weights`` column; its other columns identify the model in the results.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lit,
    posexplode,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from shardfit.functions.scalar import log_loss, predicted_class, sigmoid
from shardfit.functions.vectors import linear_margin, sparse_margin
from shardfit.operators import metrics
from shardfit.operators.joins import (
    ModelBatch,
    asof_join,
    fits_in_model_batch,
    map_model_batches,
    lookup_join,
)
from shardfit.operators.sparse_joined import joined_margins
from shardfit.runtime import checkpoint, union_all


def model_key_columns(models: DataFrame) -> list[str]:
    """Return the columns that identify a model."""
    return [name for name in models.columns if name != "weights"]


def with_margins(rows: DataFrame, batch: ModelBatch, width: int) -> DataFrame:
    """Return each dense row once per model in the batch, adding ``model_no``, ``weights`` and ``margin``."""
    invalid_lengths = batch.lengths("weights") - {width, width + 1}
    if invalid_lengths:
        raise ValueError(
            f"models with {sorted(invalid_lengths)} weights cannot score rows of {width} features"
        )
    exploded_df = rows.select(
        "*", posexplode(batch.constant["weights"]).alias("model_no", "weights")
    )
    return exploded_df.withColumn("margin", linear_margin("features", "weights", width))


def sparse_margins(batch: ModelBatch) -> Column:
    """Compute a sparse row's margin for each model in the batch, without copying the large weight arrays into rows."""
    return transform(
        batch.constant["weights"],
        lambda w: sparse_margin("feature_indices", "feature_values", w),
    )


def oversized_model_margins(rows: DataFrame, models: DataFrame) -> list[DataFrame]:
    """Compute margins with a join for models that are too large for a batch.

    Returns an empty list if there are no such models. Otherwise the list holds one DataFrame with
    each sparse row once per model, plus the model's key columns, ``n_weights`` and ``margin``.
    """
    oversized_df = models.filter(~fits_in_model_batch())
    if oversized_df.isEmpty():
        return []
    oversized_df = checkpoint(
        oversized_df.selectExpr("*", "monotonically_increasing_id() AS model_no")
    )
    sized_df = oversized_df.withColumn("n_weights", size("weights"))
    weights_df = sized_df.select(
        "model_no", "n_weights", posexplode("weights").alias("position", "weight")
    )
    indexed_df = weights_df.selectExpr(
        "model_no", "(position + 1) % n_weights AS feature_index", "weight"
    )
    return [
        lookup_join(
            joined_margins(rows, indexed_df),
            checkpoint(sized_df.drop("weights")),
            ["model_no"],
        )
    ]


def _with_predictions(rows: DataFrame, threshold: float) -> DataFrame:
    return rows.withColumns(
        {
            "probability": sigmoid("margin"),
            "prediction": predicted_class("margin", threshold),
        }
    )


def score(
    rows: DataFrame, models: DataFrame, width: int, threshold: float = 0.0
) -> DataFrame:
    """Score each scorable batch or streaming row with every model, adding ``margin, probability, prediction``."""

    def score_batch(batch: ModelBatch) -> DataFrame:
        return with_margins(rows, batch, width).select(
            *rows.columns, *batch.fields(model_key_columns(models)), "margin"
        )

    return _with_predictions(map_model_batches(models, score_batch), threshold)


def score_sparse(
    rows: DataFrame, models: DataFrame, threshold: float = 0.0
) -> DataFrame:
    """Score sparse rows like :func:`score`. The last weight is the intercept; oversized models use a join."""

    def score_batch(batch: ModelBatch) -> DataFrame:
        exploded_df = rows.select(
            "*", posexplode(sparse_margins(batch)).alias("model_no", "margin")
        )
        return exploded_df.select(
            *rows.columns, *batch.fields(model_key_columns(models)), "margin"
        )

    batched_df = map_model_batches(models.filter(fits_in_model_batch()), score_batch)
    joined_dfs = [
        margins_df.select(batched_df.columns)
        for margins_df in oversized_model_margins(rows, models)
    ]
    return _with_predictions(union_all([batched_df, *joined_dfs]), threshold)


def score_as_of(
    rows: DataFrame, versions: DataFrame, key: str, timestamp_col: str, width: int
) -> DataFrame:
    """Score each row with the latest model version for its key as of ``timestamp_col``, also adding ``version_id``.

    ``versions`` holds ``version_id, published_at, coef``. The new columns are null where the key
    or the timestamp is null, or no version had been published yet.
    """
    # Use the maximum id so that a row sorts after every version published at the same timestamp.
    as_of = struct(
        col(timestamp_col).alias("published_at"), lit(2**63 - 1).alias("version_id")
    )
    versions_df = versions.select(key, "version_id", "published_at", "coef")
    matched_df = asof_join(
        rows, versions_df, key, as_of, struct("published_at", "version_id")
    )
    flat_df = matched_df.select(
        *rows.columns, "matched.version_id", col("matched.coef").alias("weights")
    )
    return _with_predictions(
        flat_df.withColumn("margin", linear_margin("features", "weights", width)).drop(
            "weights"
        ),
        0.0,
    )


def evaluate_models(rows: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Return every model with its ``n_rows, accuracy, auc, mean_loss`` on valid rows. Undefined metrics are null."""

    def evaluate_batch(batch: ModelBatch) -> DataFrame:
        scored_df = with_margins(rows, batch, width).selectExpr(
            "model_no", "label", "margin AS score"
        )
        metrics_df = metrics.evaluate(scored_df, ["model_no"])
        all_models_df = batch.numbers(rows.sparkSession).join(
            metrics_df, "model_no", "left"
        )
        n_rows = expr("coalesce(n_rows, 0) AS n_rows")
        return all_models_df.select(
            *batch.fields(models.columns), n_rows, "accuracy", "auc", "mean_loss"
        )

    return map_model_batches(models, evaluate_batch)


def mean_losses(
    rows: DataFrame, weights: Sequence[Sequence[float]], width: int
) -> list[float | None]:
    """Compute the mean loss on valid rows for each of a few weight vectors in one scan; None if there are no rows."""
    encoded = [json.dumps({"weights": list(vector)}) for vector in weights]
    batch = ModelBatch(encoded, StructType.fromDDL("weights array<double>"))
    by_model = with_margins(rows, batch, width).groupBy("model_no")
    losses = dict(by_model.agg(avg(log_loss("margin", "label"))).collect())
    return [losses.get(model_no) for model_no in range(len(weights))]
