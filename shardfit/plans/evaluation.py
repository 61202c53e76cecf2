"""Queries that evaluate models by accuracy, loss and ROC statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardfit.operators import metrics
from shardfit.operators.comparison import auc_differences
from shardfit.operators.scoring import evaluate_models
from shardfit.plans import inputs
from shardfit.sources.catalog import N_FEATURES


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, exact AUC and mean loss for each stored dense model on the held-out examples."""
    _, test_df = inputs.load_train_test(spark, data_dir)
    metrics_df = evaluate_models(
        test_df, inputs.load_dense_models(spark, data_dir), N_FEATURES
    )
    return metrics_df.selectExpr(
        "model_id", "n_rows AS n_test", "accuracy", "auc", "mean_loss"
    )


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy and mean loss from each model's logged scores."""
    return metrics.confusion_metrics(inputs.scores(spark, data_dir), ["model_id"]).drop(
        "n_rows"
    )


def roc_auc_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC over all logged scores."""
    return metrics.roc_auc(inputs.scores(spark, data_dir))


def roc_auc_by_model_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per model and site."""
    return metrics.roc_auc(inputs.scores(spark, data_dir), ["model_id", "site_id"])


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.001, without ranking the score log."""
    return metrics.approximate_auc(
        inputs.scores(spark, data_dir), ["model_id"], max_error=1e-3
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC curve."""
    return metrics.roc_curve(inputs.scores(spark, data_dir), ["model_id"])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold that maximises each model's accuracy, along with the accuracy at threshold zero."""
    return metrics.best_threshold(inputs.scores(spark, data_dir), ["model_id"])


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out AUC difference and its paired standard error for each pair of stored dense models."""
    _, test_df = inputs.load_train_test(spark, data_dir)
    return auc_differences(
        test_df, inputs.load_dense_models(spark, data_dir), N_FEATURES
    )
