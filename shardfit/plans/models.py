"""Queries that inspect, combine and apply previously fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardfit.operators import derivatives, models, scoring
from shardfit.operators.validation import filter_scorable_rows
from shardfit.plans import inputs
from shardfit.sources.catalog import N_FEATURES, load

_RUN_KEYS = ["run_id", "penalty"]


def soft_threshold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-threshold every site model version at 0.1 and return the nonzero coefficients."""
    thresholded_df = models.soft_threshold_coefficients(
        inputs.load_site_versions(spark, data_dir), 0.1
    )
    return thresholded_df.select("version_id", "feature_idx", "site_id", "coef")


def coefficient_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient norms of each site model version and its drift from the site's previous version."""
    return models.version_drift(inputs.load_site_versions(spark, data_dir), "site_id")


def average_shard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's shard models and count the shards with a nonzero coefficient for each feature."""
    fits = models.deduplicate_fit_attempts(
        load(spark, data_dir, "shard_results"), N_FEATURES
    )
    averages = models.to_long_format(
        models.average_models(fits, _RUN_KEYS, N_FEATURES), "coef", "n_nonzero"
    )
    return averages.select(*_RUN_KEYS, "feature_idx", "coef", "n_shards", "n_nonzero")


def shard_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each shard model and its run's averaged model."""
    fits = models.deduplicate_fit_attempts(
        load(spark, data_dir, "shard_results"), N_FEATURES
    )
    return models.distance_from_average(fits, _RUN_KEYS, N_FEATURES).select(
        *_RUN_KEYS, "shard", "fit_id", "distance", "max_gap"
    )


def logistic_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge gradient of each stored dense model on all valid examples; it is zero at the optimum."""
    return derivatives.gradient(
        inputs.examples(spark, data_dir),
        inputs.load_dense_models(spark, data_dir),
        N_FEATURES,
    )


def logistic_hessian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge Hessian of each live dense model on all valid examples."""
    live_models = inputs.load_dense_models(spark, data_dir, live_only=True)
    return derivatives.hessian(
        inputs.examples(spark, data_dir), live_models, N_FEATURES
    )


def penalized_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total loss and the ridge and lasso objectives of each stored dense model."""
    return derivatives.objective(
        inputs.examples(spark, data_dir),
        inputs.load_dense_models(spark, data_dir),
        N_FEATURES,
    )


def sparse_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean loss gradient of each stored sparse model on the valid LIBSVM lines."""
    return derivatives.sparse_gradient(
        inputs.load_sparse_lines(spark, data_dir),
        inputs.load_sparse_models(spark, data_dir),
    )


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin, probability and predicted class of every scorable example with each live dense model."""
    examples_df = filter_scorable_rows(
        load(spark, data_dir, "examples"), N_FEATURES
    ).select("example_id", "features")
    return scoring.score(
        examples_df,
        inputs.load_dense_models(spark, data_dir, live_only=True),
        N_FEATURES,
    ).drop("features")


def score_sparse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin and probability of every valid LIBSVM line with each live sparse model."""
    live_models = inputs.load_sparse_models(spark, data_dir, live_only=True)
    scored_df = scoring.score_sparse(
        inputs.load_sparse_lines(spark, data_dir), live_models
    )
    return scored_df.select("line_id", "model_id", "margin", "probability")


def score_by_site_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scorable example with its site's latest model version as of the observation time."""
    examples_df = filter_scorable_rows(load(spark, data_dir, "examples"), N_FEATURES)
    projected_df = examples_df.select(
        "example_id", "site_id", "observed_at", "features"
    )
    scored_df = scoring.score_as_of(
        projected_df,
        inputs.load_site_versions(spark, data_dir),
        "site_id",
        "observed_at",
        N_FEATURES,
    )
    return scored_df.select("example_id", "version_id", "margin", "prediction")
