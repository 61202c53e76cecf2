"""Queries that fit or refresh a logistic model for every site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardfit.jobs import sites
from shardfit.operators.grouped import newton_step_by_group
from shardfit.operators.models import get_latest_models, to_long_format
from shardfit.plans import inputs
from shardfit.runtime import new_run_dir
from shardfit.sources.catalog import N_FEATURES, load


def _load_site_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.examples(spark, data_dir).filter("site_id IS NOT NULL")


def _train_site_models(spark: SparkSession, data_dir: str, penalty: str) -> DataFrame:
    run_dir = new_run_dir(spark, "site_models")
    return to_long_format(
        sites.train_by_group(
            _load_site_examples(spark, data_dir),
            ["site_id"],
            N_FEATURES,
            run_dir,
            penalty,
        )
    )


def ridge_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model for every site with at least one valid example, regardless of its row count."""
    return _train_site_models(spark, data_dir, "l2").select(
        "site_id", "feature_idx", "coef", "n_rows"
    )


def lasso_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso model for every site with at least one valid example, selecting features per site."""
    return _train_site_models(spark, data_dir, "l1").select(
        "site_id", "feature_idx", "coef", "objective", "n_rows"
    )


def newton_step_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's latest model with one Newton step on its examples, and include the pre-update gradient."""
    latest_models = get_latest_models(
        load(spark, data_dir, "site_models"), "site_id", N_FEATURES
    )
    updated_models = newton_step_by_group(
        _load_site_examples(spark, data_dir), ["site_id"], N_FEATURES, latest_models
    )
    return to_long_format(updated_models, "gradient", "coef").select(
        "site_id", "feature_idx", "gradient", "coef", "n_rows"
    )


def site_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's holdout loss under its own ridge model and under the global model."""
    run_dir = new_run_dir(spark, "site_comparison")
    return sites.compare_with_global(
        *inputs.load_train_test(spark, data_dir), "site_id", N_FEATURES, run_dir
    )


def site_model_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit site models on newly arrived examples, upsert them into the current model table and return its contents."""
    run_dir = new_run_dir(spark, "site_refits")
    versions_df = load(spark, data_dir, "site_models")
    table = sites.create_current_table(
        versions_df, "site_id", N_FEATURES, f"{run_dir}/current"
    )
    examples_df = load(spark, data_dir, "examples")
    table.upsert(
        sites.refit_on_new_rows(
            examples_df, table.read(), "site_id", N_FEATURES, run_dir
        )
    )
    return to_long_format(table.read()).select(
        "site_id", "feature_idx", "coef", "status", "n_new"
    )
