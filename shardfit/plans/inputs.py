"""Shared loaders that return the valid rows of each input table. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardfit.functions.vectors import is_vector
from shardfit.operators.mixtures import valid_mixtures
from shardfit.operators.models import is_dense_model, is_sparse_model
from shardfit.operators.sampling import TEST, TRAIN
from shardfit.operators.validation import (
    filter_finite_values,
    filter_valid_rows,
    filter_valid_scores,
)
from shardfit.runtime import run_concurrently, ensure_min_partitions
from shardfit.sources.catalog import N_FEATURES, load
from shardfit.sources.libsvm import parse_libsvm
from shardfit.sources.text import get_accepted_lines, write_lines


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the examples with a 0/1 label and a complete, finite feature vector."""
    return filter_valid_rows(load(spark, data_dir, "examples"), N_FEATURES)


def load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the valid examples and split them into train and test sets on ``holdout``."""
    valid_df = examples(spark, data_dir)
    return valid_df.filter("NOT holdout"), valid_df.filter("holdout")


def load_sparse_lines(
    spark: SparkSession, data_dir: str, table: str = "libsvm_lines"
) -> DataFrame:
    """Parse a LIBSVM table and return its valid lines."""
    return get_accepted_lines(
        parse_libsvm(
            ensure_min_partitions(load(spark, data_dir, table).drop("file_name"))
        )
    )


def write_train_test_files(lines: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write stored lines as text files to train and test directories, and return both paths."""

    def write_dataset(dataset: str) -> str:
        write_lines(
            ensure_min_partitions(lines.filter(col("dataset") == dataset)),
            f"{output_dir}/{dataset}",
        )
        return f"{output_dir}/{dataset}"

    return tuple(
        run_concurrently(
            lines.sparkSession,
            lambda: write_dataset(TRAIN),
            lambda: write_dataset(TEST),
        )
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings with a finite value."""
    return filter_finite_values(load(spark, data_dir, "readings"), "reading")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged scores that are finite and have a 0/1 label."""
    return filter_valid_scores(load(spark, data_dir, "score_log"))


def load_site_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site model versions with a complete, finite coefficient vector."""
    return load(spark, data_dir, "site_models").filter(is_vector("coef", N_FEATURES))


def _load_stored_models(
    spark: SparkSession, data_dir: str, table: str, live_only: bool
) -> DataFrame:
    models_df = load(spark, data_dir, table)
    return models_df.filter("is_live") if live_only else models_df


def load_dense_models(
    spark: SparkSession, data_dir: str, live_only: bool = False
) -> DataFrame:
    """Load ``model_id, weights`` for the stored models that can score dense examples."""
    models_df = _load_stored_models(spark, data_dir, "stored_models", live_only)
    return models_df.filter(is_dense_model(N_FEATURES)).select("model_id", "weights")


def load_sparse_models(
    spark: SparkSession, data_dir: str, live_only: bool = False
) -> DataFrame:
    """Load ``model_id, weights`` for the stored models that can score LIBSVM lines."""
    return (
        _load_stored_models(spark, data_dir, "stored_models", live_only)
        .filter(is_sparse_model())
        .select("model_id", "weights")
    )


def mixtures(spark: SparkSession, data_dir: str, live_only: bool = False) -> DataFrame:
    """Load ``mixture_id, components`` for the stored mixtures that define a valid density."""
    return valid_mixtures(
        _load_stored_models(spark, data_dir, "stored_mixtures", live_only)
    ).select("mixture_id", "components")
