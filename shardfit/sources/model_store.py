"""Keyed storage for linear models, each saved as ``coef`` and ``intercept``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardfit.sources.tables import Table


def write_models(models: DataFrame, path: str, key: str = "model_id") -> None:
    """Upsert one row per model, replacing any stored model with the same key."""
    missing_columns = {key, "coef", "intercept"} - set(models.columns)
    if missing_columns:
        raise ValueError(f"models lack the columns {sorted(missing_columns)}")
    Table(models.sparkSession, path, keys=[key]).upsert(models)


def read_models(spark: SparkSession, path: str, key: str = "model_id") -> DataFrame:
    """Read the stored models, preserving their schema and exact values."""
    return Table(spark, path, keys=[key]).read()
