"""Queries that profile, round, split, sample and shard tables before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shardfit.functions.scalar import round_decimal
from shardfit.operators import profiles, sampling, sharding
from shardfit.plans import inputs
from shardfit.sources.catalog import N_FEATURES, load

N_SHARDS = 10


def shape_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, feature vector lengths and class counts per site to show which sites can be fitted."""
    return profiles.shape(load(spark, data_dir, "examples"), N_FEATURES, ["site_id"])


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and standard deviation in the train and holdout sets; no solver rescales features."""
    return profiles.feature_moments(inputs.examples(spark, data_dir), ["holdout"])


def moments_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and population standard deviation of each sensor's finite readings."""
    return profiles.moments(load(spark, data_dir, "readings"), "reading", ["sensor_id"])


def quantize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each reading to four decimal places, returning null for non-finite values."""
    return load(spark, data_dir, "readings").select(
        "reading_id", round_decimal("reading", 4).alias("rounded")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid examples 60/40 deterministically and append a bias term to the training rows."""
    split_df = sampling.split(inputs.examples(spark, data_dir), "example_id")
    return sampling.append_bias(split_df, sampling.TRAIN).select(
        "example_id", "label", "side", "features"
    )


def split_and_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to a stable train/test split and, independently, each training row to one of ten shards."""
    split_df = sampling.split(load(spark, data_dir, "examples"), "example_id")
    shard = when(
        col("side") == sampling.TRAIN, sharding.random_shard("example_id", N_SHARDS)
    )
    return split_df.select("example_id", "side", shard.alias("shard"))


def shard_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all examples to ten contiguous shards of exact size, ordered by observation time with nulls last."""
    examples_df = load(spark, data_dir, "examples").select("example_id", "observed_at")
    sort_keys = [*sharding.nulls_last("observed_at"), "example_id"]
    return sharding.shard_by_order(examples_df, N_SHARDS, sort_keys).select(
        "example_id", "shard"
    )


def shard_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all design rows into ten shards of exact size."""
    return sharding.shard_shuffled(
        load(spark, data_dir, "design_rows").select("row_id"), N_SHARDS, "row_id"
    )


def minibatch_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an independent, reproducible 10% sample of the design rows for each of five gradient descent steps."""
    minibatches_df = sampling.sample_minibatches(
        load(spark, data_dir, "design_rows"), "row_id", 0.1, range(1, 6)
    )
    return minibatches_df.select("iteration", "row_id")
