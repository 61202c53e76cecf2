"""Train/test splits and minibatches, sampled by key without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, when

from shardfit.functions.draws import uniform

DEFAULT_SEED = 11
TRAIN, TEST = "train", "test"


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, got {fraction}")


def split(
    df: DataFrame, key: str, train_fraction: float = 0.6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``side`` column, ``train`` or ``test``, assigned by key so duplicates cannot leak across the split."""
    _validate_fraction(train_fraction)
    return df.withColumn(
        "side",
        when(uniform("split", seed, key) < train_fraction, TRAIN).otherwise(TEST),
    )


def append_bias(df: DataFrame, only_side: str | None = None) -> DataFrame:
    """Append a bias term of 1.0 to ``features``, for all rows or only those whose ``side`` is ``only_side``."""
    with_bias = concat("features", array(lit(1.0)))
    if only_side is not None:
        with_bias = when(col("side") == only_side, with_bias).otherwise(col("features"))
    return df.withColumn("features", with_bias)


def sample_minibatches(
    df: DataFrame,
    key: str,
    fraction: float,
    iterations: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row once per ``iteration`` that samples it. Iterations are sampled independently."""
    _validate_fraction(fraction)
    exploded_df = df.withColumn("iteration", explode(lit(list(iterations))))
    return exploded_df.filter(uniform("minibatch", seed, "iteration", key) < fraction)
