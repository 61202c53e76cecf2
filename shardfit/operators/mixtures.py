"""Apply known Gaussian mixtures to a column of finite values using only native Spark expressions.

A mixtures table has a ``components`` array of ``weight, mean, stddev`` structs; its other columns are
keys that identify the mixture in the output. Components are numbered from 1. Densities are combined in
log space, so responsibilities and log densities stay finite even when the densities underflow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    avg,
    col,
    desc,
    element_at,
    expr,
    get,
    greatest,
    lit,
    log,
    posexplode,
    posexplode_outer,
    row_number,
    sqrt,
    struct,
    transform,
    when,
)

from shardfit.functions.scalar import gaussian_log_kernel
from shardfit.functions.vectors import all_finite, l1_norm
from shardfit.kernels.mixture import EmSettings, Start
from shardfit.operators.joins import ModelBatch, map_model_batches
from shardfit.operators.profiles import moments

COMPONENTS_SCHEMA = (
    "components array<struct<weight: double, mean: double, stddev: double>>"
)


def valid_mixtures(stored_df: DataFrame) -> DataFrame:
    """Filter to stored mixtures that define a valid density and normalize each ``soft_count`` to a ``weight``."""
    counts, means, stddevs = (
        col(f"components.{name}") for name in ("soft_count", "mean", "stddev")
    )
    has_finite_params = all_finite(counts) & all_finite(means) & all_finite(stddevs)
    valid_df = stored_df.filter(
        has_finite_params & (array_min(counts) > 0) & (array_min(stddevs) > 0)
    )
    weights = transform(counts, lambda count: count / l1_norm(counts))
    components = arrays_zip(
        weights.alias("weight"), means.alias("mean"), stddevs.alias("stddev")
    )
    return valid_df.withColumn("components", components)


def initialize_mixtures(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    init: Start = Start(),
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Compute the initial EM ``components`` for each group with at least one finite value."""
    weights, offsets, _ = init.mixture(0.0, 1.0, settings).tolist()
    stddev = greatest("stddev", lit(settings.min_stddev)).alias("stddev")
    components = [
        struct(
            lit(weight).alias("weight"), (col("mean") + offset).alias("mean"), stddev
        )
        for weight, offset in zip(weights, offsets)
    ]
    return (
        moments(df, column, by)
        .filter("n_values > 0")
        .select(*by, array(components).alias("components"))
    )


def _mixture_key_columns(mixtures_df: DataFrame) -> list[str]:
    return [name for name in mixtures_df.columns if name != "components"]


def _with_posterior(df: DataFrame, column: str, batch: ModelBatch) -> DataFrame:
    """Return each row once per mixture, with ``model_no``, the responsibilities (``shares``) and ``log_density``."""
    indices = range(max(batch.lengths("components"), default=1))
    # Out-of-range indices and zero-weight components get a null score and zero responsibility.
    components = [get("components", k) for k in indices]
    scores = array(
        *(
            c.log_height + gaussian_log_kernel(column, c["mean"], c.stddev)
            for c in components
        )
    )
    odds_sql = ", ".join(f"coalesce(exp(scores[{k}] - top), 0D)" for k in indices)
    responsibilities_sql = ", ".join(f"odds[{k}] / total" for k in indices)
    return (
        df.select(
            "*",
            posexplode(batch.constant["components"]).alias("model_no", "components"),
        )
        .withColumn("scores", scores)
        .withColumn("top", array_max("scores"))
        .withColumn("odds", expr(f"array({odds_sql})"))
        .withColumn("total", expr(" + ".join(f"odds[{k}]" for k in indices)))
        .select(
            *df.columns,
            "model_no",
            "components",
            expr(
                f"slice(array({responsibilities_sql}), 1, size(components)) AS shares"
            ),
            expr("top + ln(total) AS log_density"),
        )
    )


def _map_mixture_batches(
    mixtures_df: DataFrame, build_query: Callable[[ModelBatch], DataFrame]
) -> DataFrame:
    def add_log_coefficient(c: Column) -> Column:
        return c.withField(
            "log_height", log(c.weight) - log(c.stddev) - 0.5 * math.log(2 * math.pi)
        )

    return map_model_batches(
        mixtures_df.withColumn(
            "components", transform("components", add_log_coefficient)
        ),
        build_query,
    )


def _explode_posterior(posterior_df: DataFrame) -> DataFrame:
    # posexplode_outer stops Catalyst from inferring a non-empty filter that would recompute the responsibilities.
    exploded_df = posterior_df.select(
        "*", posexplode_outer("shares").alias("slot", "gamma")
    )
    return exploded_df.withColumn("component", col("slot") + 1)


def responsibilities(df: DataFrame, column: str, mixtures_df: DataFrame) -> DataFrame:
    """Return each row once per mixture and ``component``, with its posterior ``gamma``. Supports streaming."""

    def build_query(batch: ModelBatch) -> DataFrame:
        posterior_df = _explode_posterior(_with_posterior(df, column, batch))
        return posterior_df.select(
            *df.columns,
            *batch.fields(_mixture_key_columns(mixtures_df)),
            "component",
            "gamma",
        )

    return _map_mixture_batches(mixtures_df, build_query)


def assign(df: DataFrame, column: str, mixtures_df: DataFrame) -> DataFrame:
    """Return each row once per mixture, with its most probable ``component`` (lowest on ties) and its ``gamma``."""

    def build_query(batch: ModelBatch) -> DataFrame:
        return _with_posterior(df, column, batch).select(
            *df.columns,
            *batch.fields(_mixture_key_columns(mixtures_df)),
            expr("int(array_position(shares, array_max(shares))) AS component"),
            array_max("shares").alias("gamma"),
        )

    return _map_mixture_batches(mixtures_df, build_query)


def _power_sums(prefix: str, value: Column) -> list[Column]:
    gamma = col("gamma")
    return [
        F.sum(gamma * value).alias(f"{prefix}1"),
        F.sum(gamma * value * value).alias(f"{prefix}2"),
    ]


def sufficient_statistics(
    df: DataFrame, column: str, mixtures_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``s0, s1, s2`` per component, where ``sk`` is the sum of ``gamma * value**k``. Supports streaming."""
    posterior_df = responsibilities(df.select(*by, column), column, mixtures_df)
    sums = [F.sum("gamma").alias("s0"), *_power_sums("s", col(column))]
    return posterior_df.groupBy(
        *by, *_mixture_key_columns(mixtures_df), "component"
    ).agg(*sums)


def em_step(
    df: DataFrame,
    column: str,
    mixtures_df: DataFrame,
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Run one EM iteration per mixture and return each component's ``s0, s1, s2`` and new ``weight, mean, stddev``."""

    def build_query(batch: ModelBatch) -> DataFrame:
        # Derive the standard deviation from moments about the previous mean to keep precision far from zero.
        centered_value = col(column) - expr("components[slot].mean")
        sums_df = (
            _explode_posterior(_with_posterior(df.select(column), column, batch))
            .groupBy("model_no", "component")
            .agg(
                F.sum("gamma").alias("s0"),
                *_power_sums("s", col(column)),
                *_power_sums("d", centered_value),
            )
        )
        prev_component = element_at(
            get(batch.constant["components"], "model_no"), col("component")
        )
        has_min_count = col("s0") >= settings.min_count
        stddev = sqrt(
            greatest(expr("d2 / s0 - pow(d1 / s0, 2)"), lit(settings.min_stddev**2))
        )
        return sums_df.select(
            *batch.fields(_mixture_key_columns(mixtures_df)),
            "component",
            "s0",
            "s1",
            "s2",
            (col("s0") / F.sum("s0").over(Window.partitionBy("model_no"))).alias(
                "weight"
            ),
            when(has_min_count, expr("s1 / s0"))
            .otherwise(prev_component["mean"])
            .alias("mean"),
            when(has_min_count, stddev)
            .otherwise(prev_component["stddev"])
            .alias("stddev"),
        )

    return _map_mixture_batches(mixtures_df, build_query)


def mean_log_likelihoods(
    df: DataFrame, column: str, mixtures_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values`` and ``mean_log_density`` per group and mixture.

    ``is_best`` flags each group's most likely mixture, breaking ties by ascending key columns.
    """

    def build_query(batch: ModelBatch) -> DataFrame:
        means_df = (
            _with_posterior(df.select(*by, column), column, batch)
            .groupBy(*by, "model_no")
            .agg(
                F.count("*").alias("n_values"),
                avg("log_density").alias("mean_log_density"),
            )
        )
        return means_df.select(
            *by,
            *batch.fields(_mixture_key_columns(mixtures_df)),
            "n_values",
            "mean_log_density",
        )

    rank_window = Window.partitionBy(*by).orderBy(
        desc("mean_log_density"), *_mixture_key_columns(mixtures_df)
    )
    return _map_mixture_batches(mixtures_df, build_query).withColumn(
        "is_best", row_number().over(rank_window) == 1
    )
