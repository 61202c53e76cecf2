"""Operators on tables of linear models.

``weights`` holds a model's coefficients followed by its intercept, if it has one. ``coef`` holds
only the coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    element_at,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    try_divide,
    when,
)

from shardfit.functions import vectors
from shardfit.operators.joins import asof_join, latest_by, lookup_join
from shardfit.operators.ranges import sort_key
from shardfit.runtime import checkpoint


def is_dense_model(n_features: int) -> Column:
    """Check whether a stored model, with or without an intercept, can score dense rows of length ``n_features``."""
    return (col("input_kind") == "dense") & vectors.is_vector(
        "weights", n_features, n_features + 1
    )


def is_sparse_model() -> Column:
    """Check whether a stored model can score sparse rows. Its last weight is always the intercept."""
    return (
        (col("input_kind") == "sparse")
        & (array_size("weights") > 0)
        & vectors.all_finite("weights")
    )


def split_intercept(
    models_df: DataFrame, has_intercept: Column | bool = True
) -> DataFrame:
    """Split ``weights`` into ``coef`` and ``intercept``, which is null for a model without one."""
    has_intercept = lit(has_intercept)
    coef = F.slice("weights", 1, size("weights") - has_intercept.cast("int"))
    intercept = when(has_intercept, element_at("weights", -1))
    return models_df.withColumns({"coef": coef, "intercept": intercept}).drop("weights")


def merge_intercept(models_df: DataFrame) -> DataFrame:
    """Merge ``coef`` and ``intercept`` into ``weights``; the inverse of :func:`split_intercept`."""
    weights = when(isnull("intercept"), col("coef")).otherwise(
        concat("coef", array("intercept"))
    )
    return models_df.withColumn("weights", weights).drop("coef", "intercept")


def to_long_format(models_df: DataFrame, *array_cols: str) -> DataFrame:
    """Return one row per model and 0-based ``feature_idx``, replacing each array column with its element."""
    first_col, *other_cols = array_cols or ("coef",)
    passthrough_cols = [name for name in models_df.columns if name != first_col]
    exploded_df = models_df.select(
        *passthrough_cols, posexplode(first_col).alias("feature_idx", first_col)
    )
    return (
        exploded_df.withColumns({name: get(name, "feature_idx") for name in other_cols})
        if other_cols
        else exploded_df
    )


def explode_nonzeros(models_df: DataFrame, array_col: str = "coef") -> DataFrame:
    """Return the nonzero elements of ``array_col`` in long format."""
    return to_long_format(models_df, array_col).filter(col(array_col) != 0)


def soft_threshold_coefficients(models_df: DataFrame, threshold: float) -> DataFrame:
    """Soft-threshold ``coef`` and return the nonzero coefficients in long format."""
    return explode_nonzeros(
        models_df.withColumn("coef", vectors.soft_threshold("coef", threshold))
    )


def get_latest_models(versions_df: DataFrame, key: str, n_features: int) -> DataFrame:
    """Return each key's latest valid version by ``published_at``, breaking ties by highest ``version_id``."""
    return latest_by(
        versions_df.filter(vectors.is_vector("coef", n_features)),
        [key],
        ["published_at", "version_id"],
    )


def deduplicate_fit_attempts(attempts_df: DataFrame, n_features: int) -> DataFrame:
    """Keep one attempt per ``run_id``, ``penalty`` and ``shard`` for model averaging.

    Selects the most recently finished attempt among those that converged and have a valid ``coef``.
    """
    valid_df = attempts_df.filter(
        col("converged") & vectors.is_vector("coef", n_features)
    )
    return latest_by(
        valid_df, ["run_id", "penalty", "shard"], ["finished_at", "fit_id"]
    )


def average_models(
    models_df: DataFrame, by: Sequence[str], n_features: int, strict: bool = True
) -> DataFrame:
    """Compute the unweighted mean ``coef``, ``n_shards`` and per-feature ``n_nonzero`` for each group.

    Zeros are included in the mean, which is not thresholded again, so a feature selected by any lasso
    shard is retained. A model whose ``converged`` column is false fails the job. If ``strict`` is
    false, it is instead included in the average and counted in ``n_unconverged``.
    """
    if strict and "converged" in models_df.columns:
        convergence_error = raise_error(
            "a shard's fit did not converge, so its model cannot be averaged"
        )
        models_df = models_df.withColumn(
            "coef", when(col("converged"), col("coef")).otherwise(convergence_error)
        )

    def aggregate_per_feature(sql_template: str) -> Column:
        return expr(
            f"array({', '.join(sql_template.format(j) for j in range(n_features))})"
        )

    return (
        models_df.groupBy(*by)
        .agg(
            aggregate_per_feature("avg(coef[{}])").alias("coef"),
            count("*").alias("n_shards"),
            aggregate_per_feature("count_if(coef[{}] != 0)").alias("n_nonzero"),
            *(
                [F.sum("n_rows").alias("n_rows")]
                if "n_rows" in models_df.columns
                else []
            ),
            *([] if strict else [expr("count_if(NOT converged) AS n_unconverged")]),
        )
        .filter("n_shards > 0")
    )


def distance_from_average(
    models_df: DataFrame, by: Sequence[str], n_features: int
) -> DataFrame:
    """Add each model's Euclidean ``distance`` and maximum absolute difference (``max_gap``) from its group mean."""
    join_key = sort_key(*by).alias("group")
    averages_df = average_models(models_df.select(*by, "coef"), by, n_features).select(
        join_key, col("coef").alias("average")
    )
    joined_df = lookup_join(
        models_df.select("*", join_key), checkpoint(averages_df), ["group"]
    )
    joined_df = joined_df.withColumn("gap", vectors.subtract("coef", "average"))
    return joined_df.select(
        *models_df.columns,
        vectors.l2_norm("gap").alias("distance"),
        vectors.max_norm("gap").alias("max_gap"),
    )


def version_drift(versions_df: DataFrame, key: str) -> DataFrame:
    """Compute each version's norms, and its ``distance`` and ``cosine`` similarity to the key's previous version."""
    version_order = struct("published_at", "version_id")
    joined_df = asof_join(
        versions_df, versions_df, key, version_order, version_order, strict=True
    )
    norm_product = vectors.l2_norm("coef") * vectors.l2_norm("matched.coef")
    return joined_df.select(
        "version_id",
        key,
        vectors.l1_norm("coef").alias("l1_norm"),
        vectors.l2_norm("coef").alias("l2_norm"),
        col("matched.version_id").alias("previous_version_id"),
        vectors.l2_norm(vectors.subtract("coef", "matched.coef")).alias("distance"),
        try_divide(vectors.dot("coef", "matched.coef"), norm_product).alias("cosine"),
    )
