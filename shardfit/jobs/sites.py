"""Jobs that maintain one logistic model per site or other grouping key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from shardfit.functions.scalar import log_loss
from shardfit.functions.vectors import linear_margin
from shardfit.jobs.serving import build_fit_report
from shardfit.kernels.newton import Stopping
from shardfit.operators.grouped import fit_by_group
from shardfit.operators.joins import lookup_join
from shardfit.operators.logistic import fit_ridge
from shardfit.operators.models import get_latest_models
from shardfit.operators.validation import filter_valid_rows
from shardfit.runtime import run_concurrently
from shardfit.sources.tables import Table, publish_tables


def train_by_group(
    df: DataFrame,
    by: Sequence[str],
    width: int,
    output_dir: str,
    penalty: str = "l2",
    weight: float = 1.0,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Fit each group of valid rows and publish the ``models``, listing ``unconverged`` fits for review."""
    return _publish_group_models(
        fit_by_group(df, by, width, penalty, weight, stopping=stopping), output_dir
    )


def _publish_group_models(fits: DataFrame, output_dir: str) -> DataFrame:
    models = publish_tables(output_dir, models=fits)["models"].read()
    publish_tables(output_dir, unconverged=models.filter("NOT converged").drop("coef"))
    return models


def compare_with_global(
    train_df: DataFrame,
    test_df: DataFrame,
    key: str,
    width: int,
    output_dir: str,
    weight: float = 1.0,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Return the mean test loss of the per-key and global ridge models for each non-null key with test rows.

    The global model is also trained on rows with a null key. A key without training rows has zero weights.
    Publishes the per-key ``models``, the ``unconverged`` fits, and the global fit's ``report``.
    """
    has_key = col(key).isNotNull()

    def fit_group_models() -> DataFrame:
        models = train_by_group(
            train_df.filter(has_key), [key], width, output_dir, "l2", weight, stopping
        )
        return models.select(key, "coef", "n_rows")

    group_models, global_fit = run_concurrently(
        train_df.sparkSession,
        fit_group_models,
        lambda: fit_ridge(train_df, width, weight, stopping),
    )
    publish_tables(
        output_dir, report=build_fit_report(train_df.sparkSession, global_fit)
    )
    joined_df = lookup_join(
        test_df.filter(has_key).select(key, "label", "features"),
        group_models,
        [key],
        "left",
    )
    margins = joined_df.withColumn("overall", lit(global_fit.coef)).select(
        key,
        "label",
        "n_rows",
        coalesce(linear_margin("features", "coef", width), lit(0.0)).alias("own"),
        linear_margin("features", "overall", width).alias("global"),
    )
    return margins.groupBy(key).agg(
        expr("coalesce(max(n_rows), 0) AS n_train"),
        count("*").alias("n_test"),
        avg(log_loss("own", "label")).alias("own_loss"),
        avg(log_loss("global", "label")).alias("global_loss"),
    )


def create_current_table(versions: DataFrame, key: str, width: int, path: str) -> Table:
    """Write the latest model per key to a table that :func:`refit_on_new_rows` results can be upserted into."""
    latest_models = get_latest_models(versions, key, width)
    initial_df = latest_models.selectExpr(
        key, "published_at", "coef", "'kept' AS status", "0L AS n_new"
    )
    return Table(versions.sparkSession, path, keys=[key]).replace(initial_df)


def refit_on_new_rows(
    df: DataFrame,
    current_models: DataFrame,
    key: str,
    width: int,
    output_dir: str,
    weight: float = 1.0,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Refit each key on the valid rows that arrived after its model was published, using that model as the prior.

    The result has the columns of the current table, ready to be upserted. ``status`` is ``updated``,
    or ``inserted`` for a key without a model, which is fitted on all its rows. ``published_at`` is set
    to the latest ``arrived_at`` in ``df``, so the next run does not train on the same rows again.
    Refits that did not converge are excluded from the result and published to ``unconverged``.
    """
    valid_df = filter_valid_rows(df, width).filter(col(key).isNotNull())
    joined_df = lookup_join(
        valid_df, current_models.select(key, "published_at"), [key], "left"
    )
    new_df = joined_df.filter("published_at IS NULL OR arrived_at > published_at")
    # published_at depends only on the key, so grouping by both preserves the column at no extra cost.
    refits = fit_by_group(
        new_df,
        [key, "published_at"],
        width,
        weight=weight,
        priors=current_models,
        stopping=stopping,
    )
    return (
        _publish_group_models(refits, output_dir)
        .filter("converged")
        .select(
            key,
            df.agg(F.max("arrived_at")).scalar().alias("published_at"),
            "coef",
            expr("if(published_at IS NULL, 'inserted', 'updated') AS status"),
            col("n_rows").alias("n_new"),
        )
    )
