"""Jobs that train several kinds of model and compare them on held-out rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, expr, lit, size

from shardfit.jobs.sharded import train_sharded_from_csv
from shardfit.jobs.sparse import train_ridge_from_libsvm
from shardfit.operators.models import split_intercept
from shardfit.operators.scoring import evaluate_models
from shardfit.operators.selection import fit_candidate_models
from shardfit.operators.sharding import shard_by_order
from shardfit.runtime import run_concurrently, create_local_df
from shardfit.sources.tables import publish_tables

_REPORT_SCHEMA = (
    "model_name string, input_format string, n_train bigint, n_test bigint, n_nonzero int, "
    "accuracy double, auc double, mean_loss double"
)


def holdout_study(
    spark: SparkSession,
    csv_paths: tuple[str, str],
    libsvm_paths: tuple[str, str],
    output_dir: str,
    n_shards: int = 10,
    weight: float = 1.0,
    n_features: int | None = None,
) -> DataFrame:
    """Publish a ``report`` comparing sharded ridge and lasso (CSV) with full-dataset ridge (LIBSVM).

    Each pair of paths is (train, test). The two training jobs run concurrently and write their own
    outputs under ``sharded`` and ``whole``. Each model is evaluated on the files of its own format.
    """
    sharded_metrics, libsvm_run = run_concurrently(
        spark,
        lambda: train_sharded_from_csv(
            spark, *csv_paths, f"{output_dir}/sharded", n_shards, weight, n_features
        ),
        lambda: train_ridge_from_libsvm(
            spark, *libsvm_paths, f"{output_dir}/whole", weight
        ),
    )
    records = []
    if libsvm_run is not None:
        fit, metrics, _ = libsvm_run
        counts = fit.n_rows, metrics.n_test, fit.weights.filter("weight != 0").count()
        records.append(
            (
                "whole_ridge",
                "libsvm",
                *counts,
                metrics.accuracy,
                metrics.auc,
                metrics.mean_loss,
            )
        )
    libsvm_report = create_local_df(spark, records, _REPORT_SCHEMA)
    csv_report = sharded_metrics.withColumns(
        {
            "model_name": expr("if(penalty = 'l2', 'sharded_ridge', 'sharded_lasso')"),
            "input_format": lit("csv"),
            "n_nonzero": size(array_remove("coef", 0.0)),
        }
    )
    return publish_tables(
        output_dir, report=csv_report.select(libsvm_report.columns).union(libsvm_report)
    )["report"].read()


def compare_solvers(
    train_df: DataFrame,
    test_df: DataFrame,
    width: int,
    order_by: Sequence[str],
    output_dir: str,
    n_shards: int = 10,
    weight: float = 1.0,
) -> DataFrame:
    """Publish five sharded and full-dataset ``models`` fitted on the same valid rows; return their ``comparison``."""
    candidates = fit_candidate_models(
        shard_by_order(train_df, n_shards, order_by), width, n_shards, weight
    )
    models = create_local_df(
        train_df.sparkSession,
        candidates.items(),
        "model_name string, weights array<double>",
    )
    comparison = evaluate_models(test_df, models, width).selectExpr(
        "model_name", "n_rows AS n_test", "accuracy", "auc"
    )
    output_models = split_intercept(models, size("weights") > width)
    return publish_tables(output_dir, models=output_models, comparison=comparison)[
        "comparison"
    ].read()
