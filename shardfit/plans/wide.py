"""Queries that fit logistic models on sparse LIBSVM lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shardfit.jobs.serving import build_fit_report, score_libsvm
from shardfit.jobs.sparse import (
    publish_fit,
    train_from_libsvm_lines,
    train_lasso_from_libsvm,
    train_ridge_from_libsvm,
)
from shardfit.kernels.quasi_newton import SearchSettings
from shardfit.operators.objectives import Objective
from shardfit.operators.sharding import shard_by_order
from shardfit.operators.sparse import (
    average_sparse_models,
    fit_sparse,
    fit_sparse_shards,
)
from shardfit.plans import inputs
from shardfit.runtime import (
    cached,
    checkpoint,
    create_local_df,
    new_run_dir,
    ensure_min_partitions,
    union_all,
)
from shardfit.sources.catalog import load
from shardfit.sources.tables import publish_tables
from shardfit.sources.text import write_lines


def _with_literal_columns(weights: DataFrame, schema: str, **literals) -> DataFrame:
    """Select and cast the columns of ``schema``, taking each from ``literals`` if given, else from ``weights``."""
    fields = StructType.fromDDL(schema)
    columns = [
        lit(literals[name]) if name in literals else col(name) for name in fields.names
    ]
    return weights.select(
        [
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, fields)
        ]
    )


def libsvm_ridge_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ridge on the LIBSVM training files and return the weights (intercept last) with the test AUC."""
    schema = "feature_index int, weight double, objective double, n_train bigint, n_test bigint, auc double"
    run_dir = new_run_dir(spark, "libsvm_ridge")
    paths = inputs.write_train_test_files(
        load(spark, data_dir, "libsvm_pair_lines"), f"{run_dir}/files"
    )
    run = train_ridge_from_libsvm(spark, *paths, run_dir)
    if run is None:
        return create_local_df(spark, [], schema)
    all_indices = spark.range(1, run.test.n_features + 1).toDF("feature_index")
    weights = all_indices.join(run.fit.weights, "feature_index", "left").fillna(
        {"weight": 0.0}
    )
    return _with_literal_columns(
        weights, schema, objective=run.fit.objective, **run.test.asDict()
    )


def libsvm_lasso_split_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train lasso on 60% of the wide LIBSVM data and return the weights (intercept at index 0) with the holdout AUC."""
    schema = (
        "feature_index int, weight double, n_valid bigint, n_train bigint, auc double"
    )
    run_dir = new_run_dir(spark, "libsvm_lasso")
    write_lines(
        ensure_min_partitions(load(spark, data_dir, "libsvm_lines")), f"{run_dir}/files"
    )
    run = train_lasso_from_libsvm(spark, f"{run_dir}/files", run_dir)
    if run is None:
        return create_local_df(spark, [], schema)
    test_features = run.sides.filter("side = 'test'").selectExpr(
        "explode(feature_indices) AS feature_index", "0D AS weight"
    )
    weights = (
        test_features.union(run.fit.weights)
        .groupBy("feature_index")
        .agg(F.sum("weight").alias("weight"))
    )
    return _with_literal_columns(
        weights, schema, n_valid=run.test.n_train + run.test.n_test, **run.test.asDict()
    )


def wide_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mean-loss ridge model on the wide dataset (intercept at index 0) and publish its ``report``."""
    schema = "feature_index int, weight double, objective double"
    fits = fit_sparse(
        inputs.load_sparse_lines(spark, data_dir),
        [Objective(l2=1.0, intercept="penalized", mean_loss=True)],
    )
    if not fits:
        return create_local_df(spark, [], schema)
    publish_tables(
        new_run_dir(spark, "wide_ridge"), report=build_fit_report(spark, fits[0])
    )
    return _with_literal_columns(fits[0].weights, schema, objective=fits[0].objective)


def wide_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso models on the wide dataset at three regularization strengths, for feature selection."""
    schema = "reg double, feature_index int, weight double, objective double"
    regs = (0.1, 0.01, 0.001)
    objectives = [
        Objective(l1=reg, intercept="penalized", mean_loss=True) for reg in regs
    ]
    fits = fit_sparse(
        inputs.load_sparse_lines(spark, data_dir), objectives, SearchSettings(tol=3e-4)
    )
    models = (
        _with_literal_columns(fit.weights, schema, reg=reg, objective=fit.objective)
        for reg, fit in zip(regs, fits)
    )
    return union_all([create_local_df(spark, [], schema), *models])


def wide_sharded_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ridge models over ten contiguous shards of the wide dataset, treating missing weights as 0."""
    # Weak regularization on rare features is ill-conditioned; a longer correction history halves the iterations.
    n_shards = 10
    settings = SearchSettings(tol=1e-6, corrections=100)
    with cached(inputs.load_sparse_lines(spark, data_dir)) as df:
        weights = fit_sparse_shards(
            shard_by_order(df, n_shards, ["line_id"]), Objective(l2=1.0), settings
        )
        return checkpoint(average_sparse_models(weights, n_shards))


def quasi_newton_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective at each of up to 20 quasi-Newton iterations on the LIBSVM training lines."""
    train = inputs.load_sparse_lines(spark, data_dir, "libsvm_pair_lines").filter(
        "dataset = 'train'"
    )
    fits = fit_sparse(
        train,
        [Objective(l2=1.0, mean_loss=True)],
        SearchSettings(max_iter=20, tol=1e-4),
    )
    if not fits:
        return create_local_df(spark, [], "iteration int, objective double")
    return publish_fit(fits[0], "l2", new_run_dir(spark, "quasi_newton"))[
        "history"
    ].read()


def libsvm_train_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save ridge and lasso models on the LIBSVM training lines, then reload them to score the test lines."""
    schema = "penalty string, line_id bigint, label double, probability double"
    run_dir = new_run_dir(spark, "libsvm_scoring")
    lines = load(spark, data_dir, "libsvm_pair_lines")
    train, test = (
        ensure_min_partitions(lines.filter(col("dataset") == name))
        for name in ("train", "test")
    )
    if not train_from_libsvm_lines(train, f"{run_dir}/trained", {"l2": 1.0, "l1": 0.1}):
        return create_local_df(spark, [], schema)
    return _with_literal_columns(
        score_libsvm(test, f"{run_dir}/trained", f"{run_dir}/scored"), schema
    )
