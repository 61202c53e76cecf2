"""Queries that fit one model per shard, average the models and measure the effect on model quality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shardfit.jobs.serving import score_csv
from shardfit.jobs.sharded import (
    select_and_refit,
    train_sharded,
    train_sharded_by_newton,
    train_sharded_from_csv,
    train_sharded_from_lines,
    train_sharded_resumably,
)
from shardfit.jobs.studies import compare_solvers, holdout_study
from shardfit.kernels.newton import Stopping
from shardfit.operators.models import to_long_format
from shardfit.operators.objectives import PENALTIES
from shardfit.operators.scoring import mean_losses
from shardfit.operators.sharded import (
    average_and_correct,
    average_by_shard_count,
    fit_sharded,
)
from shardfit.operators.sharding import shard_by_order
from shardfit.operators.validation import assemble, majority_label, filter_valid_rows
from shardfit.plans import inputs
from shardfit.runtime import (
    cached,
    run_concurrently,
    create_local_df,
    new_run_dir,
    ensure_min_partitions,
)
from shardfit.sources.catalog import DESIGN_COLUMNS, N_FEATURES, load
from shardfit.sources.csv import parse_csv
from shardfit.sources.text import get_accepted_lines

N_SHARDS = 10


def csv_sharded_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ridge and lasso models over ten shuffled shards of the CSV files, and report test accuracy and AUC."""
    run_dir = new_run_dir(spark, "sharded_csv")
    paths = inputs.write_train_test_files(
        load(spark, data_dir, "csv_lines"), f"{run_dir}/files"
    )
    metrics = train_sharded_from_csv(
        spark, *paths, run_dir, N_SHARDS, n_features=N_FEATURES
    )
    return to_long_format(metrics).select(
        "penalty", "feature_idx", "coef", "n_train", "n_test", "accuracy", "auc"
    )


def three_model_holdout_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout results for sharded ridge and lasso on the CSV files and full-data ridge on the LIBSVM files."""
    run_dir = new_run_dir(spark, "holdout_study")
    csv_paths, libsvm_paths = run_concurrently(
        spark,
        lambda: inputs.write_train_test_files(
            load(spark, data_dir, "csv_lines"), f"{run_dir}/csv"
        ),
        lambda: inputs.write_train_test_files(
            load(spark, data_dir, "libsvm_pair_lines"), f"{run_dir}/libsvm"
        ),
    )
    return holdout_study(
        spark, csv_paths, libsvm_paths, run_dir, N_SHARDS, n_features=N_FEATURES
    )


def _fit_majority_label_average(
    spark: SparkSession, data_dir: str, penalty: str
) -> DataFrame:
    n_features, n_shards = len(DESIGN_COLUMNS), 4
    labeled_df = assemble(
        load(spark, data_dir, "design_rows"),
        majority_label(DESIGN_COLUMNS),
        DESIGN_COLUMNS,
    )
    sharded_df = shard_by_order(
        filter_valid_rows(labeled_df, n_features), n_shards, ["row_id"]
    )
    models = train_sharded(
        sharded_df, n_features, n_shards, new_run_dir(spark, "majority"), [penalty]
    )["models"]
    return to_long_format(models.read()).select("feature_idx", "coef", "n_rows")


def majority_sharded_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ridge models over four contiguous shards of the design rows, labeled by majority feature sign."""
    return _fit_majority_label_average(spark, data_dir, "l2")


def majority_sharded_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average lasso models over four contiguous shards of the design rows, labeled by majority feature sign."""
    return _fit_majority_label_average(spark, data_dir, "l1")


def random_sharded_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ridge and lasso models over 64 random shards keyed by example ID, with nonzero counts per feature."""
    models = fit_sharded(
        inputs.examples(spark, data_dir), N_FEATURES, 64, "example_id", PENALTIES
    )
    return to_long_format(models, "coef", "n_nonzero").select(
        "penalty", "feature_idx", "coef", "n_shards", "n_nonzero"
    )


def sharded_fit_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a sharded fit of the CSV training lines halfway, resume it and return the saved shard models."""
    run_dir = new_run_dir(spark, "resumed_shards")
    lines = ensure_min_partitions(
        load(spark, data_dir, "csv_lines")
        .filter("dataset = 'train'")
        .select("line_id", "line_text")
    )
    with cached(get_accepted_lines(parse_csv(lines, N_FEATURES))) as train_df:
        train_sharded_resumably(
            train_df,
            N_FEATURES,
            ["line_id"],
            run_dir,
            N_SHARDS,
            stop_after=N_SHARDS // 2,
        )
    shard_models = train_sharded_resumably(
        train_df, N_FEATURES, ["line_id"], run_dir, N_SHARDS
    )
    return to_long_format(shard_models).select(
        "penalty", "shard", "feature_idx", "coef", "n_rows"
    )


def sharded_newton_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge coefficients averaged over ten shards, before and after one Newton step on all valid examples."""
    examples_df = inputs.examples(spark, data_dir).select(
        "example_id", "label", "features"
    )
    averaged_and_corrected = average_and_correct(
        shard_by_order(examples_df, N_SHARDS, ["example_id"]), N_FEATURES, N_SHARDS
    )
    records = (
        zip(range(N_FEATURES), *averaged_and_corrected)
        if averaged_and_corrected
        else []
    )
    return create_local_df(
        spark, records, "feature_idx int, averaged_coef double, corrected_coef double"
    )


def shard_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test loss and distance from the full-data ridge model when averaging over 1, 4, 10 and 100 shards."""
    train_df, test_df = inputs.load_train_test(spark, data_dir)
    projected_df = train_df.select("example_id", "label", "features")
    models = average_by_shard_count(
        projected_df, N_FEATURES, (1, 4, 10, 100), ["example_id"]
    )
    losses = mean_losses(test_df, list(models.values()), N_FEATURES)
    records = [
        (n_shards, math.dist(coef, models[1]), loss)
        for (n_shards, coef), loss in zip(models.items(), losses)
    ]
    return create_local_df(
        spark, records, "n_shards int, distance double, test_loss double"
    )


def solver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout accuracy and AUC of full-data, sharded and mean-loss models trained on the same examples."""
    train_df, test_df = inputs.load_train_test(spark, data_dir)
    projected_df = train_df.select("example_id", "label", "features")
    return compare_solvers(
        projected_df,
        test_df,
        N_FEATURES,
        ["example_id"],
        new_run_dir(spark, "solvers"),
        N_SHARDS,
    )


def sharded_train_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save sharded ridge and lasso models on the CSV training lines, then reload them to score test lines."""
    run_dir = new_run_dir(spark, "sharded_scoring")
    lines = load(spark, data_dir, "csv_lines")
    train_df, test_df = (
        ensure_min_partitions(lines.filter(col("dataset") == dataset))
        for dataset in ("train", "test")
    )
    train_sharded_from_lines(
        train_df, N_FEATURES, ["line_id"], f"{run_dir}/trained", N_SHARDS
    )
    predictions = score_csv(test_df, f"{run_dir}/trained", f"{run_dir}/scored")
    return predictions.select(
        "penalty", "line_id", "margin", "probability", "prediction"
    )


def sharded_fit_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ridge models over ten shards under three stopping criteria, counting converged shards and iterations."""
    stopping_criteria = {
        "default": Stopping(),
        "loose": Stopping(100, 1e-3, 1e-3),
        "short": Stopping(max_iter=3),
    }
    examples_df = inputs.examples(spark, data_dir)
    run_dir = new_run_dir(spark, "shard_convergence")
    tables = train_sharded_by_newton(
        examples_df, N_FEATURES, ["example_id"], run_dir, stopping_criteria, N_SHARDS
    )
    agg_exprs = expr("int(count_if(converged)) AS n_converged"), expr(
        "int(sum(n_iter)) AS total_iter"
    )
    models = (
        tables["models"]
        .read()
        .join(
            tables["shard_models"].read().groupBy("setting").agg(*agg_exprs), "setting"
        )
    )
    return to_long_format(models).select(
        "setting", "feature_idx", "coef", "n_converged", "total_iter"
    )


def sharded_select_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by majority vote of ten lasso shards; return the votes, the ridge refit and its metrics."""
    train_df, test_df = inputs.load_train_test(spark, data_dir)
    selection_df = select_and_refit(
        train_df,
        test_df,
        N_FEATURES,
        ["example_id"],
        new_run_dir(spark, "selection"),
        N_SHARDS,
    )
    return selection_df.drop("is_selected")
