"""Jobs that train and evaluate a single logistic model on LIBSVM files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shardfit.functions.vectors import INTERCEPT_INDEX
from shardfit.kernels.quasi_newton import SearchSettings
from shardfit.operators import metrics
from shardfit.operators.objectives import Objective, SparseFit
from shardfit.operators.profiles import profile_sparse_rows
from shardfit.operators.sampling import DEFAULT_SEED, TEST, TRAIN, split
from shardfit.operators.sparse import fit_sparse, score_with_weights
from shardfit.runtime import cached, run_concurrently, create_local_df
from shardfit.sources import libsvm
from shardfit.sources.tables import Table, publish_tables
from shardfit.sources.text import (
    get_accepted_lines,
    cache_parsed,
    with_sampling_key,
    read_lines,
)

log = logging.getLogger(__name__)

# The random split affects the weights far more than this tolerance does.
LASSO_SEARCH = SearchSettings(tol=1e-5)


class SparseRun(NamedTuple):
    """A fit, its test metrics and, if the job did a train/test split, the rows tagged with their ``side``."""

    fit: SparseFit
    test: Row
    sides: DataFrame | None = None


def publish_fit(fit: SparseFit, penalty: str, output_dir: str) -> dict[str, Table]:
    """Publish a fit's ``coefficients``, its ``intercept`` with convergence status, and its loss ``history``."""
    is_intercept = col("feature_index") == INTERCEPT_INDEX
    intercept = fit.weights.filter(is_intercept).agg(F.max("weight").alias("intercept"))
    metadata_cols = {
        "penalty": lit(penalty),
        "n_iter": lit(fit.n_iter),
        "converged": lit(fit.converged),
    }
    return publish_tables(
        output_dir,
        coefficients=fit.weights.filter(~is_intercept).withColumnRenamed(
            "weight", "coef"
        ),
        intercept=intercept.withColumns(metadata_cols),
        history=create_local_df(
            fit.weights.sparkSession,
            enumerate(fit.history),
            "iteration int, objective double",
        ),
    )


def _evaluate_and_publish(
    fit: SparseFit,
    penalty: str,
    test_df: DataFrame,
    output_dir: str,
    **metadata: int | bool,
) -> Row:
    def publish_metrics() -> Row:
        extra_cols = {
            "n_train": lit(fit.n_rows).cast("long"),
            **{name: lit(value) for name, value in metadata.items()},
        }
        with cached(
            score_with_weights(test_df.select(*libsvm.SPARSE_COLUMNS), fit.weights)
        ) as scores:
            metrics_df = metrics.evaluate(scores).withColumnRenamed("n_rows", "n_test")
            return (
                publish_tables(output_dir, metrics=metrics_df.withColumns(extra_cols))[
                    "metrics"
                ]
                .read()
                .first()
            )

    return run_concurrently(
        test_df.sparkSession,
        publish_metrics,
        lambda: publish_fit(fit, penalty, output_dir),
    )[0]


def _use_last_weight_as_intercept(fit: SparseFit, last_index: int) -> SparseFit:
    return replace(
        fit, weights=fit.weights.replace(last_index, INTERCEPT_INDEX, "feature_index")
    )


def train_from_libsvm_lines(
    lines: DataFrame,
    output_dir: str,
    penalty_weights: Mapping[str, float],
    settings: SearchSettings = SearchSettings(),
) -> dict[str, SparseFit]:
    """Fit one mean-loss model per entry of ``penalty_weights`` on lines whose last feature is the bias.

    The fits share their passes over the data. Publishes ``quarantine``, and the tables of :func:`publish_fit`
    in a directory named after each penalty. Returns an empty dict if the lines have no feature entries.
    """
    objectives = [
        Objective.of(penalty, weight, mean_loss=True)
        for penalty, weight in penalty_weights.items()
    ]
    with cache_parsed(libsvm.parse_libsvm(lines)) as parsed_df:
        publish_tables(output_dir, quarantine=libsvm.rejected(parsed_df))
        if not (last_index := profile_sparse_rows(parsed_df).first().n_features):
            return {}
        fits = dict(
            zip(
                penalty_weights,
                fit_sparse(get_accepted_lines(parsed_df), objectives, settings),
            )
        )
    for penalty, fit in fits.items():
        publish_fit(
            _use_last_weight_as_intercept(fit, last_index),
            penalty,
            f"{output_dir}/{penalty}",
        )
    return fits


def train_ridge_from_libsvm(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    weight: float = 1.0,
    settings: SearchSettings = SearchSettings(),
) -> SparseRun | None:
    """Fit ridge on the mean loss of training files whose last column is the bias, and evaluate the fit.

    The weight at the highest training feature index is used as the intercept; ``metrics`` reports whether
    that column really is a constant 1. Also publishes ``quarantine`` and the tables of :func:`publish_fit`.
    Returns None if the training files have no feature entries.
    """
    with (
        cache_parsed(libsvm.parse_libsvm(read_lines(spark, train_path))) as train_df,
        cache_parsed(libsvm.parse_libsvm(read_lines(spark, test_path))) as test_df,
    ):
        fits, profile, _ = run_concurrently(
            spark,
            lambda: fit_sparse(
                get_accepted_lines(train_df),
                [Objective(l2=weight, mean_loss=True)],
                settings,
            ),
            lambda: profile_sparse_rows(train_df)
            .select("n_features", "last_is_bias")
            .first(),
            lambda: publish_tables(
                output_dir, quarantine=libsvm.rejected(train_df.unionByName(test_df))
            ),
        )
        if not profile.n_features:
            return None
        if not profile.last_is_bias:
            log.warning(
                "column %d of %s is used as the bias but is not always 1",
                profile.n_features,
                train_path,
            )
        (fit,) = fits
        model = _use_last_weight_as_intercept(fit, profile.n_features)
        return SparseRun(
            fit,
            _evaluate_and_publish(
                model, "l2", get_accepted_lines(test_df), output_dir, **profile.asDict()
            ),
        )


def train_lasso_from_libsvm(
    spark: SparkSession,
    path: str,
    output_dir: str,
    weight: float = 0.1,
    seed: int = DEFAULT_SEED,
    train_fraction: float = 0.6,
    settings: SearchSettings = LASSO_SEARCH,
) -> SparseRun | None:
    """Randomly split LIBSVM files, fit the lasso with a penalised intercept on the mean loss, and evaluate it.

    Publishes ``quarantine``, the train/test split as ``sides``, ``metrics`` and the tables of :func:`publish_fit`.
    Returns None if the training split is empty.
    """
    split_table = Table(spark, f"{output_dir}/sides", partition_by=["side"])
    with cache_parsed(libsvm.parse_libsvm(read_lines(spark, path))) as parsed_df:
        split_df = split(
            with_sampling_key(get_accepted_lines(parsed_df)),
            "line_key",
            train_fraction,
            seed,
        )
        rejected_df = libsvm.rejected(parsed_df)
        run_concurrently(
            spark,
            lambda: split_table.replace(split_df),
            lambda: publish_tables(output_dir, quarantine=rejected_df),
        )
    saved_df = split_table.read()
    objective = Objective(l1=weight, intercept="penalized", mean_loss=True)
    fits = fit_sparse(saved_df.filter(col("side") == TRAIN), [objective], settings)
    if not fits:
        return None
    return SparseRun(
        fits[0],
        _evaluate_and_publish(
            fits[0], "l1", saved_df.filter(col("side") == TEST), output_dir
        ),
        saved_df,
    )
