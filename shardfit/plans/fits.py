"""Queries that fit dense logistic models on a full table and report solver convergence history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from shardfit.jobs.descent import train_gradient_descent
from shardfit.jobs.serving import (
    build_fit_report,
    score_with_saved_model,
    train_and_save,
)
from shardfit.kernels.quasi_newton import SearchSettings
from shardfit.operators import chains, logistic, selection
from shardfit.operators.descent import DescentSettings
from shardfit.operators.models import to_long_format
from shardfit.operators.objectives import Fit, Objective
from shardfit.operators.scoring import mean_losses
from shardfit.operators.sparse import fit_quasi_newton
from shardfit.plans import inputs
from shardfit.runtime import create_local_df, new_run_dir
from shardfit.sources.catalog import N_FEATURES, load
from shardfit.sources.tables import publish_tables


def _coefficients_to_df(spark: SparkSession, fit: Fit) -> DataFrame:
    publish_tables(new_run_dir(spark, "fit"), report=build_fit_report(spark, fit))
    records = [(j, coef, fit.objective, fit.n_rows) for j, coef in enumerate(fit.coef)]
    return create_local_df(
        spark, records, "feature_idx int, coef double, objective double, n_rows bigint"
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on all valid examples. Iterations and convergence are published as ``report``."""
    return _coefficients_to_df(
        spark, logistic.fit_ridge(inputs.examples(spark, data_dir), N_FEATURES)
    )


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso model on all valid examples. Iterations and convergence are published as ``report``."""
    return _coefficients_to_df(
        spark, logistic.fit_lasso(inputs.examples(spark, data_dir), N_FEATURES)
    )


def admm_lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso model on all valid examples using ADMM with default tolerances, and publish a ``report``."""
    return _coefficients_to_df(
        spark, chains.fit_lasso_admm(inputs.examples(spark, data_dir), N_FEATURES)[0]
    )


def quasi_newton_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mean-loss ridge (L2 = 1) and lasso (L1 = 0.1) models using L-BFGS, with a penalised intercept at index 0."""
    penalties = {"l2": 1.0, "l1": 0.1}
    objectives = [
        Objective.of(*penalty, intercept="penalized", mean_loss=True)
        for penalty in penalties.items()
    ]
    fits = fit_quasi_newton(
        inputs.examples(spark, data_dir),
        N_FEATURES,
        objectives,
        SearchSettings(tol=1e-7),
    )
    records = [
        (name, *row, fit.objective)
        for name, fit in zip(penalties, fits)
        for row in fit.weights.collect()
    ]
    return create_local_df(
        spark,
        records,
        "penalty string, feature_index int, weight double, objective double",
    )


def plain_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpenalised coefficients and standard errors, or nulls if there is no unique finite solution."""
    fit, std_errors = logistic.fit_unpenalized(
        inputs.examples(spark, data_dir), N_FEATURES
    )
    estimates = (
        zip(fit.coef, std_errors) if fit.converged else [(None, None)] * N_FEATURES
    )
    records = [(j, *estimate, fit.converged) for j, estimate in enumerate(estimates)]
    return create_local_df(
        spark,
        records,
        "feature_idx int, coef double, std_error double, converged boolean",
    )


def ridge_refit_toward_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each live dense model on all valid examples, regularised towards its stored weights with strength 1000."""
    live_models = inputs.load_dense_models(spark, data_dir, live_only=True)
    refits = logistic.refit_models(
        inputs.examples(spark, data_dir), live_models, N_FEATURES, weight=1000.0
    )
    return to_long_format(refits, "weights", "refitted").selectExpr(
        "model_id", "feature_idx", "weights AS prior_coef", "refitted AS coef"
    )


def intercept_modes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mean-loss ridge models with a penalised, unpenalised and no intercept. The intercept is the last coefficient."""
    modes = ("penalized", "free", "none")
    objectives = [Objective(l2=1.0, intercept=mode, mean_loss=True) for mode in modes]
    fits = logistic.fit_objectives(
        inputs.examples(spark, data_dir), N_FEATURES, objectives
    )
    records = [
        (mode, j, coef, fit.objective)
        for mode, fit in zip(modes, fits)
        if fit.n_rows and (fit.converged or mode != "free")
        for j, coef in enumerate([*fit.coef, fit.intercept or 0.0])
    ]
    return create_local_df(
        spark,
        records,
        "intercept_mode string, feature_idx int, coef double, objective double",
    )


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso models on the training examples at five penalties and report each one's held-out loss."""
    train_df, test_df = inputs.load_train_test(spark, data_dir)
    path = selection.lasso_path(train_df, N_FEATURES, (0.1, 0.03, 0.01, 0.003, 0.001))
    losses = mean_losses(test_df, [fit.coef for fit in path.values()], N_FEATURES)
    records = [
        (reg, j, coef, fit.objective, loss)
        for (reg, fit), loss in zip(path.items(), losses)
        if fit.n_rows
        for j, coef in enumerate(fit.coef)
    ]
    return create_local_df(
        spark,
        records,
        "reg double, feature_idx int, coef double, objective double, test_loss double",
    )


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of four ridge penalties. Folds are assigned by ID, so duplicates share a fold."""
    df, n_folds = inputs.examples(spark, data_dir), 5
    fold = pmod("example_id", lit(n_folds))
    losses, n_rows = selection.cross_validate_ridge(
        df, N_FEATURES, fold, n_folds, (1, 10, 100, 1000)
    )
    best_weight = min(
        losses, key=lambda weight: (losses[weight], -weight), default=None
    )
    records = [
        (weight, loss, n_rows, weight == best_weight) for weight, loss in losses.items()
    ]
    return create_local_df(
        spark,
        records,
        "penalty_weight int, cv_loss double, n_rows bigint, is_best boolean",
    )


def monthly_chained_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monthly models, each regularised towards the previous one (strength 1000), and report the previous model's loss that month."""
    dated_df = inputs.examples(spark, data_dir).filter("observed_at IS NOT NULL")
    month = expr("12 * year(observed_at) + month(observed_at) - 1")
    monthly_fits = chains.refit_by_period(dated_df, N_FEATURES, month, weight=1000.0)
    fits_df = create_local_df(
        spark,
        monthly_fits,
        "month int, coef array<double>, n_rows bigint, prior_loss double",
    )
    month_start = "add_months(make_date(0, 1, 1), month) AS month_start"
    return to_long_format(fits_df).selectExpr(
        month_start, "feature_idx", "coef", "n_rows", "prior_loss"
    )


def gradient_descent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full-batch gradient descent on the mean-loss ridge objective and return the final coefficients."""
    run = train_gradient_descent(
        load(spark, data_dir, "examples"), N_FEATURES, new_run_dir(spark, "descent")
    )
    return to_long_format(run.model).select("feature_idx", "coef", "n_iter", "n_rows")


def minibatch_descent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run mini-batch gradient descent on a new 10% sample per step and return the final coefficients and full-data objective."""
    run_dir = new_run_dir(spark, "minibatch_descent")
    settings = DescentSettings(fraction=0.1)
    run = train_gradient_descent(
        load(spark, data_dir, "examples"), N_FEATURES, run_dir, settings
    )
    return to_long_format(run.model).select(
        "feature_idx", "coef", "n_iter", "objective"
    )


def gradient_descent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective before each descent step, for a run that is stopped after its first step and resumed."""
    df = load(spark, data_dir, "examples")
    run_dir = new_run_dir(spark, "resumed_descent")
    train_gradient_descent(df, N_FEATURES, run_dir, stop_after=1)
    return train_gradient_descent(df, N_FEATURES, run_dir).history.select(
        "iteration", "objective"
    )


def newton_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective and step length for each full Newton step of the ridge fit."""
    trace = logistic.trace_newton(inputs.examples(spark, data_dir), N_FEATURES)
    return create_local_df(
        spark, trace, "iteration int, objective double, step_length double"
    )


def admm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso objective at every tenth ADMM iteration."""
    _, trace = chains.fit_lasso_admm(inputs.examples(spark, data_dir), N_FEATURES)
    return create_local_df(spark, trace, "iteration int, objective double")


def train_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score the held-out examples using only the saved model."""
    df = load(spark, data_dir, "examples")
    run_dir = new_run_dir(spark, "train_and_score")
    train_and_save(df.filter("NOT holdout"), N_FEATURES, f"{run_dir}/models")
    test_df = df.filter("holdout").select("example_id", "features")
    predictions = score_with_saved_model(
        test_df, N_FEATURES, f"{run_dir}/models", f"{run_dir}/predictions"
    )
    return predictions.select("example_id", "probability")
