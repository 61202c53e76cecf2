"""Queries that apply and fit Gaussian mixtures to the sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardfit.jobs.mixture import (
    assign_mixture_components,
    train_mixture,
    train_mixture_by_group,
)
from shardfit.operators import mixture_fits, mixtures
from shardfit.operators.mixture_fits import explode_components
from shardfit.plans import inputs
from shardfit.runtime import new_run_dir
from shardfit.sources.catalog import load

_COMPONENT_COLUMNS = ("component", "weight", "mean", "stddev")


def mixture_start_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial parameters of each sensor's three-component mixture."""
    readings_df = inputs.readings(spark, data_dir).filter("sensor_id IS NOT NULL")
    return explode_components(
        mixtures.initialize_mixtures(readings_df, "reading", ["sensor_id"])
    )


def mixture_responsibilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each finite reading's posterior probability for every component of each live mixture."""
    live_mixtures = inputs.mixtures(spark, data_dir, live_only=True)
    responsibilities_df = mixtures.responsibilities(
        inputs.readings(spark, data_dir), "reading", live_mixtures
    )
    return responsibilities_df.select("reading_id", "mixture_id", "component", "gamma")


def mixture_em_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one EM step per stored mixture on all finite readings; return sufficient statistics and new parameters."""
    return mixtures.em_step(
        inputs.readings(spark, data_dir), "reading", inputs.mixtures(spark, data_dir)
    )


def mixture_likelihood_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored mixture's mean log-likelihood per sensor, and flag the best mixture for each sensor."""
    stored_mixtures = inputs.mixtures(spark, data_dir)
    return mixtures.mean_log_likelihoods(
        inputs.readings(spark, data_dir), "reading", stored_mixtures, ["sensor_id"]
    )


def mixture_em_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component mixture with EM to the readings rounded to four decimal places."""
    run = train_mixture(
        load(spark, data_dir, "readings"), "reading", new_run_dir(spark, "mixture")
    )
    return explode_components(run.mixture).select(
        *_COMPONENT_COLUMNS, "n_iter", "n_values"
    )


def mixture_em_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the fit from :func:`mixture_em_fit` after one iteration, resume it and return every checkpointed state."""
    readings_df = load(spark, data_dir, "readings")
    run_dir = new_run_dir(spark, "resumed_mixture")
    train_mixture(readings_df, "reading", run_dir, stop_after=1)
    return explode_components(
        train_mixture(readings_df, "reading", run_dir).states
    ).select("iteration", *_COMPONENT_COLUMNS)


def mixture_fit_and_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture as in :func:`mixture_em_fit` and assign each finite reading to its most probable component."""
    readings_df = load(spark, data_dir, "readings").select("reading_id", "reading")
    run_dir = new_run_dir(spark, "labelling")
    run = train_mixture(readings_df, "reading", run_dir)
    return assign_mixture_components(readings_df, "reading", run.mixture, run_dir).drop(
        "reading"
    )


def mixture_fit_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component mixture to each sensor's unrounded readings."""
    readings_df = load(spark, data_dir, "readings").filter("sensor_id IS NOT NULL")
    fits = train_mixture_by_group(
        readings_df, "reading", ["sensor_id"], new_run_dir(spark, "sensor_mixtures")
    )
    return explode_components(fits).select("sensor_id", *_COMPONENT_COLUMNS, "n_iter")


def mixture_fit_from_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run EM initialized from each stored mixture, and return the fitted parameters and mean log-likelihood."""
    fits = mixture_fits.fit_from_starts(
        inputs.readings(spark, data_dir), "reading", inputs.mixtures(spark, data_dir)
    )
    return explode_components(fits).select(
        "mixture_id", *_COMPONENT_COLUMNS, "n_iter", "mean_log_density"
    )


def mixture_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component mixture to a sketch of the readings, matching the exact fit's likelihood within 0.001."""
    fit = mixture_fits.fit_mixture_approx(inputs.readings(spark, data_dir), "reading")
    return explode_components(fit).select(*_COMPONENT_COLUMNS, "n_values")


def mixture_component_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mixtures of one to six components, each with many random restarts, and return the one with the lowest BIC."""
    best_fit = mixture_fits.search_component_counts(
        inputs.readings(spark, data_dir), "reading"
    ).filter("is_best")
    return explode_components(best_fit).select(
        "n_components",
        *_COMPONENT_COLUMNS,
        "n_values",
        "mean_log_density",
        "bic",
        "converged",
    )
