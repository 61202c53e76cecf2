"""Jobs that fit Gaussian mixtures to a column of measurements."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from shardfit.jobs.progress import CheckpointTable, batch_for_checkpoint
from shardfit.kernels.mixture import EmSettings, Start
from shardfit.operators.em import EmState, PartitionedSample, iterate_em
from shardfit.operators.mixture_fits import (
    FIT_RESULT_SCHEMA,
    mixture_to_components,
    fit_mixture_by_group,
    components_to_mixture,
)
from shardfit.operators.mixtures import COMPONENTS_SCHEMA, assign
from shardfit.operators.validation import filter_finite_values
from shardfit.runtime import create_local_df
from shardfit.sources.tables import publish_tables

log = logging.getLogger(__name__)

DEFAULT_DIGITS = 4

_STATES_SCHEMA = f"iteration int, {COMPONENTS_SCHEMA}, converged boolean"
_MIXTURE_SCHEMA = f"{FIT_RESULT_SCHEMA}, n_skipped bigint"


class MixtureRun(NamedTuple):
    """The checkpointed EM states and the fitted mixture, which is empty until training finishes."""

    states: DataFrame
    mixture: DataFrame


def train_mixture(
    df: DataFrame,
    column: str,
    output_dir: str,
    init: Start = Start(),
    settings: EmSettings = EmSettings(),
    digits: int | None = DEFAULT_DIGITS,
    stop_after: int | None = None,
) -> MixtureRun:
    """Fit a mixture to the finite values, rounded to ``digits``, resuming from any checkpoint in ``output_dir``.

    The initial state and every iteration are appended to ``states`` during training. ``mixture``
    is published on completion, with the number of skipped rows; subsequent calls are no-ops.
    Each call runs at most ``stop_after`` iterations.
    """
    spark = df.sparkSession
    run_config = (column, init, settings, digits)
    checkpoints = CheckpointTable(
        spark, f"{output_dir}/states", _STATES_SCHEMA, run_config
    )
    result_table = CheckpointTable(
        spark, f"{output_dir}/mixture", _MIXTURE_SCHEMA, run_config
    )
    if result_table.last("n_iter") is not None:
        return MixtureRun(checkpoints.read(), result_table.read())

    latest = checkpoints.last("iteration")
    with PartitionedSample(
        filter_finite_values(df, column, digits), column, tally=digits is not None
    ) as sample:
        if not (n_values := sample.count()):
            return MixtureRun(checkpoints.read(), result_table.read())
        if latest is None:
            state = sample.first_state(init, settings)
        else:
            state = EmState(
                latest.iteration,
                components_to_mixture(latest.components),
                converged=latest.converged,
            )
        iter_limit = (
            settings.max_iter
            if stop_after is None
            else min(settings.max_iter, state.iteration + stop_after)
        )
        passes = (
            pass_states
            for (pass_states,) in iterate_em(
                sample, [state], settings._replace(max_iter=iter_limit)
            )
        )
        for states in batch_for_checkpoint(
            chain([[state]] if latest is None else [], passes)
        ):
            records = [
                (s.iteration, mixture_to_components(s.mixture), s.converged)
                for s in states
            ]
            checkpoints.save(create_local_df(spark, records, _STATES_SCHEMA))
            state = states[-1]

    if state.converged or state.iteration >= settings.max_iter:
        n_skipped = df.count() - n_values
        log.info(
            "the mixture used %d values and skipped %d; converged=%s",
            n_values,
            n_skipped,
            state.converged,
        )
        record = (
            mixture_to_components(state.mixture),
            n_values,
            state.iteration,
            state.converged,
            n_skipped,
        )
        result_table.save(create_local_df(spark, [record], _MIXTURE_SCHEMA))
    return MixtureRun(checkpoints.read(), result_table.read())


def assign_mixture_components(
    df: DataFrame,
    column: str,
    mixture_df: DataFrame,
    output_dir: str,
    digits: int | None = DEFAULT_DIGITS,
) -> DataFrame:
    """Add the most probable ``component`` and its ``gamma`` to rows with a finite value, and publish ``labelled``."""
    labelled_df = assign(
        filter_finite_values(df, column, digits),
        column,
        mixture_df.select("components"),
    )
    return publish_tables(output_dir, labelled=labelled_df)["labelled"].read()


def train_mixture_by_group(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    output_dir: str,
    init: Start = Start(),
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Fit one mixture per group and publish the results as ``mixtures``.

    Fits that did not converge or hit the standard deviation floor are also listed in ``doubtful``.
    """
    fits_df = fit_mixture_by_group(
        filter_finite_values(df, column), column, group_cols, init, settings
    )
    mixtures_df = publish_tables(output_dir, mixtures=fits_df)["mixtures"].read()
    publish_tables(
        output_dir,
        doubtful=mixtures_df.filter("at_floor OR NOT converged").drop("components"),
    )
    return mixtures_df
