"""Resumable gradient descent training job."""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shardfit.jobs.progress import CheckpointTable, batch_for_checkpoint
from shardfit.operators.descent import (
    DescentRows,
    DescentSettings,
    DescentState,
    descend,
    compute_full_objective,
)
from shardfit.operators.validation import filter_valid_rows
from shardfit.runtime import run_concurrently, create_local_df
from shardfit.sources.tables import publish_tables

log = logging.getLogger(__name__)

_HISTORY = "iteration int, weights array<double>, objective double, batch_size bigint, converged boolean"
_MODEL = "coef array<double>, n_iter int, converged boolean, objective double, n_rows bigint, n_skipped bigint"


class GradientDescentRun(NamedTuple):
    """The checkpointed step history and the final model, which is empty until training finishes."""

    history: DataFrame
    model: DataFrame


def train_gradient_descent(
    rows: DataFrame,
    width: int,
    output_dir: str,
    settings: DescentSettings = DescentSettings(),
    stop_after: int | None = None,
) -> GradientDescentRun:
    """Run gradient descent on the valid rows, from zero weights or the latest checkpoint in ``output_dir``.

    Each step's weights, batch size and objective are appended to ``history`` during training.
    ``model`` is published on completion, with its objective over all valid rows and the number of
    skipped rows. Each call runs at most ``stop_after`` steps.
    """
    spark = rows.sparkSession
    checkpoints = CheckpointTable(
        spark, f"{output_dir}/history", _HISTORY, (width, settings)
    )
    state = DescentState(0, np.zeros(width))
    if (latest := checkpoints.last("iteration")) is not None:
        state = DescentState(
            latest.iteration, np.array(latest.weights), converged=latest.converged
        )
    iter_limit = (
        settings.max_iter
        if stop_after is None
        else min(settings.max_iter, state.iteration + stop_after)
    )

    with DescentRows(filter_valid_rows(rows, width), width, settings) as loss:
        for steps in batch_for_checkpoint(
            descend(loss, replace(settings, max_iter=iter_limit), state)
        ):
            state = steps[-1]
            checkpoints.save(
                create_local_df(
                    spark, [step[:5] for step in steps if step.batch_size], _HISTORY
                )
            )
        if not state.converged and state.iteration == iter_limit < settings.max_iter:
            return GradientDescentRun(
                checkpoints.read(), create_local_df(spark, [], _MODEL)
            )
        (n_valid, objective), n_total = run_concurrently(
            spark,
            lambda: compute_full_objective(loss, state.weights, settings),
            rows.count,
        )

    log.info("descent used %d rows and skipped %d", n_valid, n_total - n_valid)
    records = (
        [
            (
                state.weights,
                state.iteration,
                state.converged,
                objective,
                n_valid,
                n_total - n_valid,
            )
        ]
        if n_valid
        else []
    )
    return GradientDescentRun(
        checkpoints.read(),
        publish_tables(output_dir, model=create_local_df(spark, records, _MODEL))[
            "model"
        ].read(),
    )
