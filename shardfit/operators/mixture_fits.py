"""Fit one-dimensional Gaussian mixtures to a column of finite values."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, arrays_zip, col, posexplode

from shardfit.kernels.mixture import (
    EmSettings,
    Start,
    sketch_sample,
    fit_group_mixtures,
    compute_group_moments,
    compute_sufficient_stats,
)
from shardfit.operators.blocks import vectors
from shardfit.operators.em import EmState, PartitionedSample, run_em
from shardfit.operators.groups import fit_groups
from shardfit.operators.joins import ModelBatch, map_model_batches
from shardfit.operators.mixtures import COMPONENTS_SCHEMA
from shardfit.runtime import create_local_df

log = logging.getLogger(__name__)

FIT_RESULT_SCHEMA = (
    f"{COMPONENTS_SCHEMA}, n_values bigint, n_iter int, converged boolean"
)
# Maximum number of values in a group that is fitted within a single task.
TASK_VALUES = 2**15


def mixture_to_components(mixture: np.ndarray) -> list[tuple]:
    """Convert a mixture array to a ``components`` column value."""
    return list(map(tuple, mixture.T.tolist()))


def components_to_mixture(components: Sequence) -> np.ndarray:
    """Convert components with named fields to a mixture array; the inverse of :func:`mixture_to_components`."""
    return np.array(
        [
            [component[name] for component in components]
            for name in ("weight", "mean", "stddev")
        ],
        float,
    )


def explode_components(fits_df: DataFrame) -> DataFrame:
    """Return one row per mixture and 1-based ``component``, with its ``weight, mean, stddev``."""
    passthrough_cols = [name for name in fits_df.columns if name != "components"]
    exploded_df = fits_df.select(
        *passthrough_cols, posexplode("components").alias("slot", "parameters")
    )
    return exploded_df.select(
        *passthrough_cols, (col("slot") + 1).alias("component"), "parameters.*"
    )


def _to_fit_record(state: EmState, n_values: int) -> tuple:
    level = logging.INFO if state.converged else logging.WARNING
    log.log(
        level,
        "mixture of %d values: %d iterations, converged=%s",
        n_values,
        state.iteration,
        state.converged,
    )
    return (
        mixture_to_components(state.mixture),
        n_values,
        state.iteration,
        state.converged,
    )


def fit_sketch(
    sketch: np.ndarray, initial_mixture: np.ndarray, settings: EmSettings
) -> tuple[EmState, float]:
    """Run EM on a sketch and return the final state and the sketch's mean log density under it."""
    fitted, n_iter, converged = fit_group_mixtures(
        sketch, np.array([sketch.shape[1]]), initial_mixture[..., None], settings
    )
    state = EmState(int(n_iter[0]), fitted[..., 0], converged=bool(converged[0]))
    return state, float(
        compute_sufficient_stats(sketch, state.mixture)[0][0] / sketch[1].sum()
    )


def fit_mixture(
    df: DataFrame,
    column: str,
    init: Start = Start(),
    settings: EmSettings = EmSettings(),
    tally: bool = False,
) -> DataFrame:
    """Fit a mixture with exact EM from a fixed initialization.

    Returns one row of ``components, n_values, n_iter, converged``, or no rows if there are no values.
    Set ``tally`` for rounded values; see :class:`~shardfit.operators.em.PartitionedSample`.
    """
    with PartitionedSample(df, column, tally=tally) as sample:
        initial_states = [sample.first_state(init, settings)] if sample.count() else []
        records = [
            _to_fit_record(state, sample.count())
            for state in run_em(sample, initial_states, settings)
        ]
    return create_local_df(df.sparkSession, records, FIT_RESULT_SCHEMA)


def fit_mixture_approx(
    df: DataFrame,
    column: str,
    init: Start = Start(),
    settings: EmSettings = EmSettings(),
    max_error: float = 1e-4,
) -> DataFrame:
    """Approximate :func:`fit_mixture` at a cost independent of the iteration count, sorting components by mean.

    EM runs on the sketch, and one more pass computes the result's true mean log density. Falls back
    to the exact fit only if the sketch's estimate is off by more than ``max_error``.
    """
    records = []
    with PartitionedSample(df, column) as sample:
        if sample.count():
            initial_state = sample.first_state(init, settings)
            state, sketch_log_density = fit_sketch(
                sample.sketches[0], initial_state.mixture, settings
            )
            if (
                not abs(
                    sample.mean_log_densities([state.mixture])[0] - sketch_log_density
                )
                <= max_error
            ):
                (state,) = run_em(sample, [initial_state], settings)
            sorted_mixture = state.mixture[
                :, np.argsort(state.mixture[1], kind="stable")
            ]
            records.append(
                _to_fit_record(state._replace(mixture=sorted_mixture), sample.count())
            )
    return create_local_df(df.sparkSession, records, FIT_RESULT_SCHEMA)


def fit_from_starts(
    df: DataFrame,
    column: str,
    mixtures_df: DataFrame,
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Run exact EM from each initial mixture, sharing passes over the data, and add each fit's ``mean_log_density``."""
    key_cols = [name for name in mixtures_df.columns if name != "components"]

    def fit_batch(batch: ModelBatch) -> DataFrame:
        initial_states = [
            EmState(0, components_to_mixture(components))
            for components in batch.values("components")
            if sample.count()
        ]
        states = run_em(sample, initial_states, settings)
        log_densities = sample.mean_log_densities([state.mixture for state in states])
        records = [
            (i, *_to_fit_record(state, sample.count()), log_densities[i])
            for i, state in enumerate(states)
        ]
        fits_df = create_local_df(
            df.sparkSession,
            records,
            f"model_no int, {FIT_RESULT_SCHEMA}, mean_log_density double",
        )
        return fits_df.select(*batch.fields(key_cols), *fits_df.columns[1:])

    with PartitionedSample(df, column) as sample:
        return map_model_batches(mixtures_df, fit_batch)


@dataclass(frozen=True)
class _MixtureFitter:
    start: Start
    settings: EmSettings
    task_rows: int
    max_groups: int = 512
    schema: str = (
        "weight array<double>, mean array<double>, stddev array<double>, n_values bigint, n_iter int, converged boolean"
    )

    def in_task(self, table: pa.Table, group_sizes: np.ndarray) -> Sequence:
        sample = np.stack([table["value"].to_numpy(), np.ones(len(table))])
        if not np.isfinite(sample).all():
            raise ValueError(
                "a mixture is fitted to finite values; validate the rows first"
            )
        _, mean, variance = compute_group_moments(sample, group_sizes)
        initial_mixtures = self.start.mixture(mean, np.sqrt(variance), self.settings)
        fitted, n_iter, converged = fit_group_mixtures(
            sample, group_sizes, initial_mixtures, self.settings
        )
        return *(vectors(field.T) for field in fitted), group_sizes, n_iter, converged

    def in_passes(self, df: DataFrame, n_groups: int) -> Sequence:
        with PartitionedSample(df, "value", col("part"), n_groups) as sample:
            initial_states = [
                sample.first_state(self.start, self.settings, part)
                for part in range(n_groups)
            ]
            n_iter, fitted, parts, converged, _ = zip(
                *run_em(sample, initial_states, self.settings)
            )
        return (
            *map(vectors, np.stack(fitted, axis=1)),
            list(map(sample.count, parts)),
            n_iter,
            converged,
        )


def fit_mixture_by_group(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    init: Start = Start(),
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Fit a separate mixture to each group with exact EM, checking convergence per group.

    ``at_floor`` flags fits in which a component's standard deviation reached ``settings.min_stddev``.
    """
    values_df = df.select(*by, col(column).cast("double").alias("value"))
    return fit_groups(
        values_df, by, _MixtureFitter(init, settings, TASK_VALUES)
    ).select(
        *by,
        arrays_zip("weight", "mean", "stddev").alias("components"),
        "n_values",
        "n_iter",
        "converged",
        (array_min("stddev") <= settings.min_stddev).alias("at_floor"),
    )


def _propose_starts(
    sketch: np.ndarray,
    component_counts: range,
    n_starts: int,
    seed: int,
    settings: EmSettings,
) -> list:
    """Generate random initial mixtures of 1, 2, ... components, each refined to a local optimum on the sketch.

    Every second candidate extends the best smaller mixture with one low-weight component of random
    mean and varying width. This finds rare or broad components that uniformly weighted starts miss.
    """
    sketch_size = sketch.shape[1]
    rng = np.random.default_rng(seed)
    candidates = []
    stddev = np.sqrt(compute_group_moments(sketch, np.array([sketch_size]))[2][0])
    for k in component_counts:
        means = rng.choice(sketch[0], (k, n_starts), p=sketch[1] / sketch[1].sum())
        starts = np.stack(np.broadcast_arrays(1 / k, means, stddev / k))
        if candidates:
            warm_starts = starts[:, :, ::2]
            warm_starts[:, :-1] = max(
                candidates[-n_starts:],
                key=lambda mixture: compute_sufficient_stats(sketch, mixture)[0][0],
            )[..., None]
            warm_starts[0, -1], warm_starts[2, -1] = 0.02, stddev * np.geomspace(
                4, 1 / 16, warm_starts.shape[-1]
            )
        starts[0], starts[2] = starts[0] / starts[0].sum(axis=0), np.maximum(
            starts[2], settings.min_stddev
        )
        fitted = fit_group_mixtures(
            np.tile(sketch, n_starts), np.full(n_starts, sketch_size), starts, settings
        )[0]
        candidates += list(np.moveaxis(fitted, -1, 0))
    return candidates


def search_component_counts(
    df: DataFrame,
    column: str,
    max_components: int = 6,
    n_starts: int = 16,
    seed: int = 11,
    settings: EmSettings = EmSettings(max_iter=100_000),
) -> DataFrame:
    """Return the best mixture found for each ``n_components``, with ``mean_log_density``, ``bic`` and ``converged``.

    For each component count, ``n_starts`` candidates are generated from the sketch. A single pass scores
    them all on the full data, and each count's best candidate then runs to convergence on the full data,
    in shared passes. Only then are the counts compared; the one with the lowest BIC is flagged ``is_best``.
    """
    records = []
    component_counts = range(1, max_components + 1)
    with PartitionedSample(df, column) as sample:
        if n_values := sample.count():
            candidates = _propose_starts(
                sketch_sample(sample.sketches[0], 256),
                component_counts,
                n_starts,
                seed,
                settings,
            )
            best_indices = np.reshape(
                sample.mean_log_densities(candidates), (-1, n_starts)
            ).argmax(axis=1)
            states = run_em(
                sample,
                [
                    EmState(0, candidates[i * n_starts + j])
                    for i, j in enumerate(best_indices)
                ],
                settings,
            )
            log_densities = sample.mean_log_densities(
                [state.mixture for state in states]
            )
            bics = [
                (3 * k - 1) * math.log(n_values) - 2 * n_values * log_density
                for k, log_density in zip(component_counts, log_densities)
            ]
            for k, state, log_density, bic in zip(
                component_counts, states, log_densities, bics
            ):
                sorted_state = state._replace(
                    mixture=state.mixture[:, np.argsort(state.mixture[1])]
                )
                records.append(
                    (
                        k,
                        *_to_fit_record(sorted_state, n_values),
                        log_density,
                        bic,
                        k == 1 + bics.index(min(bics)),
                    )
                )
    schema = f"n_components int, {FIT_RESULT_SCHEMA}, mean_log_density double, bic double, is_best boolean"
    return create_local_df(df.sparkSession, records, schema)
