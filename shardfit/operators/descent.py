"""Ridge logistic regression by full-batch or minibatch gradient descent with a decaying step size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shardfit.kernels.logistic import QuadraticExpansion, compute_dense_sums
from shardfit.operators.blocks import CachedBlocks
from shardfit.operators.copies import with_sampling_keys
from shardfit.operators.dense import to_signed_rows
from shardfit.operators.lookahead import Step, run_speculatively

# Speculative steps require Hessians. Wider models skip speculation and take one pass per step.
MAX_FORECAST_WIDTH = 64
HORIZON = 256


@dataclass(frozen=True)
class DescentSettings:
    """Hyperparameters for gradient descent.

    Step t subtracts ``step_size / sqrt(t) * (l2 * w + g)``, where ``g`` is the batch's mean gradient.
    Each row is sampled into a step's batch with probability ``fraction``; empty batches are skipped. From
    the second update on, the run stops once the norm of an update is below ``tol * max(1, |w|)``.
    """

    step_size: float = 0.1
    l2: float = 1.0
    max_iter: int = 1000
    tol: float = 1e-3
    fraction: float = 1.0
    seed: int = 11

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.max_iter < 1 or self.step_size <= 0:
            raise ValueError(
                f"need 0 < fraction <= 1, a positive step size and at least one step, got {self}"
            )


class DescentState(NamedTuple):
    """Optimiser state after a step. ``objective`` is the batch's penalised mean loss before the update."""

    iteration: int
    weights: np.ndarray
    objective: float | None = None
    batch_size: int = 0
    converged: bool = False
    finished: bool = False


class DescentRows(CachedBlocks):
    """Cached blocks of signed rows, with per-row sampling keys when minibatching is enabled."""

    def __init__(self, rows: DataFrame, width: int, settings: DescentSettings):
        rows = rows.select("label", "features")
        is_minibatch = settings.fraction < 1
        if is_minibatch:
            rows = with_sampling_keys(rows, "key", xxhash64("label", "features"))

        def pack_block(table: pa.Table) -> tuple:
            return to_signed_rows(table, width), (
                table["key"].to_numpy().view(np.uint64) if is_minibatch else None
            )

        super().__init__(rows, None, rows.columns, pack_block)
        self.width = width
        self.cells = 2 + width * (1 + width)


class _GradientDescent:
    def __init__(self, loss: DescentRows, settings: DescentSettings):
        self.loss, self.settings = loss, settings
        self.forecasts = loss.width <= MAX_FORECAST_WIDTH

    def measure(self, requests: Sequence[DescentState]) -> list[QuadraticExpansion]:
        points = np.stack([state.weights for state in requests])
        steps = [state.iteration for state in requests]
        fraction = self.settings.fraction
        seed = self.settings.seed
        with_hessian = self.forecasts

        def kernel(_: int, block: tuple):
            rows, keys = block
            if fraction == 1:
                return enumerate(compute_dense_sums(rows, points, with_hessian))
            # The keys are uniform hashes; a random odd multiplier permutes them differently at each step.
            multipliers = (
                np.random.default_rng([seed, step]).integers(2**64, dtype=np.uint64) | 1
                for step in steps
            )
            batches = (
                rows.take(np.flatnonzero(keys * mult < int(fraction * 2**64)), axis=0)
                for mult in multipliers
            )
            return enumerate(
                compute_dense_sums(batch, point[None], with_hessian)[0]
                for batch, point in zip(batches, points)
            )

        n_cells = self.loss.cells if with_hessian else 2 + self.loss.width
        totals = self.loss.total(kernel, n_cells * len(points))
        return [
            QuadraticExpansion.from_sums(point, totals.get(i, np.zeros(n_cells)))
            for i, point in enumerate(points)
        ]

    def guess(
        self, state: DescentState, latest: QuadraticExpansion | None
    ) -> QuadraticExpansion:
        if latest is not None and self.forecasts:
            return latest
        return QuadraticExpansion.from_sums(
            state.weights, np.zeros(2 + self.loss.width)
        )

    def step(self, state: DescentState, sums: QuadraticExpansion) -> Step:
        settings = self.settings
        iteration = state.iteration + 1
        weights = state.weights
        at_max_iter = iteration >= settings.max_iter
        if not sums.n_rows:
            return Step(
                DescentState(
                    iteration, weights, finished=at_max_iter or settings.fraction == 1
                ),
                state,
                True,
            )
        is_exact = np.array_equal(weights, sums.point)
        expansion = sums if is_exact else sums.moved_to(weights)
        gradient = expansion.gradient / expansion.n_rows + settings.l2 * weights
        new_weights = weights - settings.step_size / np.sqrt(iteration) * gradient
        objective = float(
            expansion.loss / expansion.n_rows + 0.5 * settings.l2 * weights @ weights
        )
        if is_exact and not np.isfinite(objective):
            raise ArithmeticError(
                f"gradient descent diverged at step {iteration}; lower the step size"
            )
        threshold = settings.tol * max(1.0, np.linalg.norm(new_weights))
        converged = iteration > 1 and bool(
            np.linalg.norm(new_weights - weights) < threshold
        )
        next_state = DescentState(
            iteration,
            new_weights,
            objective,
            int(expansion.n_rows),
            converged,
            converged or at_max_iter,
        )
        return Step(next_state, state, is_exact or sums.is_exact_at(weights))


def descend(
    loss: DescentRows,
    settings: DescentSettings = DescentSettings(),
    resume: DescentState | None = None,
) -> Iterator[list[DescentState]]:
    """Run gradient descent from zero weights or from ``resume``, yielding the steps completed in each pass."""
    optimiser = _GradientDescent(loss, settings)
    start = resume or DescentState(0, np.zeros(loss.width))
    start = start._replace(
        finished=start.converged or start.iteration >= settings.max_iter
    )
    for (steps,) in run_speculatively(
        optimiser, [start], HORIZON if optimiser.forecasts else 1
    ):
        yield steps


def fit_descent(
    rows: DataFrame, width: int, settings: DescentSettings = DescentSettings()
) -> list[DescentState]:
    """Fit valid ``label, features`` rows and return the state after each update; the last holds the final model."""
    with DescentRows(rows, width, settings) as loss:
        return [
            state
            for steps in descend(loss, settings)
            for state in steps
            if state.batch_size
        ]


def compute_full_objective(
    loss: DescentRows, weights: np.ndarray, settings: DescentSettings
) -> tuple[int, float | None]:
    """Return the row count and the penalised mean loss of ``weights`` over the full dataset."""
    sums = loss.total(
        lambda _, block: enumerate(
            compute_dense_sums(block[0], weights[None], curvature=False)
        ),
        2 + loss.width,
    )
    if not sums:
        return 0, None
    n_rows, total_loss = sums[0][:2]
    return int(n_rows), float(
        total_loss / n_rows + 0.5 * settings.l2 * weights @ weights
    )
