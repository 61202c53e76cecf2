"""Proximal Newton solver for a batch of penalised logistic regression problems.

All problems iterate together, so a single loss evaluation (a Spark job, or a few array calls
inside a task) covers every problem that has not converged yet.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shardfit.kernels.logistic import QuadraticExpansion

# Minimum ridge term in a Newton system, relative to its diagonal. Keeps it solvable with collinear features.
_DAMPING = 1e-13
# Relative differences in the objective below this are indistinguishable from double-precision rounding error.
NOISE_TOLERANCE = 1e-13
# The search stops after this many consecutive steps with a predicted relative decrease below NOISE_TOLERANCE.
_MAX_STALLED_STEPS = 3
# Average budget of loss evaluations per step, including backtracking.
_EVALUATIONS_PER_STEP = 4


class Stopping(NamedTuple):
    """A fit stops once the step norm is below ``eps_abs * sqrt(width)`` or ``eps_rel * |weights|``."""

    max_iter: int = 100
    eps_abs: float = 1e-6
    eps_rel: float = 1e-6

    def is_short(self, step: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return whether the step that led to ``weights`` is within the stopping tolerance."""
        abs_tol = self.eps_abs * np.sqrt(step.shape[-1])
        return np.linalg.norm(step, axis=-1) < np.maximum(
            abs_tol, self.eps_rel * np.linalg.norm(weights, axis=-1)
        )


class Penalty(NamedTuple):
    """A batch of penalties ``l1.|w| + (w - center)' l2 (w - center) / 2``; ``fixed`` weights stay 0."""

    l1: np.ndarray
    l2: np.ndarray
    center: np.ndarray
    fixed: np.ndarray

    @classmethod
    def uniform(cls, center: np.ndarray, l1: float = 0.0, l2: float = 0.0) -> Penalty:
        """Build one penalty per row of ``center``, with the same L1 and L2 strengths on every coefficient."""
        width = center.shape[1]
        ridge = np.broadcast_to(l2 * np.eye(width), (len(center), width, width))
        return cls(
            np.full(center.shape, float(l1)),
            ridge,
            center,
            np.zeros(center.shape, bool),
        )

    def take(self, index) -> Penalty:
        """Select the penalties at ``index`` from the batch."""
        return Penalty(*(field[index] for field in self))

    def value(self, weights: np.ndarray) -> np.ndarray:
        """Evaluate each problem's penalty at ``weights``."""
        offset = weights - self.center
        return np.vecdot(self.l1, np.abs(weights)) + 0.5 * np.vecdot(
            offset, np.matvec(self.l2, offset)
        )

    def holds_every_weight(self) -> np.ndarray:
        """Return whether every weight is fixed or penalised, which guarantees a finite minimiser."""
        return (self.fixed | (self.l1 > 0) | (np.einsum("gii->gi", self.l2) > 0)).all(
            axis=1
        )

    def minimiser(self, loss: QuadraticExpansion) -> np.ndarray:
        """Return the minimiser of the quadratic ``loss`` plus this penalty, i.e. the result of a full Newton step."""
        free = ~self.fixed
        gradient = (loss.gradient + np.matvec(self.l2, loss.point - self.center)) * free
        hessian = (loss.hessian + self.l2) * (free[:, :, None] & free[:, None, :])
        diagonal = np.einsum("gii->gi", hessian)
        extra_damping = np.maximum(
            _DAMPING * diagonal - np.einsum("gii->gi", self.l2), 0.0
        )
        diagonal += np.where(diagonal > 1e-100, extra_damping, 1.0)
        if self.l1.any():
            return _solve_lasso_subproblem(loss.point, gradient, hessian, self.l1)
        return loss.point - np.linalg.solve(hessian, gradient[..., None])[..., 0]


def soft_threshold_array(values: np.ndarray, threshold) -> np.ndarray:
    """Apply soft thresholding. Zeroed values are 0.0, never -0.0."""
    return values - np.clip(values, -threshold, threshold)


def _solve_lasso_subproblem(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise a batch of quadratics plus ``l1.|w|`` exactly, using an active-set method.

    A few coordinate descent sweeps estimate the signs. Each problem then solves the linear system on
    its active set, truncates the step where a weight would cross zero, and activates the weight that
    most violates the optimality conditions, until no violations remain.
    """
    weights, gradient = start.copy(), gradient.copy()
    width = weights.shape[1]
    for j in 3 * list(range(width)):
        updated = (
            soft_threshold_array(
                weights[:, j] * hessian[:, j, j] - gradient[:, j], l1[:, j]
            )
            / hessian[:, j, j]
        )
        gradient += hessian[:, j] * (updated - weights[:, j])[:, None]
        weights[:, j] = updated

    signs = np.sign(weights)
    pending = np.arange(len(weights))
    for _ in range(20 * width):
        if not len(pending):
            break
        current = weights[pending]
        sign = signs[pending]
        pending_hessian = hessian[pending]
        pending_l1 = l1[pending]
        active = sign != 0
        system = np.where(
            active[:, :, None] & active[:, None, :], pending_hessian, np.eye(width)
        )
        step = -np.linalg.solve(
            system, ((gradient[pending] + pending_l1 * sign) * active)[..., None]
        )[..., 0]
        zero_crossing = np.divide(
            -current, step, out=np.full(step.shape, np.inf), where=sign * step < 0
        )
        step_size = np.minimum(zero_crossing.min(axis=1, keepdims=True), 1.0)
        sign[zero_crossing <= step_size] = 0
        weights[pending] = np.where(sign != 0, current + step_size * step, 0.0)
        gradient[pending] += np.matvec(pending_hessian, weights[pending] - current)

        violation = np.where(
            sign == 0, np.abs(gradient[pending]) - pending_l1 * (1 + 1e-10), 0.0
        )
        worst_idx = violation.argmax(axis=1)
        is_full_step = step_size[:, 0] == 1.0
        violating = np.flatnonzero(is_full_step & (violation.max(axis=1) > 0))
        sign[violating, worst_idx[violating]] = -np.sign(
            gradient[pending[violating], worst_idx[violating]]
        )
        signs[pending] = sign
        pending = np.union1d(pending[~is_full_step], pending[violating])
    return weights


class Solution(NamedTuple):
    """Batched results of :func:`minimise`. ``loss`` is the unpenalised loss expanded around the final weights."""

    loss: QuadraticExpansion
    objective: np.ndarray
    n_iter: np.ndarray
    converged: np.ndarray


class _SearchState:
    """Per-problem line search state: the best point so far and the next step to try."""

    def __init__(
        self,
        n_rows: np.ndarray,
        penalty: Penalty,
        start: np.ndarray,
        stopping: Stopping,
    ):
        self.penalty, self.stopping = penalty, stopping
        point, gradient = np.zeros((2, *start.shape))
        self.best = QuadraticExpansion(
            point,
            n_rows.astype(float),
            n_rows * np.log(2),
            gradient,
            np.zeros(penalty.l2.shape),
        )
        self.objective = self.best.loss + penalty.value(point)
        self.step = start.astype(float)
        self.promised_gain = np.zeros(len(start))
        self.n_iter, self.idle_steps = np.zeros((2, len(start)), int)
        self.converged = np.zeros(len(start), bool)

    def running(self) -> np.ndarray:
        failed = (self.idle_steps >= _MAX_STALLED_STEPS) | ~np.isfinite(self.step).all(
            axis=1
        )
        return np.flatnonzero(
            ~self.converged & ~failed & (self.n_iter < self.stopping.max_iter)
        )

    def consider(self, problems: np.ndarray, trial: QuadraticExpansion) -> None:
        objective = trial.loss + self.penalty.take(problems).value(trial.point)
        accepted = (
            objective
            <= self.objective[problems] * (1 + NOISE_TOLERANCE)
            - 1e-4 * self.promised_gain[problems]
        )
        accepted |= ~self.step[problems].any(axis=1)
        self._shorten(problems[~accepted])
        self._advance(problems[accepted], trial.take(accepted), objective[accepted])

    def _shorten(self, problems: np.ndarray) -> None:
        # Newton steps are huge where the loss is almost flat, so also cap the step at the scale of the weights.
        max_factor = (1 + np.abs(self.best.point[problems]).max(axis=1)) / np.abs(
            self.step[problems]
        ).max(axis=1)
        factor = np.where(self.n_iter[problems] > 0, np.minimum(0.4, max_factor), 0.0)
        self.step[problems] *= factor[:, None]
        self.promised_gain[problems] *= factor

    def _advance(
        self, problems: np.ndarray, current: QuadraticExpansion, objective: np.ndarray
    ) -> None:
        penalty = self.penalty.take(problems)
        target = current.moved_to(penalty.minimiser(current))
        step = target.point - current.point
        predicted_decrease = objective - target.loss - penalty.value(target.point)
        self.objective[problems], self.step[problems], self.promised_gain[problems] = (
            objective,
            step,
            predicted_decrease,
        )
        self.n_iter[problems] += 1

        relative_decrease = predicted_decrease / np.maximum(objective, 1.0)
        self.idle_steps[problems] = np.where(
            relative_decrease < NOISE_TOLERANCE, self.idle_steps[problems] + 1, 0
        )
        # With large feature values a small step does not imply convergence, so the decrease must be small too.
        done = self.stopping.is_short(step, target.point) & (
            relative_decrease < 10 * self.stopping.eps_rel**2 + NOISE_TOLERANCE
        )
        # Large steps with no decrease follow a flat direction: non-unique minimisers if penalised, otherwise divergence.
        done |= (
            self.idle_steps[problems] >= _MAX_STALLED_STEPS
        ) & penalty.holds_every_weight()
        self.converged[problems] = done
        # The final step is small enough for the quadratic expansion to give its exact loss, which saves an evaluation.
        for best_field, current_field, target_field in zip(self.best, current, target):
            best_field[problems] = current_field
            best_field[problems[done]] = target_field[done]


def minimise(
    expand_loss: Callable[[np.ndarray, np.ndarray], QuadraticExpansion],
    n_rows: np.ndarray,
    penalty: Penalty,
    start: np.ndarray,
    stopping: Stopping,
) -> Solution:
    """Minimise each problem's summed loss plus penalty.

    ``expand_loss(problems, points)`` evaluates the loss of the listed problems. The search backtracks when
    a step does not lower the objective, and falls back to zero weights if ``start`` has a higher objective.
    """
    state = _SearchState(n_rows, penalty, start, stopping)
    for _ in range(_EVALUATIONS_PER_STEP * stopping.max_iter):
        problems = state.running()
        if not len(problems):
            break
        state.consider(
            problems,
            expand_loss(problems, state.best.point[problems] + state.step[problems]),
        )
    return Solution(
        state.best,
        state.best.loss + penalty.value(state.best.point),
        state.n_iter,
        state.converged,
    )
