"""Limited-memory quasi-Newton updates for models with too many features for a full Hessian.

Implements L-BFGS, with the orthant-wise rule (OWL-QN) of Andrew and Gao (2007) under an L1 penalty.
Each step is preconditioned with the Hessian diagonal, which is computed in the same pass over the data.
Sparse feature frequencies differ by orders of magnitude, so preconditioning keeps the number of passes low.

The recursion is vector-free (Chen, Wang and Zhou, 2014). :class:`LineSearch` uses only dot products,
which can be summed across weight slices, so the same logic works for local and distributed weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shardfit.kernels.newton import NOISE_TOLERANCE, soft_threshold_array

_RESTART_AFTER_BACKTRACKS = 3
_MAX_BACKTRACKS = 40


class SearchSettings(NamedTuple):
    """Optimizer settings. Convergence requires that a diagonal Newton step change no weight by more than ``tol``.

    ``corrections`` is the L-BFGS history size.
    """

    max_iter: int = 1000
    tol: float = 1e-9
    corrections: int = 10

    @property
    def cells_per_weight(self) -> int:
        """Number of values the optimizer stores per weight."""
        return 2 * min(self.corrections, self.max_iter) + 10


class SliceReport(NamedTuple):
    """Statistics of one weight slice at a trial point. All fields except the first are additive across slices.

    In the dot products, s holds the past steps, y the gradient differences, d the diagonal preconditioner
    and q the negative pseudo-gradient.
    """

    longest_step: float
    penalty: float
    expected_change: float
    remaining_gain: float
    sy: np.ndarray
    ydy: np.ndarray
    sq: np.ndarray
    ydq: np.ndarray

    @classmethod
    def total(cls, reports: Iterable[tuple]) -> SliceReport:
        """Aggregate the reports of several slices."""
        longest_steps, *additive_fields = zip(*reports)
        return cls(max(longest_steps), *map(sum, additive_fields))


class SearchAction(NamedTuple):
    """The next action for all slices: ``accept`` the trial, ``restart`` with an empty history, or ``shorten`` the step.

    After accepting, the direction is ``factor * d * (q - of_changes . y) + of_steps . s``.
    """

    kind: str
    factor: float = 1.0
    of_changes: np.ndarray | None = None
    of_steps: np.ndarray | None = None


@dataclass
class WeightSlice:
    """A slice of the weight vector and its L-BFGS history.

    ``current`` and ``evaluated`` hold the gradient and preconditioner at ``weights`` and ``trial``, respectively.
    """

    l1: np.ndarray | float
    l2: np.ndarray | float
    corrections: int
    weights: np.ndarray
    trial: np.ndarray
    steps: np.ndarray
    changes: np.ndarray
    direction: np.ndarray | None = None
    current: tuple[np.ndarray, np.ndarray] | None = None
    evaluated: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def at(cls, start: np.ndarray, l1, l2, corrections: int) -> WeightSlice:
        """Create a slice with ``start`` as its first trial point."""
        return cls(l1, l2, corrections, start, start, *np.zeros((2, 0, len(start))))

    def report(self, gradient: np.ndarray, diagonal: np.ndarray) -> SliceReport:
        """Record the loss gradient and Hessian diagonal at ``trial``, and return this slice's statistics."""
        trial = self.trial
        gradient, scale = self.evaluated = gradient + self.l2 * trial, 1.0 / np.maximum(
            diagonal + self.l2, 1e-12
        )
        pseudo_grad = self._slope(trial, gradient)
        free = self._is_free(trial, pseudo_grad, scale)
        (s, y), d, q = (
            (past if free.all() else past[:, free] for past in self._memory()),
            scale[free],
            -pseudo_grad[free],
        )
        scaled_y = y * np.sqrt(d)
        return SliceReport(
            np.abs(scale * pseudo_grad).max(initial=0.0),
            np.sum(self.l1 * np.abs(trial) + 0.5 * self.l2 * trial * trial),
            (
                self._slope(self.weights, self.current[0]) @ (trial - self.weights)
                if self.current
                else 0.0
            ),
            (scale * pseudo_grad) @ pseudo_grad,
            s @ y.T,
            scaled_y @ scaled_y.T,
            s @ q,
            y @ (d * q),
        )

    def follow(self, action: SearchAction) -> None:
        """Apply ``action`` and set the next trial point."""
        if action.kind == "accept":
            self.steps, self.changes = self._memory()
            self.weights, self.current = self.trial, self.evaluated
        elif action.kind == "restart":
            self.steps, self.changes = self.steps[:0], self.changes[:0]
        pseudo_grad = self._slope(self.weights, self.current[0])
        scale = self.current[1]
        self.direction = (
            action.factor * self.direction
            if action.kind == "shorten"
            else -scale * pseudo_grad
        )
        if action.of_steps is not None:
            lbfgs_direction = (
                action.factor
                * scale
                * (-pseudo_grad - action.of_changes @ self.changes)
                + action.of_steps @ self.steps
            )
            self.direction = np.where(
                self._is_free(self.weights, pseudo_grad, scale),
                lbfgs_direction,
                self.direction,
            )
        trial = self.weights + self.direction
        orthant = np.where(self.weights == 0, -pseudo_grad, self.weights)
        self.trial = np.where((trial * orthant <= 0) & (self.l1 > 0), 0.0, trial)

    def _slope(self, weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        return np.where(
            weights == 0,
            soft_threshold_array(gradient, self.l1),
            gradient + self.l1 * np.sign(weights),
        )

    def _is_free(
        self, weights: np.ndarray, pseudo_grad: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Return a mask of free weights. L1-penalized weights at or about to reach zero take a scaled gradient step instead."""
        lookahead = weights - 0.3 * scale * pseudo_grad
        return (self.l1 == 0) | (lookahead != 0) & (lookahead * weights >= 0)

    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the step and gradient-difference history that results from accepting the trial."""
        if not self.current or not self.corrections:
            return self.steps, self.changes
        retained = slice(int(len(self.steps) == self.corrections), None)
        step = self.trial - self.weights
        grad_diff = self.evaluated[0] - self.current[0]
        return np.vstack([self.steps[retained], step]), np.vstack(
            [self.changes[retained], grad_diff]
        )


class LineSearch:
    """Backtracking line search and stopping rule for ``loss(w) + l1.|w| + l2.w^2 / 2``. ``history`` is non-increasing."""

    def __init__(self, settings: SearchSettings):
        self.settings = settings
        self.history: list[float] = []
        self.finished = self.converged = False
        self._backtracks = 0

    def decide(self, loss: float, reports: Sequence[SliceReport]) -> SearchAction:
        """Choose the next action from the loss at the trial point and the reports of all slices."""
        report = SliceReport.total(reports)
        objective = float(loss + report.penalty)
        if self.history:
            previous = self.history[-1]
            expected = min(report.expected_change, 0.0)
            if not objective <= previous * (1 + NOISE_TOLERANCE) + 1e-4 * expected:
                self._backtracks += 1
                self.finished = self._backtracks > _MAX_BACKTRACKS
                if (
                    self._backtracks == _RESTART_AFTER_BACKTRACKS
                    and len(self.history) > 1
                ):
                    return SearchAction("restart")
                return SearchAction(
                    "shorten",
                    min(
                        0.5,
                        max(0.1, -0.5 * expected / (objective - previous - expected)),
                    ),
                )
            objective = min(objective, previous)

        self.history.append(objective)
        self._backtracks, tol = 0, self.settings.tol
        self.converged = bool(
            report.longest_step <= tol and report.remaining_gain <= tol * objective
        )
        self.finished = self.converged or len(self.history) > self.settings.max_iter
        return _two_loop_recursion(report)


def _two_loop_recursion(report: SliceReport) -> SearchAction:
    """Run the L-BFGS two-loop recursion over the correction pairs with positive curvature."""
    curvatures = np.diag(report.sy)
    valid_pairs = np.flatnonzero(curvatures > 0)
    if not len(valid_pairs):
        return SearchAction("accept")
    y_coefs, s_coefs = np.zeros((2, len(curvatures)))
    for i in valid_pairs[::-1]:
        y_coefs[i] = (report.sq[i] - report.sy[i] @ y_coefs) / curvatures[i]
    factor = curvatures[valid_pairs[-1]] / report.ydy[valid_pairs[-1], valid_pairs[-1]]
    y_dot_direction = factor * (report.ydq - report.ydy @ y_coefs)
    for i in valid_pairs:
        s_coefs[i] = (
            y_coefs[i]
            - (y_dot_direction[i] + report.sy[:, i] @ s_coefs) / curvatures[i]
        )
    return SearchAction("accept", factor, y_coefs, s_coefs)


class QuasiNewton(LineSearch):
    """In-process optimizer over a single weight slice. Evaluate the loss at ``trial``, then call :meth:`update`."""

    def __init__(self, start: np.ndarray, l1, l2, settings: SearchSettings):
        super().__init__(settings)
        self._slice = WeightSlice.at(start, l1, l2, settings.corrections)
        self.weights = self.trial = start

    def update(self, loss: float, gradient: np.ndarray, diagonal: np.ndarray) -> None:
        """Set the next trial point from the loss, gradient and Hessian diagonal at ``trial``."""
        self._slice.follow(self.decide(loss, [self._slice.report(gradient, diagonal)]))
        self.weights, self.trial = self._slice.weights, self._slice.trial
