"""Objective functions and result types for logistic regression."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame

from shardfit.functions.vectors import INTERCEPT_INDEX
from shardfit.kernels.quasi_newton import LineSearch

log = logging.getLogger(__name__)

InterceptMode = Literal["none", "penalized", "free"]
PENALTIES = ("l2", "l1")


@dataclass(frozen=True)
class Objective:
    """Logistic loss + ``l1 * |w|_1`` + ``l2 / 2 * |w - center|^2``.

    The loss is summed over the rows, or averaged if ``mean_loss`` is set; the two are equivalent when
    the penalties differ by a factor of the row count. A ``penalized`` intercept is regularized like a
    coefficient, and a ``free`` one is not regularized. ``parts`` restricts the fit to rows in those parts.
    """

    l1: float = 0.0
    l2: float = 0.0
    center: Sequence[float] = ()
    intercept: InterceptMode = "none"
    mean_loss: bool = False
    parts: Collection[int] | None = None

    def __post_init__(self):
        if self.intercept not in ("none", "penalized", "free"):
            raise ValueError(f"unknown intercept mode {self.intercept!r}")
        if self.l1 < 0 or self.l2 < 0:
            raise ValueError("penalty weights cannot be negative")

    @classmethod
    def of(cls, penalty: str, weight: float, **options) -> Objective:
        """Create a ridge (``l2``) or lasso (``l1``) objective."""
        if penalty not in PENALTIES:
            raise ValueError(f"penalty must be one of {PENALTIES}, got {penalty!r}")
        return cls(**{penalty: weight}, **options)

    def sparse_penalties(
        self, indices: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the L1 and L2 weights for the given feature indices, scaled to the loss summed over ``n_rows``."""
        is_penalized = (indices != INTERCEPT_INDEX) | (self.intercept == "penalized")
        scale = is_penalized * float(n_rows if self.mean_loss else 1)
        return self.l1 * scale, self.l2 * scale


@dataclass(frozen=True)
class Fit:
    """A fitted dense model."""

    coef: list[float]
    intercept: float | None
    objective: float
    n_rows: int
    n_iter: int
    converged: bool

    @property
    def weights(self) -> list[float]:
        """The coefficients, followed by the intercept if there is one."""
        return self.coef if self.intercept is None else [*self.coef, self.intercept]


@dataclass(frozen=True)
class SparseFit:
    """A fitted sparse model with a ``feature_index, weight`` row per observed index. Index 0 is the intercept.

    ``history`` holds the objective value at the start and after each iteration.
    """

    weights: DataFrame
    history: list[float]
    n_rows: int
    converged: bool

    @classmethod
    def of(
        cls,
        weights_df: DataFrame,
        search: LineSearch,
        objective: Objective,
        n_rows: int,
    ) -> SparseFit:
        """Create a result from a line search on the summed loss, rescaling its history to match the objective."""
        history = [
            value / (n_rows if objective.mean_loss else 1) for value in search.history
        ]
        return cls(weights_df, history, n_rows, search.converged)

    @property
    def objective(self) -> float:
        """The objective value at the final weights."""
        return self.history[-1]

    @property
    def n_iter(self) -> int:
        """The number of iterations."""
        return len(self.history) - 1


def report(fit: Fit | SparseFit) -> None:
    """Log a fit's iteration count and convergence status, at warning level if it did not converge."""
    level = logging.INFO if fit.converged else logging.WARNING
    log.log(
        level,
        "fit on %d rows: %d iterations, converged=%s",
        fit.n_rows,
        fit.n_iter,
        fit.converged,
    )
