"""Sequential ridge fits, each regularised towards a center determined by the earlier fits.

Both ADMM for the lasso and period-by-period refitting have this form. Each pass takes one Newton
step on many subproblems at once, so the whole sequence needs about as many passes as a single fit.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from shardfit.kernels.logistic import QuadraticExpansion
from shardfit.kernels.newton import Penalty, Stopping, soft_threshold_array
from shardfit.operators.dense import DenseLoss
from shardfit.operators.logistic import solve
from shardfit.operators.lookahead import Step, run_speculatively
from shardfit.operators.objectives import Fit, Objective

log = logging.getLogger(__name__)

HORIZON = 64
# Fall back to the damped solver if a subproblem has not converged after this many passes of full Newton steps.
MAX_UNDAMPED_PASSES = 6


class _FitRequest(NamedTuple):
    position: int
    objective: Objective
    point: np.ndarray


class _FitStats(NamedTuple):
    loss: QuadraticExpansion
    is_minimiser: bool = False


class _SequentialFit:
    """Base class for sequential fits: ``link`` returns a state's subproblem and ``follow`` the next state."""

    def __init__(self, loss: DenseLoss):
        self.loss = loss
        self._first_link, self._passes_on_it = -1, 0

    def link(self, state: Any) -> Objective:
        raise NotImplementedError

    def follow(self, state: Any, solution: np.ndarray) -> Any:
        raise NotImplementedError

    def run(self, start: Any) -> list:
        return [
            state
            for (states,) in run_speculatively(self, [start], HORIZON)
            for state in states
        ]

    def measure(self, requests: Sequence[_FitRequest]) -> list[_FitStats]:
        first = requests[0]
        self._passes_on_it = (
            self._passes_on_it + 1 if first.position == self._first_link else 1
        )
        self._first_link = first.position
        is_stalled = self._passes_on_it > MAX_UNDAMPED_PASSES
        if is_stalled:
            requests = [
                first._replace(
                    point=np.array(solve(self.loss, [first.objective])[0].coef)
                )
            ]
        points = np.stack([request.point for request in requests])
        expansions = self.loss.expand(
            points, [request.objective.parts for request in requests]
        )
        return [_FitStats(expansions.take(i), is_stalled) for i in range(len(requests))]

    def guess(self, state: Any, latest: _FitStats | None) -> _FitStats:
        parts = self.link(state).parts
        if latest is not None and parts is None:
            return _FitStats(latest.loss)
        return _FitStats(self.loss.approximate([parts]).take(0))

    def step(self, state: Any, sums: _FitStats) -> Step:
        objective = self.link(state)
        solution = sums.loss.point
        if not sums.is_minimiser:
            penalty = Penalty.uniform(np.array([objective.center]), l2=objective.l2)
            solution = penalty.minimiser(sums.loss.take(None))[0]
        request = _FitRequest(state.position, objective, solution)
        return Step(
            self.follow(state, solution), request, sums.loss.is_exact_at(solution)
        )


class _AdmmState(NamedTuple):
    position: int
    smooth: np.ndarray
    sparse: np.ndarray
    dual: np.ndarray
    rho: float
    converged: bool = False
    finished: bool = False


class _AdmmSolver(_SequentialFit):
    """ADMM with the stopping rule and residual balancing of Boyd et al. (2011), sections 3.3 and 3.4."""

    # Adaptive rho schedule: warm-up iterations before the first update, the residual ratio that counts as
    # imbalanced, the factor applied on imbalance, and the factor applied when one residual is within tolerance.
    WARM_UP, LOPSIDED, COARSE_FACTOR, FINE_FACTOR = 4, 10.0, 2.0, 1.2

    def __init__(self, loss: DenseLoss, weight: float, stopping: Stopping):
        super().__init__(loss)
        self.weight, self.stopping = weight, stopping

    def link(self, state: _AdmmState) -> Objective:
        return Objective(l2=state.rho, center=state.sparse - state.dual / state.rho)

    def follow(self, state: _AdmmState, solution: np.ndarray) -> _AdmmState:
        norm = np.linalg.norm
        rho = state.rho
        stopping = self.stopping
        sparse = soft_threshold_array(solution + state.dual / rho, self.weight / rho)
        # Each residual is normalised by its tolerance, which is computed from the previous iterate.
        atol = stopping.eps_abs * np.sqrt(len(solution))
        primal_res = norm(solution - sparse) / (
            atol + stopping.eps_rel * max(norm(state.smooth), norm(state.sparse))
        )
        dual_res = (
            rho
            * norm(sparse - state.sparse)
            / (atol + stopping.eps_rel * norm(state.dual))
        )
        coarse = int(primal_res > self.LOPSIDED * dual_res) - int(
            dual_res > self.LOPSIDED * primal_res
        )
        fine = int(dual_res < 1) - int(primal_res < 1)
        factor = (
            self.COARSE_FACTOR**coarse * self.FINE_FACTOR**fine
            if state.position >= self.WARM_UP
            else 1.0
        )
        converged = bool(max(primal_res, dual_res) < 1)
        position = state.position + 1
        multiplier = state.dual + rho * (solution - sparse)
        finished = converged or position >= stopping.max_iter
        return _AdmmState(
            position, solution, sparse, multiplier, rho * factor, converged, finished
        )


def fit_lasso_admm(
    rows: DataFrame,
    width: int,
    weight: float = 1.0,
    rho: float = 1.0,
    stopping: Stopping = Stopping(max_iter=1000),
    log_every: int = 10,
) -> tuple[Fit, list[tuple[int, float]]]:
    """Fit the lasso with ADMM and return the fit with a trace of ``(iteration, objective)`` pairs.

    The trace has an entry every ``log_every`` iterations, starting at 0. If it is not needed, prefer
    :func:`~shardfit.operators.logistic.fit_lasso`, which reaches the same minimum at lower cost.
    """
    zeros = np.zeros(width)
    with DenseLoss(rows, width) as loss:
        states = _AdmmSolver(loss, weight, stopping).run(
            _AdmmState(0, zeros, zeros, zeros, rho)
        )
        logged_states = states[::log_every]
        final_state = states[-1]
        expansions = loss.expand(
            np.stack([state.sparse for state in [*logged_states, final_state]])
        )
    objectives = (
        expansions.loss + weight * np.abs(expansions.point).sum(axis=1)
    ).tolist()
    trace = [
        (state.position - 1, objective)
        for state, objective in zip(logged_states, objectives)
    ]
    for entry in trace:
        log.info("ADMM iteration %d: objective %r", *entry)
    coef = final_state.sparse.tolist()
    n_rows = int(expansions.n_rows[-1])
    return (
        Fit(
            coef,
            None,
            objectives[-1],
            n_rows,
            final_state.position,
            final_state.converged,
        ),
        trace,
    )


class PeriodFit(NamedTuple):
    """The model fitted for one period. ``prior_loss`` is the previous model's mean loss on this period's rows."""

    period: int
    coef: list[float]
    n_rows: int
    prior_loss: float


class _PeriodState(NamedTuple):
    position: int
    coef: np.ndarray
    finished: bool


class _PeriodRefitter(_SequentialFit):
    def __init__(self, loss: DenseLoss, weight: float):
        super().__init__(loss)
        self.weight = weight
        self.periods = sorted(loss.pilot)

    def link(self, state: _PeriodState) -> Objective:
        return Objective(
            l2=self.weight, center=state.coef, parts=[self.periods[state.position]]
        )

    def follow(self, state: _PeriodState, solution: np.ndarray) -> _PeriodState:
        return _PeriodState(
            state.position + 1, solution, state.position + 1 == len(self.periods)
        )


def refit_by_period(
    rows: DataFrame, width: int, period: Column, weight: float, n_periods: int = 256
) -> list[PeriodFit]:
    """Fit one model per integer ``period`` in order, each regularised by ``weight`` towards the previous one.

    The first model is regularised towards zero. ``n_periods`` is a rough upper bound on the number of
    periods; it only determines whether partial sums are reduced on the driver or on the executors.
    """
    with DenseLoss(rows, width, period, n_periods) as loss:
        refitter = _PeriodRefitter(loss, weight)
        if not refitter.periods:
            return []
        start = _PeriodState(0, np.zeros(width), False)
        coefs = np.stack([state.coef for state in [start, *refitter.run(start)]])
        prior = loss.expand(coefs[:-1], [[period_id] for period_id in refitter.periods])
    return [
        PeriodFit(period_id, coef.tolist(), int(n_rows), float(total_loss / n_rows))
        for period_id, coef, n_rows, total_loss in zip(
            refitter.periods, coefs[1:], prior.n_rows, prior.loss
        )
    ]
