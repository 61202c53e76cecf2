"""Ridge, lasso and unpenalised logistic regression on a whole table of dense rows.

The solver is (proximal) Newton: each iteration is one pass that sums the gradient and Hessian,
and multiple objectives share the same passes. Features are never rescaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from shardfit.kernels.newton import Penalty, Stopping, minimise
from shardfit.operators.dense import DenseLoss
from shardfit.operators.joins import ModelBatch, map_model_batches
from shardfit.operators.objectives import Fit, Objective, report
from shardfit.runtime import create_local_df


def _build_penalty(objective: Objective, loss: DenseLoss, n_rows: float) -> Penalty:
    """Build an objective's penalty, scaled to match the summed loss."""
    if objective.intercept != "none" and loss.n_weights == loss.width:
        raise ValueError("an intercept needs a loss that was built with a bias")
    if len(objective.center) not in (0, loss.width + (objective.intercept != "none")):
        raise ValueError(
            f"a center of {len(objective.center)} weights does not match the model"
        )
    is_bias = np.arange(loss.n_weights) == loss.width
    is_penalized = ~is_bias | (objective.intercept == "penalized")
    scale = max(n_rows, 1.0) if objective.mean_loss else 1.0
    ridge = objective.l2 * np.diag(is_penalized)
    center = np.pad(
        np.asarray(objective.center, float), (0, loss.n_weights - len(objective.center))
    )
    return Penalty(
        scale * objective.l1 * is_penalized,
        scale * ridge,
        center,
        is_bias & (objective.intercept == "none"),
    )


def solve(
    loss: DenseLoss, objectives: Sequence[Objective], stopping: Stopping = Stopping()
) -> list[Fit]:
    """Minimise several objectives over the same cached rows, in shared passes."""
    if not objectives:
        return []
    parts = [objective.parts for objective in objectives]
    pilot = loss.approximate(parts)
    penalties = (
        _build_penalty(objective, loss, n)
        for objective, n in zip(objectives, pilot.n_rows)
    )
    penalty = Penalty(*map(np.stack, zip(*penalties)))

    def expand(active: np.ndarray, points: np.ndarray):
        return loss.expand(points, [parts[problem] for problem in active])

    solution = minimise(
        expand, pilot.n_rows, penalty, penalty.minimiser(pilot), stopping
    )
    fits = []
    for i, objective in enumerate(objectives):
        weights = solution.loss.point[i].tolist()
        n_rows = int(pilot.n_rows[i])
        fit = Fit(
            coef=weights[: loss.width],
            intercept=None if objective.intercept == "none" else weights[-1],
            objective=float(solution.objective[i])
            / (max(n_rows, 1) if objective.mean_loss else 1),
            n_rows=n_rows,
            n_iter=int(solution.n_iter[i]),
            converged=bool(solution.converged[i]),
        )
        report(fit)
        fits.append(fit)
    return fits


def fit_objectives(
    rows: DataFrame,
    width: int,
    objectives: Sequence[Objective],
    stopping: Stopping = Stopping(),
) -> list[Fit]:
    """Minimise each objective over valid ``label, features`` rows."""
    with DenseLoss(
        rows, width, bias=any(objective.intercept != "none" for objective in objectives)
    ) as loss:
        return solve(loss, objectives, stopping)


def fit_ridge(
    rows: DataFrame,
    width: int,
    weight: float = 1.0,
    stopping: Stopping = Stopping(),
    **options,
) -> Fit:
    """Minimise the loss plus ``weight / 2`` times the squared L2 norm. ``options`` are passed to :class:`Objective`."""
    return fit_objectives(rows, width, [Objective(l2=weight, **options)], stopping)[0]


def fit_lasso(
    rows: DataFrame,
    width: int,
    weight: float = 1.0,
    stopping: Stopping = Stopping(),
    **options,
) -> Fit:
    """Minimise the loss plus ``weight`` times the L1 norm; dropped features have coefficients of exactly 0."""
    return fit_objectives(rows, width, [Objective(l1=weight, **options)], stopping)[0]


def refit_models(
    rows: DataFrame, models: DataFrame, width: int, weight: float
) -> DataFrame:
    """Add a ``refitted`` column to ``models``: a ridge fit shrunk towards each model's ``weights``."""

    def refit_batch(batch: ModelBatch) -> DataFrame:
        objectives = [
            Objective(
                l2=weight,
                center=prior,
                intercept="penalized" if len(prior) > width else "none",
            )
            for prior in batch.values("weights")
        ]
        records = [
            (model_no, fit.weights, fit.converged)
            for model_no, fit in enumerate(solve(loss, objectives))
        ]
        refits = create_local_df(
            rows.sparkSession,
            records,
            "model_no int, refitted array<double>, converged boolean",
        )
        return refits.select(*batch.fields(models.columns), "refitted", "converged")

    with DenseLoss(rows, width, bias=True) as loss:
        return map_model_batches(models, refit_batch)


def fit_unpenalized(
    rows: DataFrame, width: int, stopping: Stopping = Stopping()
) -> tuple[Fit, list[float] | None]:
    """Return the maximum-likelihood fit and the standard errors of its coefficients.

    Separable classes have no finite minimiser, and collinear features have no unique one. In either
    case the fit is marked as not converged and has no standard errors.
    """
    with DenseLoss(rows, width) as loss:
        fit = solve(loss, [Objective()], stopping)[0]
        hessian = loss.expand(np.array([fit.coef])).hessian[0]
    scale = np.sqrt(np.diag(hessian))
    if fit.converged and scale.all():
        correlation = hessian / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] > 1e-11:
            return fit, (np.sqrt(np.diag(np.linalg.inv(correlation))) / scale).tolist()
    return replace(fit, converged=False), None


def trace_newton(
    rows: DataFrame, width: int, weight: float = 1.0, stopping: Stopping = Stopping()
) -> list[tuple[int, float, float]]:
    """Return ``(iteration, objective, step norm)`` for each full Newton step of a ridge fit starting from zero."""
    origin = np.zeros((1, width))
    penalty = Penalty.uniform(origin, l2=weight)
    trace = []
    with DenseLoss(rows, width) as loss:
        expansion = loss.expand(origin)
        while expansion.n_rows[0] and len(trace) < stopping.max_iter:
            target = penalty.minimiser(expansion)
            step = target - expansion.point
            expansion = (
                expansion.moved_to(target)
                if expansion.take(0).is_exact_at(target[0])
                else loss.expand(target)
            )
            objective = expansion.loss + penalty.value(target)
            trace.append(
                (len(trace) + 1, objective.item(), float(np.linalg.norm(step)))
            )
            if stopping.is_short(step, target)[0]:
                break
    return trace
