"""Fit an independent logistic regression model per group of dense rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from shardfit.kernels.logistic import QuadraticExpansion, expand_loss_by_group
from shardfit.kernels.newton import Penalty, Stopping, minimise
from shardfit.operators.blocks import vectors_to_matrix, vectors
from shardfit.operators.dense import DenseLoss, to_signed_rows
from shardfit.operators.groups import fit_groups
from shardfit.operators.objectives import PENALTIES, Objective

# Per-task limit on both the feature values in a group and the Hessian entries in memory at once.
TASK_CELLS = 2**20

_FIT_FIELDS = dict(
    coef="array<double>",
    objective="double",
    n_rows="bigint",
    n_iter="int",
    converged="boolean",
)


class _GroupedData(NamedTuple):
    """Solver input for a set of groups, either in one task's memory or distributed across the cluster."""

    expand: Callable[[np.ndarray, np.ndarray], QuadraticExpansion]
    n_rows: np.ndarray
    prior: np.ndarray
    has_prior: np.ndarray
    pilot: QuadraticExpansion | None = None


class _LogisticFitter:
    def __init__(
        self, width: int, solver: Callable[[_GroupedData], Sequence], schema: str
    ):
        self.width = width
        self.solver = solver
        self.schema = schema
        self.task_rows = max(1, TASK_CELLS // width)
        self.max_groups = max(1, TASK_CELLS // width**2)

    def _priors(
        self, n_groups: int, group_ids: np.ndarray, coef: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        prior = np.zeros((n_groups, self.width))
        n_priors = np.bincount(group_ids, minlength=n_groups)
        if (n_priors > 1).any():
            raise ValueError("a group has more than one earlier model")
        prior[group_ids] = vectors_to_matrix(coef, self.width)
        return prior, n_priors == 1

    def in_task(self, table: pa.Table, sizes: np.ndarray) -> Sequence:
        is_prior = table["is_prior"].to_numpy()
        group_ids = np.repeat(np.arange(len(sizes)), sizes)[is_prior]
        prior, has_prior = self._priors(
            len(sizes), group_ids, table["features"].filter(is_prior)
        )
        rows = to_signed_rows(table.filter(~is_prior), self.width)
        n_rows = sizes - has_prior
        offsets = np.cumsum(n_rows) - n_rows

        def expand(groups: np.ndarray, points: np.ndarray) -> QuadraticExpansion:
            return expand_loss_by_group(rows, offsets[groups], n_rows[groups], points)

        return self.solver(_GroupedData(expand, n_rows, prior, has_prior))

    def in_passes(self, rows: DataFrame, n_groups: int) -> Sequence:
        prior_table = (
            rows.filter("is_prior")
            .select("part", "features")
            .limit(n_groups + 1)
            .toArrow()
        )
        prior, has_prior = self._priors(
            n_groups, prior_table["part"].to_numpy(), prior_table["features"]
        )
        with DenseLoss(
            rows.filter("NOT is_prior"), self.width, col("part"), n_groups
        ) as loss:

            def expand(groups: np.ndarray, points: np.ndarray) -> QuadraticExpansion:
                return loss.expand(points, groups[:, None].tolist())

            pilot = loss.approximate([[group] for group in range(n_groups)])
            return self.solver(
                _GroupedData(expand, pilot.n_rows, prior, has_prior, pilot)
            )


def _union_priors(
    rows: DataFrame, by: Sequence[str], priors: DataFrame | None
) -> DataFrame:
    """Append each prior model as an extra row of its group, avoiding a join on a skewed key."""
    data_df = rows.select(*by, lit(False).alias("is_prior"), "label", "features")
    if priors is None:
        return data_df
    priors_df = priors.select(
        *by, lit(True).alias("is_prior"), col("coef").alias("features")
    )
    return data_df.unionByName(priors_df, allowMissingColumns=True)


def fit_penalties_by_group(
    rows: DataFrame,
    by: Sequence[str],
    width: int,
    penalties: Sequence[str] = PENALTIES,
    weight: float = 1.0,
    priors: DataFrame | None = None,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Like :func:`fit_by_group`, but return one row per group and ``penalty``. All penalties share one shuffle."""
    if priors is not None and set(penalties) != {"l2"}:
        raise ValueError("only a ridge penalty can shrink towards earlier models")
    objectives = [Objective.of(penalty, weight) for penalty in penalties]

    def solve_groups(groups: _GroupedData) -> Sequence:
        results = []
        for objective in objectives:
            penalty_term = Penalty.uniform(groups.prior, objective.l1, objective.l2)
            start = (
                groups.prior
                if groups.pilot is None
                else penalty_term.minimiser(groups.pilot)
            )
            solution = minimise(
                groups.expand, groups.n_rows, penalty_term, start, stopping
            )
            results += [
                vectors(solution.loss.point),
                solution.objective,
                groups.n_rows,
                solution.n_iter,
                solution.converged,
            ]
        return results

    def build_model_struct(penalty: str) -> Column:
        fields = [col(f"{penalty}_{name}").alias(name) for name in _FIT_FIELDS]
        return struct(lit(penalty).alias("penalty"), *fields)

    schema = ", ".join(
        f"{penalty}_{name} {dtype}"
        for penalty in penalties
        for name, dtype in _FIT_FIELDS.items()
    )
    wide_df = fit_groups(
        _union_priors(rows, by, priors),
        by,
        _LogisticFitter(width, solve_groups, schema),
    )
    return wide_df.select(
        *by, inline(array(*map(build_model_struct, penalties)))
    ).filter("n_rows > 0")


def fit_by_group(
    rows: DataFrame,
    by: Sequence[str],
    width: int,
    penalty: str = "l2",
    weight: float = 1.0,
    priors: DataFrame | None = None,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Minimise each group's summed loss plus a ridge (``l2``) or lasso (``l1``) penalty.

    Returns the keys with ``coef, objective, n_rows, n_iter, converged`` for every non-empty
    group. A group with a ``coef`` in ``priors`` is shrunk towards that model instead of zero.
    """
    return fit_penalties_by_group(
        rows, by, width, [penalty], weight, priors, stopping
    ).drop("penalty")


def newton_step_by_group(
    rows: DataFrame,
    by: Sequence[str],
    width: int,
    models: DataFrame,
    weight: float = 1.0,
) -> DataFrame:
    """Take one full Newton step on each group's ridge objective, starting from its ``coef`` in ``models``.

    Returns the keys with the ``gradient`` before the step, the new ``coef`` and ``n_rows``, for
    every group that has both rows and a model.
    """

    def take_newton_step(groups: _GroupedData) -> Sequence:
        expansion = groups.expand(np.arange(len(groups.prior)), groups.prior)
        new_coef = Penalty.uniform(np.zeros_like(groups.prior), l2=weight).minimiser(
            expansion
        )
        return (
            vectors(expansion.gradient + weight * groups.prior),
            vectors(new_coef),
            groups.n_rows,
            groups.has_prior,
        )

    schema = (
        "gradient array<double>, coef array<double>, n_rows bigint, has_model boolean"
    )
    steps_df = fit_groups(
        _union_priors(rows, by, models),
        by,
        _LogisticFitter(width, take_newton_step, schema),
    )
    return steps_df.filter("has_model AND n_rows > 0").drop("has_model")
