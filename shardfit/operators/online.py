"""Online ridge logistic regression, updated batch by batch with fixed-size state.

Previous rows are summarized by their optimum and the Hessian at that point (Luo and Song, 2020). This
quadratic approximation becomes inaccurate when an atypical batch moves the optimum far, so the state
also keeps a small uniform reservoir sample of the rows to capture the loss's higher-order terms.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shardfit.kernels.logistic import QuadraticExpansion, compute_dense_sums
from shardfit.kernels.newton import Penalty, Stopping, minimise
from shardfit.operators.dense import DenseLoss, to_signed_rows

# Loose tolerances suffice: the last Newton step squares the error, leaving it far below the reservoir's sampling error.
_STOPPING = Stopping(eps_abs=1e-3, eps_rel=1e-3)


class OnlineModel(NamedTuple):
    """The optimum over ``n_rows`` rows, the objective's Hessian there, and a reservoir sample of the signed rows."""

    coef: np.ndarray
    curvature: np.ndarray
    memory: np.ndarray
    n_rows: int

    @classmethod
    def blank(cls, n_features: int, l2_weight: float = 1.0) -> OnlineModel:
        """Create an untrained model with the given ridge penalty weight."""
        return cls(
            np.zeros(n_features),
            l2_weight * np.eye(n_features),
            np.zeros((0, n_features)),
            0,
        )


def _quadratic_penalty(hessian: np.ndarray, center: np.ndarray) -> Penalty:
    return Penalty.uniform(center[None])._replace(l2=hessian[None])


def _approximate_prior_objective(model: OnlineModel) -> tuple[float, Penalty]:
    """Return a reservoir loss weight and a quadratic penalty that together match the model's optimum and Hessian."""
    reservoir_loss = QuadraticExpansion.from_sums(
        model.coef, compute_dense_sums(model.memory, model.coef[None])[0]
    )
    # Use the largest weight that keeps the quadratic convex, capped at the number of rows each sampled row represents.
    max_eigenvalue = np.linalg.eigvals(
        np.linalg.solve(model.curvature, reservoir_loss.hessian)
    ).real.max()
    weight = min(
        0.98 / max(max_eigenvalue, 1e-300), model.n_rows / max(len(model.memory), 1)
    )
    residual_hessian = model.curvature - weight * reservoir_loss.hessian
    return weight, _quadratic_penalty(
        residual_hessian,
        model.coef
        + np.linalg.solve(residual_hessian, weight * reservoir_loss.gradient),
    )


def _update_reservoir(
    model: OnlineModel, batch_df: DataFrame, n_rows: int, target_size: int
) -> np.ndarray:
    """Draw a uniform sample of about ``target_size`` of all ``n_rows`` rows from the reservoir and the new batch."""
    n_features = len(model.coef)
    old_rate, new_rate = (
        target_size / max(count, target_size) for count in (model.n_rows, n_rows)
    )
    keep_mask = (
        np.random.default_rng(n_rows).random(len(model.memory)) < new_rate / old_rate
    )
    batch_sample = (
        batch_df.select("label", "features").sample(new_rate, seed=n_rows).toArrow()
    )
    return np.vstack(
        [model.memory[keep_mask], to_signed_rows(batch_sample, n_features)]
    )


def update_online_model(
    model: OnlineModel, batch_df: DataFrame, samples_per_feature: int = 256
) -> OnlineModel:
    """Return the model updated with a batch of valid rows, using the exact loss over the whole batch.

    The reservoir keeps about ``samples_per_feature`` rows per feature for use in later updates.
    """
    with DenseLoss(batch_df, len(model.coef)) as loss:
        approx_loss = loss.approximate([None])
        if not approx_loss.n_rows[0]:
            return model
        weight, penalty = _approximate_prior_objective(model)

        def expand_combined_loss(
            _: np.ndarray, point: np.ndarray
        ) -> QuadraticExpansion:
            reservoir_loss = QuadraticExpansion.from_sums(
                point, weight * compute_dense_sums(model.memory, point)
            )
            return QuadraticExpansion(
                point, *map(np.add, loss.expand(point)[1:], reservoir_loss[1:])
            )

        initial_point = _quadratic_penalty(model.curvature, model.coef).minimiser(
            approx_loss
        )
        optimum = minimise(
            expand_combined_loss,
            approx_loss.n_rows + weight * len(model.memory),
            penalty,
            initial_point,
            _STOPPING,
        ).loss.take(0)
    n_rows = model.n_rows + int(approx_loss.n_rows[0])
    reservoir = _update_reservoir(
        model, batch_df, n_rows, samples_per_feature * len(model.coef)
    )
    return OnlineModel(
        optimum.point, optimum.hessian + penalty.l2[0], reservoir, n_rows
    )
