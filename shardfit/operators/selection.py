"""Model selection across penalties and solvers. Candidates share one cached table and each pass over it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shardfit.operators.dense import DenseLoss
from shardfit.operators.logistic import fit_objectives, solve
from shardfit.operators.objectives import Fit, Objective
from shardfit.operators.sharded import mean_coef


def lasso_path(
    df: DataFrame, width: int, penalty_weights: Sequence[float]
) -> dict[float, Fit]:
    """Fit a lasso model on the mean loss for each penalty weight."""
    objectives = [Objective(l1=weight, mean_loss=True) for weight in penalty_weights]
    return dict(zip(penalty_weights, fit_objectives(df, width, objectives)))


def cross_validate_ridge(
    df: DataFrame,
    width: int,
    fold_col: Column,
    n_folds: int,
    penalty_weights: Sequence[float],
) -> tuple[dict[float, float], int]:
    """Return the mean held-out loss for each ridge penalty weight, and the row count.

    ``fold_col`` gives each row's fold index. Every row is scored by the model trained without its fold.
    """
    with DenseLoss(df, width, fold_col, n_folds) as loss:
        folds = set(loss.pilot)
        if not folds:
            return {}, 0
        grid = [
            (weight, test_fold)
            for weight in penalty_weights
            for test_fold in sorted(folds)
        ]
        fits = solve(
            loss,
            [
                Objective(l2=weight, parts=folds - {test_fold})
                for weight, test_fold in grid
            ],
        )
        held_out = loss.expand(
            np.array([fit.coef for fit in fits]), [[test_fold] for _, test_fold in grid]
        )
    n_rows = int(held_out.n_rows[: len(folds)].sum())
    return (
        dict(
            zip(
                penalty_weights,
                (held_out.loss.reshape(-1, len(folds)).sum(axis=1) / n_rows).tolist(),
            )
        ),
        n_rows,
    )


def fit_candidate_models(
    df: DataFrame, width: int, n_shards: int, penalty_weight: float = 1.0
) -> dict[str, list[float]]:
    """Fit five candidate models on the same sharded rows and return their weights, or an empty dict for empty input.

    The candidates are ridge and lasso, each fitted on the whole table and averaged over shards,
    and ridge on the mean loss with a penalised intercept.
    """
    with DenseLoss(df, width, col("shard"), n_shards, bias=True) as loss:
        shards = [[shard] for shard in loss.pilot]
        if not shards:
            return {}
        candidates = {
            "whole_ridge": [Objective(l2=penalty_weight)],
            "whole_lasso": [Objective(l1=penalty_weight)],
            "sharded_ridge": [
                Objective(l2=penalty_weight, parts=shard) for shard in shards
            ],
            "sharded_lasso": [
                Objective(l1=penalty_weight, parts=shard) for shard in shards
            ],
            "mean_loss_ridge": [
                Objective(l2=penalty_weight, intercept="penalized", mean_loss=True)
            ],
        }
        fits = iter(
            solve(
                loss,
                [
                    objective
                    for objectives in candidates.values()
                    for objective in objectives
                ],
            )
        )
    fits_by_model = {
        name: [next(fits) for _ in objectives]
        for name, objectives in candidates.items()
    }
    return {
        name: mean_coef(group) if len(group) > 1 else group[0].weights
        for name, group in fits_by_model.items()
    }
