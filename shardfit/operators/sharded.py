"""Divide-and-conquer logistic regression: fit each shard independently, then average once.

The full penalty applies to each shard and the mean is unweighted, so the average of K shards resembles
a whole-table fit with K times the penalty. K is therefore a statistical choice; it does not limit
task parallelism.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shardfit.functions.scalar import ColumnOrName
from shardfit.kernels.newton import Penalty, Stopping
from shardfit.operators.dense import DenseLoss
from shardfit.operators.grouped import fit_penalties_by_group
from shardfit.operators.logistic import solve
from shardfit.operators.models import average_models
from shardfit.operators.objectives import Fit, Objective
from shardfit.operators.sampling import DEFAULT_SEED
from shardfit.operators.sharding import (
    split_by_order,
    random_shard,
    shard_start_offsets,
)
from shardfit.runtime import checkpoint, create_local_df

# Maximum number of shards fitted without a shuffle. Above this, a grouped fit is worth the shuffle cost.
MAX_SHARDS_IN_PLACE = 32

SHARD_MODELS = "penalty string, shard int, coef array<double>, objective double, n_rows bigint, n_iter int, converged boolean"


def fit_shards(
    rows: DataFrame,
    width: int,
    n_shards: int,
    penalties: Sequence[str] = ("l2",),
    weight: float = 1.0,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Eagerly fit one model per penalty and ``shard`` on valid rows. All penalties share each pass over the data."""
    if n_shards > MAX_SHARDS_IN_PLACE:
        fits = fit_penalties_by_group(
            rows, ["shard"], width, penalties, weight, stopping=stopping
        )
        return checkpoint(fits.select("penalty", *fits.drop("penalty").columns))
    with DenseLoss(rows, width, col("shard"), n_shards) as loss:
        model_keys = [
            (name, shard) for name in penalties for shard in sorted(loss.pilot)
        ]
        fits = solve(
            loss,
            [Objective.of(name, weight, parts=[shard]) for name, shard in model_keys],
            stopping,
        )
    records = [
        (*key, fit.coef, fit.objective, fit.n_rows, fit.n_iter, fit.converged)
        for key, fit in zip(model_keys, fits)
    ]
    return create_local_df(rows.sparkSession, records, SHARD_MODELS)


def fit_sharded(
    rows: DataFrame,
    width: int,
    n_shards: int,
    key: str,
    penalties: Sequence[str] = ("l2",),
    weight: float = 1.0,
    seed: int = DEFAULT_SEED,
    stopping: Stopping = Stopping(),
) -> DataFrame:
    """Fit one shard-averaged model per ``penalty``. Shards are assigned by hashing ``key``, which needs no extra pass."""
    sharded_df = rows.withColumn("shard", random_shard(key, n_shards, seed))
    return average_models(
        fit_shards(sharded_df, width, n_shards, penalties, weight, stopping),
        ["penalty"],
        width,
    )


def fit_shards_newton(
    rows: DataFrame,
    width: int,
    n_shards: int,
    penalty: str,
    weight: float,
    criteria: Mapping[str, Stopping],
) -> DataFrame:
    """Fit shard models with full, undamped (proximal) Newton steps from zero, for each ``setting`` in ``criteria``.

    Unlike :func:`fit_shards`, this uses no warm start, so its iteration counts match the textbook method.
    The settings differ only in when they stop the same sequence of iterates, so they share all passes.
    """
    objective = Objective.of(penalty, weight)
    records = []
    with DenseLoss(rows, width, col("shard"), n_shards) as loss:
        coefs, n_iter = np.zeros((n_shards, width)), 0
        pending = {
            (setting, shard) for setting in criteria for shard in range(n_shards)
        }
        while shards := sorted({shard for _, shard in pending}):
            regularizer = Penalty.uniform(
                np.zeros((len(shards), width)), objective.l1, objective.l2
            )
            expansion, n_iter = (
                loss.expand(coefs[shards], [[shard] for shard in shards]),
                n_iter + 1,
            )
            coefs[shards] = regularizer.minimiser(expansion)
            for setting, shard in sorted(pending):
                previous, stopping = (
                    expansion.take(bisect_left(shards, shard)),
                    criteria[setting],
                )
                converged = bool(
                    stopping.is_short(coefs[shard] - previous.point, coefs[shard])
                )
                if converged or n_iter >= stopping.max_iter or not previous.n_rows:
                    pending.remove((setting, shard))
                    result = (
                        coefs[shard].tolist(),
                        int(previous.n_rows),
                        n_iter,
                        converged,
                    )
                    records += (
                        [(setting, penalty, shard, *result)] if previous.n_rows else []
                    )
    return create_local_df(
        rows.sparkSession,
        records,
        f"setting string, {SHARD_MODELS.replace('objective double, ', '')}",
    )


def count_feature_votes(
    rows: DataFrame, width: int, n_shards: int, weight: float
) -> list[int]:
    """Count the shards whose mean-loss lasso fit selects each feature. Returns an empty list for empty input."""
    with DenseLoss(rows, width, col("shard"), n_shards) as loss:
        fits = solve(
            loss,
            [
                Objective(l1=weight, mean_loss=True, parts=[shard])
                for shard in loss.pilot
            ],
        )
    return np.count_nonzero([fit.coef for fit in fits], axis=0).tolist() if fits else []


def mean_coef(fits: Sequence[Fit]) -> list[float]:
    """Return the unweighted mean of the shard coefficients. All fits must have converged."""
    if not all(fit.converged for fit in fits):
        raise ArithmeticError(
            "a shard's fit did not converge, so its model cannot be averaged"
        )
    return np.mean([fit.coef for fit in fits], axis=0).tolist()


def average_and_correct(
    rows: DataFrame, width: int, n_shards: int, weight: float = 1.0
) -> tuple[list[float], list[float]] | None:
    """Return the shard-averaged ridge model before and after one whole-table Newton step.

    The step costs one extra pass and removes most of the averaging bias. Returns None for
    empty input.
    """
    with DenseLoss(rows, width, col("shard"), n_shards) as loss:
        fits = solve(
            loss, [Objective(l2=weight, parts=[shard]) for shard in loss.pilot]
        )
        if not fits:
            return None
        avg_coef = mean_coef(fits)
        expansion = loss.expand(np.array([avg_coef]))
    return (
        avg_coef,
        Penalty.uniform(np.zeros((1, width)), l2=weight)
        .minimiser(expansion)[0]
        .tolist(),
    )


def average_by_shard_count(
    rows: DataFrame,
    width: int,
    shard_counts: Sequence[int],
    order_by: Sequence[ColumnOrName],
    weight: float = 1.0,
) -> dict[int, list[float]]:
    """Return the ridge model averaged over contiguous shards, for each shard count not exceeding the row count.

    The table is split once, at the union of the offsets for all shard counts. Every shard is then a
    contiguous range of those splits, so all shards are fitted in the same passes.
    """

    def get_split_offsets(n_rows: int) -> list[int]:
        return sorted(
            {
                offset
                for count in shard_counts
                for offset in shard_start_offsets(n_rows, count)
            }
        )

    splits = split_by_order(rows, order_by, get_split_offsets, "piece")
    n_splits = len(splits.cuts) + 1
    valid_counts = [count for count in shard_counts if count <= splits.n_rows]
    objectives = []
    for count in valid_counts:
        first_splits = [
            bisect_right(splits.cuts, start)
            for start in shard_start_offsets(splits.n_rows, count)
        ]
        objectives += [
            Objective(l2=weight, parts=range(*bounds))
            for bounds in pairwise([0, *first_splits, n_splits])
        ]
    with DenseLoss(splits.rows, width, col("piece"), n_splits) as loss:
        fits = iter(solve(loss, objectives))
    return {
        count: mean_coef([next(fits) for _ in range(count)]) for count in valid_counts
    }
