"""Training for sparse shards with too many rows for one task. Optimizer state stays on the executors.

Each shard is divided into splits of bounded size. In each pass, the task running a shard's optimizer sends
the trial weights to its splits and receives their sums; only progress is collected to the driver.

Pair RDDs are used because a DataFrame loses its partitioning after a Python UDF, so the step
history, which is most of the optimizer state, would be reshuffled in every pass.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from shardfit.kernels.logistic import SparseRows
from shardfit.kernels.quasi_newton import LineSearch, SearchSettings, WeightSlice
from shardfit.operators.blocks import CachedBlocks
from shardfit.operators.objectives import Objective
from shardfit.runtime import get_parallelism, get_shared_dir

log = logging.getLogger(__name__)

# Maximum number of splits evaluated per task.
SPLITS_PER_TASK = 4

SHARD_WEIGHTS_SCHEMA = "shard int, feature_index int, weight double, converged boolean"


class Shard(NamedTuple):
    """A shard's ID, its row count and the IDs of the splits (block parts) that contain its rows."""

    number: int
    n_rows: int
    pieces: range


class _OptimizerState(NamedTuple):
    """Optimizer state between passes. Of the ``n_past`` history steps, it stores only the one just taken, if any."""

    indices: np.ndarray
    search: dict
    vectors: dict
    n_past: int = 0
    taken: Sequence[tuple[np.ndarray, np.ndarray]] = ()

    @property
    def finished(self) -> bool:
        return self.search.get("finished", False)


def fit_split_shards(
    blocks: CachedBlocks,
    shards: Sequence[Shard],
    objective: Objective,
    settings: SearchSettings,
) -> DataFrame:
    """Fit each shard starting from zero weights and return ``shard, feature_index, weight, converged``."""
    spark = blocks.frame.sparkSession
    n_shards = len(shards)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    split_to_shard = [key for key, shard in enumerate(shards) for _ in shard.pieces]
    n_tasks = max(
        min(len(split_to_shard), get_parallelism(blocks.frame)),
        math.ceil(len(split_to_shard) / SPLITS_PER_TASK),
    )

    def replicate_trial(record: tuple[int, tuple]) -> list[tuple]:
        key = record[0]
        state = _OptimizerState(*record[1])
        trial = key, state.indices, state.vectors["trial"]
        return (
            []
            if state.finished
            else [(split_id, trial) for split_id in shards[key].pieces]
        )

    def update_state(record: tuple[int, list]) -> tuple[int, tuple]:
        key, (stored, *sums_and_history) = record
        state = _OptimizerState(*stored)
        return key, (
            stored
            if state.finished
            else _advance(
                state, shards[key].n_rows, objective, settings, *sums_and_history
            )
        )

    def to_rows(record: tuple[int, tuple]) -> Iterator[tuple]:
        shard_id = shards[record[0]].number
        state = _OptimizerState(*record[1])
        weights = zip(state.indices.tolist(), state.vectors["weights"].tolist())
        return (
            (shard_id, index, weight, state.search["converged"])
            for index, weight in weights
        )

    blocks.frame.unpersist()
    splits = _persist(
        _cogroup_copartitioned([blocks.frame.rdd.partitionBy(n_tasks)]).mapValues(
            _concat_blocks
        )
    )
    indices = splits.map(
        lambda record: (split_to_shard[record[0]], SparseRows(*record[1]).indices)
    )
    states = _persist(
        indices.reduceByKey(np.union1d, n_shards).mapValues(_initial_state)
    )
    history = []
    try:
        while True:
            trials = states.flatMap(replicate_trial).partitionBy(n_tasks)
            sums = (
                _cogroup_copartitioned([splits, trials])
                .values()
                .flatMap(_evaluate_split)
                .reduceByKey(np.add, n_shards)
            )
            cogrouped = _cogroup_copartitioned(
                [states, sums, *(steps for steps, _ in history)]
            )
            prev_states, states = states, _persist(
                cogrouped.map(update_state, preservesPartitioning=True)
            )
            states.checkpoint()
            active = states.flatMapValues(_active_iteration_counts).collectAsMap()
            sums.cleanShuffleDependencies()
            prev_states.unpersist()
            log.info("%d of %d shards are still searching", len(active), n_shards)
            if not active:
                return spark.createDataFrame(
                    states.flatMap(to_rows), SHARD_WEIGHTS_SCHEMA
                )
            history.append(
                (
                    _persist(
                        states.flatMapValues(
                            lambda stored: _OptimizerState(*stored).taken
                        )
                    ),
                    active,
                )
            )
            while history and all(
                n_iter - history[0][1][key] >= settings.corrections
                for key, n_iter in active.items()
            ):
                history.pop(0)[0].unpersist()
    finally:
        for rdd in (splits, states, *(steps for steps, _ in history)):
            rdd.unpersist()


def _persist(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _cogroup_copartitioned(rdds: list[RDD]) -> RDD:
    """Group the values of co-partitioned RDDs by key, in input RDD order, without a shuffle."""

    def group_by_key(records: Iterable[tuple]) -> Iterable[tuple[int, list]]:
        values = defaultdict(list)
        for key, value in records:
            values[key].append(value)
        return values.items()

    return (
        rdds[0]
        .context.union(rdds)
        .mapPartitions(group_by_key, preservesPartitioning=True)
    )


def _concat_blocks(packed: list[bytes]) -> tuple:
    """Concatenate serialized blocks of row lengths, indices and signed values into one set of sparse rows."""
    lengths, entry_indices, values = map(
        np.concatenate, zip(*map(pickle.loads, packed))
    )
    indices = np.unique(entry_indices)
    return tuple(
        SparseRows(
            lengths,
            indices,
            np.searchsorted(indices, entry_indices).astype(np.int32),
            values,
        )
    )


def _initial_state(indices: np.ndarray) -> tuple:
    return tuple(
        _OptimizerState(
            indices, {}, dict.fromkeys(["weights", "trial"], np.zeros(len(indices)))
        )
    )


def _evaluate_split(met: list[tuple]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a split's loss, gradient and Hessian diagonal as one vector, if it has both rows and trial weights."""
    if len(met) == 2:
        rows, (key, indices, trial) = SparseRows(*met[0]), met[1]
        positions = np.searchsorted(indices, rows.indices)
        sums = np.zeros(1 + 2 * len(indices))
        sums[0], sums[1 + positions], sums[1 + len(indices) + positions] = rows.sums(
            trial[positions]
        )
        yield key, sums


def _advance(
    state: _OptimizerState,
    n_rows: int,
    objective: Objective,
    settings: SearchSettings,
    sums: np.ndarray,
    *history: tuple,
) -> tuple:
    """Update the optimizer from the sums at its trial weights and its step history (oldest first), and set the next trial."""
    search = LineSearch(settings)
    vars(search).update(state.search)
    steps, changes = np.empty((2, state.n_past, len(state.indices)))
    for lag in range(1, state.n_past + 1):
        steps[-lag], changes[-lag] = history[-lag]
    penalties = objective.sparse_penalties(state.indices, n_rows)
    n_accepted = len(search.history)
    weight_slice = WeightSlice(
        *penalties, settings.corrections, steps=steps, changes=changes, **state.vectors
    )
    weight_slice.follow(
        search.decide(sums[0], [weight_slice.report(*np.split(sums[1:], 2))])
    )

    new_steps = (
        list(zip(weight_slice.steps[-1:], weight_slice.changes[-1:]))
        if len(search.history) > n_accepted
        else []
    )
    search_state = {
        name: value for name, value in vars(search).items() if name != "settings"
    }
    vectors = {
        name: getattr(weight_slice, name)
        for name in ("weights", "trial", "direction", "current")
    }
    return tuple(
        _OptimizerState(
            state.indices, search_state, vectors, len(weight_slice.steps), new_steps
        )
    )


def _active_iteration_counts(stored: tuple) -> list[int]:
    """Return the optimizer's iteration count as a one-element list, or an empty list if it has finished."""
    state = _OptimizerState(*stored)
    return [] if state.finished else [len(state.search["history"]) - 1]
