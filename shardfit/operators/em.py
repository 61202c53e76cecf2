"""Expectation-maximisation over a distributed sample.

EM often needs hundreds of iterations. The first pass therefore summarises the sample in a small
sketch used to predict them, and the exact sufficient statistics of all predicted iterations are then
aggregated together (see :mod:`~shardfit.operators.lookahead`). A fit usually takes two or three passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from shardfit.kernels.mixture import (
    EmSettings,
    Start,
    sketch_sample,
    has_converged,
    run_m_step,
    compute_group_moments,
    compute_sufficient_stats,
)
from shardfit.operators.blocks import (
    MAX_PASS_CELLS,
    CachedBlocks,
    split_by_part,
    deserialize_blocks,
)
from shardfit.operators.lookahead import Step, run_speculatively
from shardfit.runtime import get_parallelism

SKETCH_BINS = 1024
# Maximum number of sketches combined in a single merge.
SKETCH_FAN_IN = 64
HORIZON = 512

_SKETCH_SCHEMA = "part long, source long, value double, count double"
_VALUES_IN_CACHE = 8192


def _to_sample_array(table: pa.Table) -> np.ndarray:
    sample = np.stack([table["value"].to_numpy(), table["count"].to_numpy()]).astype(
        float
    )
    if not np.isfinite(sample).all():
        raise ValueError(
            "a mixture is fitted to finite values; validate the rows first"
        )
    return sample


def _sketch_to_table(part: int, source: int, sketch: np.ndarray) -> pa.Table:
    ones = np.ones(sketch.shape[1], np.int64)
    return pa.table(
        {
            "part": part * ones,
            "source": source * ones,
            "value": sketch[0],
            "count": sketch[1],
        }
    )


class PartitionedSample(CachedBlocks):
    """The finite values of a column, grouped into at most ``n_parts`` parts.

    With ``tally``, values are pre-aggregated into counts. This helps with rounded values, whose
    cardinality stops growing with the table.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        part: Column | None = None,
        n_parts: int = 1,
        tally: bool = False,
    ):
        values = rows.select(
            (lit(0) if part is None else part).alias("part"), col(column).alias("value")
        )
        if tally:
            values = (
                values.groupBy("part", "value").count().coalesce(get_parallelism(rows))
            )
        else:
            values = values.withColumn("count", lit(1))
        super().__init__(values, col("part"), ["value", "count"], _to_sample_array)
        self.n_parts = n_parts

    @cached_property
    def sketches(self) -> dict[int, np.ndarray]:
        """A sketch of each non-empty part, preserving its count, mean and standard deviation."""
        n_bins, fan_in = SKETCH_BINS, SKETCH_FAN_IN

        def sketch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            by_part: dict[int, np.ndarray] = {}
            for batch in batches:
                source = batch["source"][0].as_py()
                for part, sample in deserialize_blocks(batch):
                    by_part[part] = sketch_sample(
                        (
                            np.hstack([by_part[part], sample])
                            if part in by_part
                            else sample
                        ),
                        n_bins,
                    )
            for part, sketch in by_part.items():
                yield from _sketch_to_table(part, source // fan_in, sketch).to_batches()

        def merge_sketches(table: pa.Table) -> pa.Table:
            part = table["part"][0].as_py()
            source = table["source"][0].as_py()
            return _sketch_to_table(
                part, source // fan_in, sketch_sample(_to_sample_array(table), n_bins)
            )

        partial = self.frame.withColumn("source", spark_partition_id()).mapInArrow(
            sketch_partition, _SKETCH_SCHEMA
        )
        sketches_per_part = self.n_tasks
        while sketches_per_part > 1 and sketches_per_part * self.n_parts > fan_in:
            partial = partial.groupBy("part", "source").applyInArrow(
                merge_sketches, _SKETCH_SCHEMA
            )
            sketches_per_part = -(-sketches_per_part // fan_in)
        return {
            part: sketch_sample(_to_sample_array(table), n_bins)
            for part, table in split_by_part(partial.toArrow())
        }

    def count(self, part: int = 0) -> int:
        """Return the number of values in the part."""
        return round(self.sketches[part][1].sum()) if part in self.sketches else 0

    def first_state(self, start: Start, settings: EmSettings, part: int = 0) -> EmState:
        """Build the initial state from ``start`` and the part's mean and population standard deviation."""
        sketch = self.sketches[part]
        _, mean, variance = compute_group_moments(sketch, np.array([sketch.shape[1]]))
        return EmState(0, start.mixture(mean[0], np.sqrt(variance[0]), settings), part)

    def sums(
        self, requests: Sequence[tuple[int, np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        """Compute exact sufficient statistics for each ``(part, mixture, center)`` in one pass."""
        requests_by_part: dict[int, list] = {}
        for slot, (part, mixture, center) in enumerate(requests):
            requests_by_part.setdefault(part, []).append((slot, mixture, center))

        def kernel(part: int, sample: np.ndarray):
            for chunk in np.array_split(
                sample, 1 + sample.shape[1] // _VALUES_IN_CACHE, axis=1
            ):
                for slot, mixture, center in requests_by_part[part]:
                    yield slot, compute_sufficient_stats(chunk, mixture, center)[0]

        totals = self.total(
            kernel,
            sum(1 + mixture.size for _, mixture, _ in requests),
            list(requests_by_part),
        )
        return [totals[slot] for slot in range(len(requests))]

    def mean_log_densities(
        self, mixtures: Sequence[np.ndarray], part: int = 0
    ) -> list[float]:
        """Compute the exact mean log density of the part's values under each mixture in one pass."""
        return [
            float(sums[0]) / self.count(part)
            for sums in self.sums([(part, m, m[1]) for m in mixtures])
        ]


class EmState(NamedTuple):
    """The mixture of one part after an iteration; iteration 0 is the initial state."""

    iteration: int
    mixture: np.ndarray
    part: int = 0
    converged: bool = False
    finished: bool = False


class _MeasuredMoments(NamedTuple):
    """Sketch-estimated and exact moments about ``center`` under one mixture."""

    part: int
    mixture: np.ndarray
    center: np.ndarray
    sketched: np.ndarray
    exact: np.ndarray | None = None


class _EmSolver:
    def __init__(self, sample: PartitionedSample, settings: EmSettings):
        self.sample, self.settings = sample, settings

    def measure(self, requests: Sequence[_MeasuredMoments]) -> list[_MeasuredMoments]:
        sums = self.sample.sums([request[:3] for request in requests])
        return [
            request._replace(exact=total[1:].reshape(3, -1))
            for request, total in zip(requests, sums)
        ]

    def guess(self, state: EmState, latest: _MeasuredMoments | None) -> None:
        return None

    def step(self, state: EmState, sums: _MeasuredMoments | None) -> Step:
        """Run one EM iteration on the sketch, correcting its error with exact sums from a nearby mixture, if any."""
        distance = (
            np.inf if sums is None else _relative_distance(state.mixture, sums.mixture)
        )
        is_near = distance < 0.1
        sketch = self.sample.sketches[state.part]
        sketched, center = compute_sufficient_stats(
            sketch, state.mixture, sums.center if is_near else None
        )
        moments = sketched = sketched[1:].reshape(3, -1)
        if is_near:
            moments = sums.exact + (sketched - sums.sketched)
            moments[0] = moments[0].clip(0.0)
        updated = run_m_step(state.mixture, moments, center, self.settings)

        is_exact = distance == 0
        if 0 < distance <= 1e-6:
            # The residual error is the change in the sketch's error between the two mixtures.
            scale = sums.exact[0] * updated[2] ** np.arange(3)[:, None]
            is_exact = bool(
                np.all(distance * np.abs(sums.exact - sums.sketched) <= 1e-14 * scale)
            )
        converged = bool(has_converged(state.mixture, updated, self.settings))
        iteration = state.iteration + 1
        if is_exact and not np.isfinite(updated).all():
            raise ArithmeticError(f"the mixture overflowed in iteration {iteration}")
        next_state = EmState(
            iteration,
            updated,
            state.part,
            converged,
            converged or iteration >= self.settings.max_iter,
        )
        return Step(
            next_state,
            _MeasuredMoments(state.part, state.mixture, center, sketched),
            is_exact,
        )


def _relative_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Return the largest parameter difference: relative for weights, in standard deviations otherwise."""
    return float((np.abs(a - b) / np.maximum(a, b)[[0, 2, 2]].clip(1e-300)).max())


def iterate_em(
    sample: PartitionedSample, initial_states: Sequence[EmState], settings: EmSettings
) -> Iterator[list[list[EmState]]]:
    """Run EM from each initial state; after each pass, yield the iterations that each run completed."""
    initial_states = [
        s._replace(finished=s.converged or s.iteration >= settings.max_iter)
        for s in initial_states
    ]
    n_cells = sum(1 + state.mixture.size for state in initial_states)
    return run_speculatively(
        _EmSolver(sample, settings),
        initial_states,
        max(1, min(HORIZON, MAX_PASS_CELLS // (64 * n_cells + 1))),
    )


def run_em(
    sample: PartitionedSample, initial_states: Sequence[EmState], settings: EmSettings
) -> list[EmState]:
    """Run EM from each initial state and return the final states."""
    states = list(initial_states)
    for completed in iterate_em(sample, initial_states, settings):
        states = [new[-1] if new else old for old, new in zip(states, completed)]
    return states
