"""Logistic loss over dense labelled rows, with quadratic expansions at arbitrary points for the solvers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shardfit.kernels.logistic import QuadraticExpansion, compute_dense_sums
from shardfit.kernels.newton import Penalty, Stopping, minimise
from shardfit.operators.blocks import (
    MAX_PASS_CELLS,
    CachedBlocks,
    vectors_to_matrix,
    labels_to_signs,
)

# Approximate number of rows per weight sampled from a block for its pilot fit.
_PILOT_ROWS_PER_WEIGHT = 512


def to_signed_rows(table: pa.Table, width: int, bias: bool = False) -> np.ndarray:
    """Multiply ``features`` by the ``label`` sign (+1 or -1), with a constant last feature if ``bias`` is set."""
    signs = labels_to_signs(table["label"])[:, None]
    rows = vectors_to_matrix(table["features"], width) * signs
    return np.hstack([rows, signs]) if bias else rows


def _fit_pilot_model(rows: np.ndarray) -> np.ndarray:
    """Fit a ridge model to a sample of a block's rows, using loose tolerances."""
    origin = np.zeros((1, rows.shape[1]))
    sample = rows[:: 1 + len(rows) // (_PILOT_ROWS_PER_WEIGHT * rows.shape[1])]
    fit = minimise(
        lambda _, point: QuadraticExpansion.from_sums(
            point, compute_dense_sums(sample, point)
        ),
        np.array([len(sample)]),
        Penalty.uniform(origin, l2=1.0),
        origin,
        Stopping(max_iter=20, eps_abs=1e-2, eps_rel=1e-2),
    )
    return fit.loss.point


class DenseLoss(CachedBlocks):
    """Logistic loss over valid ``label, features`` rows, aggregated separately for up to ``n_parts`` parts."""

    def __init__(
        self,
        rows: DataFrame,
        width: int,
        part: Column | None = None,
        n_parts: int = 1,
        bias: bool = False,
    ):
        super().__init__(
            rows,
            part,
            ["label", "features"],
            lambda table: to_signed_rows(table, width, bias),
        )
        self.width = width
        self.n_weights = width + bias
        self.n_parts = n_parts
        self.cells = 2 + self.n_weights * (1 + self.n_weights)

    @cached_property
    def pilot(self) -> dict[int, np.ndarray]:
        """The exact row count and a quadratic approximation of the loss for each non-empty part.

        Each task expands the loss around a rough fit to its first block of the part. Warm-starting Newton's
        method from the minimiser of the summed quadratics takes about half as many passes as starting from zero.
        """
        pilot_coefs: dict[int, np.ndarray] = {}

        def kernel(part: int, rows: np.ndarray):
            if part not in pilot_coefs:
                pilot_coefs[part] = _fit_pilot_model(rows)
            coef = pilot_coefs[part]
            origin_expansion = QuadraticExpansion.from_sums(
                coef, compute_dense_sums(rows, coef)
            ).moved_to(0 * coef)
            yield part, np.concatenate(
                [field.ravel() for field in origin_expansion[1:]]
            )

        return self.total(kernel, self.cells * self.n_parts)

    def approximate(
        self, part_sets: Sequence[Collection[int] | None]
    ) -> QuadraticExpansion:
        """Return the pilot quadratic approximation for each set of parts. None selects all parts."""
        sums = np.zeros((len(part_sets), self.cells))
        for total, part_set in zip(sums, part_sets):
            total += sum(
                self.pilot.get(part, 0.0)
                for part in (self.pilot if part_set is None else part_set)
            )
        return QuadraticExpansion.from_sums(
            np.zeros((len(part_sets), self.n_weights)), sums
        )

    def expand(
        self,
        points: np.ndarray,
        part_sets: Sequence[Collection[int] | None] | None = None,
    ) -> QuadraticExpansion:
        """Compute the exact loss, gradient and Hessian at each point, over that point's set of parts."""
        part_sets = part_sets or [None] * len(points)
        chunk_size = max(1, MAX_PASS_CELLS // self.cells)
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(points), chunk_size)
        )
        return QuadraticExpansion.from_sums(
            points,
            np.concatenate([self._sums(points[c], part_sets[c]) for c in chunks]),
        )

    def _sums(
        self, points: np.ndarray, part_sets: Sequence[Collection[int] | None]
    ) -> np.ndarray:
        global_slots = []
        slots_by_part = defaultdict(list)
        for slot, part_set in enumerate(part_sets):
            for slots in (
                [global_slots]
                if part_set is None
                else (slots_by_part[part] for part in part_set)
            ):
                slots.append(slot)

        def kernel(part: int, rows: np.ndarray):
            slots = global_slots + slots_by_part[part]
            return zip(slots, compute_dense_sums(rows, points[slots]))

        totals = self.total(
            kernel,
            self.cells * len(points),
            None if global_slots else list(slots_by_part),
        )
        return np.stack(
            [totals.get(slot, np.zeros(self.cells)) for slot in range(len(points))]
        )
