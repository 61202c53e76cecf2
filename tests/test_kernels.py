"""Property-based tests of the NumPy kernels on random problems. These do not use Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardfit.kernels.logistic import (
    SparseRows,
    compute_dense_sums,
    expand_loss_by_group,
)
from shardfit.kernels.mixture import sketch_sample, compute_group_moments
from shardfit.kernels.newton import Penalty, Stopping, minimise
from shardfit.kernels.quasi_newton import QuasiNewton, SearchSettings
from tests.support import brute_force as plain

seeds = st.integers(0, 2**32)
many = settings(max_examples=60, deadline=None, derandomize=True, database=None)


def make_ill_conditioned_groups(rng, n_groups: int = 30, n_features: int = 6):
    """Generate groups of 1 to 39 rows with a duplicate feature, an all-zero feature and widely varying scales."""
    sizes = rng.integers(1, 40, n_groups)
    x = rng.normal(size=(sizes.sum(), n_features)) * 10.0 ** rng.integers(
        -1, 3, n_features
    )
    x[:, 1], x[:, 2] = x[:, 0], 0.0
    y = 1.0 * (rng.random(len(x)) < plain.probability(x[:, 0]))
    return x, y, np.cumsum(sizes) - sizes, sizes


@many
@given(seeds, st.sampled_from([1, 2, 9]))
def test_dense_sums_match_reference_formulas(seed, n_points):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(50, 5))
    points = rng.normal(size=(n_points, 5)) * rng.choice([1, 500])
    for w, sums in zip(points, compute_dense_sums(x, points)):
        expected = [
            50,
            plain.loss(x, 1, w),
            *plain.gradient(x, 1, w),
            *plain.hessian(x, w).ravel(),
        ]
        assert sums == pytest.approx(expected, abs=1e-10)


@many
@given(
    seeds,
    st.sampled_from([(0.0, 1.0), (1.0, 0.0), (0.05, 0.0), (0.5, 0.5)]),
    st.sampled_from([0, 1, 30]),
)
def test_newton_satisfies_optimality_conditions_from_any_initial_point(
    seed, penalty_weights, center_scale
):
    rng, (l1, l2) = np.random.default_rng(seed), penalty_weights
    x, y, starts, sizes = make_ill_conditioned_groups(rng)
    centers = center_scale * rng.normal(size=(len(sizes), x.shape[1]))
    signed_x = x * (2 * y - 1)[:, None]
    result = minimise(
        lambda groups, points: expand_loss_by_group(
            signed_x, starts[groups], sizes[groups], points
        ),
        sizes,
        Penalty.uniform(centers, l1, l2),
        centers,
        Stopping(),
    )
    assert result.converged.all()
    for w, center, start, size in zip(result.loss.point, centers, starts, sizes):
        grad = plain.gradient(
            x[start : start + size], y[start : start + size], w
        ) + l2 * (w - center)
        assert np.where(
            w == 0, plain.soft_threshold(grad, l1), grad + l1 * np.sign(w)
        ) == pytest.approx(0, abs=1e-4)


@many
@given(seeds, st.sampled_from([(0.0, 1.0), (0.5, 0.0)]))
def test_quasi_newton_converges_monotonically_to_optimum(seed, penalty_weights):
    rng, (l1, l2) = np.random.default_rng(seed), penalty_weights
    x = (
        rng.normal(size=(40, 30))
        * (rng.random((40, 30)) < 0.15)
        * 10.0 ** rng.integers(-1, 2, 30)
    )
    sparse_rows = SparseRows(
        (x != 0).sum(axis=1), np.arange(30), np.nonzero(x)[1], x[x != 0]
    )
    optimizer = QuasiNewton(
        np.zeros(30), l1, l2, SearchSettings(max_iter=5000, tol=1e-7)
    )
    while not optimizer.finished:
        optimizer.update(*sparse_rows.sums(optimizer.trial))
    w = optimizer.weights
    grad = plain.gradient(x, 1, w) + l2 * w
    assert optimizer.converged and optimizer.history == sorted(
        optimizer.history, reverse=True
    )
    assert np.where(
        w == 0, plain.soft_threshold(grad, l1), grad + l1 * np.sign(w)
    ) == pytest.approx(0, abs=1e-4)


@many
@given(seeds, st.sampled_from([1, 2, 7, 3000]), st.sampled_from([0.0, 1e6]))
def test_sketch_preserves_count_and_first_three_moments(seed, n_values, offset):
    rng = np.random.default_rng(seed)
    sample = np.stack(
        [
            offset + rng.exponential(size=n_values).round(3),
            rng.integers(1, 1000, n_values),
        ]
    )
    partial_sketches = np.hstack(
        [
            sketch_sample(half, 16)
            for half in np.array_split(sample, min(2, n_values), axis=1)
        ]
    )
    sketch = sketch_sample(partial_sketches, 16)
    assert sketch.shape[1] <= 32
    moments = [
        np.ravel(compute_group_moments(s, np.array([s.shape[1]]), order=3))
        for s in (sketch, sample)
    ]
    assert moments[0] == pytest.approx(moments[1], rel=1e-8, abs=1e-8)
