"""Expectation-maximisation (EM) kernels for one-dimensional Gaussian mixtures.

A mixture is an array whose three rows are the components' weights, means and standard deviations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LOG_SQRT_TWO_PI = 0.5 * np.log(2 * np.pi)
# Lower bound on component standard deviations, so that squared z-scores stay finite.
_MIN_STDDEV = 1e-120


class EmSettings(NamedTuple):
    """EM stops once the absolute changes of all means and standard deviations sum to at most ``tol``.

    Standard deviations are floored at ``min_stddev``. A component whose responsibilities sum to less
    than ``min_count`` keeps its mean and standard deviation.
    """

    tol: float = 1e-3
    max_iter: int = 1000
    min_stddev: float = 1e-3
    min_count: float = 1e-9


class Start(NamedTuple):
    """Initial component weights and offsets from the sample mean. Components start at the sample standard deviation."""

    weights: tuple[float, ...] = (0.3, 0.3, 0.4)
    offsets: tuple[float, ...] = (0.0, -1.0, 1.0)

    def mixture(self, mean, stddev, settings: EmSettings) -> np.ndarray:
        """Build the initial mixture for one sample, or for a batch of samples along the last axis."""
        if len(self.weights) != len(self.offsets) or min(self.weights) <= 0:
            raise ValueError(
                f"a start needs one positive weight per offset, got {self}"
            )
        weights = np.multiply.outer(
            np.divide(self.weights, sum(self.weights)), np.ones_like(mean)
        )
        floored_stddev = np.maximum(stddev, settings.min_stddev)
        return np.stack(
            np.broadcast_arrays(
                weights, np.add.outer(self.offsets, mean), floored_stddev
            )
        )


def shares(
    values: np.ndarray,
    log_peak_density: np.ndarray,
    mean: np.ndarray,
    stddev: np.ndarray,
):
    """Compute each component's responsibility for each value, and each value's log density."""
    scores = (values - mean) / stddev
    scores *= scores
    scores *= -0.5
    scores += log_peak_density
    max_score = scores.max(axis=0)
    scores -= max_score
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    scores /= total
    return scores, max_score + np.log(total)


def log_peak_densities(mixture: np.ndarray) -> np.ndarray:
    """Return the mixture with each weight replaced by the log of the component's weighted peak density."""
    weight, mean, stddev = mixture
    with np.errstate(divide="ignore"):
        return np.stack(
            [
                np.log(weight) - np.log(stddev) - _LOG_SQRT_TWO_PI,
                mean,
                stddev.clip(_MIN_STDDEV),
            ]
        )


def compute_sufficient_stats(
    sample: np.ndarray, mixture: np.ndarray, center: np.ndarray | None = None
):
    """Run the E-step over ``sample``, whose two rows are values and their counts.

    Returns the log-likelihood followed by each component's moments 0, 1 and 2 about ``center``,
    and the center used. It defaults to the updated means, which avoids loss of precision.
    """
    values, counts = sample
    resp, log_density = shares(values, *log_peak_densities(mixture)[..., None])
    resp *= counts
    mass = resp.sum(axis=1)
    if center is None:
        center = np.divide(resp @ values, mass, out=mixture[1].copy(), where=mass > 0)
    offsets = values - center[:, None]
    resp *= offsets
    return (
        np.concatenate(
            [[log_density @ counts], mass, resp.sum(axis=1), np.vecdot(resp, offsets)]
        ),
        center,
    )


def run_m_step(
    mixture: np.ndarray, moments: np.ndarray, center: np.ndarray, settings: EmSettings
) -> np.ndarray:
    """Run the M-step from the components' moments 0, 1 and 2 about ``center``."""
    mass, first_moment, second_moment = moments
    has_min_count = mass >= settings.min_count
    shift, mean_square = (
        np.divide(m, mass, out=np.zeros_like(m), where=has_min_count)
        for m in (first_moment, second_moment)
    )
    stddev = np.sqrt(np.maximum(mean_square - shift * shift, 0.0)).clip(
        settings.min_stddev
    )
    return np.stack(
        [
            mass / mass.sum(axis=0),
            *np.where(has_min_count, [center + shift, stddev], mixture[1:]),
        ]
    )


def has_converged(previous: np.ndarray, updated: np.ndarray, settings: EmSettings):
    """Return whether the total absolute change in means and standard deviations is within tolerance."""
    return np.abs(updated[1:] - previous[1:]).sum(axis=(0, 1)) <= settings.tol


def fit_group_mixtures(
    sample: np.ndarray,
    sizes: np.ndarray,
    initial_mixtures: np.ndarray,
    settings: EmSettings,
):
    """Fit a mixture to each contiguous group of ``sample``. The last axis of ``initial_mixtures`` indexes the groups.

    Iterations are vectorised across groups, and converged groups are removed from the batch. Returns
    the mixtures, the iteration counts and the convergence flags.
    """
    fitted = initial_mixtures.copy()
    n_iter = np.zeros(len(sizes), int)
    converged = np.zeros(len(sizes), bool)
    active, (values, counts) = np.arange(len(sizes)), sample
    for iteration in range(1, settings.max_iter + 1):
        previous = fitted[..., active]
        group_starts = np.cumsum(sizes) - sizes
        resp = (
            shares(values, *np.repeat(log_peak_densities(previous), sizes, axis=2))[0]
            * counts
        )
        mass = np.add.reduceat(resp, group_starts, axis=1)
        center = np.add.reduceat(resp * values, group_starts, axis=1) / np.maximum(
            mass, settings.min_count
        )
        resp *= (values - np.repeat(center, sizes, axis=1)) ** 2
        updated = run_m_step(
            previous,
            (mass, 0 * mass, np.add.reduceat(resp, group_starts, axis=1)),
            center,
            settings,
        )
        done = has_converged(previous, updated, settings)
        fitted[..., active], n_iter[active], converged[active] = (
            updated,
            iteration,
            done,
        )
        if done.all():
            break
        if done.any():
            active_mask = np.repeat(~done, sizes)
            active = active[~done]
            sizes = sizes[~done]
            values = values[active_mask]
            counts = counts[active_mask]
    return fitted, n_iter, converged


def compute_group_moments(
    sample: np.ndarray, sizes: np.ndarray, order: int = 2
) -> list[np.ndarray]:
    """Compute the count, mean and central moments up to ``order`` for each contiguous group of ``sample``."""
    (values, counts), group_starts = sample, np.cumsum(sizes) - sizes
    count = np.add.reduceat(counts, group_starts)
    offsets = values - np.repeat(values[group_starts], sizes)
    shift = np.add.reduceat(counts * offsets, group_starts) / count
    offsets -= np.repeat(shift, sizes)
    moments = [count, values[group_starts] + shift]
    term = counts * offsets
    for _ in range(2, order + 1):
        term *= offsets
        moments.append(np.add.reduceat(term, group_starts) / count)
    return moments


def sketch_sample(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Compress ``sample`` to at most ``2 * n_bins`` weighted values that approximate expectations of smooth functions.

    Half of the bin edges are quantiles and half are evenly spaced, so neither dense nor sparse
    regions get wide bins. Each bin is replaced by the two points that match its first three moments.
    To merge sketches, concatenate them and sketch the result.
    """
    sample = sample[:, np.argsort(sample[0])]
    values = sample[0]
    cumulative_counts = np.cumsum(sample[1])
    grid = np.arange(1, n_bins // 2) / (n_bins // 2)
    quantiles = values[np.searchsorted(cumulative_counts, grid * cumulative_counts[-1])]
    # Offset tied quantiles to alternating sides by shrinking amounts, since a component may collapse onto that value.
    tie_rank = np.arange(len(grid)) - np.searchsorted(
        quantiles, quantiles - 1e-9 * np.ptp(values)
    )
    quantiles += (tie_rank > 0) * (-0.85) ** tie_rank * grid[0] * np.ptp(values)
    bin_edges = np.concatenate(
        [values[:1], quantiles, values[0] + grid * np.ptp(values)]
    )
    bin_starts = np.unique(np.searchsorted(values, bin_edges).clip(max=len(values) - 1))
    count, mean, variance, third_moment = compute_group_moments(
        sample, np.diff(bin_starts, append=len(values)), order=3
    )

    stddev = np.sqrt(variance)
    half_skewness = np.divide(
        third_moment,
        2 * variance * stddev,
        out=np.zeros_like(third_moment),
        where=variance * stddev > 0,
    )
    skew_factor = np.exp(np.arcsinh(half_skewness))
    nodes = np.concatenate([mean - stddev / skew_factor, mean + stddev * skew_factor])
    return np.stack(
        [
            nodes,
            np.concatenate(
                [count / (1 + skew_factor**-2), count / (1 + skew_factor**2)]
            ),
        ]
    )
