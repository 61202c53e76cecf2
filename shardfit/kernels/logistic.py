"""Logistic loss and its derivatives for a block of rows.

Rows are *signed*: features times +1 for label 1 and -1 for label 0. The loss of a signed row z at
weights w is ln(1 + e^(-z.w)), so labels do not need to be stored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Rows are processed in chunks whose intermediate arrays hold about this many elements, so they fit in the CPU cache.
_CACHE_CELLS = 2**17


class QuadraticExpansion(NamedTuple):
    """Second-order Taylor expansion of the summed loss around ``point``; fields may be batched."""

    point: np.ndarray
    n_rows: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def from_sums(cls, point: np.ndarray, sums: np.ndarray) -> QuadraticExpansion:
        """Build an expansion from the output of :func:`compute_dense_sums`."""
        width = point.shape[-1]
        hessian = sums[..., 2 + width :].reshape(*point.shape, -1)
        return cls(point, sums[..., 0], sums[..., 1], sums[..., 2 : 2 + width], hessian)

    def take(self, index) -> QuadraticExpansion:
        """Select the expansions at ``index`` from the batch."""
        return QuadraticExpansion(*(field[index] for field in self))

    def moved_to(self, point: np.ndarray) -> QuadraticExpansion:
        """Return the same quadratic, re-centered at ``point``."""
        step = point - self.point
        gradient = self.gradient + np.matvec(self.hessian, step)
        loss = self.loss + 0.5 * np.vecdot(self.gradient + gradient, step)
        return QuadraticExpansion(point, self.n_rows, loss, gradient, self.hessian)

    def is_exact_at(self, point: np.ndarray) -> bool:
        """Return whether the margins change so little at ``point`` that third-order terms are negligible."""
        row_norm = np.sqrt(4 * np.trace(self.hessian) / max(self.n_rows, 1))
        return bool(np.linalg.norm(point - self.point) * max(row_norm, 1.0) <= 1e-6)


def compute_loss_terms(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the loss of signed margins and its first and second derivatives without overflow."""
    exp_neg_abs = np.exp(-np.abs(margins))
    p_high = 1.0 / (1.0 + exp_neg_abs)
    p_low = exp_neg_abs * p_high
    dloss = -np.maximum(p_low, p_high * (margins < 0))
    return np.log1p(exp_neg_abs) - np.minimum(margins, 0.0), dloss, p_low * p_high


def compute_dense_sums(
    rows: np.ndarray, points: np.ndarray, curvature: bool = True
) -> np.ndarray:
    """Compute the row count, loss, gradient and, if ``curvature`` is set, the flattened Hessian at each point."""
    n_points, width = points.shape
    sums = np.zeros((n_points, 2 + width + curvature * width * width))
    sums[:, 0] = len(rows)
    chunk_size = max(
        256, _CACHE_CELLS // (4 * n_points + width * min(2 * n_points, width // 2 + 1))
    )
    for start in range(0, len(rows), chunk_size):
        chunk = rows[start : start + chunk_size]
        loss, dloss, d2loss = compute_loss_terms(points @ chunk.T)
        sums[:, 1] += loss.sum(axis=1)
        sums[:, 2 : 2 + width] += dloss @ chunk
        if curvature:
            sums[:, 2 + width :] += _weighted_gram_matrices(chunk, d2loss).reshape(
                n_points, -1
            )
    return sums


def _weighted_gram_matrices(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    width = rows.shape[1]
    columns = np.ascontiguousarray(rows.T)
    if 2 * len(weights) < width:
        return np.stack([(columns * weight) @ rows for weight in weights])
    # With many weight vectors, compute the pairwise column products once so that a single matmul suffices.
    products = (
        weights @ np.concatenate([columns[j:] * columns[j] for j in range(width)]).T
    )
    row_idx, col_idx = np.triu_indices(width)
    grams = np.empty((len(weights), width, width))
    grams[:, row_idx, col_idx] = grams[:, col_idx, row_idx] = products
    return grams


def expand_loss_by_group(
    rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, points: np.ndarray
) -> QuadraticExpansion:
    """Compute the quadratic expansion of the loss for each contiguous group of ``rows`` around its own point.

    Groups are bucketed by size and padded, so thousands of them take only a few vectorised calls.
    """
    loss = np.zeros(len(points))
    gradient = np.zeros(points.shape)
    hessian = np.zeros((*points.shape, points.shape[1]))
    size_buckets = np.ceil(2 * np.log2(np.maximum(sizes, 1)))
    for group_idx in (
        np.flatnonzero(size_buckets == bucket) for bucket in np.unique(size_buckets)
    ):
        offsets = np.arange(sizes[group_idx].max())
        valid_mask = offsets < sizes[group_idx, None]
        padded = rows[(starts[group_idx, None] + offsets) * valid_mask]
        terms = [
            term * valid_mask
            for term in compute_loss_terms(
                (padded @ points[group_idx, :, None])[..., 0]
            )
        ]
        loss[group_idx] = terms[0].sum(axis=1)
        gradient[group_idx] = (terms[1][:, None, :] @ padded)[:, 0]
        hessian[group_idx] = (padded * terms[2][..., None]).mT @ padded
    return QuadraticExpansion(points, sizes, loss, gradient, hessian)


class SparseRows(NamedTuple):
    """Signed sparse rows, where ``lengths`` holds the number of entries per row.

    ``indices`` holds the distinct feature indices and ``column`` holds each entry's position in it.
    ``column`` is None if every row has all the features.
    """

    lengths: np.ndarray
    indices: np.ndarray
    column: np.ndarray | None
    value: np.ndarray

    def sums(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the loss, gradient and Hessian diagonal, given one weight per element of ``indices``."""
        if self.column is None:
            rows = self.value.reshape(len(self.lengths), len(weights))
            loss, dloss, d2loss = compute_loss_terms(rows @ weights)
            return loss.sum(), dloss @ rows, np.einsum("i,ij,ij->j", d2loss, rows, rows)
        lengths = self.lengths[self.lengths > 0]
        total_loss, (gradient, diagonal) = (len(self.lengths) - len(lengths)) * np.log(
            2
        ), np.zeros((2, len(weights)))
        end = 0
        for chunk_lengths in np.array_split(
            lengths, 1 + len(self.value) // max(_CACHE_CELLS // 2, 2 * len(weights))
        ):
            start, end = end, end + chunk_lengths.sum()
            column = self.column[start:end].astype(np.intp)
            value = self.value[start:end]
            loss, dloss, d2loss = compute_loss_terms(
                np.add.reduceat(
                    value * weights[column], np.cumsum(chunk_lengths) - chunk_lengths
                )
            )
            total_loss += loss.sum()
            gradient += np.bincount(
                column, np.repeat(dloss, chunk_lengths) * value, len(weights)
            )
            diagonal += np.bincount(
                column, np.repeat(d2loss, chunk_lengths) * value * value, len(weights)
            )
        return total_loss, gradient, diagonal
