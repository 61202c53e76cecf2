"""Single-machine reference implementations of each algorithm, sharing no code with the library."""

from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np


class SparseMatrix:
    """Sparse matrix of ``{index: value}`` rows. Vectors align with ``indices``, the feature indices present."""

    __array_ufunc__ = None

    def __init__(self, rows: list[dict]):
        self.rows = rows
        self._row = np.array([i for i, row in enumerate(rows) for _ in row], int)
        self._value = np.array([value for row in rows for value in row.values()], float)
        self.indices, self._column = np.unique(
            np.array([j for row in rows for j in row], int), return_inverse=True
        )
        self.shape = len(rows), len(self.indices)

    def __getitem__(self, rows: slice) -> "SparseMatrix":
        return SparseMatrix(self.rows[rows])

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._row, self._value * weights[self._column], self.shape[0]
        )

    def __rmatmul__(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._column, self._value * row_weights[self._row], self.shape[1]
        )

    def align(self, weights: dict) -> np.ndarray:
        return np.array([weights.get(index, 0.0) for index in self.indices.tolist()])


def with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def probability(margin):
    return np.exp(-np.logaddexp(0, -margin))


def loss(x, y, w) -> float:
    return float(np.sum(np.logaddexp(0, (1 - 2 * y) * (x @ w))))


def mean_loss(x, y, w) -> float | None:
    return loss(x, y, w) / len(y) if len(y) else None


def gradient(x, y, w) -> np.ndarray:
    return (probability(x @ w) - y) @ x


def hessian(x, w) -> np.ndarray:
    return (x.T * probability(x @ w) * probability(-(x @ w))) @ x


def _conjugate_gradient(matvec, rhs: np.ndarray) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual.copy()
    squared_norm = residual @ residual
    for _ in range(20 * len(rhs)):
        if squared_norm <= 1e-12 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
        squared_norm = residual @ residual
    return solution


def ridge(x, y, weight=1.0, center=0.0) -> np.ndarray:
    """Minimise the L2-penalised summed loss with damped Newton steps; ``weight`` may differ per coefficient."""

    def objective(w):
        return loss(x, y, w) + 0.5 * np.sum(weight * (w - center) ** 2)

    w = np.zeros(x.shape[1])
    for _ in range(200):
        curvature = probability(x @ w) * probability(-(x @ w))
        grad = gradient(x, y, w) + weight * (w - center)
        step = _conjugate_gradient(
            lambda v: (curvature * (x @ v)) @ x + weight * v, grad
        )
        while objective(w - step) > objective(w) * (1 + 1e-12):
            step /= 2
        w = w - step
        if np.abs(step).max(initial=0) < 1e-11:
            break
    return w


def has_unique_minimiser(x, y) -> bool:
    """Check that ``x`` has full column rank and the fit converges as the penalty vanishes (false if separable)."""
    if len(y) < x.shape[1] or np.linalg.matrix_rank(x) < x.shape[1]:
        return False
    return bool(np.abs(x @ (ridge(x, y, 1e-7) - ridge(x, y, 1e-9))).max() < 0.1)


def soft_threshold(values, threshold):
    return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)


def lasso_kkt_violation(x, y, w, weight) -> float:
    """Return the largest violation of the lasso KKT conditions at ``w``."""
    grad = gradient(x, y, w)
    return float(
        np.abs(
            np.where(w == 0, soft_threshold(grad, weight), grad + weight * np.sign(w))
        ).max(initial=0)
    )


def lasso(x, y, weight=1.0, tol=1e-8) -> np.ndarray:
    """Minimise the L1-penalised summed loss using accelerated proximal gradient with restarts."""
    eigenvector = np.ones(x.shape[1])
    for _ in range(30):
        eigenvector = (x @ (eigenvector / (np.linalg.norm(eigenvector) + 1e-300))) @ x
    step_size = 1 / (0.3 * np.linalg.norm(eigenvector) + 1e-9)
    w = lookahead = np.zeros(x.shape[1])
    momentum_steps = 0
    for iteration in range(200_000):
        next_w = soft_threshold(
            lookahead - step_size * gradient(x, y, lookahead), step_size * weight
        )
        momentum_steps = (
            0 if (lookahead - next_w) @ (next_w - w) > 0 else momentum_steps + 1
        )
        w, lookahead = next_w, next_w + momentum_steps / (momentum_steps + 3) * (
            next_w - w
        )
        if iteration % 20 == 0 and lasso_kkt_violation(x, y, w, weight) < tol * weight:
            return w
    raise AssertionError("the brute-force lasso did not converge")


SOLVERS = {"l2": ridge, "l1": lasso}


def shards(n_rows: int, n_shards: int) -> list[slice]:
    size = n_rows // n_shards
    return [
        slice(k * size, (k + 1) * size if k < n_shards - 1 else n_rows)
        for k in range(n_shards)
        if size
    ]


def shard_average(x, y, n_shards: int, penalty: str = "l2") -> np.ndarray:
    return np.mean(
        [SOLVERS[penalty](x[rows], y[rows]) for rows in shards(len(y), n_shards)],
        axis=0,
    )


def descent(
    x, y, step_size=0.1, weight=1.0, max_iter=1000, tol=1e-3
) -> tuple[np.ndarray, list[float]]:
    w, history = np.zeros(x.shape[1]), []
    while len(y) and len(history) < max_iter:
        history.append(mean_loss(x, y, w) + 0.5 * weight * w @ w)
        step = (
            step_size
            / np.sqrt(len(history))
            * (weight * w + gradient(x, y, w) / len(y))
        )
        w = w - step
        if len(history) > 1 and np.linalg.norm(step) < tol * max(1, np.linalg.norm(w)):
            break
    return w, history


def admm(x, y, weight=1.0, rho=1.0) -> list[np.ndarray]:
    """Fit the lasso with ADMM and return the sparse iterate from each iteration."""
    norm, iterates = np.linalg.norm, []
    w = z = dual = np.zeros(x.shape[1])
    for iteration in range(1000):
        tolerances = 1e-6 * (
            np.sqrt(len(w)) + np.array([max(norm(w), norm(z)), norm(dual)])
        )
        w = ridge(x, y, rho, z - dual / rho)
        iterates.append(soft_threshold(w + dual / rho, weight / rho))
        primal_ratio, dual_ratio = (
            np.array([norm(w - iterates[-1]), rho * norm(iterates[-1] - z)])
            / tolerances
        )
        z = iterates[-1]
        dual = dual + rho * (w - z)
        if primal_ratio < 1 and dual_ratio < 1:
            break
        if iteration >= 4:
            rho *= (
                (
                    2
                    if primal_ratio > 10 * dual_ratio
                    else 0.5 if dual_ratio > 10 * primal_ratio else 1
                )
                / (1.2 if primal_ratio < 1 else 1)
                * (1.2 if dual_ratio < 1 else 1)
            )
    return iterates


def accuracy(margin, y) -> float | None:
    return float(np.mean((margin > 0) == (y == 1))) if len(y) else None


def auc(margin, y) -> float | None:
    positive = margin[y == 1]
    negative = np.sort(margin[y == 0])
    if not len(positive) or not len(negative):
        return None
    n_below, n_at_or_below = (
        np.searchsorted(negative, positive, side) for side in ("left", "right")
    )
    return float((n_below + n_at_or_below).sum() / (2 * len(positive) * len(negative)))


def rounded(value: float) -> float:
    return float(
        Decimal(repr(float(value))).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=400)
        )
    )


def posterior(values, mixture) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's responsibilities (one column per component) and its log density."""
    weight, mean, stddev = mixture
    with np.errstate(divide="ignore"):
        log_joint = (
            np.log(weight)
            - np.log(stddev * np.sqrt(2 * np.pi))
            - ((values[:, None] - mean) / stddev) ** 2 / 2
        )
    scaled_joint = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return scaled_joint / scaled_joint.sum(axis=1, keepdims=True), np.logaddexp.reduce(
        log_joint, axis=1
    )


def mean_log_density(values, mixture) -> float:
    return float(posterior(values, mixture)[1].mean())


def em(values, initial_mixture=None, max_iter=1000, tol=1e-3) -> list[np.ndarray]:
    """Run EM and return the initial mixture followed by the mixture after each iteration."""
    if initial_mixture is None:
        initial_mixture = np.array(
            [
                [0.3, 0.3, 0.4],
                values.mean() + np.array([0, -1, 1]),
                [max(values.std(), 1e-3)] * 3,
            ]
        )
    history = [initial_mixture]
    while len(history) <= max_iter:
        updated = history[-1].copy()
        for k, responsibility in enumerate(posterior(values, history[-1])[0].T):
            updated[0, k] = responsibility.mean()
            if responsibility.sum() >= 1e-9:
                updated[1, k] = np.average(values, weights=responsibility)
                updated[2, k] = max(
                    np.sqrt(
                        np.average(
                            (values - updated[1, k]) ** 2, weights=responsibility
                        )
                    ),
                    1e-3,
                )
        history.append(updated)
        if np.abs(history[-1] - history[-2])[1:].sum() <= tol:
            break
    return history
