"""Test full-table model fits against NumPy reference implementations."""

import numpy as np
import pytest

from shardfit.plans import backfills, fits, inputs_sql
from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal, collect_rows


def test_ridge_fit(spark, data):
    x, y, _ = data.examples()
    w = plain.ridge(x, y)
    objective = plain.loss(x, y, w) + w @ w / 2
    assert_rows_equal(
        fits.ridge_fit(spark, data.path),
        [(j, c, objective, len(y)) for j, c in enumerate(w)],
        absolute=1e-10,
    )


def test_lasso_fit(spark, data):
    x, y, _ = data.examples()
    w = plain.lasso(x, y)
    objective = plain.loss(x, y, w) + np.abs(w).sum()
    result = sorted(collect_rows(fits.lasso_fit(spark, data.path)))
    assert_rows_equal(
        result, [(j, c, objective, len(y)) for j, c in enumerate(w)], absolute=1e-8
    )
    assert [row[1] == 0 for row in result] == list(w == 0)


def test_admm_lasso_fit(spark, data):
    x, y, _ = data.examples()
    w = plain.admm(x, y)[-1]
    expected = [
        (j, c, plain.loss(x, y, w) + np.abs(w).sum(), len(y)) for j, c in enumerate(w)
    ]
    assert_rows_equal(fits.admm_lasso_fit(spark, data.path), expected, absolute=1e-9)


def test_quasi_newton_fit(spark, data):
    x, y, _ = data.examples()
    x, expected = np.roll(plain.with_bias(x), 1, axis=1), []
    if len(y):
        ridge = plain.ridge(x, y, len(y))
        lasso = plain.lasso(x, y, 0.1 * len(y))
        for penalty, w, reg_term in [
            ("l2", ridge, ridge @ ridge / 2),
            ("l1", lasso, 0.1 * np.abs(lasso).sum()),
        ]:
            expected += [
                (penalty, j, c, plain.mean_loss(x, y, w) + reg_term)
                for j, c in enumerate(w)
            ]
    assert_rows_equal(fits.quasi_newton_fit(spark, data.path), expected, absolute=1e-6)


def test_plain_logistic_fit(spark, data):
    x, y, _ = data.examples()
    expected = [(j, None, None, False) for j in range(16)]
    if plain.has_unique_minimiser(x, y):
        w = plain.ridge(x, y, 0.0)
        std_errors = np.sqrt(np.diag(np.linalg.inv(plain.hessian(x, w))))
        expected = [(j, w[j], std_errors[j], True) for j in range(16)]
    assert_rows_equal(
        fits.plain_logistic_fit(spark, data.path), expected, absolute=1e-10
    )


def test_ridge_refit_toward_prior(spark, data):
    x, y, _ = data.examples()
    expected = []
    for model_id, prior in data.rows(
        f"SELECT model_id, weights FROM {inputs_sql.DENSE_MODELS} WHERE is_live"
    ):
        w = plain.ridge(plain.with_bias(x)[:, : len(prior)], y, 1000.0, np.array(prior))
        expected += [(model_id, j, prior[j], c) for j, c in enumerate(w)]
    assert_rows_equal(
        fits.ridge_refit_toward_prior(spark, data.path), expected, absolute=1e-9
    )


def test_intercept_modes_fit(spark, data):
    x, y, _ = data.examples()
    expected = []
    for mode, bias, intercept_penalty in [
        ("penalized", 1, 1),
        ("free", 1, 0),
        ("none", 0, 1),
    ]:
        if len(set(y)) < (2 if mode == "free" else 1):
            continue
        design, penalty_factors = plain.with_bias(x) * ([1] * 16 + [bias]), np.array(
            [1] * 16 + [intercept_penalty]
        )
        w = plain.ridge(design, y, len(y) * penalty_factors)
        expected += [
            (mode, j, c, plain.mean_loss(design, y, w) + penalty_factors @ w**2 / 2)
            for j, c in enumerate(w)
        ]
    assert_rows_equal(
        fits.intercept_modes_fit(spark, data.path), expected, absolute=1e-10
    )


def test_lasso_path(spark, data):
    (x, y, _), holdout = data.examples("NOT holdout"), data.examples("holdout")
    expected = []
    for reg in (0.1, 0.03, 0.01, 0.003, 0.001) if len(y) else ():
        w = plain.lasso(x, y, reg * len(y))
        objective = plain.mean_loss(x, y, w) + reg * np.abs(w).sum()
        expected += [
            (reg, j, c, objective, plain.mean_loss(holdout.x, holdout.y, w))
            for j, c in enumerate(w)
        ]
    result = collect_rows(fits.lasso_path(spark, data.path))
    assert_rows_equal(result, expected, absolute=1e-7)
    assert {row[:2] for row in result if row[2] == 0} == {
        row[:2] for row in expected if row[2] == 0
    }


def test_ridge_cross_validation(spark, data):
    x, y, ids = data.examples()
    losses = {}
    for reg in (1, 10, 100, 1000) if len(y) else ():
        fold_masks = [ids % 5 == fold for fold in range(5)]
        losses[reg] = sum(
            plain.loss(x[mask], y[mask], plain.ridge(x[~mask], y[~mask], reg))
            for mask in fold_masks
        ) / len(y)
    best_reg = min(reversed(losses), key=losses.get, default=None)
    expected = [(reg, loss, len(y), reg == best_reg) for reg, loss in losses.items()]
    assert_rows_equal(fits.ridge_cross_validation(spark, data.path), expected)


def test_monthly_chained_refit(spark, data):
    examples = data.examples(
        "observed_at IS NOT NULL", tag="date_trunc('month', observed_at)::DATE"
    )
    expected, w = [], np.zeros(16)
    for month in sorted(set(examples.tag)):
        x, y, _ = examples.take(examples.tag == month)
        prior_loss, w = plain.mean_loss(x, y, w), plain.ridge(x, y, 1000.0, w)
        expected += [(month, j, c, len(y), prior_loss) for j, c in enumerate(w)]
    assert_rows_equal(
        fits.monthly_chained_refit(spark, data.path), expected, absolute=1e-10
    )


def test_gradient_descent_fit(spark, data):
    x, y, _ = data.examples()
    w, history = plain.descent(x, y)
    expected = [(j, c, len(history), len(y)) for j, c in enumerate(w) if history]
    assert_rows_equal(
        fits.gradient_descent_fit(spark, data.path), expected, rel=0, absolute=1e-12
    )


def test_gradient_descent_history(spark, data):
    _, history = plain.descent(*data.examples()[:2])
    assert_rows_equal(
        fits.gradient_descent_history(spark, data.path),
        list(enumerate(history, 1)),
        rel=1e-12,
    )


def test_minibatch_descent_fit(spark, data):
    x, y, _ = data.examples()
    result = sorted(collect_rows(fits.minibatch_descent_fit(spark, data.path)))
    assert len(result) == (16 if len(y) else 0)
    if result:
        w = np.array([row[1] for row in result])
        w_optimal = plain.ridge(x, y, len(y))
        objective, min_objective = (
            plain.mean_loss(x, y, v) + v @ v / 2 for v in (w, w_optimal)
        )
        assert result[0][3] == pytest.approx(objective, rel=1e-12)
        assert np.log(2) - objective >= 0.8 * (np.log(2) - min_objective)


def test_newton_history(spark, data):
    x, y, _ = data.examples()
    expected, w = [], np.zeros(16)
    while len(y) and len(expected) < 100:
        step = np.linalg.solve(
            plain.hessian(x, w) + np.eye(16), plain.gradient(x, y, w) + w
        )
        w = w - step
        expected.append(
            (len(expected) + 1, plain.loss(x, y, w) + w @ w / 2, np.linalg.norm(step))
        )
        if np.linalg.norm(step) < max(4e-6, 1e-6 * np.linalg.norm(w)):
            break
    assert_rows_equal(fits.newton_history(spark, data.path), expected)


def test_admm_history(spark, data):
    x, y, _ = data.examples()
    expected = [
        (i, plain.loss(x, y, z) + np.abs(z).sum())
        for i, z in enumerate(plain.admm(x, y))
    ][::10]
    assert_rows_equal(fits.admm_history(spark, data.path), expected)


def test_train_save_score(spark, data):
    x, y, _ = data.examples("NOT holdout")
    w = plain.ridge(plain.with_bias(x), y, max(len(y), 1))
    held_out = data.rows(
        f"SELECT example_id, features FROM {inputs_sql.SCORABLE_EXAMPLES} WHERE holdout"
    )
    expected = [
        (example_id, plain.probability(w @ [*features, 1.0]))
        for example_id, features in held_out
    ]
    assert_rows_equal(fits.train_save_score(spark, data.path), expected)


def test_stream_online_logistic(spark, data):
    x, y, _ = data.examples()
    result = sorted(collect_rows(backfills.stream_online_logistic(spark, data.path)))
    assert [(j, n_rows) for j, _, n_rows in result] == [(j, len(y)) for j in range(16)]
    w = np.array([row[1] for row in result])
    assert (
        plain.loss(x, y, w) <= plain.loss(x, y, plain.ridge(x, y)) + 0.001 * len(y) + 20
    )
    assert len(y) or not w.any()
