"""Test sharded model-averaging queries against NumPy reference implementations."""

import numpy as np
import pytest

from shardfit.operators.sharding import random_shard
from shardfit.plans import inputs_sql, sharded, wide
from shardfit.sources.catalog import load
from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal, collect_rows


def test_csv_sharded_train_evaluate(spark, data):
    (x, y, _), test = data.csv("train"), data.csv("test")
    result = sorted(collect_rows(sharded.csv_sharded_train_evaluate(spark, data.path)))
    assert len(result) == (32 if len(y) >= 10 else 0)
    for penalty in {row[0] for row in result}:
        rows = [row for row in result if row[0] == penalty]
        w = np.array([row[2] for row in rows])
        metrics = (
            len(y),
            len(test.y),
            plain.accuracy(test.x @ w, test.y),
            plain.auc((test.x * w).sum(axis=1), test.y),
        )
        assert_rows_equal(rows, [(penalty, j, c, *metrics) for j, c in enumerate(w)])
        assert (
            plain.loss(x, y, w)
            <= plain.loss(x, y, plain.SOLVERS[penalty](x, y, 10.0)) + 16
        )


def test_three_model_holdout_study(spark, data):
    report = {
        row.model_name: row
        for row in sharded.three_model_holdout_study(spark, data.path).collect()
    }
    csv_sizes = [len(data.csv(dataset).y) for dataset in ("train", "test")]
    libsvm_sizes = [
        len(data.libsvm("libsvm_pair_lines", f"dataset = '{name}'").y)
        for name in ("train", "test")
    ]
    expected_sizes = (
        {"sharded_ridge": csv_sizes, "sharded_lasso": csv_sizes}
        if csv_sizes[0] >= 10
        else {}
    )
    expected_sizes |= {"whole_ridge": libsvm_sizes} if libsvm_sizes[0] else {}
    assert {
        name: [row.n_train, row.n_test] for name, row in report.items()
    } == expected_sizes
    model_names = {"l2": "sharded_ridge", "l1": "sharded_lasso"}
    expected_auc = {
        model_names[row.penalty]: row.auc
        for row in sharded.csv_sharded_train_evaluate(spark, data.path).collect()
    }
    expected_auc |= {
        "whole_ridge": row.auc
        for row in wide.libsvm_ridge_train_evaluate(spark, data.path).collect()
    }
    assert {name: row.auc for name, row in report.items()} == pytest.approx(
        expected_auc, abs=1e-12
    )
    assert all(row.auc > 0.6 for row in report.values() if row.n_test >= 50)


@pytest.mark.parametrize(
    ("query", "penalty"),
    [(sharded.majority_sharded_ridge, "l2"), (sharded.majority_sharded_lasso, "l1")],
)
def test_majority_sharded_fit_matches_shard_average(spark, data, query, penalty):
    source = (
        "(SELECT row_id, [x1, x2, x3, x4, x5] AS features, 0 AS label FROM design_rows)"
    )
    x = data.dense(
        source, 5, rest=f"WHERE {inputs_sql.all_finite('features')} ORDER BY row_id"
    ).x
    w = (
        plain.shard_average(x, 1.0 * ((x > 0).sum(axis=1) >= 3), 4, penalty)
        if len(x) >= 4
        else []
    )
    assert_rows_equal(
        query(spark, data.path),
        [(j, c, len(x)) for j, c in enumerate(w)],
        absolute=1e-8,
    )


def test_random_sharded_fit(spark, data):
    x, y, ids = data.examples()
    shard_by_id = dict(
        load(spark, data.path, "examples")
        .select("example_id", random_shard("example_id", 64))
        .collect()
    )
    shards = np.array([shard_by_id[example_id] for example_id in ids])
    expected = []
    for penalty, fit in plain.SOLVERS.items():
        models = np.array(
            [fit(x[shards == shard], y[shards == shard]) for shard in set(shards)]
        )
        expected += [
            (penalty, j, c.mean(), len(c), np.count_nonzero(c))
            for j, c in enumerate(models.T)
        ]
    assert_rows_equal(
        sharded.random_sharded_fit(spark, data.path), expected, absolute=1e-7
    )


def test_sharded_fit_restart(spark, data):
    x, y, _ = data.csv("train")
    expected = [
        (penalty, shard, j, c, len(y[rows]))
        for penalty, fit in plain.SOLVERS.items()
        for shard, rows in enumerate(plain.shards(len(y), 10))
        for j, c in enumerate(fit(x[rows], y[rows]))
    ]
    assert_rows_equal(
        sharded.sharded_fit_restart(spark, data.path), expected, absolute=1e-7
    )


def test_sharded_newton_correction(spark, data):
    x, y, _ = data.examples()
    expected = []
    if len(y) >= 10:
        w = plain.shard_average(x, y, 10)
        corrected = w - np.linalg.solve(
            plain.hessian(x, w) + np.eye(16), plain.gradient(x, y, w) + w
        )
        expected = list(zip(range(16), w, corrected))
    assert_rows_equal(
        sharded.sharded_newton_correction(spark, data.path), expected, absolute=1e-10
    )


def test_shard_count_sweep(spark, data):
    (x, y, _), test = data.examples("NOT holdout"), data.examples("holdout")
    models = {
        n_shards: plain.shard_average(x, y, n_shards)
        for n_shards in (1, 4, 10, 100)
        if n_shards <= len(y)
    }
    expected = [
        (k, np.linalg.norm(w - models[1]), plain.mean_loss(test.x, test.y, w))
        for k, w in models.items()
    ]
    assert_rows_equal(
        sharded.shard_count_sweep(spark, data.path), expected, absolute=1e-10
    )


def test_solver_comparison(spark, data):
    (x, y, _), test = data.examples("NOT holdout"), data.examples("holdout")
    expected = []
    if len(y) >= 10:
        models = {
            "whole_ridge": plain.ridge(x, y),
            "whole_lasso": plain.lasso(x, y),
            "sharded_ridge": plain.shard_average(x, y, 10, "l2"),
            "sharded_lasso": plain.shard_average(x, y, 10, "l1"),
            "mean_loss_ridge": plain.ridge(plain.with_bias(x), y, len(y)),
        }
        for name, w in models.items():
            margin = (plain.with_bias(test.x)[:, : len(w)] * w).sum(axis=1)
            expected.append(
                (
                    name,
                    len(test.y),
                    plain.accuracy(margin, test.y),
                    plain.auc(margin, test.y),
                )
            )
    assert_rows_equal(sharded.solver_comparison(spark, data.path), expected)


def test_sharded_train_save_score(spark, data):
    (x, y, _), expected = data.csv("train"), []
    test = data.dense(
        inputs_sql.CSV_ROWS,
        tag="line_id",
        rest="WHERE status = 'ok' AND dataset = 'test'",
    )
    for penalty in plain.SOLVERS if len(y) >= 10 else ():
        margins = test.x @ plain.shard_average(x, y, 10, penalty)
        expected += [
            (penalty, i, m, plain.probability(m), float(m > 0))
            for i, m in zip(test.tag.tolist(), margins)
        ]
    assert_rows_equal(
        sharded.sharded_train_save_score(spark, data.path), expected, absolute=1e-5
    )


def test_sharded_fit_convergence(spark, data):
    def fit_newton(x, y, max_iter, tol):
        w = np.zeros(16)
        for n_iter in range(1, max_iter + 1):
            step = np.linalg.solve(
                plain.hessian(x, w) + np.eye(16), plain.gradient(x, y, w) + w
            )
            w = w - step
            if converged := np.linalg.norm(step) < tol * max(4, np.linalg.norm(w)):
                break
        return w, int(converged), n_iter

    (x, y, _), expected = data.examples(), []
    settings = (
        {"default": (100, 1e-6), "loose": (100, 1e-3), "short": (3, 1e-6)}
        if len(y) >= 10
        else {}
    )
    for name, params in settings.items():
        models, converged, n_iter = zip(
            *(
                fit_newton(x[rows], y[rows], *params)
                for rows in plain.shards(len(y), 10)
            )
        )
        expected += [
            (name, j, c, sum(converged), sum(n_iter))
            for j, c in enumerate(np.mean(models, axis=0))
        ]
    assert_rows_equal(
        sharded.sharded_fit_convergence(spark, data.path), expected, absolute=1e-9
    )


def test_sharded_select_refit(spark, data):
    (x, y, _), test, expected = (
        data.examples("NOT holdout"),
        data.examples("holdout"),
        [],
    )
    if len(y) >= 10:
        models = [
            plain.lasso(x[rows], y[rows], 0.01 * len(y[rows]))
            for rows in plain.shards(len(y), 10)
        ]
        votes = np.count_nonzero(models, axis=0)
        w = np.zeros(16)
        w[votes >= 6] = plain.ridge(x[:, votes >= 6], y)
        metrics = plain.accuracy(test.x @ w, test.y), plain.auc(
            (test.x * w).sum(axis=1), test.y
        )
        expected = [(j, int(votes[j]), w[j], *metrics) for j in range(16)]
    assert_rows_equal(
        sharded.sharded_select_refit(spark, data.path), expected, absolute=1e-7
    )
