"""Test sparse model queries against NumPy reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from shardfit.plans import inputs_sql, wide
from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal, collect_rows


def lasso_objective(x, y, w, reg: float) -> float:
    return plain.mean_loss(x, y, w) + reg * np.abs(w).sum()


def mean_loss_ridge(x, y) -> tuple[dict, float]:
    w = plain.ridge(x, y, len(y))
    return dict(zip(x.indices.tolist(), w)), plain.mean_loss(x, y, w) + w @ w / 2


def test_libsvm_ridge_train_evaluate(spark, data):
    x, y, _ = data.libsvm("libsvm_pair_lines", "dataset = 'train'")
    test = data.libsvm("libsvm_pair_lines", "dataset = 'test'")
    expected = []
    if len(x.indices):
        weights, objective = mean_loss_ridge(x, y)
        max_index = max(weights)
        auc = plain.auc(
            test.x @ test.x.align(weights | {max_index: 0.0}) + weights[max_index],
            test.y,
        )
        expected = [
            (j, weights.get(j, 0.0), objective, len(y), len(test.y), auc)
            for j in range(1, max_index + 1)
        ]
    assert_rows_equal(
        wide.libsvm_ridge_train_evaluate(spark, data.path), expected, absolute=1e-8
    )


def test_libsvm_lasso_split_train_evaluate(spark, data):
    x, y, _ = data.libsvm("libsvm_lines", bias=True)
    result = sorted(
        collect_rows(wide.libsvm_lasso_split_train_evaluate(spark, data.path))
    )
    assert [row[0] for row in result] == x.indices.tolist()
    if result:
        w, (n_valid, n_train, auc) = np.array([row[1] for row in result]), result[0][2:]
        assert n_valid == len(y) and abs(n_train - 0.6 * n_valid) <= 2.5 * np.sqrt(
            n_valid
        )
        min_objective = lasso_objective(x, y, plain.lasso(x, y, 0.1 * len(y)), 0.1)
        assert lasso_objective(x, y, w, 0.1) <= min_objective + 0.001 + 10 / n_train
        if auc is None:
            assert (
                n_valid - n_train < 20
            ), "only a handful of held-out rows can all have one class"
        else:
            assert abs(plain.auc(x @ w, y) - auc) <= 4 / np.sqrt(n_valid)
        assert_rows_equal(
            wide.libsvm_lasso_split_train_evaluate(spark, data.path), result
        )


def test_wide_ridge_fit(spark, data):
    x, y, _ = data.libsvm("libsvm_lines", bias=True)
    weights, objective = mean_loss_ridge(x, y) if len(y) else ({}, None)
    assert_rows_equal(
        wide.wide_ridge_fit(spark, data.path),
        [(*pair, objective) for pair in weights.items()],
        absolute=1e-8,
    )


def test_wide_lasso_path(spark, data):
    x, y, _ = data.libsvm("libsvm_lines", bias=True)
    result = sorted(collect_rows(wide.wide_lasso_path(spark, data.path)))
    assert [row[:2] for row in result] == [
        (reg, j) for reg in (0.001, 0.01, 0.1) for j in x.indices.tolist()
    ]
    for reg, objective in {(row[0], row[3]) for row in result}:
        w = np.array([row[2] for row in result if row[0] == reg])
        optimal_w = plain.lasso(x, y, reg * len(y), tol=1e-5)
        assert objective == pytest.approx(lasso_objective(x, y, w, reg), rel=1e-10)
        assert objective == pytest.approx(
            lasso_objective(x, y, optimal_w, reg), rel=1e-6
        )


def test_wide_sharded_ridge(spark, data):
    rows = data.libsvm("libsvm_lines")
    weights_by_index = defaultdict(list)
    for x, y, _ in map(rows.take, plain.shards(len(rows.y), 10)):
        for index, weight in zip(x.indices.tolist(), plain.ridge(x, y)):
            weights_by_index[index].append(weight)
    expected = [
        (index, sum(weights) / 10, len(weights))
        for index, weights in weights_by_index.items()
    ]
    assert_rows_equal(
        wide.wide_sharded_ridge(spark, data.path), expected, absolute=1e-5
    )


def test_quasi_newton_history(spark, data):
    x, y, _ = data.libsvm("libsvm_pair_lines", "dataset = 'train'")
    result = sorted(collect_rows(wide.quasi_newton_history(spark, data.path)))
    assert bool(result) == bool(len(y))
    if result:
        iterations, objectives = zip(*result)
        min_objective = mean_loss_ridge(x, y)[1]
        assert list(iterations) == list(range(len(result))) and len(result) <= 21
        assert objectives[0] == pytest.approx(np.log(2)) and list(objectives) == sorted(
            objectives, reverse=True
        )
        assert min_objective - 1e-12 <= objectives[-1] <= min_objective * (1 + 1e-6)


def test_libsvm_train_save_score(spark, data):
    (x, y, _), test = (
        data.libsvm("libsvm_pair_lines", f"dataset = '{name}'")
        for name in ("train", "test")
    )
    source = inputs_sql.libsvm_rows("libsvm_pair_lines")
    expected = []
    test_rows = data.rows(
        f"SELECT line_id, label FROM {source} WHERE status = 'ok' AND dataset = 'test' ORDER BY line_id"
    )
    if len(x.indices):
        dense_x = np.column_stack(
            [x @ unit_vector for unit_vector in np.eye(len(x.indices))]
        )
        for penalty, reg in (("l2", 1.0), ("l1", 0.1)):
            w = dict(
                zip(
                    x.indices.tolist(), plain.SOLVERS[penalty](dense_x, y, reg * len(y))
                )
            )
            margins = test.x @ test.x.align(w | {max(w): 0.0}) + w[max(w)]
            expected += [
                (penalty, *row, p)
                for row, p in zip(test_rows, plain.probability(margins))
            ]
    assert_rows_equal(
        wide.libsvm_train_save_score(spark, data.path), expected, absolute=1e-6
    )


@pytest.mark.parametrize("folder", ["awkward"], indirect=True)
@pytest.mark.parametrize(
    "test",
    [test_libsvm_ridge_train_evaluate, test_wide_ridge_fit, test_quasi_newton_history],
)
def test_queries_match_reference_with_table_backed_weights(
    spark, folder, weights_in_a_table, test
):
    test(spark, folder)
