"""Tests for the paired AUC comparison: agreement with a brute-force reference, and shuffle volume."""

from itertools import product

import numpy as np
import pytest

from shardfit.operators.comparison import auc_differences
from shardfit.runtime import create_local_df
from tests.support.compare import assert_rows_equal
from tests.support.samples import labelled, make_logistic_sample
from tests.support.shuffles import measure_shuffle_writes

MODEL_SCHEMA = "model_id long, weights array<double>"


def reference_auc_differences(x, y, models):
    """Compute AUC differences and their standard errors by comparing all positive-negative pairs.

    Models that share an ID are pooled, models with a null ID are excluded, and NaN ranks as the highest score.
    """
    with np.errstate(all="ignore"):
        scores = np.array([(x * weights).sum(axis=1) for _, weights in models])
    ranks = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)

    def compute_placements(model_id):
        model_ranks = ranks[[other_id == model_id for other_id, _ in models]]
        wins = (
            1
            + np.sign(
                model_ranks[:, y == 1].reshape(-1, 1) - model_ranks[:, y == 0].ravel()
            )
        ) / 2
        return [wins.mean(axis=axis).reshape(len(model_ranks), -1) for axis in (1, 0)]

    def compare_models(a, b):
        diffs = [
            (p_a[:, None] - p_b).ravel()
            for p_a, p_b in zip(compute_placements(a), compute_placements(b))
        ]
        return (
            a,
            b,
            diffs[0].mean(),
            np.sqrt(sum(diff.var(ddof=1) / len(diff) for diff in diffs)),
        )

    model_ids = [model_id for model_id, _ in models if model_id is not None]
    return [compare_models(a, b) for a, b in product(model_ids, model_ids) if a < b]


def compute_auc_differences(spark, x, y, models):
    return auc_differences(
        labelled(spark, x, y), create_local_df(spark, models, MODEL_SCHEMA), 2
    )


@pytest.mark.parametrize("limits", [None, "small_limits"])
def test_handles_ties_duplicates_overflow_and_repeated_or_null_model_ids(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    x, y = make_logistic_sample(600, width=2)
    x[:, 1] = x[:, 1].round(1)
    x[::5] = x[0]
    y[1::50] *= -0.0
    models = [
        (1, [1.0, -0.5]),
        (2, [0.0, 1.0]),
        (3, [0.0, 0.0]),
        (4, [1.7e308, -1.7e308]),
    ]
    models += [(5, [1.0, 0.0]), (5, [0.5, 0.5]), (None, [1.0, 1.0])]
    assert_rows_equal(
        compute_auc_differences(spark, x, y, models),
        reference_auc_differences(x, y, models),
    )


def test_identical_rankings_give_exactly_zero_difference(spark, small_limits):
    actual = compute_auc_differences(
        spark, *make_logistic_sample(500, width=2), [(1, [1.0, -0.5]), (2, [2.0, -1.0])]
    )
    assert_rows_equal(actual, [(1, 2, 0.0, 0.0)], absolute=0.0)


@pytest.mark.parametrize(
    ("labels", "difference"),
    [
        ([], None),
        ([1.0, 1.0, 1.0], None),
        ([0.0, 1.0, 1.0], 1.0),
        ([0.0, None, 1.0], 1.0),
    ],
)
def test_returns_nulls_when_a_class_has_too_few_rows(spark, labels, difference):
    records = [(label, [float(i)]) for i, label in enumerate(labels)]
    df = create_local_df(spark, records, "label double, features array<double>")
    models_df = create_local_df(spark, [(1, [1.0]), (2, [-1.0])], MODEL_SCHEMA)
    assert_rows_equal(auc_differences(df, models_df, 1), [(1, 2, difference, None)])


@pytest.mark.parametrize(("n_distinct", "trips"), [(20_000, 2), (2, 1)])
def test_scores_are_shuffled_at_most_twice_and_hot_scores_once(
    spark, monkeypatch, n_distinct, trips
):
    monkeypatch.setattr("shardfit.operators.joins.MAX_BROADCAST_BYTES", 2**17)
    monkeypatch.setattr("shardfit.operators.ranges.ROWS_PER_RANGE", 500)
    x, y = make_logistic_sample(20_000, width=2)
    x, models = x[np.arange(len(x)) % n_distinct], [(1, [1.0, -0.5]), (2, [0.3, 1.0])]
    n_shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: compute_auc_differences(spark, x, y, models).collect()
    )
    assert n_shuffled_rows < (trips + 0.25) * len(x) * len(models)
