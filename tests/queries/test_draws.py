"""Test that randomized and approximate queries satisfy their documented guarantees."""

from collections import Counter, defaultdict
from itertools import combinations
from math import sqrt

import numpy as np

from shardfit.plans import evaluation, evaluation_sql, inputs_sql, preparation
from tests.support.compare import assert_rows_equal, collect_rows


def test_train_test_split(spark, data):
    result = collect_rows(preparation.train_test_split(spark, data.path))
    split_by_id = {example_id: split for example_id, _, split, _ in result}
    valid_rows = data.rows(
        f"SELECT example_id, label, features FROM {inputs_sql.EXAMPLES}"
    )
    assert_rows_equal(
        result,
        [
            (i, label, split_by_id[i], x + [1.0] * (split_by_id[i] == "train"))
            for i, label, x in valid_rows
        ],
        rel=0,
    )
    for label in (0, 1):
        ids = {row[0] for row in valid_rows if row[1] == label}
        assert abs(
            sum(split_by_id[i] == "train" for i in ids) - 0.6 * len(ids)
        ) <= 3 * sqrt(len(ids))


def test_split_and_shard(spark, data):
    result = collect_rows(preparation.split_and_shard(spark, data.path))
    assert Counter(row[:1] for row in result) == Counter(
        data.rows("SELECT example_id FROM examples")
    )
    n = len({row[0] for row in result})
    bucket_counts = Counter(row[1:] for row in set(result))
    expected_fractions = {("test", None): 0.4} | {
        ("train", shard): 0.06 for shard in range(10)
    }
    assert bucket_counts.total() == n and set(bucket_counts) <= set(expected_fractions)
    assert all(
        abs(bucket_counts[bucket] - fraction * n) <= 5 * sqrt(fraction * n)
        for bucket, fraction in expected_fractions.items()
    )


def test_shard_shuffled(spark, data):
    ids = data.rows("SELECT row_id FROM design_rows ORDER BY row_id")
    result = sorted(collect_rows(preparation.shard_shuffled(spark, data.path)))
    n = len(ids)
    assert [row[:1] for row in result] == (ids if n >= 10 else [])
    if result:
        shards = np.array([row[1] for row in result])
        assert np.bincount(shards).tolist() == [n // 10] * 9 + [n - 9 * (n // 10)]
        for ranks in (np.flatnonzero(shards == shard) for shard in range(10)):
            assert abs(ranks.mean() - (n - 1) / 2) <= 2 * n / sqrt(len(ranks))
        assert abs((np.diff(shards) == 0).sum() - n / 10) <= 3 * sqrt(n)


def test_minibatch_draws(spark, data):
    ids = [
        row[0] for row in data.rows("SELECT row_id FROM design_rows ORDER BY row_id")
    ]
    result = collect_rows(preparation.minibatch_draws(spark, data.path))
    batches = defaultdict(set)
    for iteration, row_id in result:
        batches[iteration].add(row_id)
    assert len(set(result)) == len(result) and set(batches) <= {1, 2, 3, 4, 5}
    for population in (set(ids), set(ids[: len(ids) // 2])):
        n, samples = len(population), [
            batches[iteration] & population for iteration in range(1, 6)
        ]
        assert all(abs(len(batch) - 0.1 * n) <= 2 * sqrt(n) for batch in samples)
        assert all(
            abs(len(a & b) - 0.01 * n) <= sqrt(n) for a, b in combinations(samples, 2)
        )


def test_roc_auc_approx(spark, data):
    exact_auc = data.table(evaluation_sql.auc(inputs_sql.SCORES, "model_id"))
    assert_rows_equal(
        evaluation.roc_auc_approx(spark, data.path), exact_auc, rel=0, absolute=1e-3
    )
