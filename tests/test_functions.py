"""Tests for column functions, using values that can be checked by hand."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit, struct

from shardfit.functions import draws, literals, scalar, vectors
from tests.support.brute_force import rounded
from tests.support.samples import frame


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_sigmoid_and_softplus_are_stable_for_large_margins(spark):
    rows = (
        frame(spark, m=[-1e4, 0.0, 1e4])
        .select(scalar.sigmoid("m"), scalar.softplus("m"))
        .collect()
    )
    assert [tuple(row) for row in rows] == [(0.0, 0.0), (0.5, math.log(2)), (1.0, 1e4)]


def test_log_loss_is_precise_for_confident_correct_predictions(spark):
    assert evaluate_column(
        spark, scalar.log_loss(lit(50.0), lit(1.0))
    ) == pytest.approx(math.exp(-50), rel=1e-12, abs=0)


def test_zero_margin_predicts_negative_class(spark):
    classes = (
        frame(spark, m=[-0.0, 0.0, 5e-324])
        .select(scalar.predicted_class("m"))
        .collect()
    )
    assert [row[0] for row in classes] == [0.0, 0.0, 1.0]


def test_gaussian_log_kernel_stays_finite(spark):
    assert (
        evaluate_column(spark, scalar.gaussian_log_kernel(lit(5.0), lit(1.0), lit(2.0)))
        == -2.0
    )
    assert math.isfinite(
        evaluate_column(
            spark, scalar.gaussian_log_kernel(lit(1e200), lit(0.0), lit(1e-200))
        )
    )


def test_round_decimal_matches_decimal_arithmetic_at_and_near_midpoints(spark):
    rng = np.random.default_rng(0)
    leading_digits = rng.integers(-(10**11), 10**11, 2000) // 10 ** rng.integers(
        0, 11, 2000
    )
    midpoints = np.array([float(f"{digits}5e-5") for digits in leading_digits])
    values = np.concatenate(
        [
            midpoints,
            np.nextafter(midpoints, 0),
            rng.normal(size=2000),
            [1e300, -1e15 + 0.5, 5e-324],
        ]
    )
    result = frame(spark, x=values).select(scalar.round_decimal("x")).collect()
    assert [row[0] for row in result] == [rounded(value) for value in values]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (vectors.add, [4.0, -2.0]),
        (vectors.subtract, [2.0, -6.0]),
        (vectors.multiply, [3.0, -8.0]),
        (vectors.dot, -5.0),
        (lambda a, _: vectors.scale(a, 0.5), [1.5, -2.0]),
        (lambda a, _: vectors.l1_norm(a), 7.0),
        (lambda a, _: vectors.l2_norm(a), 5.0),
        (lambda a, _: vectors.max_norm(a), 4.0),
    ],
)
def test_vector_arithmetic(spark, function, expected):
    assert (
        evaluate_column(spark, function(lit([3.0, -4.0]), lit([1.0, 2.0]))) == expected
    )


def test_mismatched_vector_lengths_raise(spark):
    with pytest.raises(Exception, match="differ in width"):
        evaluate_column(spark, vectors.dot(lit([1.0]), lit([1.0, 2.0])))


def test_soft_threshold_returns_positive_zeros(spark):
    result = evaluate_column(
        spark, vectors.soft_threshold(lit([-0.05, -0.1, -0.5, 2.0]), 0.1)
    )
    assert result == [0.0, 0.0, -0.4, 1.9] and not np.signbit(result[:2]).any()


@pytest.mark.parametrize("width", [3, vectors.MAX_UNROLLED_WIDTH + 1])
@pytest.mark.parametrize("intercept", [[], [0.5]])
def test_linear_margin(spark, width, intercept):
    df = frame(spark, x=[[2.0] * width], w=[[1.5] * width + intercept])
    assert df.select(vectors.linear_margin("x", "w", width)).first()[
        0
    ] == 3.0 * width + sum(intercept)


@pytest.mark.parametrize(
    "dense", [[0.0, 1.5, 0.0, 0.0, -2.0, 0.0], [1.0, 2.0], [0.0, 0.0]]
)
def test_dense_sparse_round_trip(spark, dense):
    sparse = vectors.to_sparse(lit(dense))
    assert (
        evaluate_column(spark, sparse).feature_indices
        == (np.flatnonzero(dense) + 1).tolist()
    )
    assert (
        evaluate_column(
            spark,
            vectors.to_dense(sparse.feature_indices, sparse.feature_values, len(dense)),
        )
        == dense
    )


def test_ml_vectors_convert_to_sparse_rows(spark):
    df = spark.createDataFrame(
        [(Vectors.sparse(2**30, {1: 4.0}),), (Vectors.dense(0.0, 4.0),)], ["v"]
    )
    assert [
        tuple(row[0]) for row in df.select(vectors.from_ml_vector("v")).collect()
    ] == [([2], [4.0])] * 2


def test_draws_are_uniform_and_independent_across_purposes_and_seeds(spark):
    columns = [
        draws.uniform(purpose, seed, "id")
        for purpose, seed in [("a", 1), ("a", 2), ("b", 1)]
    ]
    sample = np.array(spark.range(20_000).select(columns).collect())
    assert 0 <= sample.min() and sample.max() < 1
    assert sample.mean(axis=0) == pytest.approx(0.5, abs=0.01)
    assert np.corrcoef(sample.T) == pytest.approx(np.eye(3), abs=0.03)


def test_constant_array_round_trips_values_exactly(spark):
    timestamp = datetime(2025, 9, 28, 2, 30, 0, 123_456)
    row = (
        2**63 - 1,
        0.1 + 0.2,
        math.inf,
        '"\\\n\N{SNOWMAN}',
        timestamp,
        timestamp,
        Decimal("1.10"),
        None,
        [5e-324],
    )
    types = "long double double string timestamp_ntz timestamp decimal(5,2) int array<double>".split()
    df = spark.createDataFrame(
        [row], ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(types))
    )
    encoded = df.select(literals.encode(struct("*"))).first()[0]
    assert (
        evaluate_column(spark, literals.constant_array([encoded], df.schema))
        == df.collect()
    )
