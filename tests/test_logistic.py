"""Tests for dense and sparse logistic regression: hand-computed results, reference solvers and degenerate data."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from shardfit.kernels.newton import Stopping
from shardfit.kernels.quasi_newton import SearchSettings
from shardfit.operators import (
    chains,
    derivatives,
    descent,
    joins,
    scoring,
    sharded,
    sparse,
)
from shardfit.operators.dense import DenseLoss
from shardfit.operators.descent import DescentSettings, fit_descent
from shardfit.operators.grouped import fit_by_group
from shardfit.operators.logistic import (
    fit_objectives,
    fit_lasso,
    fit_ridge,
    fit_unpenalized,
    solve,
    trace_newton,
)
from shardfit.operators.models import average_models
from shardfit.operators.objectives import Objective
from shardfit.operators.online import OnlineModel, update_online_model
from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal
from tests.support.samples import TINY_DATASET, frame, labelled, make_logistic_sample


def test_derivatives_match_hand_computed_values(spark):
    df = labelled(spark, *TINY_DATASET)
    zero_model_df = frame(spark, weights=[[0.0, 0.0]])
    assert_rows_equal(
        derivatives.gradient(df, zero_model_df, 2, center=[1, 0]),
        [(0, -1.0, -2.0), (1, -2.0, -2.0)],
    )
    assert_rows_equal(
        derivatives.hessian(df, zero_model_df, 2),
        [(0, 0, 1.5), (0, 1, 0.0), (1, 0, 0.0), (1, 1, 3.0)],
    )
    assert_rows_equal(
        derivatives.objective(df, zero_model_df, 2), [(4, *[4 * math.log(2)] * 3)]
    )


def test_derivatives_per_group(spark):
    df = labelled(spark, *TINY_DATASET, axis=["x", "x", None, None])
    zero_model_df = frame(spark, weights=[[0.0, 0.0]])
    by_axis_df = derivatives.gradient(df, zero_model_df, 2, by=["axis"]).drop(
        "gradient"
    )
    assert_rows_equal(
        by_axis_df, [("x", 0, -1.0), ("x", 1, 0.0), (None, 0, 0.0), (None, 1, -2.0)]
    )


def test_ridge_matches_hand_computed_values(spark):
    df = labelled(spark, *TINY_DATASET)
    assert fit_ridge(df, 2).coef == pytest.approx([0.674832, 0.740774], abs=1e-6)
    assert trace_newton(df, 2, stopping=Stopping(max_iter=1))[0][2] == pytest.approx(
        math.hypot(2 / 3, 2 / 3)
    )


@pytest.mark.parametrize(
    ("weight", "expected"),
    [
        (0.5, [math.log(3), math.log(7) / 2]),
        (1.5, [0, math.log(5 / 3) / 2]),
        (2.5, [0, 0]),
    ],
)
def test_lasso_matches_hand_computed_values(spark, weight, expected):
    df = labelled(spark, *TINY_DATASET)
    assert fit_lasso(df, 2, weight).coef == pytest.approx(expected, rel=1e-9, abs=0)
    admm_fit, _ = chains.fit_lasso_admm(df, 2, weight, rho=3.0)
    assert admm_fit.converged and admm_fit.coef == pytest.approx(
        expected, rel=1e-4, abs=0
    )


@pytest.mark.parametrize(("penalty", "mix"), [("l2", 0.0), ("l1", 1.0)])
@pytest.mark.parametrize("intercept", ["none", "free"])
def test_newton_and_quasi_newton_match_spark_ml(spark, penalty, mix, intercept):
    df = labelled(spark, *make_logistic_sample(500))
    ml_model = LogisticRegression(
        regParam=0.03,
        elasticNetParam=mix,
        fitIntercept=intercept == "free",
        standardization=False,
        tol=1e-12,
    ).fit(df.withColumn("features", array_to_vector("features")).coalesce(1))
    objective = Objective.of(penalty, 0.03, intercept=intercept, mean_loss=True)
    (dense_fit,), (sparse_fit,) = fit_objectives(
        df, 4, [objective]
    ), sparse.fit_quasi_newton(df, 4, [objective])
    expected = pytest.approx(
        [*ml_model.coefficients, ml_model.intercept][: len(dense_fit.weights)], abs=1e-5
    )
    assert dense_fit.weights == expected
    intercept_last_df = sparse_fit.weights.orderBy(
        col("feature_index") == 0, "feature_index"
    )
    assert [row.weight for row in intercept_last_df.collect()] == expected


def test_fit_takes_few_passes_and_is_independent_of_partitioning(spark, passes):
    x, y = make_logistic_sample(20_000)
    df = labelled(spark, x, y)
    baseline_fit = fit_ridge(df, 4)
    assert len(passes) <= 4
    label_partitioned_fit = fit_ridge(df.repartitionByRange(2, "label"), 4)
    assert baseline_fit.coef == pytest.approx(plain.ridge(x, y), abs=1e-10)
    assert label_partitioned_fit.coef == pytest.approx(baseline_fit.coef, abs=1e-10)


@pytest.mark.parametrize("scale", [[1e8, 1, 1e-8, 1], [1e7] * 4])
def test_fit_handles_extreme_feature_scales(spark, scale):
    x, y = make_logistic_sample(300)
    fit, _ = fit_unpenalized(labelled(spark, x * scale, y), 4)
    assert fit.converged and np.multiply(fit.coef, scale) == pytest.approx(
        plain.ridge(x, y, 0.0), abs=1e-7
    )


@pytest.mark.parametrize(
    "flaw", ["separable", "partly separable", "dependent", "empty feature"]
)
def test_unpenalized_fit_reports_non_convergence_on_degenerate_data(spark, flaw):
    x, y = make_logistic_sample(200)
    x[:, 3] = {
        "separable": 2 * y - 1,
        "partly separable": x[:, 0] + y * (np.arange(200) < 10),
        "dependent": x[:, 0] - 2 * x[:, 1],
        "empty feature": 0.0,
    }[flaw]
    fit, std_errors = fit_unpenalized(labelled(spark, x, y).coalesce(1), 4)
    assert not fit.converged and std_errors is None


def test_unpenalized_intercept_does_not_converge_on_single_class(spark):
    x, y = make_logistic_sample(50)
    assert not fit_ridge(
        labelled(spark, x, np.ones_like(y)).coalesce(1), 4, intercept="free"
    ).converged


@pytest.mark.parametrize(
    ("label", "features"),
    [
        (2.0, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (1.0, [1.0]),
        (1.0, [1.0, math.nan]),
        (1.0, None),
    ],
)
def test_fit_rejects_invalid_rows(spark, label, features):
    with pytest.raises(Exception, match="validate the rows first"):
        fit_ridge(
            spark.createDataFrame(
                [(label, features)], "label double, features array<double>"
            ),
            2,
        )


@pytest.mark.parametrize("options", [{"l1": -1.0}, {"intercept": "yes"}])
def test_objective_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Objective(**options)


def test_fit_recovers_from_lost_cached_blocks(spark):
    x, y = make_logistic_sample(400)
    with DenseLoss(labelled(spark, x, y).repartition(4), 4) as loss:
        assert loss.pilot
        block_manager_master = (
            spark.sparkContext._jsc.sc().env().blockManager().master()
        )
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        assert solve(loss, [Objective(l2=1.0)])[0].coef == pytest.approx(
            plain.ridge(x, y), abs=1e-10
        )


def test_single_descent_step_matches_hand_computed_values(spark):
    (step,) = fit_descent(
        labelled(spark, *TINY_DATASET), 2, DescentSettings(max_iter=1)
    )
    assert step.weights == pytest.approx(
        [0.025, 0.05]
    ) and step.objective == pytest.approx(math.log(2))


def test_long_descent_matches_reference_in_far_fewer_passes_than_steps(spark, passes):
    x, y = make_logistic_sample(500)
    steps = fit_descent(
        labelled(spark, x, y), 4, DescentSettings(step_size=2.0, l2=0.01, tol=1e-5)
    )
    expected_weights, expected_history = plain.descent(
        x, y, step_size=2.0, weight=0.01, tol=1e-5
    )
    assert [step.objective for step in steps] == pytest.approx(
        expected_history, rel=1e-11
    )
    assert steps[-1].weights == pytest.approx(expected_weights, abs=1e-11)
    assert len(passes) * 8 < len(steps)


def test_descent_steps_match_with_and_without_forecasting(spark, monkeypatch):
    df = labelled(spark, *make_logistic_sample(60))
    settings = DescentSettings(fraction=0.02, max_iter=12, tol=0)
    forecast_steps = fit_descent(df, 4, settings)
    monkeypatch.setattr(descent, "MAX_FORECAST_WIDTH", 0)
    sequential_steps = fit_descent(df, 4, settings)
    assert [step.iteration for step in forecast_steps] == [
        step.iteration for step in sequential_steps
    ]
    assert 0 < len(forecast_steps) < 12, "some batches should have been empty"
    assert forecast_steps[-1].weights == pytest.approx(
        sequential_steps[-1].weights, abs=1e-12
    )


def test_descent_raises_on_divergence(spark):
    with pytest.raises(ArithmeticError, match="diverged"), np.errstate(all="ignore"):
        fit_descent(labelled(spark, *TINY_DATASET), 2, DescentSettings(step_size=1e60))


def test_refit_by_period_handles_labels_that_flip_between_periods(spark, monkeypatch):
    monkeypatch.setattr(chains, "MAX_UNDAMPED_PASSES", 2)
    x = 20 * make_logistic_sample(30)[0]
    period = np.arange(30) % 3
    y = 1.0 * ((x[:, 0] > 0) == (period == 1))
    fits = chains.refit_by_period(
        labelled(spark, x, y, period=period), 4, col("period"), 0.01
    )
    w = np.zeros(4)
    assert [fit.period for fit in fits] == [0, 1, 2]
    for fit in fits:
        w = plain.ridge(x[period == fit.period], y[period == fit.period], 0.01, w)
        assert fit.coef == pytest.approx(w, abs=1e-7)


@pytest.mark.parametrize(
    ("task_cells", "in_place"),
    [(2**20, 32), (400, 32), (400, 1), (32, 32)],
    ids=["in tasks", "in place", "salted", "in waves"],
)
def test_group_models_match_across_execution_strategies(
    spark, monkeypatch, task_cells, in_place
):
    monkeypatch.setattr("shardfit.operators.groups.MAX_GROUPS_IN_PLACE", in_place)
    monkeypatch.setattr("shardfit.operators.grouped.TASK_CELLS", task_cells)
    keys = (
        [("a", 1)] * 300
        + [(None, 1)] * 150
        + [("a", None)] * 140
        + [("b", i % 9) for i in range(110)]
    )
    x, y = make_logistic_sample(len(keys))
    df = labelled(
        spark, x, y, name=[key[0] for key in keys], number=[key[1] for key in keys]
    )
    prior = [1.0, 2.0, 3.0, 4.0]
    priors_df = frame(
        spark, name=[None, "b", "unseen"], number=[1, 1, 1], coef=[prior] * 3
    )
    expected = []
    for key in set(keys):
        mask = np.array([row_key == key for row_key in keys])
        center = np.array(prior) * (key in [(None, 1), ("b", 1)])
        expected.append(
            (
                *key,
                plain.ridge(x[mask], y[mask], 2.0, center).tolist(),
                int(mask.sum()),
                True,
            )
        )
    fits_df = fit_by_group(df, ["name", "number"], 4, weight=2.0, priors=priors_df)
    assert_rows_equal(
        fits_df.select("name", "number", "coef", "n_rows", "converged"),
        expected,
        absolute=1e-9,
    )


def test_grouped_fallback_for_many_shards_matches_in_place_fit(spark, monkeypatch):
    df = labelled(spark, *make_logistic_sample(120), shard=np.arange(120) % 4)
    in_place_df = sharded.fit_shards(df, 4, 4, ("l2", "l1"))
    monkeypatch.setattr(sharded, "MAX_SHARDS_IN_PLACE", 3)
    assert_rows_equal(
        sharded.fit_shards(df, 4, 4, ("l2", "l1")).drop("n_iter"),
        in_place_df.drop("n_iter"),
        absolute=1e-9,
    )


def test_model_average_is_unweighted_and_rejects_unconverged_fits(spark):
    models_df = frame(
        spark, coef=[[1.0, 0.0], [3.0, 4.0]], n_rows=[10, 90], converged=[True, False]
    )
    assert_rows_equal(
        average_models(models_df.drop("converged"), [], 2),
        [([2.0, 2.0], 2, [2, 1], 100)],
    )
    with pytest.raises(Exception, match="did not converge"):
        average_models(models_df, [], 2).collect()


def make_sparse_df(spark, n_rows: int = 90):
    x, y = make_logistic_sample(n_rows)
    indices = [[1, 2, 3 + i % 5, 2**31 - 1 - i % 2] for i in range(n_rows)]
    rows = list(zip(y.tolist(), indices, x.tolist(), [i % 2 for i in range(n_rows)]))
    schema = "label double, feature_indices array<int>, feature_values array<double>, shard int"
    return spark.createDataFrame(rows, schema)


def test_sparse_shard_models_match_across_execution_strategies(spark, monkeypatch):
    df = make_sparse_df(spark)
    objective = Objective(l2=5.0)
    single_task_fits = sparse.fit_sparse_shards(df, objective).toArrow()
    monkeypatch.setattr(sparse, "TASK_ENTRIES", 10)
    assert_rows_equal(
        sparse.fit_sparse_shards(df, objective), single_task_fits, absolute=1e-8
    )


@pytest.mark.parametrize(
    ("objective", "corrections"),
    [
        (Objective(l2=0.5), 2),
        (Objective(l1=0.02, intercept="free", mean_loss=True), 100),
        (Objective(l2=0.5), 0),
    ],
)
def test_large_sparse_shards_match_single_task_fits_without_collecting_sums(
    spark, monkeypatch, fetched, objective, corrections
):
    df = make_sparse_df(spark)
    settings = SearchSettings(max_iter=5, corrections=corrections)
    df = df.union(
        spark.createDataFrame([(1.0, [], [], 7), (0.0, [4], [2.0], -3)], df.schema)
    ).coalesce(2)
    single_task_fits = sparse.fit_sparse_shards(df, objective, settings).toArrow()
    monkeypatch.setattr(sparse, "TASK_ENTRIES", 100)
    fetched.clear()
    distributed_fits_df = sparse.fit_sparse_shards(df, objective, settings)
    assert not fetched
    assert_rows_equal(distributed_fits_df, single_task_fits, absolute=1e-11)


def test_join_fallback_for_wide_models_matches_broadcast_fits_and_scores(
    spark, request
):
    df = make_sparse_df(spark).coalesce(2)
    settings = SearchSettings(tol=1e-6, corrections=3)
    objectives = [
        Objective(l2=20.0, intercept="penalized"),
        Objective(l1=0.05, intercept="free", mean_loss=True),
    ]
    fits = sparse.fit_sparse(df, objectives, settings)
    scores_df = sparse.score_with_weights(df, fits[1].weights)
    shard_fits_df = sparse.fit_sparse_shards(df, objectives[0], settings)
    request.getfixturevalue("weights_in_a_table")
    for broadcast_fit, join_fit in zip(
        fits, sparse.fit_sparse(df, objectives, settings), strict=True
    ):
        assert join_fit.converged and join_fit.history == sorted(
            join_fit.history, reverse=True
        )
        assert join_fit.history == pytest.approx(broadcast_fit.history, rel=1e-12)
        assert_rows_equal(join_fit.weights, broadcast_fit.weights, absolute=1e-10)
    assert_rows_equal(sparse.score_with_weights(df, fits[1].weights), scores_df)
    assert_rows_equal(
        sparse.fit_sparse_shards(df, objectives[0], settings),
        shard_fits_df,
        absolute=1e-10,
    )


def test_model_too_large_to_inline_in_query_plan_is_joined(spark, monkeypatch):
    df = make_sparse_df(spark).coalesce(2)
    weights = np.random.default_rng(0).normal(size=60).tolist()
    records = [(1, weights), (2, weights[:4]), (3, [0.0] * 40)]
    models_df = spark.createDataFrame(
        records, "model_id long, weights array<double>"
    ).coalesce(1)
    queries = scoring.score_sparse, derivatives.sparse_gradient
    baselines = [query(df, models_df).toArrow() for query in queries]
    sizes = []
    constant_array = joins.constant_array

    def constant_array_spy(encoded, schema):
        sizes.append(sum(map(len, encoded)))
        return constant_array(encoded, schema)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    monkeypatch.setattr(joins, "constant_array", constant_array_spy)
    for query, expected in zip(queries, baselines):
        assert_rows_equal(query(df, models_df), expected)
    assert 0 < max(sizes) <= 500


@pytest.mark.parametrize("storm_at", [0, 1, 3])
def test_online_learning_handles_batch_dominated_by_duplicate_rows(spark, storm_at):
    batches = [make_logistic_sample(10_000, seed=seed) for seed in range(4)]
    x, y = batches[storm_at]
    batches[storm_at] = np.vstack([x, [[-1.5, 1.0, 2.0, 0.5]] * 20_000]), np.append(
        y, np.ones(20_000)
    )
    model = OnlineModel.blank(4)
    for batch in batches:
        model = update_online_model(model, labelled(spark, *batch))
    x, y = map(np.concatenate, zip(*batches))
    assert model.n_rows == len(y) and len(model.memory) < 1300
    assert (
        plain.mean_loss(x, y, model.coef)
        <= plain.mean_loss(x, y, plain.ridge(x, y)) + 0.001
    )
