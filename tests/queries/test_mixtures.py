"""Test mixture model fits against a reference EM implementation that runs one iteration at a time."""

from collections import defaultdict

import numpy as np
import pytest

from shardfit.plans import backfills, inputs_sql, mixtures
from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal, collect_rows


def components(mixture: np.ndarray) -> list[tuple]:
    return [
        (component_id, *params)
        for component_id, params in enumerate(mixture.T.tolist(), 1)
    ]


def run_reference_em_on_rounded(data) -> tuple[np.ndarray, list[np.ndarray]]:
    values = np.array([plain.rounded(value) for value in data.readings()])
    return values, plain.em(values) if len(values) else []


def test_mixture_em_fit(spark, data):
    values, states = run_reference_em_on_rounded(data)
    expected = [
        (*row, len(states) - 1, len(values))
        for final_state in states[-1:]
        for row in components(final_state)
    ]
    assert_rows_equal(mixtures.mixture_em_fit(spark, data.path), expected)


def test_mixture_em_restart(spark, data):
    expected = [
        (i, *row)
        for i, state in enumerate(run_reference_em_on_rounded(data)[1])
        for row in components(state)
    ]
    assert_rows_equal(mixtures.mixture_em_restart(spark, data.path), expected)


def test_mixture_fit_and_assign(spark, data):
    expected = []
    if states := run_reference_em_on_rounded(data)[1]:
        ids, values = zip(
            *data.rows(f"SELECT reading_id, reading FROM {inputs_sql.READINGS}")
        )
        responsibilities, _ = plain.posterior(
            np.array([plain.rounded(value) for value in values]), states[-1]
        )
        expected = list(
            zip(
                ids,
                (responsibilities.argmax(axis=1) + 1).tolist(),
                responsibilities.max(axis=1),
            )
        )
    assert_rows_equal(mixtures.mixture_fit_and_assign(spark, data.path), expected)


def test_mixture_fit_by_sensor(spark, data):
    expected = []
    for sensor_id, values in data.rows(
        f"SELECT sensor_id, list(reading) FROM {inputs_sql.READINGS} GROUP BY ALL"
    ):
        if sensor_id is not None:
            states = plain.em(np.array(values))
            expected += [
                (sensor_id, *row, len(states) - 1) for row in components(states[-1])
            ]
    assert_rows_equal(
        mixtures.mixture_fit_by_sensor(spark, data.path), expected, absolute=1e-9
    )


def test_mixture_fit_from_starts(spark, data):
    values, expected = data.readings(), []
    for mixture_id, initial_state in data.mixtures().items() if len(values) else ():
        states = plain.em(values, initial_state)
        log_density = plain.mean_log_density(values, states[-1])
        expected += [
            (mixture_id, *row, len(states) - 1, log_density)
            for row in components(states[-1])
        ]
    assert_rows_equal(mixtures.mixture_fit_from_starts(spark, data.path), expected)


def test_mixture_fit_approx(spark, data):
    values = data.readings()
    result = sorted(collect_rows(mixtures.mixture_fit_approx(spark, data.path)))
    assert [(row[0], row[4]) for row in result] == [
        (k, len(values)) for k in (1, 2, 3) if len(values)
    ]
    if result:
        weight, mean, stddev = mixture = np.array([row[1:4] for row in result]).T
        assert (
            weight.sum() == pytest.approx(1)
            and (np.diff(mean) >= 0).all()
            and stddev.min() >= 1e-3
        )
        assert (
            plain.mean_log_density(values, mixture)
            >= plain.mean_log_density(values, plain.em(values)[-1]) - 1e-3
        )


def test_mixture_component_search(spark, data):
    values = data.readings()
    result = mixtures.mixture_component_search(spark, data.path).collect()
    assert bool(result) == bool(len(values))
    if result:
        n, k = len(values), len(result)
        log_density = plain.mean_log_density(
            values, np.array([(r.weight, r.mean, r.stddev) for r in result]).T
        )
        assert (result[0].n_components, result[0].mean_log_density) == (
            k,
            pytest.approx(log_density),
        )
        assert result[0].bic == pytest.approx(
            (3 * k - 1) * np.log(n) - 2 * n * log_density
        )
        baseline_log_density = plain.mean_log_density(values, plain.em(values)[-1])
        assert result[0].bic <= 8 * np.log(n) - 2 * n * (baseline_log_density - 1e-4)
        assert result[0].converged and (
            data.name != "sf0.01" or result[0].bic <= 34245.6
        )


def test_stream_online_mixture(spark, data):
    values = data.readings()
    components_by_mixture = defaultdict(list)
    for mixture_id, _, *component, n_values in sorted(
        collect_rows(backfills.stream_online_mixture(spark, data.path))
    ):
        assert n_values == len(values)
        components_by_mixture[mixture_id].append(component)
    initial_states = data.mixtures("is_live") if len(values) else {}
    assert {key: len(rows) for key, rows in components_by_mixture.items()} == {
        key: state.shape[1] for key, state in initial_states.items()
    }
    for mixture_id, initial_state in initial_states.items():
        mixture = np.array(components_by_mixture[mixture_id]).T
        one_step_state = plain.em(values, initial_state, max_iter=1)[-1]
        assert mixture[0].sum() == pytest.approx(1) and mixture[2].min() > 0
        assert (
            plain.mean_log_density(values, mixture)
            >= plain.mean_log_density(values, one_step_state) - 0.02
        )
