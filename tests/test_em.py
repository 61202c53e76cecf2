"""Tests for EM mixture fitting on known answers and on samples that a sketch approximates poorly."""

import numpy as np
import pytest

from shardfit.kernels.mixture import EmSettings, Start
from shardfit.operators import em, mixtures
from shardfit.operators.mixture_fits import (
    fit_mixture,
    fit_mixture_approx,
    components_to_mixture,
    search_component_counts,
)
from tests.support import brute_force as plain
from tests.support.samples import frame, make_mixture_sample

EDGE_CASE_SAMPLES = {
    "one value": lambda: np.array([4.2]),
    "constant": lambda: np.full(50, 0.1),
    "stuck": lambda: np.append(make_mixture_sample(600), np.full(400, 5.0)),
    "spikes": lambda: np.append(make_mixture_sample(600), [1e7, -3e5]),
    "far from zero": lambda: make_mixture_sample(600) + 1e6,
    "tight": lambda: np.append(
        make_mixture_sample(600), 30 + 1e-3 * make_mixture_sample(600, seed=1)
    ),
}


def test_initialization_and_responsibilities_match_hand_computed_values(spark):
    df = frame(spark, x=[-1.0, 0.0, 1.0])
    initial_df = mixtures.initialize_mixtures(df, "x")
    expected = np.array([[0.3, 0.3, 0.4], [0, -1, 1], [0.816497] * 3])
    assert components_to_mixture(initial_df.first().components) == pytest.approx(
        expected, abs=1e-6
    )
    responsibilities = (
        mixtures.responsibilities(df.filter("x = 0"), "x", initial_df)
        .orderBy("component")
        .collect()
    )
    assert [row.gamma for row in responsibilities] == pytest.approx(
        [0.475695, 0.224702, 0.299603], abs=1e-6
    )


def test_recovers_known_parameters_in_at_most_two_passes(spark, passes):
    values = make_mixture_sample(100_000).round(4)
    fit = fit_mixture(frame(spark, x=values), "x", tally=True).first()
    states = plain.em(values)
    mixture = components_to_mixture(fit.components)
    assert (fit.n_iter, fit.n_values, fit.converged) == (
        len(states) - 1,
        len(values),
        True,
    )
    assert mixture == pytest.approx(states[-1], rel=1e-9, abs=1e-11)
    assert mixture == pytest.approx(
        np.array([[0.10, 0.54, 0.36], [10, 0, 22], [2, 1, 5**0.5]]), abs=0.05
    )
    assert len(passes) <= 2 < fit.n_iter


@pytest.mark.parametrize("name", EDGE_CASE_SAMPLES)
def test_coarse_sketch_does_not_change_results(spark, monkeypatch, name):
    monkeypatch.setattr(em, "SKETCH_BINS", 16)
    values = EDGE_CASE_SAMPLES[name]()
    df = frame(spark, x=values).coalesce(2)
    states = plain.em(values)
    exact = fit_mixture(df, "x").first()
    approximate = fit_mixture_approx(df, "x").first()
    assert exact.n_iter == len(states) - 1
    assert components_to_mixture(exact.components) == pytest.approx(
        states[-1], rel=1e-7, abs=1e-12
    )
    log_densities = [
        plain.mean_log_density(values, m)
        for m in (components_to_mixture(approximate.components), states[-1])
    ]
    assert log_densities[0] >= log_densities[1] - 1e-3


def test_respects_custom_initialization_and_max_iter(spark):
    values = make_mixture_sample(500)
    fit = fit_mixture(
        frame(spark, x=values), "x", Start((1, 3), (-2, 2)), EmSettings(max_iter=2)
    ).first()
    initial = np.array(
        [[0.25, 0.75], values.mean() + np.array([-2, 2]), [values.std()] * 2]
    )
    assert (fit.n_iter, fit.converged) == (2, False)
    assert components_to_mixture(fit.components) == pytest.approx(
        plain.em(values, initial, max_iter=2)[-1], rel=1e-9
    )


def test_search_selects_true_component_count(spark):
    fits = search_component_counts(
        frame(spark, x=make_mixture_sample(20_000)), "x", max_components=5
    ).collect()
    assert [(row.n_components, row.is_best) for row in fits] == [
        (k, k == 3) for k in range(1, 6)
    ]
    holdout = make_mixture_sample(20_000, seed=9)
    true_mixture = np.array([[0.54, 0.10, 0.36], [0, 10, 22], [1, 2, 5**0.5]])
    log_density = plain.mean_log_density(
        holdout, components_to_mixture(fits[2].components)
    )
    assert log_density == pytest.approx(
        plain.mean_log_density(holdout, true_mixture), abs=2e-3
    )


def test_extra_iterations_do_not_change_selected_count_or_mixture(spark):
    values = make_mixture_sample(3000)
    fits = search_component_counts(
        frame(spark, x=values), "x", max_components=5
    ).collect()
    refined = [
        plain.em(values, components_to_mixture(row.components), max_iter=200, tol=0)[-1]
        for row in fits
    ]
    bics = [
        (mixture.size - 1) * np.log(3000)
        - 6000 * plain.mean_log_density(values, mixture)
        for mixture in refined
    ]
    best_index = int(np.argmin(bics))
    assert all(row.converged for row in fits) and fits[best_index].is_best
    assert components_to_mixture(fits[best_index].components) == pytest.approx(
        refined[best_index], abs=1e-3
    )
