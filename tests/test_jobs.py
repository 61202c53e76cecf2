"""Tests for batch jobs: output tables, stopping and resuming, and idempotency."""

from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pytest

from shardfit import runtime
from shardfit.jobs import descent as descent_jobs
from shardfit.jobs import ingest, serving, sites
from shardfit.jobs import sharded as sharded_jobs
from shardfit.jobs.descent import train_gradient_descent
from shardfit.jobs.mixture import train_mixture, train_mixture_by_group
from shardfit.kernels.mixture import EmSettings
from shardfit.operators.descent import DescentSettings
from shardfit.sources.tables import Table
from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.samples import (
    frame,
    labelled,
    make_logistic_sample,
    make_mixture_sample,
)


def list_files(path) -> set:
    return set(path.rglob("*"))


def test_run_dirs_are_unique_and_under_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_DIR_KEY, str(tmp_path))
    first, second = (runtime.new_run_dir(session, "job") for _ in range(2))
    assert first != second and first.startswith(f"{tmp_path}/")


def test_input_is_split_into_clean_and_quarantined_rows(spark, tmp_path):
    df = labelled(spark, [[1.0], [1.0], [np.inf], [2.0]], [1.0, 1.0, 0.0, 7.0])
    tables = ingest.quarantine_invalid_rows(df, 1, tmp_path)
    assert_rows_equal(tables["clean"].read(), [([1.0], 1.0)] * 2)
    assert_rows_equal(
        tables["quarantine"].read(),
        [([np.inf], 0.0, "not_finite"), ([2.0], 7.0, "label")],
    )


def test_libsvm_load_records_feature_count_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # The last line is synthetic and intentionally malformed.
    tables = ingest.load_libsvm_lines(
        frame(spark, line_text=["1 2:1 7:0", "# note", "1 99:x"]), tmp_path
    )
    assert_rows_equal(tables["width"].read(), [(7,)])
    assert_rows_equal(tables["quarantine"].read(), [("1 99:x", "bad")])


def test_resumed_sharded_run_fits_only_missing_shards(spark, tmp_path, monkeypatch):
    x, y = make_logistic_sample(103)
    df = labelled(spark, x, y, id=range(103))
    fitted_shards = []
    original_fit_shards = sharded_jobs.fit_shards

    def fit_shards_spy(batch_df, *args):
        fitted_shards.append(sorted({row.shard for row in batch_df.collect()}))
        return original_fit_shards(batch_df, *args)

    def run_job(**options):
        return sharded_jobs.train_sharded_resumably(
            df, 4, ["id"], tmp_path, 5, shards_per_save=2, **options
        )

    monkeypatch.setattr(sharded_jobs, "fit_shards", fit_shards_spy)
    models_table = Table(spark, tmp_path / "models")
    assert run_job(stop_after=2).count() == 4 and not models_table.exists()
    assert run_job().count() == 10 and fitted_shards == [[0, 1], [2, 3], [4]]
    expected = [
        (penalty, plain.shard_average(x, y, 5, penalty).tolist())
        for penalty in plain.SOLVERS
    ]
    assert_rows_equal(
        models_table.read().select("penalty", "coef"), expected, absolute=1e-7
    )

    files_before = list_files(tmp_path)
    assert run_job().count() == 10 and list_files(tmp_path) == files_before
    with pytest.raises(ValueError, match="belongs to a run with settings"):
        run_job(weight=2.0)


@pytest.mark.parametrize("fraction", [1.0, 0.5])
def test_resumed_descent_matches_uninterrupted_run(spark, tmp_path, fraction):
    x, y = make_logistic_sample(200)
    y[:3] = np.nan
    df = labelled(spark, x, y)
    settings = DescentSettings(fraction=fraction)
    stopped = train_gradient_descent(
        df, 4, tmp_path / "resumed", settings, stop_after=5
    )
    assert (stopped.history.count(), stopped.model.count()) == (5, 0)
    resumed, baseline = (
        train_gradient_descent(df, 4, tmp_path / name, settings)
        for name in ("resumed", "unbroken")
    )
    assert_rows_equal(resumed.history, baseline.history)
    assert_rows_equal(
        resumed.model.select("converged", "n_rows", "n_skipped"), [(True, 197, 3)]
    )


def test_resumed_mixture_matches_uninterrupted_run_and_rerun_is_noop(spark, tmp_path):
    df = frame(spark, x=[*make_mixture_sample(400), np.nan, None])
    stopped = train_mixture(df, "x", tmp_path / "resumed", stop_after=4)
    assert (stopped.states.count(), stopped.mixture.count()) == (5, 0)
    resumed, baseline = (
        train_mixture(df, "x", tmp_path / name) for name in ("resumed", "unbroken")
    )
    columns = (
        "iteration",
        "converged",
        "components.weight",
        "components.mean",
        "components.stddev",
    )
    assert_rows_equal(resumed.states.select(*columns), baseline.states.select(*columns))
    assert_rows_equal(
        resumed.mixture.select("converged", "n_values", "n_skipped"), [(True, 400, 2)]
    )

    files_before = list_files(tmp_path)
    assert (
        train_mixture(df, "x", tmp_path / "resumed").mixture.count() == 1
        and list_files(tmp_path) == files_before
    )


def test_unconverged_and_degenerate_mixtures_are_reported(spark, tmp_path):
    df = frame(
        spark,
        sensor=["stuck"] * 5 + ["slow"] * 200,
        x=[1.0] * 5 + list(make_mixture_sample(200)),
    )
    train_mixture_by_group(
        df, "x", ["sensor"], tmp_path, settings=EmSettings(max_iter=3)
    )
    flagged_df = (
        Table(spark, tmp_path / "doubtful")
        .read()
        .select("sensor", "converged", "at_floor")
    )
    assert_rows_equal(flagged_df, [("stuck", True, True), ("slow", False, False)])


def test_scoring_needs_only_the_model_store_and_is_idempotent(spark, tmp_path):
    x, y = make_logistic_sample(50)
    df = labelled(spark, x, y, id=range(50))
    store_path = tmp_path / "store"
    output_path = tmp_path / "predictions"
    fit = serving.train_and_save(df, 4, store_path)
    for _ in range(2):
        scored_df = serving.score_with_saved_model(df, 4, store_path, output_path)
        assert_rows_equal(
            scored_df.select("id", "margin"),
            list(enumerate(x @ fit.coef + fit.intercept)),
        )
    with pytest.raises(ValueError, match="has 4 coefficients"):
        serving.score_with_saved_model(df, 5, store_path, output_path)
    with pytest.raises(LookupError):
        serving.score_with_saved_model(df, 4, store_path, output_path, model_id=9)


def test_upserting_refits_is_idempotent(spark, tmp_path):
    before_publish, published_at, after_publish = (
        datetime(2025, month, 1) for month in (1, 2, 3)
    )
    versions_df = spark.createDataFrame(
        [(site, site, published_at, [0.5]) for site in (1, 2)],
        "version_id long, site_id long, published_at timestamp_ntz, coef array<double>",
    )
    df = spark.createDataFrame(
        [
            (site, ts, 1.0, [1.0])
            for site, ts in [
                (1, published_at),
                (2, before_publish),
                (2, after_publish),
                (3, before_publish),
            ]
        ],
        "site_id long, arrived_at timestamp_ntz, label double, features array<double>",
    )
    table = sites.create_current_table(versions_df, "site_id", 1, tmp_path / "current")
    refits_df = sites.refit_on_new_rows(df, table.read(), "site_id", 1, tmp_path)
    after_first_upsert = collect_rows(table.upsert(refits_df).read())
    status_df = table.read().select("site_id", "status", "n_new")
    assert_rows_equal(
        status_df, [(1, "kept", 0), (2, "updated", 1), (3, "inserted", 1)]
    )
    assert_rows_equal(table.upsert(refits_df).read(), after_first_upsert)
    assert (
        sites.refit_on_new_rows(df, table.read(), "site_id", 1, tmp_path).count() == 0
    )


def test_descent_resumes_from_completed_passes_after_crash(
    spark, tmp_path, monkeypatch
):
    x, y = make_logistic_sample(200)
    df = labelled(spark, x, y)
    original_descend = descent_jobs.descend

    def crash_after_one_pass(*args):
        yield next(original_descend(*args))
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr("shardfit.jobs.progress.SECONDS_BETWEEN_SAVES", 0)
        patch.setattr(descent_jobs, "descend", crash_after_one_pass)
        train_gradient_descent(df, 4, tmp_path)
    assert Table(spark, tmp_path / "history").read().count() == 1
    history_df = train_gradient_descent(df, 4, tmp_path).history.select(
        "iteration", "objective"
    )
    assert_rows_equal(history_df, list(enumerate(plain.descent(x, y)[1], 1)))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(session)
