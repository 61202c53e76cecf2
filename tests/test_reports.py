"""Tests for the diagnostic reports that jobs and queries publish, and for small hand-computed results."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shardfit import runtime
from shardfit.jobs import sites
from shardfit.kernels.newton import Stopping
from shardfit.operators import comparison, metrics
from shardfit.plans import backfills, fits, loading, models, wide
from shardfit.sources.tables import Table
from tests.support.compare import assert_rows_equal
from tests.support.folders import DataFolder
from tests.support.samples import frame, labelled, make_logistic_sample

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
ONE_STEP = Stopping(max_iter=1, eps_abs=1e-15, eps_rel=1e-15)


def pad_features(*values):
    return [*values, *[0.0] * (16 - len(values))]


TABLES = {
    "examples": [
        (i, 1, EARLY, EARLY, False, float(i % 3 > 0), pad_features(1.0, i % 4))
        for i in range(30)
    ],
    "csv_lines": [
        (7, "a", "x", "2,1,1"),
        (3, "a", "x", "1, .5,2e1"),
        (9, "a", "x", "0,1"),
        (8, "b", "x", "0"),
    ],
    "libsvm_lines": [(1, "a", "1 2:1"), (2, "a", "0 5:1")],
    "libsvm_pair_lines": [
        (1, "a", "train", "1 1:0 3:1"),
        (2, "a", "train", "0 2:4 3:1"),
        (3, "a", "train", "1 9:1 2:1"),
        (4, "b", "test", "1 2:5"),
    ],
    "site_models": [
        (5, 1, EARLY, pad_features(3.0, 4.0)),
        (2, 1, LATE, pad_features(0.0, 8.0)),
        (6, 1, EARLY, [1.0]),
    ],
    # Shard 0 is retried: fit 2 arrives later but finished earlier, and fit 3 failed, so fit 1 is used.
    "shard_results": [
        (1, 1, "l2", 0, LATE, 9, True, pad_features(6.0, 0.0)),
        (2, 1, "l2", 0, EARLY, 9, True, pad_features(50.0)),
        (3, 1, "l2", 0, LATE, 9, False, pad_features(70.0)),
        *[(4, 1, "l2", 1, EARLY, 9, True, pad_features(0.0, 8.0))] * 2,
    ],
    "stored_models": [
        (1, "", "dense", True, pad_features(1.0)),
        (2, "", "dense", True, []),
        (3, "", "sparse", None, None),
    ],
}
EXPECTED_ROWS = {
    loading.csv_file_check: [("a", 2, 3, 2, 2, False), ("b", 0, 1, 0, None, True)],
    loading.libsvm_width_check: [
        ("train", 3, 2, 1, 3, 3, True),
        ("test", 1, 1, 1, 2, 1, False),
    ],
    models.coefficient_drift: [
        (5, 1, 7.0, 5.0, None, None, None),
        (2, 1, 8.0, 8.0, 5, 5.0, 0.8),
    ],
    models.shard_disagreement: [(1, "l2", 0, 1, 5.0, 4.0), (1, "l2", 1, 4, 5.0, 4.0)],
    backfills.stream_shard_average: [
        (1, "l2", j, coef, 2) for j, coef in enumerate(pad_features(3.0, 4.0))
    ],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return DataFolder.write(tmp_path_factory.mktemp("by_hand"), TABLES).path


@pytest.fixture
def published(spark, tmp_path):
    """Set the session's runs directory and yield a function that reads a table from the single run under it."""
    spark.conf.set(runtime.RUNS_DIR_KEY, str(tmp_path))
    yield lambda name: Table(spark, next(tmp_path.glob(f"*/{name}"))).read()
    spark.conf.unset(runtime.RUNS_DIR_KEY)


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_results_match_hand_computed_values(spark, tiny, query):
    assert_rows_equal(query(spark, tiny), EXPECTED_ROWS[query])


@pytest.mark.parametrize(
    "query", [fits.ridge_fit, fits.lasso_fit, fits.admm_lasso_fit, wide.wide_ridge_fit]
)
def test_full_table_fits_publish_convergence_report(
    spark, tiny, published, caplog, tmp_path, query
):
    with caplog.at_level("INFO", "shardfit"):
        objective = query(spark, tiny).first().objective
    (report,) = published("report").collect()
    assert (
        report.converged
        and report.n_iter >= 1
        and report.objective == objective
        and str(tmp_path) in caplog.text
    )


def test_invalid_models_are_reported_as_rejected(spark, tiny, published):
    assert loading.model_store_roundtrip(spark, tiny).count() == 16
    assert_rows_equal(published("refused").select("model_id"), [(2,), (3,)])


def test_unconverged_sites_are_reported_and_not_merged(spark, tmp_path):
    df = labelled(spark, *make_logistic_sample(100), site_id=np.arange(100) % 2)
    df = df.withColumn("arrived_at", lit("2025-03-01").cast("timestamp_ntz"))
    assert (
        sites.compare_with_global(
            df, df, "site_id", 4, tmp_path / "compared", stopping=ONE_STEP
        ).count()
        == 2
    )
    assert_rows_equal(
        Table(spark, tmp_path / "compared/report").read().select("n_iter", "converged"),
        [(1, False)],
    )

    models_df = runtime.create_local_df(
        spark, [], "site_id long, published_at timestamp_ntz, coef array<double>"
    )
    assert (
        sites.refit_on_new_rows(
            df, models_df, "site_id", 4, tmp_path / "refitted", stopping=ONE_STEP
        ).count()
        == 0
    )
    for job in ("compared", "refitted"):
        assert_rows_equal(
            Table(spark, tmp_path / job / "unconverged")
            .read()
            .select("site_id", "n_iter"),
            [(0, 1), (1, 1)],
        )


@pytest.mark.parametrize("by", [[], ["model"]])
@pytest.mark.parametrize("limit", [40, 1000])
def test_incremental_auc_matches_full_recompute_within_collect_limit(
    spark, monkeypatch, fetched, by, limit
):
    monkeypatch.setattr(comparison, "MAX_SENT_TALLIES", limit)
    rng = np.random.default_rng(0)
    old_df, new_df = (
        frame(
            spark,
            model=rng.choice(names, 300),
            score=rng.normal(size=300).round(1),
            label=rng.integers(2, size=300),
        )
        for names in ([None, "a", "b"], [None, "b", "c"])
    )
    auc_df = comparison.incremental_auc(
        metrics.roc_auc(old_df, by),
        metrics.count_by_score(old_df, by),
        metrics.count_by_score(new_df, by),
        by,
    )
    assert sum(map(len, fetched)) <= limit and bool(fetched) == (limit == 1000)
    assert_rows_equal(auc_df, metrics.roc_auc(old_df.union(new_df), by))
