"""End-to-end tests of every CLI subcommand, from input files to output tables."""

import numpy as np
import pytest

from shardfit.cli import main
from shardfit.sources.tables import Table
from tests.support import awkward
from tests.support import brute_force as plain
from tests.support.folders import DataFolder
from tests.support.samples import make_logistic_sample

X, Y = make_logistic_sample(300, width=3)


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("files")
    DataFolder.write(data_dir, awkward.tables())
    libsvm_lines = [
        f"{y:.0f} " + " ".join(f"{j + 1}:{value}" for j, value in enumerate(x))
        for x, y in zip(X, Y)
    ]
    np.savetxt(
        data_dir / "rows.csv",
        np.column_stack([Y, X]),
        delimiter=",",
        header="exported rows",
    )
    (data_dir / "train.libsvm").write_text(
        "".join(f"{line} 4:1\n" for line in libsvm_lines)
    )
    (data_dir / "test.libsvm").write_text("\n".join(libsvm_lines))
    return data_dir


@pytest.fixture
def run(spark, files, tmp_path):
    def run_and_read(command: str, table_name: str = ""):
        main([arg.format(files=files, out=tmp_path) for arg in command.split()])
        return Table(spark, tmp_path / table_name).read().collect()

    return run_and_read


def test_sharded_csv(run, spark, tmp_path):
    metrics = run(
        "sharded-csv {files}/rows.csv {files}/rows.csv {out} --shards 1 --weight 3",
        "metrics",
    )
    for row in metrics:
        w = plain.SOLVERS[row.penalty](X, Y, 3.0)
        assert row.coef == pytest.approx(w, abs=1e-7) and row.auc == pytest.approx(
            plain.auc(X @ w, Y)
        )
    expected_counts = {
        "metrics": 2,
        "assignment": 300,
        "shard_models": 2,
        "quarantine": 2,
    }
    assert {
        name: Table(spark, tmp_path / name).read().count() for name in expected_counts
    } == expected_counts


def test_sharded_table(run):
    shard_models = run(
        "sharded-table {files}/examples.parquet {out} --shards 3 --stop-after 1",
        "shard_models",
    )
    assert sorted(row[:2] for row in shard_models) == [("l1", 0), ("l2", 0)]


@pytest.mark.parametrize(("train", "is_bias"), [("train", True), ("test", False)])
def test_libsvm_ridge(run, spark, tmp_path, train, is_bias):
    command = f"libsvm-ridge {{files}}/{train}.libsvm {{files}}/test.libsvm {{out}} --weight 2"
    coefficients = run(command, "coefficients")
    intercept = Table(spark, tmp_path / "intercept").read().first().intercept
    expected = plain.ridge(plain.with_bias(X) if is_bias else X, Y, 2.0 * len(Y))
    assert [*(row.coef for row in sorted(coefficients)), intercept] == pytest.approx(
        expected, abs=1e-8
    )
    assert Table(spark, tmp_path / "metrics").read().first().last_is_bias == is_bias


def test_libsvm_lasso(run):
    (metrics,) = run(
        "libsvm-lasso {files}/test.libsvm {out} --weight 0.01 --train-share 0.8 --seed 3",
        "metrics",
    )
    assert (
        metrics.n_train + metrics.n_test == 300
        and 210 < metrics.n_train < 270
        and metrics.auc > 0.6
    )


def test_study(run):
    report = run(
        "study {files}/rows.csv {files}/rows.csv {files}/train.libsvm {files}/test.libsvm {out}",
        "report",
    )
    assert len(report) == 3 and all(row.auc > 0.7 for row in report)


def test_gradient_descent(run):
    (model,) = run(
        "gradient-descent {files}/examples.parquet {out} --max-iter 3 --step-size 0.5 --tol 0",
        "model",
    )
    assert (model.n_iter, model.converged) == (3, False) and model.n_skipped > 0


def test_fit_mixture(run):
    command = "fit-mixture {files}/readings.parquet {out} --start-weights 1 1 --start-offsets -3 3 --tol 0.1"
    (fit,) = run(command, "mixture")
    assert len(fit.components) == 2 and fit.converged


def test_by_group(run):
    assert (
        len(
            run(
                "by-group {files}/examples.parquet {out} --by holdout --penalty l1",
                "models",
            )
        )
        == 2
    )


def test_train_then_score(run):
    (model,) = run(
        "train {files}/examples.parquet {out}/store --where !holdout --intercept none --model-id 4",
        "store",
    )
    predictions = run(
        "score {files}/examples.parquet {out}/store {out}/scored --where holdout --model-id 4",
        "scored",
    )
    assert (
        model.intercept is None
        and predictions
        and all(row.holdout for row in predictions)
    )


def test_stream_rerun_does_not_reprocess_rows(run, files):
    (n_scores,) = DataFolder(files).rows(
        "SELECT count(*) FROM score_log WHERE isfinite(score) AND label IN (0, 1)"
    )[0]
    for _ in range(2):
        auc_rows = run("stream running-auc {files}/score_log.parquet {out}", "auc")
        assert sum(row.n_positive + row.n_negative for row in auc_rows) == n_scores


@pytest.mark.parametrize(
    ("job", "source", "stored", "table"),
    [
        ("score", "examples", "stored_models", "predictions"),
        ("shard-average", "shard_results", None, "averages"),
        ("daily-accuracy", "score_log", None, "metrics"),
        ("sensor-moments", "readings", None, "moments"),
        ("mixture-stats", "readings", "stored_mixtures", "statistics"),
        ("learn-logistic", "examples", None, "model"),
        ("learn-mixtures", "readings", "stored_mixtures", "mixtures"),
    ],
)
def test_each_streaming_job_writes_its_output_table(run, job, source, stored, table):
    models_option = f"--models {{files}}/{stored}.parquet" if stored else ""
    assert run(
        f"stream {job} {{files}}/{source}.parquet {{out}} {models_option}", table
    )


def test_csv_files_are_ingested_incrementally(run, tmp_path):
    for dataset in ("train", "test"):
        (tmp_path / "inbox" / f"dataset={dataset}").mkdir(parents=True)
        (tmp_path / "inbox" / f"dataset={dataset}" / "part.csv").write_text(
            "label,x\n1,0.5\n"
        )
        rows = run("stream ingest-csv {out}/inbox {out} --features 1", "rows")
    assert sorted(map(tuple, rows)) == [("test", 1.0, [0.5]), ("train", 1.0, [0.5])]


def test_query(run):
    (row,) = run("query roc_auc_overall {files} --output {out}")
    assert 0.5 < row.auc < 1


@pytest.mark.parametrize(
    "training",
    ["sharded-csv {files}/rows.csv {files}/rows.csv", "train-csv {files}/rows.csv"],
)
def test_csv_files_are_scored_with_shard_averaged_model(run, training):
    run(f"{training} {{out}}/trained --shards 1", "trained/models")
    predictions = run(
        "score {files}/rows.csv {out}/trained {out} --format csv", "predictions"
    )
    for penalty, solver in plain.SOLVERS.items():
        actual = sorted(
            row.probability for row in predictions if row.penalty == penalty
        )
        assert actual == pytest.approx(
            np.sort(plain.probability(X @ solver(X, Y))), abs=1e-7
        )


@pytest.mark.parametrize(
    ("training", "penalties"),
    [
        ("libsvm-ridge {files}/train.libsvm {files}/test.libsvm {out}/trained", ["l2"]),
        (
            "libsvm-lasso {files}/test.libsvm {out}/trained --train-share 1 --tol 1e-9",
            ["l1"],
        ),
        (
            "train-libsvm {files}/train.libsvm {out}/trained --lasso-weight 0.02",
            ["l2", "l1"],
        ),
    ],
)
def test_libsvm_files_are_scored_with_any_saved_model(run, training, penalties):
    run(f"{training} --weight 0.02", "trained/quarantine")
    scored = run(
        "score {files}/test.libsvm {out}/trained {out} --format libsvm", "predictions"
    )
    x = plain.with_bias(X)
    assert len(scored) == len(penalties) * len(Y)
    for penalty in penalties:
        expected = np.sort(
            plain.probability(x @ plain.SOLVERS[penalty](x, Y, 0.02 * len(Y)))
        )
        assert sorted(
            row.probability for row in scored if row.penalty == penalty
        ) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    "command", ["sharded-table", "sharded-newton", "sharded-newton --penalty l1"]
)
def test_unconverged_shards_are_reported_and_do_not_fail_the_run(run, command):
    solver_options = "--max-iter 1 --eps-abs 1e-15 --eps-rel 1e-15"
    models = run(
        f"{command} {{files}}/examples.parquet {{out}} --shards 2 {solver_options}",
        "models",
    )
    assert models and all(model.n_unconverged == 2 for model in models)
