"""Tests for crash recovery and micro-batch boundaries in streaming jobs."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from shardfit.operators.mixture_fits import explode_components
from shardfit.plans import inputs
from shardfit.sources.catalog import load
from shardfit.streaming import learners, monitors, serving
from shardfit.streaming.job import StreamJob
from shardfit.streaming.replay import stage_table
from tests.support import awkward
from tests.support.compare import assert_rows_equal
from tests.support.folders import DataFolder

JOBS = {
    "ingest": ("csv_lines", lambda df, out, _: serving.ingest_csv(df, 16, out)),
    "score": (
        "examples",
        lambda df, out, source: serving.score_stream(
            df, "example_id", inputs.load_dense_models(*source), 16, out
        ),
    ),
    "average": (
        "shard_results",
        lambda df, out, _: serving.average_shard_fits(df, 16, out),
    ),
    "accuracy": ("score_log", lambda df, out, _: monitors.daily_accuracy(df, out)),
    "auc": (
        "score_log",
        lambda df, out, _: monitors.running_auc(df, ["model_id"], out),
    ),
    "moments": ("readings", lambda df, out, _: monitors.sensor_moments(df, out)),
    "statistics": (
        "readings",
        lambda df, out, source: monitors.track_daily_mixture_statistics(
            df, inputs.mixtures(*source), out
        ),
    ),
    "logistic": ("examples", lambda df, out, _: learners.learn_logistic(df, 16, out)),
    "mixtures": (
        "readings",
        lambda df, out, source: learners.learn_mixtures(
            df, "reading", inputs.mixtures(*source), out
        ),
    ),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return (
        spark,
        DataFolder.write(tmp_path_factory.mktemp("streams"), awkward.tables()).path,
    )


def stage_replay(source, table_name: str, staging_dir, n_batches: int):
    df = load(*source, table_name)
    return stage_table(df, df.columns[:1], str(staging_dir), n_batches)


@pytest.mark.parametrize("name", JOBS)
def test_crash_between_batch_write_and_checkpoint_commit_creates_no_duplicates(
    source, tmp_path, name
):
    table_name, build_job = JOBS[name]
    baseline_replay, crash_replay = (
        stage_replay(source, table_name, tmp_path / subdir, 2) for subdir in ("a", "b")
    )
    baseline_job = build_job(baseline_replay.stream, tmp_path / "calm", source)
    baseline_replay.feed(baseline_job, [0, 1])

    crashing_job = build_job(crash_replay.stream, tmp_path / "rough", source)

    def write_then_crash(batch_df, batch_id):
        crashing_job.on_batch(batch_df, batch_id)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        crash_replay.feed(replace(crashing_job, on_batch=write_then_crash), [0])
    restarted_job = build_job(crash_replay.stream, tmp_path / "rough", source)
    crash_replay.feed(restarted_job, [1])

    for output_name in baseline_job.tables:
        actual_df, expected_df = (
            job.tables[output_name].read() for job in (restarted_job, baseline_job)
        )
        assert expected_df.count() > 0
        assert_rows_equal(
            *(
                explode_components(df) if name == "mixtures" else df
                for df in (actual_df, expected_df)
            )
        )


def test_replay_delivers_separate_micro_batches_in_order(source, tmp_path):
    df, batch_stats = load(*source, "examples"), []
    replay = stage_table(df, ["arrived_at", "example_id"], str(tmp_path / "input"), 4)

    def record_batch_stats(batch_df, batch_id):
        batch_stats.append(
            (
                batch_id,
                *batch_df.selectExpr(
                    "min(arrived_at)", "max(arrived_at)", "count(*)"
                ).first(),
            )
        )

    original_conf = source[0].conf.getAll
    replay.feed_in_two_runs(
        StreamJob(replay.stream, record_batch_stats, str(tmp_path / "output"), {})
    )
    batch_ids, min_times, max_times, row_counts = zip(*batch_stats)
    assert batch_ids == (0, 1, 2, 3) and sum(row_counts) == df.count()
    assert all(
        prev_max <= next_min for prev_max, next_min in zip(max_times, min_times[1:])
    )
    assert source[0].conf.getAll == original_conf
