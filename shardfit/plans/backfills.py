"""Queries that replay a stored table through a streaming job and return the job's output.

The table is replayed in several batches, and the job is stopped and restarted halfway through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from shardfit.functions.vectors import l1_norm
from shardfit.operators.mixture_fits import explode_components
from shardfit.operators.models import to_long_format
from shardfit.plans import inputs
from shardfit.runtime import new_run_dir
from shardfit.sources.catalog import N_FEATURES, load
from shardfit.streaming import learners, monitors, serving
from shardfit.streaming.job import StreamJob
from shardfit.streaming.replay import stage_lines, stage_table

_ARRIVAL_ORDER = {
    "examples": ("arrived_at", "example_id"),
    "readings": ("arrived_at", "reading_id"),
    "score_log": ("arrived_at", "score_id"),
    "shard_results": ("fit_id",),
}
# Use more batches for online learners, since their results depend on the batch sequence.
_ONLINE_LEARNING_BATCHES = 4


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    n_batches: int = 3,
) -> dict[str, DataFrame]:
    run_dir = new_run_dir(spark, f"{table}_backfill")
    replay = stage_table(
        load(spark, data_dir, table),
        _ARRIVAL_ORDER[table],
        f"{run_dir}/input",
        n_batches,
    )
    return replay.feed_in_two_runs(build_job(replay.stream, f"{run_dir}/output"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows loaded and quarantined by the streaming CSV loader, per dataset."""
    run_dir = new_run_dir(spark, "csv_backfill")
    replay = stage_lines(
        load(spark, data_dir, "csv_lines"), ["line_id"], f"{run_dir}/input"
    )
    tables = replay.feed_in_two_runs(
        serving.ingest_csv(replay.stream, N_FEATURES, f"{run_dir}/output")
    )
    combined_df = tables["rows"].unionByName(
        tables["quarantine"], allowMissingColumns=True
    )
    return combined_df.groupBy("dataset").agg(
        count("label").alias("n_loaded"),
        expr("count_if(label = 1) AS n_positive"),
        coalesce(F.sum(l1_norm("features")), lit(0.0)).alias("abs_sum"),
        count("status").alias("n_rejected"),
    )


def stream_score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live dense model's predictions, deduplicated by example."""
    live_models = inputs.load_dense_models(spark, data_dir, live_only=True)

    def build_job(df: DataFrame, output_dir: str) -> StreamJob:
        return serving.score_stream(
            df, "example_id", live_models, N_FEATURES, output_dir
        )

    return _replay_table(spark, data_dir, "examples", build_job)["predictions"]


def stream_shard_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's averaged model after all shard fits, including retries, have arrived."""

    def build_job(attempts: DataFrame, output_dir: str) -> StreamJob:
        return serving.average_shard_fits(attempts, N_FEATURES, output_dir)

    averages = _replay_table(spark, data_dir, "shard_results", build_job)["averages"]
    return to_long_format(averages).select(
        "run_id", "penalty", "feature_idx", "coef", "n_shards"
    )


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily accuracy and loss per served model, including late scores and dropping duplicates."""
    return _replay_table(spark, data_dir, "score_log", monitors.daily_accuracy)[
        "metrics"
    ]


def stream_running_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served model's exact AUC as published after the last batch of scores."""

    def build_job(scores: DataFrame, output_dir: str) -> StreamJob:
        return monitors.running_auc(scores, ["model_id"], output_dir)

    return _replay_table(spark, data_dir, "score_log", build_job)["auc"]


def stream_sensor_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's count, mean and population standard deviation over deduplicated readings."""
    return _replay_table(spark, data_dir, "readings", monitors.sensor_moments)[
        "moments"
    ]


def stream_daily_mixture_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sufficient statistics for each component of each live mixture."""
    live_mixtures = inputs.mixtures(spark, data_dir, live_only=True)

    def build_job(readings: DataFrame, output_dir: str) -> StreamJob:
        return monitors.track_daily_mixture_statistics(
            readings, live_mixtures, output_dir
        )

    return _replay_table(spark, data_dir, "readings", build_job)["statistics"]


def stream_online_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model incrementally on batches of examples and return its coefficients."""

    def build_job(df: DataFrame, output_dir: str) -> StreamJob:
        return learners.learn_logistic(df, N_FEATURES, output_dir)

    model = _replay_table(
        spark, data_dir, "examples", build_job, _ONLINE_LEARNING_BATCHES
    )["model"]
    return to_long_format(model).select("feature_idx", "coef", "n_rows")


def stream_online_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live mixtures incrementally on batches of readings and return their components."""
    live_mixtures = inputs.mixtures(spark, data_dir, live_only=True)

    def build_job(readings: DataFrame, output_dir: str) -> StreamJob:
        return learners.learn_mixtures(readings, "reading", live_mixtures, output_dir)

    mixtures = _replay_table(
        spark, data_dir, "readings", build_job, _ONLINE_LEARNING_BATCHES
    )["mixtures"]
    return explode_components(mixtures).select(
        "mixture_id", "component", "weight", "mean", "stddev", "n_values"
    )
