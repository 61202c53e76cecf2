"""Streaming jobs that monitor served models and sensors.

These jobs use no watermarks: late rows are always included, so the final tables do not depend
on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardfit.operators import metrics
from shardfit.operators.comparison import incremental_auc
from shardfit.operators.mixtures import sufficient_statistics
from shardfit.operators.profiles import moments
from shardfit.operators.validation import filter_finite_values, filter_valid_scores
from shardfit.runtime import cached, checkpoint, run_concurrently, create_local_df
from shardfit.sources.tables import Table
from shardfit.streaming.job import StreamJob, deduplicate_stream, create_upsert_job


def daily_accuracy(scores: DataFrame, output_dir: str) -> StreamJob:
    """Maintain ``metrics``: accuracy and loss per ``model_id`` and ``scored_at`` date, deduplicated by ``score_id``."""
    keys = ["model_id", "scored_day"]
    valid_scores = filter_valid_scores(scores).filter("scored_at IS NOT NULL")
    projected = valid_scores.selectExpr(
        "score_id", "model_id", "date(scored_at) AS scored_day", "score", "label"
    )
    daily_metrics = metrics.confusion_metrics(
        deduplicate_stream(projected, "score_id"), keys
    )
    return create_upsert_job(
        daily_metrics.select(*keys, "n_rows", "accuracy", "mean_loss"),
        keys,
        output_dir,
        "metrics",
    )


def running_auc(
    scores: DataFrame, group_by: Sequence[str], output_dir: str
) -> StreamJob:
    """Publish each group's exact ``auc`` after every batch.

    AUC compares each new score with all previous scores, so class counts per score are stored in
    ``tallies``. Each batch adds only its own pairs, scanning the stored counts without shuffling them.
    A batch too large to broadcast is ranked together with the stored counts instead.
    """
    spark = scores.sparkSession
    counts = metrics.to_class_counts(filter_valid_scores(scores), group_by)
    counts_table = Table(spark, f"{output_dir}/tallies", schema=counts.schema)
    metric_fields = StructType.fromDDL(
        "n_positive bigint, n_negative bigint, auc double"
    )
    auc_table = Table(
        spark,
        f"{output_dir}/auc",
        schema=StructType([*counts.select(*group_by).schema, *metric_fields]),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = auc_table.read(before=batch_id), counts_table.read(
            before=batch_id
        )
        with cached(metrics.count_by_score(batch, group_by)) as batch_counts:
            updated_auc = incremental_auc(*previous_state, batch_counts, group_by)
            run_concurrently(
                spark,
                lambda: counts_table.append(batch_counts, batch_id),
                lambda: auc_table.replace(updated_auc, batch_id),
            )

    return StreamJob(counts, on_batch, output_dir, {"auc": auc_table})


def sensor_moments(readings: DataFrame, output_dir: str) -> StreamJob:
    """Maintain ``moments``: count, mean and population stddev per ``sensor_id``, deduplicated by ``reading_id``."""
    finite_readings = filter_finite_values(readings, "reading").select(
        "reading_id", "sensor_id", "reading"
    )
    sensor_stats = moments(
        deduplicate_stream(finite_readings, "reading_id"), "reading", ["sensor_id"]
    )
    return create_upsert_job(sensor_stats, ["sensor_id"], output_dir, "moments")


def track_daily_mixture_statistics(
    readings: DataFrame, mixtures: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain ``statistics``: each component's ``s0, s1, s2`` per ``measured_at`` date, for drift monitoring."""
    valid_readings = filter_finite_values(readings, "reading").filter(
        "measured_at IS NOT NULL"
    )
    valid_readings, mixtures = valid_readings.selectExpr(
        "date(measured_at) AS measured_day", "reading"
    ), checkpoint(mixtures)
    spark = readings.sparkSession
    sum_columns = ("s0", "s1", "s2")

    def aggregate_by_day(batch: DataFrame) -> DataFrame:
        return sufficient_statistics(batch, "reading", mixtures, ["measured_day"])

    stats_table = Table(
        spark,
        f"{output_dir}/statistics",
        schema=aggregate_by_day(
            create_local_df(spark, [], valid_readings.schema)
        ).schema,
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        combined = aggregate_by_day(batch).unionByName(
            stats_table.read(before=batch_id)
        )
        stats_table.replace(
            combined.groupBy(combined.drop(*sum_columns).columns).agg(
                *(F.sum(c).alias(c) for c in sum_columns)
            ),
            batch_id,
        )

    return StreamJob(valid_readings, on_batch, output_dir, {"statistics": stats_table})
