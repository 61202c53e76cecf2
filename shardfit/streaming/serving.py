"""Streaming jobs for CSV ingestion, scoring and model averaging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shardfit.operators.models import average_models, deduplicate_fit_attempts
from shardfit.operators.scoring import model_key_columns, score
from shardfit.operators.validation import filter_scorable_rows
from shardfit.runtime import cached, checkpoint, run_concurrently, create_local_df
from shardfit.sources import csv
from shardfit.sources.tables import Table
from shardfit.sources.text import get_accepted_lines
from shardfit.streaming.job import StreamJob


def ingest_csv(lines_df: DataFrame, width: int, output_dir: str) -> StreamJob:
    """Append valid CSV lines to the typed ``rows`` table and rejected lines to ``quarantine``, exactly once."""
    spark = lines_df.sparkSession
    parsed_df = csv.parse_csv(lines_df, width)
    rows_table = Table(
        spark, f"{output_dir}/rows", schema=get_accepted_lines(parsed_df).schema
    )
    quarantine_table = Table(
        spark,
        f"{output_dir}/quarantine",
        schema=csv.get_rejected_lines(parsed_df).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                spark,
                lambda: rows_table.append(get_accepted_lines(batch_df), batch_id),
                lambda: quarantine_table.append(
                    csv.get_rejected_lines(batch_df), batch_id
                ),
            )

    return StreamJob(
        parsed_df,
        process_batch,
        output_dir,
        {"rows": rows_table, "quarantine": quarantine_table},
    )


def score_stream(
    stream_df: DataFrame, key: str, models_df: DataFrame, width: int, output_dir: str
) -> StreamJob:
    """Upsert one row per ``key`` and model into ``predictions``, using a snapshot of the models taken at startup.

    The job is stateless: a redelivered row is scored again and overwrites its previous prediction.
    """
    spark, key_columns, models_df = (
        stream_df.sparkSession,
        [key, *model_key_columns(models_df)],
        checkpoint(models_df),
    )
    scorable_df = filter_scorable_rows(stream_df, width).select(key, "features")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return (
            score(batch_df, models_df, width)
            .select(*key_columns, "probability", "prediction")
            .dropDuplicates(key_columns)
        )

    schema = score_batch(create_local_df(spark, [], scorable_df.schema)).schema
    predictions_table = Table(spark, f"{output_dir}/predictions", key_columns, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.upsert(score_batch(batch_df), batch_id)

    return StreamJob(
        scorable_df, process_batch, output_dir, {"predictions": predictions_table}
    )


def average_shard_fits(
    attempts_df: DataFrame, width: int, output_dir: str
) -> StreamJob:
    """Upsert each run's averaged model into ``averages`` as its shard fits arrive.

    All valid attempts are stored in ``attempts``, and every run in a micro-batch is recomputed from
    them, so the attempt that deduplication selects never depends on arrival order.
    """
    spark = attempts_df.sparkSession
    run_keys = ["run_id", "penalty"]

    def compute_averages(df: DataFrame) -> DataFrame:
        return average_models(
            deduplicate_fit_attempts(df, width), run_keys, width
        ).select(*run_keys, "coef", "n_shards")

    attempts_table = Table(
        spark,
        f"{output_dir}/attempts",
        schema=deduplicate_fit_attempts(attempts_df, width).schema,
    )
    averages_table = Table(
        spark, f"{output_dir}/averages", run_keys, compute_averages(attempts_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Filter on the batch's run_id range so the scan can skip files from old runs.
        run_id_filter = col("run_id").between(
            *batch_df.agg(F.min("run_id"), F.max("run_id")).first()
        )
        history_df = (
            attempts_table.read(before=batch_id)
            .filter(run_id_filter)
            .join(batch_df.select(run_keys).distinct(), run_keys, "semi")
        )
        run_concurrently(
            spark,
            lambda: attempts_table.accumulate(
                batch_df, lambda df: deduplicate_fit_attempts(df, width), batch_id
            ),
            lambda: averages_table.upsert(
                compute_averages(batch_df.unionByName(history_df)), batch_id
            ),
        )

    return StreamJob(
        attempts_df, process_batch, output_dir, {"averages": averages_table}
    )
