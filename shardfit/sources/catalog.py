"""Schemas and loader for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Number of features in dense examples, CSV lines, site models and shard results.
N_FEATURES = 16
DESIGN_COLUMNS = ("x1", "x2", "x3", "x4", "x5")

SCHEMAS = {
    "examples": (
        "example_id bigint, site_id bigint, observed_at timestamp_ntz, arrived_at timestamp_ntz, "
        "holdout boolean, label double, features array<double>"
    ),
    "csv_lines": "line_id bigint, file_name string, dataset string, line_text string",
    "libsvm_pair_lines": "line_id bigint, file_name string, dataset string, line_text string",
    "libsvm_lines": "line_id bigint, file_name string, line_text string",
    "design_rows": "row_id bigint, outcome int, x1 double, x2 double, x3 double, x4 double, x5 double",
    "readings": (
        "reading_id bigint, sensor_id bigint, measured_at timestamp_ntz, arrived_at timestamp_ntz, "
        "reading double"
    ),
    "score_log": (
        "score_id bigint, model_id bigint, site_id bigint, scored_at timestamp_ntz, "
        "arrived_at timestamp_ntz, score double, label double"
    ),
    "shard_results": (
        "fit_id bigint, run_id bigint, penalty string, shard int, finished_at timestamp_ntz, "
        "n_rows bigint, converged boolean, coef array<double>"
    ),
    "site_models": "version_id bigint, site_id bigint, published_at timestamp_ntz, coef array<double>",
    "stored_models": (
        "model_id bigint, model_name string, input_kind string, is_live boolean, weights array<double>"
    ),
    "stored_mixtures": (
        "mixture_id bigint, is_live boolean, "
        "components array<struct<soft_count: double, mean: double, stddev: double>>"
    ),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``. The explicit schema avoids a Spark job to read Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
