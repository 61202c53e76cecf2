"""Queries that parse, validate, convert and store data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from shardfit.functions.vectors import to_dense
from shardfit.jobs import ingest
from shardfit.operators.models import (
    is_dense_model,
    is_sparse_model,
    to_long_format,
    split_intercept,
)
from shardfit.operators.profiles import sparse_column_stats, profile_sparse_rows
from shardfit.operators.sampling import TEST, TRAIN
from shardfit.operators.validation import assemble
from shardfit.plans import inputs
from shardfit.runtime import (
    run_concurrently,
    new_run_dir,
    ensure_min_partitions,
    union_all,
)
from shardfit.sources.catalog import DESIGN_COLUMNS, N_FEATURES, load
from shardfit.sources.csv import validate_files
from shardfit.sources.libsvm import SPARSE_COLUMNS, parse_libsvm, read_libsvm
from shardfit.sources.model_store import read_models, write_models
from shardfit.sources.tables import publish_tables
from shardfit.sources.text import OK


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines into typed and quarantine tables, and return every line with its status."""
    lines = ensure_min_partitions(load(spark, data_dir, "csv_lines"))
    tables = ingest.load_csv_lines(lines, N_FEATURES, new_run_dir(spark, "csv_load"))
    valid_df = tables["rows"].read().withColumn("status", lit(OK))
    all_lines_df = valid_df.unionByName(
        tables["quarantine"].read(), allowMissingColumns=True
    )
    return all_lines_df.select("line_id", "dataset", "status", "label", "features")


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file would pass a strict load and, if not, its first invalid line."""
    return validate_files(load(spark, data_dir, "csv_lines"))


def libsvm_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load high-dimensional LIBSVM lines into sparse and quarantine tables, and return every line with its status."""
    tables = ingest.load_libsvm_lines(
        ensure_min_partitions(load(spark, data_dir, "libsvm_lines")),
        new_run_dir(spark, "libsvm_load"),
    )
    valid_df = tables["rows"].read().withColumn("status", lit(OK))
    excluded_df = tables["quarantine"].read().unionByName(tables["skipped"].read())
    return valid_df.unionByName(excluded_df, allowMissingColumns=True).select(
        "line_id", "status", *SPARSE_COLUMNS
    )


def libsvm_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each LIBSVM dataset to catch a train/test dimension mismatch or a missing bias term before training."""
    return profile_sparse_rows(
        parse_libsvm(ensure_min_partitions(load(spark, data_dir, "libsvm_pair_lines"))),
        ["dataset"],
    )


def libsvm_to_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid train and test LIBSVM lines to dense vectors, zero-padded to the largest feature index."""
    sparse_df = inputs.load_sparse_lines(spark, data_dir, "libsvm_pair_lines")
    n_features = profile_sparse_rows(sparse_df).select("n_features").first()[0]
    features = to_dense("feature_indices", "feature_values", n_features)
    return sparse_df.select("line_id", "dataset", "label", features.alias("features"))


def dense_to_libsvm_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid examples to train and test LIBSVM directories, read them back and return column statistics."""
    run_dir = new_run_dir(spark, "libsvm_export")
    ingest.export_libsvm_pair(
        *inputs.load_train_test(spark, data_dir),
        f"{run_dir}/{TRAIN}",
        f"{run_dir}/{TEST}",
    )
    reloaded_df = union_all(
        read_libsvm(spark, f"{run_dir}/{dataset}", N_FEATURES + 1).withColumn(
            "dataset", lit(dataset)
        )
        for dataset in (TRAIN, TEST)
    )
    return sparse_column_stats(reloaded_df, ["dataset"])


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid stored models to a model store, read them back and return their coefficients.

    Live models are written first so that they can be served early, then overwritten by the full
    set of valid models. Invalid models are published to the ``refused`` table.
    """
    run_dir = new_run_dir(spark, "model_store")
    stored_df = load(spark, data_dir, "stored_models")
    is_valid = is_dense_model(N_FEATURES) | is_sparse_model()
    models = split_intercept(
        stored_df.filter(is_valid), is_sparse_model() | (size("weights") > N_FEATURES)
    )

    def save_models() -> None:
        write_models(models.filter("is_live"), f"{run_dir}/store")
        write_models(models, f"{run_dir}/store")

    run_concurrently(
        spark,
        save_models,
        lambda: publish_tables(run_dir, refused=stored_df.filter(~is_valid)),
    )
    return to_long_format(read_models(spark, f"{run_dir}/store")).select(
        "model_id", "feature_idx", "coef", "intercept", "model_name"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each design row into a label and feature vector, returning valid rows and quarantining the rest."""
    assembled_df = assemble(
        load(spark, data_dir, "design_rows"), "outcome", DESIGN_COLUMNS
    )
    examples_df = assembled_df.select("row_id", "label", "features")
    return ingest.quarantine_invalid_rows(
        examples_df, len(DESIGN_COLUMNS), new_run_dir(spark, "assemble")
    )["clean"].read()


def example_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid examples to a clean table, and return the quarantined ones with their rejection reason."""
    tables = ingest.quarantine_invalid_rows(
        load(spark, data_dir, "examples"), N_FEATURES, new_run_dir(spark, "examples")
    )
    return tables["quarantine"].read().select("example_id", "site_id", "reason")
