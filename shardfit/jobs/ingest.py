"""Ingest raw lines and rows into typed tables, quarantining invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shardfit.operators.sampling import append_bias
from shardfit.operators.validation import filter_rejected_rows, filter_valid_rows
from shardfit.runtime import run_concurrently
from shardfit.sources import csv, libsvm
from shardfit.sources.tables import Table, publish_tables
from shardfit.sources.text import get_accepted_lines, cache_parsed


def load_csv_lines(lines: DataFrame, width: int, output_dir: str) -> dict[str, Table]:
    """Parse CSV lines once and write the ``rows`` (partitioned by ``dataset``) and ``quarantine`` tables."""
    spark = lines.sparkSession
    rows_table = Table(spark, f"{output_dir}/rows", partition_by=["dataset"])
    quarantine_table = Table(spark, f"{output_dir}/quarantine")
    with cache_parsed(csv.parse_csv(lines, width)) as parsed_df:
        run_concurrently(
            spark,
            lambda: rows_table.replace(get_accepted_lines(parsed_df)),
            lambda: quarantine_table.replace(csv.get_rejected_lines(parsed_df)),
        )
    return {"rows": rows_table, "quarantine": quarantine_table}


def load_libsvm_lines(lines: DataFrame, output_dir: str) -> dict[str, Table]:
    """Parse LIBSVM lines once and write the sparse ``rows``, ``width``, ``quarantine`` and ``skipped`` tables."""
    with cache_parsed(libsvm.parse_libsvm(lines)) as parsed_df:
        return publish_tables(
            output_dir,
            rows=get_accepted_lines(parsed_df),
            width=parsed_df.selectExpr(
                "coalesce(max(array_max(feature_indices)), 0) AS n_features"
            ),
            quarantine=libsvm.rejected(parsed_df),
            skipped=parsed_df.filter(col("status") == libsvm.SKIPPED).drop(
                *libsvm.SPARSE_COLUMNS
            ),
        )


def quarantine_invalid_rows(
    df: DataFrame, width: int, output_dir: str
) -> dict[str, Table]:
    """Write valid ``label, features`` rows unchanged to ``clean``, and invalid ones to ``quarantine`` with a reason."""
    return publish_tables(
        output_dir,
        clean=filter_valid_rows(df, width),
        quarantine=filter_rejected_rows(df, width),
    )


def export_libsvm_pair(
    train_df: DataFrame, test_df: DataFrame, train_path: str, test_path: str
) -> None:
    """Write valid dense rows to two new LIBSVM directories, appending a bias feature to the training rows."""
    run_concurrently(
        train_df.sparkSession,
        lambda: libsvm.write_libsvm(append_bias(train_df), train_path),
        lambda: libsvm.write_libsvm(test_df, test_path),
    )
