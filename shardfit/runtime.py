"""Spark session utilities: shared directories, checkpointing and small local DataFrames."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
RUNS_DIR_KEY = "spark.shardfit.runs.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shardfit-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Log and return a unique run path under ``spark.shardfit.runs.dir``, or under the shared directory if unset."""
    parent_dir = (
        spark.conf.get(RUNS_DIR_KEY, None) or f"{get_shared_dir(spark)}/shardfit"
    )
    run_dir = f"{parent_dir.rstrip('/')}/{job_name}-{uuid.uuid4().hex[:12]}"
    log.info("%s writes to %s", job_name, run_dir)
    return run_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on local disk for the duration of a ``with`` block, preserving lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(rows: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return rows.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    Large inputs already have more partitions than cores and are returned unchanged.
    """
    n_cores = get_parallelism(df)
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small (model-sized) DataFrame that Spark can read without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*records)) or [[] for _ in struct]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so one action's straggler tasks overlap with the others."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
