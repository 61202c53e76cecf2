"""Shared streaming utilities: query startup and deduplication of redelivered rows."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shardfit.sources.tables import Table

# These jobs have no watermark, so their state is unbounded. RocksDB keeps it off-heap, and
# changelog checkpointing makes checkpoint size scale with the batch rather than the total state.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and the output tables it maintains."""

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    output_dir: str
    tables: dict[str, Table]

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to Spark, for example ``availableNow=True``.

        The checkpoint is stored alongside the tables because its batch IDs are their versions.
        ``state_partitions`` applies only on the first start and defaults to the number of shuffle partitions.
        """
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self.on_batch)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
        )
        spark = self.stream.sparkSession
        with _QUERY_START_LOCK:
            settings = {
                name: spark.conf.get(name, None) or value
                for name, value in _STATE_SETTINGS.items()
            }
            if state_partitions is not None:
                settings["spark.sql.shuffle.partitions"] = str(state_partitions)
            with _temporary_settings(spark, settings):
                return (writer.trigger(**trigger) if trigger else writer).start()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them at startup, so they can be restored afterwards."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_upsert_job(
    changes: DataFrame, keys: Sequence[str], output_dir: str, table_name: str
) -> StreamJob:
    """Create a job that upserts each batch's changed rows into the table ``table_name``."""
    table = Table(
        changes.sparkSession, f"{output_dir}/{table_name}", keys, changes.schema
    )
    return StreamJob(changes, table.upsert, output_dir, {table_name: table})


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late or how often duplicates arrive.

    Spark shuffles every duplicate of a key to the task that holds its state. Each Arrow batch is
    therefore deduplicated before the shuffle, so a burst of redeliveries cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch[key].dictionary_encode("encode").indices.to_numpy()
            yield batch.take(np.unique(codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
