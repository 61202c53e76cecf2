"""Checkpointing for resumable jobs."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from shardfit.sources.tables import Table, coalesce_small_frame

# Bounds the completed work lost in a crash. Passes over a large table take longer, so each one is checkpointed.
SECONDS_BETWEEN_SAVES = 5.0


def batch_for_checkpoint(passes: Iterable[list]) -> Iterator[list]:
    """Batch the iterations of fast passes by elapsed time so that checkpoint writes do not dominate runtime."""
    buffer, last_flush_time = [], time.monotonic()
    for iterations in passes:
        buffer += iterations
        if time.monotonic() - last_flush_time >= SECONDS_BETWEEN_SAVES:
            yield buffer
            buffer, last_flush_time = [], time.monotonic()
    if buffer:
        yield buffer


class CheckpointTable:
    """An append-only table of checkpoints, tagged with the ``settings`` that produced them."""

    def __init__(self, spark: SparkSession, path: str, schema: str, settings: object):
        self.table = Table(
            spark, path, schema=StructType.fromDDL(f"{schema}, settings string")
        )
        self.settings = repr(settings)

    def save(self, df: DataFrame) -> None:
        """Append checkpoint rows atomically."""
        self.table.append(
            coalesce_small_frame(df).withColumn("settings", lit(self.settings))
        )

    def read(self) -> DataFrame:
        """Return all checkpoint rows."""
        return self.table.read().drop("settings")

    def last(self, order_by: str) -> Row | None:
        """Return the latest checkpoint row, if any. Raise ``ValueError`` if it was written with different settings."""
        row = (
            self.table.read().orderBy(desc(order_by)).first()
            if self.table.exists()
            else None
        )
        if row is not None and row.settings != self.settings:
            raise ValueError(
                f"{self.table.path} belongs to a run with settings {row.settings}, not {self.settings}"
            )
        return row
