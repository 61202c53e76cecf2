"""Backfill helpers that replay historical data through a streaming job in its original arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shardfit.operators.ranges import sample_boundaries
from shardfit.runtime import get_parallelism
from shardfit.sources.folders import move
from shardfit.sources.text import stream_lines, write_lines
from shardfit.streaming.job import StreamJob

_N_SAMPLED_KEYS = 1024
# Target rows per state partition. Below the minimum, a partition is not worth its file overhead.
_MIN_STATE_ROWS, _MAX_STATE_ROWS = 2**15, 2**24


@dataclass(frozen=True)
class Replay:
    """Deliveries staged under ``folder``, and the ``stream`` that reads them once they are moved to the inbox."""

    stream: DataFrame
    folder: str
    n_deliveries: int
    n_rows: int

    def feed(self, job: StreamJob, deliveries: Sequence[int]) -> None:
        """Start or resume the job, process each given delivery as one micro-batch, then stop the job."""
        parallelism = min(
            get_parallelism(self.stream), 1 + self.n_rows // _MIN_STATE_ROWS
        )
        query = job.start(
            state_partitions=max(parallelism, self.n_rows // _MAX_STATE_ROWS)
        )
        try:
            for delivery_id in deliveries:
                staged_path, inbox_path = (
                    f"{self.folder}/staged/delivery={delivery_id}",
                    f"{self.folder}/inbox/{delivery_id}",
                )
                if move(self.stream.sparkSession, staged_path, inbox_path):
                    query.processAllAvailable()
        finally:
            query.stop()

    def feed_in_two_runs(self, job: StreamJob) -> dict[str, DataFrame]:
        """Replay all deliveries, restarting from the checkpoint halfway, and return the job's output tables."""
        midpoint = self.n_deliveries // 2
        self.feed(job, range(midpoint))
        self.feed(job, range(midpoint, self.n_deliveries))
        return {name: table.read() for name, table in job.tables.items()}


def _assign_deliveries(
    df: DataFrame, order_by: Sequence[str], n_deliveries: int
) -> tuple[DataFrame, int]:
    """Add a ``delivery`` column that splits rows into roughly equal ``order_by`` ranges; also return the row count."""
    n_rows = df.count()
    sample = sample_boundaries(df, *order_by, one_in=1 + n_rows // _N_SAMPLED_KEYS)
    split_indices = (
        len(sample.encoded) * delivery_id // n_deliveries
        for delivery_id in range(1, n_deliveries)
    )
    boundaries = replace(
        sample,
        encoded=[sample.encoded[index] for index in split_indices if sample.encoded],
    )
    return boundaries.locate(df, *order_by, name="delivery"), n_rows


def stage_table(
    df: DataFrame, order_by: Sequence[str], folder: str, n_deliveries: int = 3
) -> Replay:
    """Stage a DataFrame as Parquet deliveries in a new ``folder``. The stream has the same schema as the input."""
    deliveries_df, n_rows = _assign_deliveries(df, order_by, n_deliveries)
    deliveries_df.write.partitionBy("delivery").parquet(f"{folder}/staged")
    stream = df.sparkSession.readStream.schema(df.schema).parquet(f"{folder}/inbox/*")
    return Replay(stream, folder, n_deliveries, n_rows)


def stage_lines(
    lines_df: DataFrame, order_by: Sequence[str], folder: str, n_deliveries: int = 3
) -> Replay:
    """Stage ``dataset, line_text`` rows as text file deliveries in a new ``folder``."""
    deliveries_df, n_rows = _assign_deliveries(lines_df, order_by, n_deliveries)
    write_lines(deliveries_df, f"{folder}/staged", "delivery", "dataset")
    return Replay(
        stream_lines(lines_df.sparkSession, f"{folder}/inbox/*"),
        folder,
        n_deliveries,
        n_rows,
    )
