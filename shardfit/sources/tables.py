"""Parquet tables with atomic overwrite, append and upsert.

Every write goes to a new ``commit=...`` directory and becomes visible only after Spark writes its
``_SUCCESS`` marker. Failed or retried writes therefore never corrupt what readers see, and nothing
is ever deleted. A table supports one writer at a time.

Incremental commits use tiered compaction, so both write amplification and the number of commits a
reader opens grow only logarithmically with the number of writes.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardfit.operators.joins import latest_by
from shardfit.runtime import run_concurrently, create_local_df
from shardfit.sources.folders import (
    list_folders_containing,
    from_folder_name,
    to_folder_name,
)

# Number of commits in one tier that are compacted into a single commit in the next tier.
MAX_MERGED_COMMITS = 16

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def coalesce_small_frame(rows: DataFrame) -> DataFrame:
    """Coalesce a local DataFrame to one partition, so Spark does not write one small file per core."""
    return rows.coalesce(1) if rows.isLocal() else rows


class _Commit(NamedTuple):
    version: int
    first_version: int
    tier: int
    folder: str


class Table:
    """A table stored as Parquet commits: the latest full snapshot plus subsequent incremental commits.

    ``keys`` identify a row for :meth:`upsert`. ``schema`` allows reading before the first commit.
    Writes are idempotent per ``version``, which makes streaming batch retries safe.
    If ``version`` is omitted, it defaults to the latest version plus one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark, self.path = spark, str(path)
        self.keys = list(keys)
        self.schema = schema
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._commits())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._read(self._commits(before))

    def superseded(self) -> list[str]:
        """List commit directories that are safe to expire: neither readers nor a retry of the last write need them."""
        active = self._commits()
        retained = {
            commit.folder
            for commit in active + (self._commits(active[-1].version) if active else [])
        }
        return [
            f"{self.path}/{commit.folder}"
            for commit in self._complete()
            if commit.folder not in retained
        ]

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"no complete commit under {self.path}")
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(
                StructType(list(self.schema)).add("commit", "string")
            )
        rows = self._recode(
            reader.parquet(*(f"{self.path}/{commit.folder}" for commit in commits)),
            from_folder_name,
        )
        columns = (
            self.schema.names
            if self.schema
            else [name for name in rows.columns if name != "commit"]
        )
        if self.keys and len(commits) > 1:
            rows = latest_by(rows, self.keys, ["commit"])
        return rows.select(columns)

    def replace(self, rows: DataFrame, version: int | None = None) -> Table:
        """Overwrite the table with ``rows``."""
        return self._commit(rows, version, "full")

    def append(self, rows: DataFrame, version: int | None = None) -> Table:
        """Append ``rows`` to the table. Compacting appended commits requires no shuffle."""
        return self._change(
            rows, version, lambda existing, new: existing.unionByName(new)
        )

    def accumulate(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame], version: int
    ) -> Table:
        """Append ``aggregate(rows)`` to a table of partial aggregates, such as counts, that readers re-aggregate."""
        return self._change(
            aggregate(rows),
            version,
            lambda existing, new: aggregate(existing.unionByName(new)),
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> Table:
        """Insert ``rows``, which must be unique by key, replacing existing rows with matching keys."""
        if not self.keys:
            raise ValueError(f"the table at {self.path} was opened without keys")

        def merge(existing: DataFrame, new: DataFrame) -> DataFrame:
            combined = existing.selectExpr("*", "0 AS commit").unionByName(
                new.selectExpr("*", "1 AS commit")
            )
            return latest_by(combined, self.keys, ["commit"]).select(new.columns)

        return self._change(rows, version, merge)

    def _change(
        self, rows: DataFrame, version: int | None, merge: Callable[..., DataFrame]
    ) -> Table:
        """Commit ``rows`` incrementally, compacting them with the latest commits of each tier this write fills."""
        commits, tier, capacity = self._commits(version), 0, MAX_MERGED_COMMITS - 1
        while [
            commit.tier
            for commit in commits[::-1][tier * capacity : (tier + 1) * capacity]
        ] == [tier] * capacity:
            tier += 1
        if not tier:
            return self._commit(rows, version, "change")
        to_compact = commits[-tier * capacity :]
        return self._commit(
            merge(self._read(to_compact), rows),
            version,
            f"tier{tier}from{to_compact[0].first_version}",
        )

    def _commit(self, rows: DataFrame, version: int | None, kind: str) -> Table:
        if version is None:
            version = (
                max((commit.version for commit in self._commits()), default=-1) + 1
            )
        commit_dir = f"{self.path}/commit={version:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer = self._recode(coalesce_small_frame(rows), to_folder_name).write.option(
            _MARK_SUCCESS, "true"
        )
        writer.parquet(commit_dir, partitionBy=self.partition_by or None)
        self.schema = rows.schema
        return self

    def _recode(
        self, rows: DataFrame, convert: Callable[[Column], Column]
    ) -> DataFrame:
        """Encode or decode the string partition columns with ``convert``."""
        string_columns = [
            name for name in self.partition_by if (name, "string") in rows.dtypes
        ]
        return (
            rows.withColumns({name: convert(rows[name]) for name in string_columns})
            if string_columns
            else rows
        )

    def _complete(self) -> Iterator[_Commit]:
        for folder in list_folders_containing(self.spark, self.path, "_SUCCESS"):
            if match := re.fullmatch(
                r"commit=(\d+)-(full|change|tier(\d+)from(\d+))-\w+", folder
            ):
                version, kind, tier, first_version = match.groups()
                yield _Commit(
                    int(version),
                    0 if kind == "full" else int(first_version or version),
                    int(tier or 0),
                    folder,
                )

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """Return the active commits that make up the table, oldest first."""
        active: list[_Commit] = []
        for commit in self._complete():
            is_duplicate = bool(active) and active[-1].version == commit.version
            if not is_duplicate and (before is None or commit.version < before):
                active = [
                    *(
                        previous
                        for previous in active
                        if previous.version < commit.first_version
                    ),
                    commit,
                ]
        return active


def publish_tables(output_dir: str, **outputs: DataFrame) -> dict[str, Table]:
    """Write the DataFrames concurrently, each overwriting the table of the same name under ``output_dir``."""
    spark = next(iter(outputs.values())).sparkSession

    def make_write_action(name: str):
        return lambda: Table(spark, f"{output_dir}/{name}").replace(outputs[name])

    return dict(zip(outputs, run_concurrently(spark, *map(make_write_action, outputs))))
