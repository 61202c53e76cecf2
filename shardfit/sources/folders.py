"""Utilities for naming, listing and moving directories on any Hadoop file system."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
    when,
)

# Sentinel for the empty string. It cannot collide with an encoded value because encoding escapes parentheses.
_EMPTY = "(empty)"


def to_folder_name(text: Column) -> Column:
    """Encode a string as a partition value that round-trips exactly. Plain names are unchanged.

    Without encoding, Spark converts empty strings to null and its handling of other values is locale-dependent.
    """
    escaped = regexp_replace(
        replace(url_encode(text), lit("+"), lit("%20")), "^_", "%5F"
    )
    return when(text == "", _EMPTY).otherwise(escaped)


def from_folder_name(name: Column) -> Column:
    """Decode a partition value produced by :func:`to_folder_name`."""
    return when(name == _EMPTY, "").otherwise(url_decode(name))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_folders_containing(
    spark: SparkSession, parent_dir: str, file_name: str
) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``parent_dir`` that contain ``file_name``."""
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", parent_dir)
    fs, pattern = _resolve_hadoop_path(spark, f"{escaped}/*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a directory. Return whether ``source`` existed."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.exists(source_path):
        return False
    target_path = _resolve_hadoop_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
    return True
