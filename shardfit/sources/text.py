"""Line-based text I/O and helpers shared by the CSV and LIBSVM formats."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    replace,
    url_decode,
    when,
    xxhash64,
)

from shardfit.operators.copies import with_sampling_keys
from shardfit.runtime import cached
from shardfit.sources.folders import from_folder_name, to_folder_name

OK = "ok"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_key, file_name, line_text``, splitting on line feeds only.

    ``line_key`` is a hash of the text; use :func:`with_sampling_key` to distinguish duplicate lines.
    """
    return spark.read.text(str(path), lineSep="\n").select(
        xxhash64("value").alias("line_key"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
    )


def with_sampling_key(lines: DataFrame) -> DataFrame:
    """Rehash the ``line_key`` of raw or parsed lines with each line's occurrence number among its duplicates.

    Duplicate lines are then sampled independently, and sampling does not depend on line order, file
    layout or partitioning. ``file_name`` is dropped because duplicate lines are interchangeable.
    """
    return with_sampling_keys(lines.drop("file_name"), "line_key", col("line_key"))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``dataset, line_text`` from files in ``dataset=NAME`` directories at any depth under ``path``."""
    stream = spark.readStream.text(str(path), lineSep="\n", recursiveFileLookup=True)
    encoded_name = regexp_extract("_metadata.file_path", r"/dataset=([^/]*)/[^/]*$", 1)
    # Spark adds two more layers of escaping: one for the partition value and one for the URI.
    dataset = from_folder_name(url_decode(url_decode(encoded_name)))
    return stream.select(dataset.alias("dataset"), col("value").alias("line_text"))


def write_lines(lines: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``line_text`` to new text files, partitioned by the ``partition_by`` columns.

    Each row reads back as a single line with the same parse result. To guarantee this, embedded
    line feeds are replaced with carriage returns, and a leading byte order mark is prefixed with
    a space because readers strip it at the start of a file.
    """
    text = replace("line_text", lit("\n"), lit("\r"))
    text = when(
        col("line_text").startswith(_BYTE_ORDER_MARK), concat(lit(" "), text)
    ).otherwise(text)
    partition_columns = [
        to_folder_name(col(name).cast("string")).alias(name) for name in partition_by
    ]
    lines.select(*partition_columns, text.alias("value")).write.partitionBy(
        *partition_by
    ).text(str(path), lineSep="\n")


def cache_parsed(parsed: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache parsed lines for the duration of a ``with`` block, setting ``line_text`` to null on accepted lines."""
    return cached(
        parsed.withColumn("line_text", when(col("status") != OK, col("line_text")))
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines, dropping ``status`` and ``line_text``."""
    return parsed.filter(col("status") == OK).drop("status", "line_text")


def get_accepted_lines_or_fail(parsed: DataFrame) -> DataFrame:
    """Like :func:`get_accepted_lines`, but fail the job on the first invalid line."""
    error_message = format_string(
        "cannot load %s (%s): %s", "file_name", "status", "line_text"
    )
    valid_or_raise = when(col("status") == OK, True).otherwise(
        raise_error(error_message)
    )
    return parsed.filter(valid_or_raise).drop("status", "line_text")
