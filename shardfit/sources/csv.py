"""Headerless CSV format: a 0/1 label followed by the features, all plain decimal numbers.

Lines are parsed with column expressions because Spark's CSV reader accepts quotes, ``NaN`` and
empty fields, drops blank lines, and does not report why a line is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    mode,
    regexp_count,
    size,
    split,
    when,
)

from shardfit.functions.scalar import evaluate_once, is_binary
from shardfit.functions.vectors import all_finite
from shardfit.operators.joins import lookup_join
from shardfit.runtime import checkpoint
from shardfit.sources.text import OK, get_accepted_lines_or_fail, read_lines

# For fields limited to these characters, a cast to double succeeds if and only if the field is a decimal number.
_NUMERIC_CHARS_PATTERN = r"\A[-+.,0123456789eE \t\n\x0B\f\r]*+\z"


def _with_parsed_numbers(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``numbers``. If any field is non-numeric, ``numbers`` is null or contains a null."""
    split_df = lines.withColumn("fields", split("line_text", ","))
    numbers = when(
        col("line_text").rlike(_NUMERIC_CHARS_PATTERN),
        col("fields").try_cast("array<double>"),
    )
    return split_df.select(
        *lines.columns, evaluate_once(n_fields=size("fields"), numbers=numbers)
    )


def parse_csv(lines: DataFrame, n_features: int) -> DataFrame:
    """Add ``status``, ``label`` and ``features`` to a batch or streaming DataFrame with ``line_text``.

    ``status`` is the first match among ``blank``, ``width``, ``number`` (a field is not a finite
    number), ``label`` (neither 0 nor 1) and ``ok``. Label and features are null unless it is ``ok``.
    """
    status = (
        when((col("n_fields") == 1) & col("line_text").rlike(r"\A\s*+\z"), "blank")
        .when(col("n_fields") != n_features + 1, "width")
        .when(~all_finite("numbers"), "number")
        .when(~is_binary(get("numbers", 0)), "label")
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    return (
        _with_parsed_numbers(lines)
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            when(is_valid, F.abs(get("numbers", 0))).alias("label"),
            when(is_valid, F.slice("numbers", 2, n_features)).alias("features"),
        )
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_csv`, with their text and status."""
    return parsed.filter(col("status") != OK).drop("label", "features")


def infer_width_from_first_line(spark: SparkSession, path: str) -> int:
    """Return the number of features on the first line under ``path``."""
    first_row = spark.read.text(str(path), lineSep="\n").head()
    if first_row is None:
        raise ValueError(f"no lines under {path}")
    return first_row.value.count(",")


def infer_most_common_width(spark: SparkSession, path: str) -> int:
    """Return the most common feature count under ``path``, which is robust to headers and malformed lines."""
    n_commas = regexp_count("line_text", lit(","))
    return (
        read_lines(spark, path)
        .filter(n_commas > 0)
        .agg(mode(n_commas, deterministic=True))
        .first()[0]
        or 1
    )


def read_labeled_csv(
    spark: SparkSession, path: str, n_features: int | None = None
) -> DataFrame:
    """Load ``label, features`` in strict mode: any invalid line fails the job.

    If ``n_features`` is omitted, it is inferred from the first line.
    """
    width = (
        infer_width_from_first_line(spark, path) if n_features is None else n_features
    )
    return get_accepted_lines_or_fail(parse_csv(read_lines(spark, path), width)).select(
        "label", "features"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report whether each ``file_name`` would load in strict mode, using the width of its first line.

    Lines are ordered by ``line_id``. The text is parsed once and aggregated by file and field
    count; a second scan of only the IDs converts the first invalid ID to a line number.
    """
    is_malformed = ~(all_finite("numbers") & is_binary(get("numbers", 0)))
    width_stats = (
        _with_parsed_numbers(lines)
        .select("file_name", "n_fields", "line_id", is_malformed.alias("malformed"))
        .groupBy("file_name", "n_fields")
        .agg(
            count("*").alias("n_lines"),
            F.min("line_id").alias("first_id"),
            count_if("malformed").alias("n_malformed"),
            F.min(when(col("malformed"), col("line_id"))).alias("first_malformed_id"),
        )
        .withColumn(
            "expected",
            min_by("n_fields", "first_id").over(Window.partitionBy("file_name")),
        )
    )
    file_stats = checkpoint(
        width_stats.groupBy("file_name").agg(
            expr("min(expected) - 1").alias("n_features"),
            F.sum("n_lines").alias("n_lines"),
            expr("sum(if(n_fields = expected, n_malformed, n_lines))").alias("n_bad"),
            expr("min(if(n_fields = expected, first_malformed_id, first_id))").alias(
                "first_bad_id"
            ),
        )
    )
    invalid_files = file_stats.filter("n_bad > 0").select("file_name", "first_bad_id")
    first_bad_lines = (
        lookup_join(lines.select("file_name", "line_id"), invalid_files, ["file_name"])
        .filter("line_id <= first_bad_id")
        .groupBy("file_name")
        .agg(count("*").alias("first_bad_line"))
    )
    return file_stats.join(first_bad_lines, "file_name", "left").selectExpr(
        "file_name",
        "n_features",
        "n_lines",
        "n_bad",
        "first_bad_line",
        "n_bad = 0 AS loadable",
    )
