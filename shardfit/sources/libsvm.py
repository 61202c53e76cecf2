"""LIBSVM text format: a 0/1 label followed by ``index:value`` pairs with ascending 1-based indices.

Spark's LIBSVM reader fails on the first invalid line, so such lines cannot be quarantined. Column
expressions can only parse the pairs with interpreted higher-order functions, which measured well
over twice as slow as the Arrow string kernels used here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, expr

from shardfit.functions.scalar import evaluate_once
from shardfit.sources.text import (
    OK,
    get_accepted_lines_or_fail,
    read_lines,
    write_lines,
)

SKIPPED, BAD = "skipped", "bad"
SPARSE_COLUMNS = ("label", "feature_indices", "feature_values")

_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_VALID_LINE_PATTERN = rf"\A{_NUMBER_PATTERN}(?: +\d+:{_NUMBER_PATTERN})*\z"
_BLANK_OR_COMMENT_PATTERN = r"\A(?:#|\z)"
_MAX_INDEX = 2**31 - 1
_PARSED_SCHEMA = "status string, label double, feature_indices array<int>, feature_values array<double>"


def _parse_batch(texts: pa.Array, max_index: int) -> pa.Array:
    texts = pc.ascii_trim_whitespace(texts.fill_null(""))
    is_well_formed = pc.match_substring_regex(texts, _VALID_LINE_PATTERN)
    # Replace malformed lines with the invalid label -1, so every line has a label and only complete pairs.
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring(pc.if_else(is_well_formed, texts, "-1"), ":", " ")
    )
    numbers = tokens.flatten().cast(pa.float64()).to_numpy()
    starts = tokens.offsets.to_numpy()
    labels, (indices, values) = (
        numbers[starts[:-1]],
        np.delete(numbers, starts[:-1]).reshape(-1, 2).T,
    )
    pair_counts = np.diff(starts) // 2
    line_indices = np.repeat(np.arange(len(texts)), pair_counts)

    is_invalid_pair = (indices < 1) | (indices > max_index) | ~np.isfinite(values)
    is_invalid_pair[1:] |= (indices[1:] <= indices[:-1]) & (
        line_indices[1:] == line_indices[:-1]
    )
    is_valid = (labels == 0) | (labels == 1)
    is_valid[line_indices[is_invalid_pair]] = False

    status = pc.if_else(
        is_valid,
        OK,
        pc.if_else(
            pc.match_substring_regex(texts, _BLANK_OR_COMMENT_PATTERN), SKIPPED, BAD
        ),
    )
    offsets = np.append(0, np.cumsum(pair_counts * is_valid))
    pair_mask = is_valid[line_indices]
    lists = [
        pa.ListArray.from_arrays(offsets, x, mask=pa.array(~is_valid))
        for x in (indices[pair_mask].astype("i4"), values[pair_mask])
    ]
    return pa.StructArray.from_arrays(
        [status, pa.array(np.abs(labels), mask=~is_valid), *lists],
        ["status", *SPARSE_COLUMNS],
    )


def parse_libsvm(lines: DataFrame, n_features: int | None = None) -> DataFrame:
    """Add ``status``, ``label``, ``feature_indices`` and ``feature_values`` to rows with ``line_text``.

    ``status`` is ``skipped`` for blank and ``#`` lines, otherwise ``ok`` or ``bad``. The other columns are null
    unless it is ``ok``. Explicit zeros are preserved. A line with an index above ``n_features`` is ``bad``.
    """
    max_index = _MAX_INDEX if n_features is None else n_features

    @arrow_udf(_PARSED_SCHEMA)
    def parse(texts: pa.Array) -> pa.Array:
        return _parse_batch(texts, max_index)

    return lines.select("*", evaluate_once(parsed=parse("line_text"))).select(
        *lines.columns, "parsed.*"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their text. Comments and blank lines are not errors."""
    return parsed.filter(col("status") == BAD).drop(*SPARSE_COLUMNS)


def read_libsvm(
    spark: SparkSession, path: str, n_features: int | None = None
) -> DataFrame:
    """Load ``label, feature_indices, feature_values`` in strict mode: any invalid line fails the job."""
    parsed = parse_libsvm(read_lines(spark, path), n_features)
    return get_accepted_lines_or_fail(parsed.filter(col("status") != SKIPPED)).select(
        *SPARSE_COLUMNS
    )


def write_libsvm(df: DataFrame, path: str) -> None:
    """Write dense ``label, features`` rows to new LIBSVM files. Values round-trip exactly.

    Zeros are omitted, so an all-zero row is written as just its label.
    """
    pairs = expr(
        "transform(features, (x, j) -> if(x != 0, concat(string(j + 1), ':', string(x)), null))"
    )
    label = col("label").cast("int").cast("string")
    write_lines(df.select(concat_ws(" ", label, pairs).alias("line_text")), path)
