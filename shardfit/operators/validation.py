"""Row validation for model fitting, with rejection reasons for invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnull, size, when

from shardfit.functions.scalar import is_binary, is_finite, round_decimal
from shardfit.functions.vectors import all_finite, is_vector


def is_valid(n_features: int) -> Column:
    """Check that ``label`` is 0 or 1 and ``features`` contains exactly ``n_features`` finite numbers."""
    return is_binary("label") & is_vector("features", n_features)


def filter_valid_rows(df: DataFrame, n_features: int) -> DataFrame:
    """Return the rows that are valid for training or testing."""
    return df.filter(is_valid(n_features))


def filter_scorable_rows(df: DataFrame, n_features: int) -> DataFrame:
    """Return the rows with a valid feature vector, regardless of label."""
    return df.filter(is_vector("features", n_features))


def rejection_reason(n_features: int) -> Column:
    """Return the first failed check on ``features`` and ``label``, or null for a valid row."""
    return (
        when(isnull("features"), "no_features")
        .when(size("features") != n_features, "width")
        .when(~all_finite("features"), "not_finite")
        .when(isnull("label"), "no_label")
        .when(~is_binary("label"), "label")
    )


def filter_rejected_rows(df: DataFrame, n_features: int) -> DataFrame:
    """Return exactly the rows that :func:`filter_valid_rows` drops, with a ``reason`` column."""
    return df.withColumn("reason", rejection_reason(n_features)).filter(
        "reason IS NOT NULL"
    )


def assemble(df: DataFrame, label: Column | str, columns: Sequence[str]) -> DataFrame:
    """Add ``label`` and a ``features`` array from the given columns, cast to double. No scaling or imputation is applied."""
    label = col(label) if isinstance(label, str) else label
    return df.withColumns(
        {
            "label": label.cast("double"),
            "features": array(*columns).cast("array<double>"),
        }
    )


def majority_label(columns: Sequence[str]) -> Column:
    """Return 1.0 if more than half of the columns are strictly positive, else 0.0."""
    n_positive = reduce(add, ((col(name) > 0).cast("int") for name in columns))
    return (n_positive > len(columns) // 2).cast("double")


def filter_finite_values(
    df: DataFrame, column: str, digits: int | None = None
) -> DataFrame:
    """Return the rows where ``column`` is finite, optionally rounding it to ``digits`` decimal places."""
    finite_df = df.filter(is_finite(column))
    return (
        finite_df
        if digits is None
        else finite_df.withColumn(column, round_decimal(column, digits))
    )


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Return the rows with a finite ``score`` and a 0/1 ``label``."""
    return df.filter(is_finite("score") & is_binary("label"))
