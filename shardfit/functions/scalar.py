"""Scalar column functions for margins, labels and measurements."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    rint,
    signum,
    struct,
    when,
)

ColumnOrName = Column | str

# Cap z-scores at this value so that squaring them does not overflow.
MAX_STANDARD_SCORE = 1e150


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions for a ``select`` so they are evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not
    inline through a generator, so the columns are emitted by a single-row ``inline``.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not NaN or infinite; null for null. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_binary(label: ColumnOrName) -> Column:
    """Return true for 0 and 1, false for any other value, and null for null."""
    label = as_column(label)
    return (label == 1) | (F.abs(label) == 0)


def sigmoid(margin: ColumnOrName) -> Column:
    """Compute 1 / (1 + e^-margin), which is exactly 0 or 1 when the exponential overflows or underflows."""
    return 1.0 / (1.0 + exp(-as_column(margin)))


def softplus(margin: ColumnOrName) -> Column:
    """Compute ln(1 + e^margin) without overflowing for any finite margin."""
    return greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def log_loss(margin: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute the logistic loss for a 0/1 label, avoiding catastrophic cancellation at large margins."""
    return softplus((1.0 - 2.0 * as_column(label)) * as_column(margin))


def predicted_class(margin: ColumnOrName, threshold: float = 0.0) -> Column:
    """Return 1.0 if the margin is strictly above the threshold, otherwise 0.0."""
    return (as_column(margin) > threshold).cast("double")


def soft_threshold_scalar(value: Column, threshold: Column | float) -> Column:
    """Shrink a value towards zero by ``threshold``, clamping at exactly 0.0."""
    return when(F.abs(value) > threshold, value - signum(value) * threshold).otherwise(
        0.0
    )


def gaussian_log_kernel(
    value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName
) -> Column:
    """Compute -((value - mean) / stddev)^2 / 2, the exponent of the normal density."""
    z_score = F.abs(as_column(value) - as_column(mean)) / as_column(stddev)
    capped = when(z_score > MAX_STANDARD_SCORE, MAX_STANDARD_SCORE).otherwise(z_score)
    return -0.5 * capped * capped


def round_decimal(value: ColumnOrName, digits: int = 4) -> Column:
    """Round the value's shortest decimal representation to ``digits`` places, with ties away from zero.

    Non-finite values become null. Spark's ``round`` converts through a decimal string, so it is
    used only for very large values and near ties, where floating-point arithmetic could round incorrectly.
    """
    if not 0 <= digits <= 15:
        raise ValueError(f"digits must be between 0 and 15, got {digits}")
    value, scale = as_column(value), 10.0**digits
    scaled = value * scale
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled) < 1e12) & (F.abs(scaled - nearest) < 0.499)
    return when(use_fast_path, nearest / scale).when(
        is_finite(value), F.round(value, digits)
    )
