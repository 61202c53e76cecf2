"""Arithmetic on ``array<double>`` columns, and conversions between dense and sparse vectors.

A sparse vector is a pair of equal-length arrays: ascending 1-based indices and their values.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    lit,
    raise_error,
    size,
    sqrt,
    struct,
    transform,
    unwrap_udt,
    when,
    zip_with,
)

from shardfit.functions.scalar import ColumnOrName, soft_threshold_scalar

# Sums up to this width are unrolled so that they stay in whole-stage codegen.
MAX_UNROLLED_WIDTH = 64
# Feature index reserved for the intercept in sparse models and gradients.
INTERCEPT_INDEX = 0


def all_finite(vector: ColumnOrName) -> Column:
    """Check that the array is non-null and contains no null, NaN or infinity. Never returns null."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, x) for x in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_vector(vector: ColumnOrName, *widths: int) -> Column:
    """Check that the array is finite and has one of the given widths. Never returns null."""
    return array_size(vector).isin(*widths) & all_finite(vector)


def _combine_elementwise(a: ColumnOrName, b: ColumnOrName, op: Callable) -> Column:
    width_mismatch = array_size(a) != array_size(b)
    return when(width_mismatch, raise_error("vectors differ in width")).otherwise(
        zip_with(a, b, op)
    )


def add(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Add two vectors element-wise. Fails if their widths differ."""
    return _combine_elementwise(a, b, lambda x, y: x + y)


def subtract(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Subtract ``b`` from ``a`` element-wise. Fails if their widths differ."""
    return _combine_elementwise(a, b, lambda x, y: x - y)


def multiply(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Multiply two vectors element-wise. Fails if their widths differ."""
    return _combine_elementwise(a, b, lambda x, y: x * y)


def scale(vector: ColumnOrName, factor: Column | float) -> Column:
    """Multiply every element by ``factor``."""
    return transform(vector, lambda x: x * factor)


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the dot product, summing left to right. Fails if the widths differ."""
    return aggregate(multiply(a, b), lit(0.0), lambda acc, x: acc + x)


def linear_margin(features_col: str, weights_col: str, width: int) -> Column:
    """Compute the dot product of the features and the first ``width`` weights, plus any trailing intercept."""
    if width <= MAX_UNROLLED_WIDTH:
        product = expr(
            " + ".join(
                f"`{features_col}`[{j}] * `{weights_col}`[{j}]" for j in range(width)
            )
        )
    else:
        product = dot(features_col, F.slice(weights_col, 1, width))
    return product + coalesce(get(weights_col, width), lit(0.0))


def sparse_margin(
    indices: ColumnOrName, values: ColumnOrName, weights: Column
) -> Column:
    """Compute the margin of a sparse vector, using the last weight as the intercept.

    Features with no coefficient in the model are ignored.
    """
    terms = zip_with(
        indices,
        values,
        lambda i, x: when(i < size(weights), x * get(weights, i - 1)).otherwise(0.0),
    )
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x) + element_at(weights, -1)


def l1_norm(vector: ColumnOrName) -> Column:
    """Return the sum of absolute values."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + F.abs(x))


def squared_norm(vector: ColumnOrName) -> Column:
    """Return the sum of squares."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def l2_norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean norm."""
    return sqrt(squared_norm(vector))


def max_norm(vector: ColumnOrName) -> Column:
    """Return the maximum absolute value."""
    return greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))


def soft_threshold(vector: ColumnOrName, threshold: float) -> Column:
    """Shrink every element towards zero by ``threshold``, clamping at exactly 0.0."""
    return transform(vector, lambda x: soft_threshold_scalar(x, threshold))


def sparse_entries(indices: ColumnOrName, values: ColumnOrName) -> Column:
    """Zip a sparse vector into ``feature_index, value`` structs, prepending an intercept entry with value 1."""
    return arrays_zip(
        array_prepend(indices, INTERCEPT_INDEX).alias("feature_index"),
        array_prepend(values, 1.0).alias("value"),
    )


def to_dense(indices: ColumnOrName, values: ColumnOrName, width: int) -> Column:
    """Convert a sparse vector to a dense array of ``width`` elements. Indices must not exceed ``width``."""
    # Left-pad each value with zeros back to the previous index, which keeps the cost linear in the width.
    ends = array_append(indices, width + 1)
    gaps = zip_with(ends, array_prepend(indices, 0), lambda end, start: end - start - 1)
    segments = zip_with(
        gaps, values, lambda gap, x: array_append(array_repeat(lit(0.0), gap), x)
    )
    return F.slice(flatten(segments), 1, width)


def to_sparse(vector: ColumnOrName) -> Column:
    """Return an array's non-zero elements as a struct of ``feature_indices`` and ``feature_values``."""
    indices = array_compact(transform(vector, lambda x, i: when(x != 0, i + 1)))
    values = F.filter(vector, lambda x: x != 0)
    return struct(indices.alias("feature_indices"), values.alias("feature_values"))


def from_ml_vector(vector: ColumnOrName) -> Column:
    """Convert a ``pyspark.ml`` vector to the :func:`to_sparse` format without densifying sparse input."""
    fields = unwrap_udt(vector)
    indices = transform(fields["indices"], lambda i: i + 1)
    sparse_struct = struct(
        indices.alias("feature_indices"), fields["values"].alias("feature_values")
    )
    return when(fields["indices"].isNotNull(), sparse_struct).otherwise(
        to_sparse(fields["values"])
    )
