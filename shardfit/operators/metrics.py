"""Accuracy, loss and ROC metrics for rows with a finite ``score`` and a 0/1 ``label``.

Scores are raw margins. They are ranked directly because probabilities saturate and create false ties.
The ranking metrics first aggregate equal scores into one row and then process each score range
separately, so neither a large group nor a very frequent score skews a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    try_divide,
    when,
)

from shardfit.functions.scalar import log_loss, softplus
from shardfit.operators.ranges import running_totals, sample_boundaries

TASKS_PER_SKETCH = 64
MAX_SKETCHES = 256


def confusion_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = 0.0
) -> DataFrame:
    """Compute confusion matrix counts, ``n_rows``, ``accuracy`` and ``mean_loss`` per group.

    A score strictly above ``threshold`` predicts 1. Supports batch and streaming DataFrames.
    """
    predicted = col("score") > threshold
    actual = col("label") == 1
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(predicted & actual).alias("true_pos"),
        count_if(predicted & ~actual).alias("false_pos"),
        count_if(~predicted & ~actual).alias("true_neg"),
        count_if(~predicted & actual).alias("false_neg"),
        avg((predicted == actual).cast("double")).alias("accuracy"),
        avg(log_loss("score", "label")).alias("mean_loss"),
    )


def to_class_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert rows to the ``score, pos, neg`` schema of pre-aggregated counts, normalizing -0.0 to 0.0."""
    if {"pos", "neg"} <= set(scored_df.columns):
        return scored_df.select(*by, "score", "pos", "neg")
    pos = col("label").cast("long")
    return scored_df.select(
        *by,
        (col("score") + 0.0).alias("score"),
        pos.alias("pos"),
        (1 - pos).alias("neg"),
    )


def count_by_score(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per group and score. The ranking metrics also accept this output."""
    return (
        to_class_counts(scored_df, by)
        .groupBy(*by, "score")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )


def _count_by_score_with_ranges(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    boundaries = sample_boundaries(to_class_counts(scored_df, by), *by, "score")
    return boundaries.locate(count_by_score(scored_df, by), *by, "score")


def _cumulative_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def auc_from_wins() -> Column:
    """Build the aggregate expression that computes ``auc`` from ``pos``, ``neg`` and ``wins``."""
    # Count pairs as doubles to avoid long overflow, and clamp so rounding cannot push the AUC above 1.
    n_pairs = F.sum("pos").cast("double") * F.sum("neg")
    return try_divide(least(F.sum("wins"), n_pairs), n_pairs).alias("auc")


def evaluate(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows, n_positive, n_negative, accuracy, auc, mean_loss`` per group.

    ``auc`` is exact: the fraction of (positive, negative) pairs in which the positive scores higher,
    with ties counted as half. It is null unless both classes are present. Pairs within a score range
    are counted locally, and pairs across ranges are derived from the per-range class totals.
    """
    pos = col("pos").cast("double")
    neg = col("neg")
    score = col("score")
    range_stats_df = (
        _count_by_score_with_ranges(scored_df, by)
        .withColumns(
            {
                "wins": pos
                * (
                    F.sum(neg).over(_cumulative_window([*by, "key_range"], "score"))
                    - neg / 2
                ),
                "right": when(score > 0, pos).otherwise(neg),
                "loss": pos * softplus(-score) + neg * softplus(score),
            }
        )
        .groupBy(*by, "key_range")
        .agg(*_sums("pos", "neg", "wins", "right", "loss"))
    )
    # This window processes only one row per range, regardless of group size.
    cross_range_wins = pos * (
        F.sum(neg).over(_cumulative_window(by, "key_range")) - neg
    )
    return (
        range_stats_df.withColumn("wins", col("wins") + cross_range_wins)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(pos + neg), 0) AS n_rows"),
            expr("coalesce(sum(pos), 0) AS n_positive"),
            expr("coalesce(sum(neg), 0) AS n_negative"),
            expr("sum(right) / sum(pos + neg) AS accuracy"),
            auc_from_wins(),
            expr("sum(loss) / sum(pos + neg) AS mean_loss"),
        )
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive, n_negative`` and the exact ``auc`` per group; see :func:`evaluate`."""
    return evaluate(scored_df, by).select(*by, "n_positive", "n_negative", "auc")


def approximate_auc(
    scored_df: DataFrame, by: Sequence[str] = (), max_error: float = 1e-3
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``max_error`` in one scan, shuffling only quantile sketches.

    Each class is summarized by evenly spaced quantiles of its scores. The AUC error is bounded by
    the errors of the two CDFs, each at most half a quantile step plus the sketch's rank error.
    This bound does not depend on the range of the scores, on outliers or on ties.
    """
    n_quantiles = math.ceil(2 / max_error)
    accuracy = math.ceil(8 / max_error)
    # Pass the quantile levels as one string so they reach the JVM in a single call.
    levels = split(
        lit(",".join(str((i + 0.5) / n_quantiles) for i in range(n_quantiles))), ","
    )
    quantiles = percentile_approx("score", levels.cast("array<double>"), accuracy)
    # Salt by blocks of consecutive partitions so no single task merges all the sketches of a large group.
    salt = (spark_partition_id() / TASKS_PER_SKETCH).cast("int") % MAX_SKETCHES
    quantiles_df = (
        to_class_counts(scored_df, by)
        .withColumn("lane", salt)
        .groupBy(*by, "lane", "pos", "neg")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            *by,
            expr("pos * n AS pos"),
            expr("neg * n AS neg"),
            explode("quantiles").alias("score"),
        )
    )
    score_window = Window.partitionBy(*by).orderBy("score")
    neg_at_or_below = F.sum("neg").over(score_window)
    neg_tied = F.sum("neg").over(score_window.rangeBetween(0, 0))
    return (
        quantiles_df.withColumn("wins", col("pos") * (neg_at_or_below - neg_tied / 2))
        .groupBy(*by)
        .agg(
            expr(f"coalesce(sum(pos) DIV {n_quantiles}, 0) AS n_positive"),
            expr(f"coalesce(sum(neg) DIV {n_quantiles}, 0) AS n_negative"),
            auc_from_wins(),
        )
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as an inclusive ``threshold``."""
    totals_df = running_totals(
        _count_by_score_with_ranges(scored_df, by), by, "score", ["pos", "neg"]
    )
    return totals_df.select(
        *by,
        col("score").alias("threshold"),
        expr("pos_total - pos_before AS true_pos"),
        expr("neg_total - neg_before AS false_pos"),
        expr("try_divide(pos_total - pos_before, pos_total) AS tpr"),
        expr("try_divide(neg_total - neg_before, neg_total) AS fpr"),
    )


def placement_values(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each distinct score's fraction of correctly ranked pairs, ``as_positive`` and ``as_negative``.

    These equal ``positive_wins / neg_total`` and ``negative_wins / pos_total``, with ties counted as half.
    """
    positive_wins = expr("neg_before + neg / 2")
    negative_wins = expr("pos_total - pos_before - pos / 2")
    return running_totals(
        _count_by_score_with_ranges(scored_df, by), by, "score", ["pos", "neg"]
    ).select(
        *by,
        "score",
        try_divide(positive_wins, "neg_total").alias("as_positive"),
        try_divide(negative_wins, "pos_total").alias("as_negative"),
        positive_wins.alias("positive_wins"),
        negative_wins.alias("negative_wins"),
        "pos_total",
        "neg_total",
    )


def best_threshold(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the lowest ``threshold``, among each group's scores and 0, that maximizes ``accuracy``.

    A score strictly above the threshold predicts 1. ``default_accuracy`` is the accuracy at 0.
    """
    # Raising the threshold to a score misclassifies its positives and correctly classifies its negatives,
    # so the running sum of pos - neg is the net change in the error count.
    range_stats_df = (
        _count_by_score_with_ranges(scored_df, by)
        .withColumn(
            "errors",
            F.sum(expr("pos - neg")).over(
                _cumulative_window([*by, "key_range"], "score")
            ),
        )
        .groupBy(*by, "key_range")
        .agg(
            *_sums("pos", "neg"),
            expr("min(struct(errors, score)) AS best"),
            expr("sum(if(score <= 0, pos - neg, 0)) AS errors_at_zero"),
        )
        .withColumn(
            "earlier",
            F.sum(expr("pos - neg")).over(_cumulative_window(by, "key_range"))
            - expr("pos - neg"),
        )
    )
    group_stats_df = range_stats_df.groupBy(*by).agg(
        expr("sum(pos + neg) AS n_rows"),
        *_sums("pos", "errors_at_zero"),
        expr("min(struct(earlier + best.errors AS errors, best.score)) AS best"),
    )
    return group_stats_df.withColumn(
        "best", expr("least(best, struct(errors_at_zero AS errors, 0D AS score))")
    ).select(
        *by,
        expr("best.score AS threshold"),
        expr("(pos - best.errors) / n_rows AS accuracy"),
        expr("(pos - errors_at_zero) / n_rows AS default_accuracy"),
        "n_rows",
    )
