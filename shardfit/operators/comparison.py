"""Exact rank-based AUC computations: paired model comparisons and incremental updates from new scores."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from shardfit.operators import metrics
from shardfit.operators.joins import lookup_join
from shardfit.operators.ranges import sample_boundaries
from shardfit.operators.scoring import score
from shardfit.runtime import checkpoint

# Maximum number of score-count rows in a new batch that will be broadcast.
MAX_SENT_TALLIES = 2**20


def auc_differences(rows: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Compute ``auc_difference`` and its ``std_error`` for each pair of dense models on the same valid rows.

    Implements the paired test of DeLong, DeLong and Clarke-Pearson (1988). A row's placement value is the
    fraction of its opposite-class pairs that a model ranks correctly; the variance is estimated from the
    differences between two models' placement values. Results are null when a class has too few rows.
    """
    indexed_df = checkpoint(
        rows.select(monotonically_increasing_id().alias("row_no"), "label", "features")
    )
    scored_df = score(indexed_df, models, width).selectExpr(
        "row_no", "label", "model_id", "margin + 0 AS score"
    )
    # Repartition first: a row's scores are ranked in different tasks, so partial aggregation would only
    # increase the shuffle size.
    wins_df = _pairwise_wins_by_row(scored_df).repartition("row_no")
    placements = expr(
        "collect_list(struct(model_id, try_divide(wins, n_pairs) AS placement))"
    )

    def explode_pairs(df: DataFrame) -> DataFrame:
        pairs_df = df.withColumn("a", explode("models")).withColumn(
            "b", explode("models")
        )
        return pairs_df.selectExpr(
            "*", "a.model_id AS model_a", "b.model_id AS model_b"
        ).filter("model_a < model_b")

    diff = expr("a.placement - b.placement")
    pos_diff = when(F.col("label") == 1, diff)
    neg_diff = when(F.col("label") != 1, diff)
    variance = sum(
        try_divide(var_samp(col), count(col)) for col in (pos_diff, neg_diff)
    )
    stats_df = (
        explode_pairs(
            wins_df.groupBy("row_no", "label").agg(placements.alias("models"))
        )
        .groupBy("model_a", "model_b")
        .agg(avg(pos_diff).alias("auc_difference"), sqrt(variance).alias("std_error"))
    )
    all_pairs_df = explode_pairs(
        models.agg(expr("collect_list(struct(model_id)) AS models"))
    ).select("model_a", "model_b")
    return all_pairs_df.join(stats_df, ["model_a", "model_b"], "left")


def incremental_auc(
    before: DataFrame, history: DataFrame, new_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Update ``before``, the :func:`~shardfit.operators.metrics.roc_auc` of ``history``, with new score counts.

    If ``new_counts`` has at most ``MAX_SENT_TALLIES`` rows, it is broadcast, the history is scanned once without
    a shuffle, and only pairs involving a new score are counted. Larger batches are unioned with the history
    and ranked by score range.
    """
    n_new = new_counts.count()
    if n_new > MAX_SENT_TALLIES:
        return metrics.roc_auc(
            metrics.to_class_counts(history, by).unionByName(
                metrics.to_class_counts(new_counts, by)
            ),
            by,
        )
    within_batch_df = before.unionByName(metrics.roc_auc(new_counts, by)).selectExpr(
        *by,
        "n_positive AS pos",
        "n_negative AS neg",
        "nvl(auc * n_positive * n_negative, 0) AS wins",
    )
    count_aggs = expr("nvl(sum(pos), 0) AS n_positive"), expr(
        "nvl(sum(neg), 0) AS n_negative"
    )
    wins_df = (
        within_batch_df.unionByName(_cross_batch_wins(history, new_counts, by))
        if n_new
        else within_batch_df
    )
    return wins_df.groupBy(*by).agg(*count_aggs, metrics.auc_from_wins())


def _pairwise_wins_by_row(scored_df: DataFrame) -> DataFrame:
    """Count opposite-class pairs (``n_pairs``) and correctly ranked ones (``wins``) per row and model.

    Ties count as half a win. Scores are bucketed into a bounded number of bands: one per sampled boundary and one
    per interval between boundaries. Wins are first computed from each band's class counts, treating its scores as
    tied, and only rows inside an interval are sorted to correct for that. A very frequent score is almost certain
    to be sampled as a boundary, so its rows do not skew a single task.
    """
    boundaries = sample_boundaries(scored_df, "model_id", "score")
    banded_df = (
        boundaries.locate(scored_df, "model_id", "score")
        .withColumn("is_sampled", boundaries.opens_range("model_id", "score"))
        .withColumn("band", expr("2 * key_range - int(is_sampled)"))
    )
    counts_df = checkpoint(
        metrics.count_by_score(
            banded_df.selectExpr("model_id", "label", "band AS score"), ["model_id"]
        )
    )
    band_wins_df = metrics.placement_values(counts_df, ["model_id"]).selectExpr(
        "model_id",
        "int(score) AS band",
        "positive_wins",
        "negative_wins",
        "pos_total",
        "neg_total",
    )
    tied_df = banded_df.filter("is_sampled").withColumn("lead", lit(0))
    ranked_df = banded_df.filter("NOT is_sampled").withColumn(
        "lead", _net_rank_in_group("model_id", "band")
    )
    return lookup_join(
        ranked_df.unionByName(tied_df), checkpoint(band_wins_df), ["model_id", "band"]
    ).selectExpr(
        "row_no",
        "model_id",
        "label",
        "if(label = 1, neg_total, pos_total) AS n_pairs",
        "if(label = 1, positive_wins + lead / 2, negative_wins - lead / 2) AS wins",
    )


def _net_rank_in_group(*group_cols: str) -> Column:
    """Return the number of opposite-class rows scoring below a row minus those scoring above it, within its group."""
    is_positive = F.col("label") == 1

    def count_opposite(start: int, end: int) -> Column:
        window = (
            Window.partitionBy(*group_cols).orderBy("score").rangeBetween(start, end)
        )
        return when(is_positive, count_if(~is_positive).over(window)).otherwise(
            count_if(is_positive).over(window)
        )

    first = Window.unboundedPreceding
    current = Window.currentRow
    last = Window.unboundedFollowing
    # Derive the count above as the total minus the running count, because Spark recomputes a window frame
    # with a moving lower bound for every score.
    return (
        2 * count_opposite(first, current)
        - count_opposite(current, current)
        - count_opposite(first, last)
    )


def _group_hash(by: Sequence[str]) -> Column:
    return xxhash64(lit(0), *by, *map(isnull, by)).alias("group")


def _cross_batch_wins(
    history: DataFrame, new_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return partial counts per group of old/new score pairs where the positive ranks higher. Ties count as half."""
    table = new_counts.select(_group_hash(by), "score", "pos", "neg").toArrow()
    table = table.sort_by([("group", "ascending"), ("score", "ascending")])
    broadcast_counts = history.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    def count_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, scores, *class_counts = broadcast_counts.value
        unique_groups = np.unique(groups)
        unique_scores = np.unique(scores)
        cum_pos, cum_neg = (
            np.append(0.0, np.cumsum(counts)) for counts in class_counts
        )
        stride = 2 * len(unique_scores) + 1

        def doubled_rank(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.searchsorted(sorted_values, values) + np.searchsorted(
                sorted_values, values, "right"
            )

        new_keys = doubled_rank(unique_groups, groups) * stride + doubled_rank(
            unique_scores, scores
        )
        for batch in batches:
            offsets = doubled_rank(unique_groups, batch["group"].to_numpy()) * stride
            old_keys = offsets + doubled_rank(unique_scores, batch["score"].to_numpy())
            start, tie_start, tie_end, end = np.searchsorted(
                new_keys, [offsets, old_keys, old_keys + 1, offsets + stride]
            )
            neg_below = (cum_neg[tie_start] + cum_neg[tie_end]) / 2 - cum_neg[start]
            pos_above = cum_pos[end] - (cum_pos[tie_start] + cum_pos[tie_end]) / 2
            wins = (
                batch["pos"].to_numpy() * neg_below
                + batch["neg"].to_numpy() * pos_above
            )
            _, first_idx, group_idx = np.unique(
                offsets, return_index=True, return_inverse=True
            )
            yield batch.take(first_idx).append_column(
                "wins", pa.array(np.bincount(group_idx, wins))
            )

    counts_df = history.select(*by, _group_hash(by), "score", "pos", "neg")
    wins_df = counts_df.mapInArrow(
        count_wins, counts_df.withColumn("wins", lit(None).cast("double")).schema
    )
    return wins_df.selectExpr(*by, "0L AS pos", "0L AS neg", "wins")
