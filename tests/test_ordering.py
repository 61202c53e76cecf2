"""Tests for sharding, ranking metrics and joins on skewed data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from shardfit.operators import metrics, sampling
from shardfit.operators.joins import asof_join, lookup_join
from shardfit.operators.ranges import sample_boundaries
from shardfit.operators.scoring import score
from shardfit.operators.sharding import random_shard, shard_by_order, shard_shuffled
from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.samples import frame

pytestmark = pytest.mark.usefixtures("small_limits")


def test_remainder_rows_go_to_last_shard(spark):
    assert_rows_equal(
        shard_by_order(spark.range(23), 10, ["id"]),
        [(i, min(i // 2, 9)) for i in range(23)],
    )
    assert shard_by_order(spark.range(9), 10, ["id"]).count() == 0
    assert_rows_equal(shard_by_order(spark.range(2), 1, ["id"]), [(0, 0), (1, 0)])


@pytest.mark.parametrize("n_rows", [40, 700], ids=["few ties", "many ties"])
def test_tied_keys_are_sharded_exactly_without_losing_rows(spark, n_rows):
    key_expr = "CASE id % 3 WHEN 0 THEN 'm' WHEN 1 THEN string(id) END"
    df = spark.range(n_rows).selectExpr(f"{key_expr} AS key", "id % 50 AS v")
    result = collect_rows(shard_by_order(df, 9, ["key"]))
    assert Counter(row[:2] for row in result) == Counter(collect_rows(df))
    shards_in_key_order = [
        shard for _, shard in sorted((key or "", shard) for key, _, shard in result)
    ]
    assert shards_in_key_order == [min(i // (n_rows // 9), 8) for i in range(n_rows)]
    assert_rows_equal(shard_by_order(df.repartition(3), 9, ["key"]), result)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: shard_shuffled(df, 7, "id"),
        lambda df: sampling.split(df, "id").withColumn("shard", random_shard("id", 7)),
        lambda df: sampling.sample_minibatches(df, "id", 0.2, [1, 2]),
    ],
    ids=["shuffle", "split", "minibatch"],
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, draw):
    assert_rows_equal(
        draw(spark.range(300, numPartitions=2)),
        draw(spark.range(299, -1, -1, numPartitions=5)),
    )


def test_range_boundaries_split_skewed_group(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id % 100) AS site", "id")
    range_sizes_df = (
        sample_boundaries(df, "site", "id")
        .locate(df, "site", "id")
        .groupBy("key_range")
        .count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] < 300


def test_metrics_match_hand_computed_values(spark):
    scored_df = frame(
        spark, score=[0.9, 0.4, 0.4, 0.0, -0.3], label=[1.0, 1.0, 0.0, 1.0, 0.0]
    )
    assert_rows_equal(
        metrics.evaluate(scored_df).select("accuracy", "auc"), [(0.6, 0.75)]
    )
    assert_rows_equal(
        metrics.confusion_metrics(scored_df).drop("mean_loss"), [(5, 2, 1, 1, 1, 0.6)]
    )
    assert_rows_equal(metrics.best_threshold(scored_df), [(-0.3, 0.8, 0.6, 5)])
    roc_df = metrics.roc_curve(scored_df).select("threshold", "true_pos", "false_pos")
    assert_rows_equal(roc_df, [(0.9, 1, 0), (0.4, 2, 1), (0.0, 3, 1), (-0.3, 3, 2)])


def test_auc_matches_spark_ml_and_is_invariant_to_increasing_transforms(spark):
    rng = np.random.default_rng(2)
    label = 1.0 * (rng.random(3000) < 0.3)
    scored_df = frame(
        spark, score=(rng.normal(size=3000) + label).round(2), label=label
    )
    # Spark ML's evaluator treats -0.0 and 0.0 as distinct scores, so normalize -0.0 to 0.0.
    normalized_df = scored_df.withColumn("score", col("score") + 0.0)
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(normalized_df)
    for variant_df in (
        scored_df,
        scored_df.withColumn("score", exp("score")),
        metrics.count_by_score(scored_df),
    ):
        assert metrics.roc_auc(variant_df).first().auc == pytest.approx(
            expected_auc, rel=1e-12
        )


def test_auc_handles_pair_counts_that_overflow_64_bits(spark):
    counts_df = frame(
        spark, score=[0.0, 1.0], pos=[10**12, 3 * 10**12], neg=[3 * 10**12, 10**12]
    )
    assert metrics.roc_auc(counts_df).first().auc == pytest.approx(0.75)


def test_approximate_auc_meets_error_bound_with_outliers_ties_and_class_imbalance(
    spark,
):
    rng = np.random.default_rng(3)
    label = 1.0 * (rng.random(120_000) < 0.01)
    scores = np.where(
        rng.random(len(label)) < 0.4,
        5.0,
        5 + 1e-9 * (rng.normal(size=len(label)) + label),
    )
    scores[:5] = 1e300
    estimate = (
        metrics.approximate_auc(frame(spark, score=scores, label=label)).first().auc
    )
    assert estimate == pytest.approx(plain.auc(scores, label), abs=1e-3)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_keys", [5, 200], ids=["broadcast", "split"])
def test_lookup_join_matches_standard_join(spark, how, n_keys):
    df = spark.range(900).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN id WHEN 2 THEN -1 END AS key", "id"
    )
    lookup_df = spark.range(n_keys).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_forward_fills_versions_across_ranges(spark, strict):
    rng = np.random.default_rng(4)
    events = [
        (int(key), int(time))
        for key, time in zip(
            rng.choice([1, 1, 2, 3, 4], 800), rng.integers(0, 500, 800)
        )
    ]
    events += [(None, 5), (1, None)]
    versions = [
        (1, 40),
        (1, 41),
        (1, 400),
        (3, 0),
        (9, 1),
        (None, 0),
        *((2, time) for time in range(0, 500, 3)),
    ]
    events_df, versions_df = (
        spark.createDataFrame(rows, "key int, time int") for rows in (events, versions)
    )
    joined_df = asof_join(
        events_df, versions_df, "key", col("time"), col("time"), strict
    )

    def find_latest_version_time(key, time):
        if key is None or time is None:
            return None
        return max(
            (t for k, t in versions if k == key and t <= time - strict), default=None
        )

    expected = [(*event, find_latest_version_time(*event)) for event in events]
    assert_rows_equal(
        joined_df.selectExpr("key", "time", "matched.time AS since"), expected
    )


def test_scoring_rejects_model_with_mismatched_feature_count(spark):
    with pytest.raises(ValueError, match="cannot score rows of 2 features"):
        score(frame(spark, features=[[1.0, 2.0]]), frame(spark, weights=[[1.0]]), 2)
