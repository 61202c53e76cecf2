"""Tests that salted joins match regular joins and spread hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from shardfit.operators import joins
from shardfit.operators.joins import salted_join
from shardfit.runtime import create_local_df


@pytest.fixture
def rows(spark, monkeypatch):
    """Return a skewed DataFrame: a third of the rows are identical, and another third have a null join key."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE 1 + id % 40 END AS key"
    return spark.range(0, 2400, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS value", key_expr
    )


@pytest.fixture
def table(spark):
    records = [
        (0, "busy"),
        (0, "twice"),
        (None, "keyless"),
        (99, "unused"),
        *((key, "plain") for key in range(1, 20)),
    ]
    return create_local_df(spark, records, "key int, name string")


@pytest.mark.parametrize(
    "how, max_pieces", [("inner", 1000), ("left", 3), ("semi", 1), ("anti", 1000)]
)
def test_salted_join_matches_regular_join(rows, table, monkeypatch, how, max_pieces):
    monkeypatch.setattr(joins, "MAX_HOT_PIECES", max_pieces)
    actual_df = salted_join(rows, table, ["key"], how)
    expected_df = rows.join(table, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_hot_and_null_keys_are_spread_across_partitions_without_aqe(spark, rows, table):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key_partitions = (
            salted_join(rows, table, ["key"], "left")
            .select("key", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for hot_key in (0, None):
        rows_per_partition = Counter(
            partition_id for key, partition_id in key_partitions if key == hot_key
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_handles_empty_inputs(rows, table):
    assert salted_join(rows.limit(0), table, ["key"]).count() == 0
    assert salted_join(rows, table.limit(0), ["key"], "left").count() == rows.count()
