"""Tests for how the rows of many large groups are partitioned across tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shardfit.operators.groups import fit_groups
from tests.support.compare import assert_rows_equal


class RowCounter:
    """Stub fitter that counts the rows in each large group and records the row count of each partition."""

    schema, task_rows, max_groups = "n_rows long", 500, 100

    def in_passes(self, df, n_groups):
        self.rows_per_task = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
        return [[count for _, count in sorted(df.groupBy("part").count().collect())]]


@pytest.mark.parametrize(
    ("value", "n_splits"),
    [("id", 1), ("if(id < 24000, id, 0)", 200)],
    ids=["one split", "copies"],
)
def test_partition_skew_is_bounded_with_many_large_groups(spark, value, n_splits):
    df = spark.range(40_000, numPartitions=n_splits).selectExpr(
        "least(id DIV 600, 40) AS key", f"{value} AS value"
    )
    counter = RowCounter()
    assert_rows_equal(
        fit_groups(df, ["key"], counter),
        [*((key, 600) for key in range(40)), (40, 16_000)],
    )
    assert max(counter.rows_per_task) <= 7 * counter.task_rows
