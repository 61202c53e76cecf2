"""Test aggregation of long vectors over cached blocks."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shardfit.operators import blocks

MAX_CELLS = 1000


@pytest.mark.parametrize(
    "max_fetched_cells", [0, 10**6], ids=["merged by tasks", "fetched at once"]
)
def test_scattered_total_matches_numpy_bincount(spark, monkeypatch, max_fetched_cells):
    monkeypatch.setattr(blocks, "MAX_FETCHED_CELLS", max_fetched_cells)
    monkeypatch.setattr(blocks, "SLICE_CELLS", 64)
    ids = np.arange(400)

    def kernel(_, block):
        return (
            (row_id * row_id % MAX_CELLS, row_id - 200.0) for row_id in block.tolist()
        )

    df = spark.range(len(ids), numPartitions=5)
    with blocks.CachedBlocks(
        df, col("id") % 2, ["id"], lambda table: table["id"].to_numpy()
    ) as cached:
        for parts, selected_ids in [(None, ids), ([1], ids[1::2]), ([], ids[:0])]:
            expected = np.bincount(
                selected_ids * selected_ids % MAX_CELLS, selected_ids - 200.0, MAX_CELLS
            )
            np.testing.assert_array_equal(
                cached.scattered_total(kernel, MAX_CELLS, parts), expected
            )


def test_later_passes_collect_one_vector_regardless_of_task_count(
    spark, monkeypatch, fetched
):
    monkeypatch.setattr(blocks, "MAX_FETCHED_CELLS", 5 * MAX_CELLS)
    with blocks.CachedBlocks(
        spark.range(5, numPartitions=5), None, ["id"], len
    ) as cached:
        for _ in range(3):
            total = cached.scattered_total(
                lambda _, n_rows: [(np.arange(MAX_CELLS), n_rows)], MAX_CELLS
            )
            np.testing.assert_array_equal(total, np.full(MAX_CELLS, 5.0))
    assert [len(table) for table in fetched] == [5, 1, 1]
