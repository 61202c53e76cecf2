"""Tests that seeded sampling depends only on row contents, not on row order, file layout or input splits."""

import numpy as np
import pytest

from shardfit.jobs.sharded import train_sharded_from_csv
from shardfit.jobs.sparse import train_lasso_from_libsvm
from shardfit.operators.descent import DescentSettings, fit_descent
from shardfit.sources.tables import Table
from tests.support.compare import assert_rows_equal
from tests.support.samples import labelled, make_logistic_sample

# A third of the rows are duplicates of the first row.
X, Y = (
    np.concatenate([values, [values[0]] * 150])
    for values in make_logistic_sample(300, width=3)
)


@pytest.fixture
def layouts(spark, tmp_path, monkeypatch):
    """Return a writer for two layouts: one file read whole, and five files in reverse order read in small splits."""
    monkeypatch.setattr("shardfit.operators.copies.COPIES_PER_RUN", 16)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4000")

    def write_layouts(lines: list[str]):
        for session, n_files, ordered_lines in (
            (spark, 1, lines),
            (small_split_session, 5, lines[::-1]),
        ):
            (input_dir := tmp_path / f"in{n_files}").mkdir()
            for file_index in range(n_files):
                (input_dir / f"part{file_index}").write_text(
                    "\n".join(ordered_lines[file_index::n_files])
                )
            yield session, str(input_dir), f"{tmp_path}/out{n_files}"

    return write_layouts


def test_libsvm_train_test_split_is_independent_of_file_layout(layouts):
    lines = [
        f"{y:.0f} " + " ".join(f"{j + 1}:{value}" for j, value in enumerate(x))
        for x, y in zip(X, Y)
    ]
    first, second = (
        train_lasso_from_libsvm(*layout).sides for layout in layouts(lines)
    )
    assert_rows_equal(first, second)
    assert (
        first.count() == 450
        and 70
        < first.filter(f"side = 'train' AND feature_values[0] = {X[0, 0]}D").count()
        < 110
    )


def test_csv_shard_assignment_is_independent_of_file_layout(spark, layouts):
    assignments = []
    for session, input_dir, output_dir in layouts(
        [",".join(map(str, [y, *x])) for x, y in zip(X, Y)]
    ):
        train_sharded_from_csv(
            session, input_dir, input_dir, output_dir, n_shards=3, n_features=3
        )
        assignments.append(
            dict(Table(spark, f"{output_dir}/assignment").read().collect())
        )
    assert len(assignments[0]) == 450 and assignments[0] == assignments[1]


def test_minibatches_are_independent_of_row_order_and_partitioning(spark):
    settings = DescentSettings(fraction=0.2, max_iter=12)
    first = fit_descent(labelled(spark, X, Y).coalesce(1), 3, settings)
    second = fit_descent(labelled(spark, X[::-1], Y[::-1]).repartition(5), 3, settings)
    batch_sizes = [step.batch_size for step in first]
    assert (
        batch_sizes == [step.batch_size for step in second]
        and 55 < min(batch_sizes) < max(batch_sizes) < 125
    )
    assert first[-1].weights == pytest.approx(second[-1].weights, rel=1e-10)
