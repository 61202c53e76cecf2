"""Tests for text formats, published tables and the model store."""

import numpy as np
import pytest

from shardfit.sources import csv, libsvm, tables
from shardfit.sources.model_store import read_models, write_models
from shardfit.sources.tables import Table
from shardfit.sources.text import with_sampling_key, read_lines, write_lines
from tests.support import awkward
from tests.support.compare import assert_rows_equal
from tests.support.samples import frame, labelled


def write_text_file(tmp_path, text: str) -> str:
    (tmp_path / "data.txt").write_bytes(text.encode())
    return str(tmp_path / "data.txt")


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line_text string")


def test_csv_infers_feature_count_from_first_line(spark, tmp_path):
    df = csv.read_labeled_csv(
        spark, write_text_file(tmp_path, "1,0.5,-2.0\r\n0, 1e1 ,.5\n")
    )
    assert_rows_equal(df, [(1.0, [0.5, -2.0]), (0.0, [10.0, 0.5])])


# These lines are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("line", "status"),
    [("1,x,3", "number"), ("0,,1", "number"), ("1,2", "width"), ("3,1,1", "label")],
)
def test_strict_csv_load_reports_malformed_line(spark, tmp_path, line, status):
    with pytest.raises(Exception, match=rf"data.txt \({status}\): {line}"):
        csv.read_labeled_csv(
            spark, write_text_file(tmp_path, f"1,2,3\n{line}\n")
        ).count()


def test_libsvm_reader_matches_spark_builtin_reader(spark, tmp_path):
    path = write_text_file(tmp_path, "# note\n1 1:0.5 3:2\n\n0\n")
    spark_rows = (
        spark.read.format("libsvm").option("numFeatures", 3).load(path).collect()
    )
    expected = [
        (row.label, (row.features.indices + 1).tolist(), row.features.values.tolist())
        for row in spark_rows
    ]
    assert_rows_equal(libsvm.read_libsvm(spark, path), expected)


# These lines are synthetic and intentionally malformed.
@pytest.mark.parametrize("line", ["1 0:0.5", "1 3:0.5 2:1", "1 4:1"])
def test_strict_libsvm_load_reports_malformed_line(spark, tmp_path, line):
    with pytest.raises(Exception, match=line):
        libsvm.read_libsvm(spark, write_text_file(tmp_path, line), n_features=3).count()


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            lambda lines_df: csv.parse_csv(lines_df, 16),
            awkward.VALID_CSV_LINES,
            awkward.INVALID_CSV_LINES,
        ),
        (libsvm.parse_libsvm, awkward.VALID_LIBSVM_LINES, awkward.INVALID_LIBSVM_LINES),
    ],
)
def test_lines_parse_identically_after_file_round_trip(
    spark, tmp_path, parse, good, bad
):
    lines_df = make_lines_df(spark, good + bad)
    assert [row.status == "ok" for row in parse(lines_df).collect()] == [True] * len(
        good
    ) + [False] * len(bad)
    write_lines(lines_df.coalesce(1).repartition(len(good + bad)), tmp_path / "files")
    round_trip_df = parse(read_lines(spark, tmp_path / "files").select("line_text"))
    assert_rows_equal(
        round_trip_df.drop("line_text"), parse(lines_df).drop("line_text"), rel=0
    )


def test_invalid_utf8_is_rejected_as_malformed_line(spark, tmp_path):
    # The first line is synthetic and intentionally malformed.
    (tmp_path / "binary").write_bytes(b"1 1:\xff\xfe\n1\n")
    lines_df = read_lines(spark, tmp_path / "binary")
    assert [
        row.status for row in libsvm.parse_libsvm(lines_df).select("status").collect()
    ] == ["bad", "ok"]
    assert [
        row.status for row in csv.parse_csv(lines_df, 0).select("status").collect()
    ] == ["number", "ok"]


def test_libsvm_round_trip_is_lossless(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = (
        rng.normal(size=(200, 4))
        * 10.0 ** rng.integers(-300, 300, (200, 4))
        * (rng.random((200, 4)) < 0.5)
    )
    libsvm.write_libsvm(labelled(spark, x, np.ones(200)), tmp_path / "out")
    expected = [
        (1.0, (np.flatnonzero(row) + 1).tolist(), row[row != 0].tolist()) for row in x
    ]
    assert_rows_equal(
        libsvm.read_libsvm(spark, tmp_path / "out"), expected, rel=0, absolute=0
    )


def test_duplicate_lines_get_unique_deterministic_sampling_keys(spark, tmp_path):
    path = write_text_file(tmp_path, "1,1\n" * 50)
    first, second = (
        {row.line_key for row in with_sampling_key(read_lines(spark, path)).collect()}
        for _ in range(2)
    )
    assert len(first) == 50 and first == second


def test_table_replace_does_not_delete_files(spark, tmp_path):
    (tmp_path / "note.txt").write_text("kept")
    Table(spark, tmp_path).replace(frame(spark, a=[1]))
    paths_before = set(tmp_path.rglob("*"))
    Table(spark, tmp_path).replace(frame(spark, a=[2]))
    assert_rows_equal(Table(spark, tmp_path).read(), [(2,)])
    assert paths_before < set(tmp_path.rglob("*"))


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    for version, value in [(0, 1), (1, 2), (1, 2)]:
        table.append(frame(spark, a=[value]), version)
    assert_rows_equal(table.read(), [(1,), (2,)])
    assert_rows_equal(table.read(before=1), [(1,)])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id")
        )
    assert_rows_equal(Table(spark, tmp_path).read(), [(0,)])


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    assert (
        Table(spark, tmp_path / "none", schema=spark.range(1).schema).read().count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "none").read()


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_MERGED_COMMITS", 2)
    table = Table(spark, tmp_path, keys=["key"])
    expected = {}
    for value, key in enumerate([1, None, 2, 1, None]):
        table.upsert(
            spark.createDataFrame([(value, key)], "value int, key int").coalesce(1)
        )
        expected[key] = value
        assert_rows_equal(table.read(), [(v, k) for k, v in expected.items()])
        assert len(table.read().inputFiles()) <= 2


def test_appends_use_tiered_compaction_and_reads_skip_superseded_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_MERGED_COMMITS", 3)
    table = Table(spark, tmp_path)
    for version in [*range(9), 8, 9, 10, 11]:
        table.append(spark.range(version, version + 1, numPartitions=1), version)
    current, previous = (
        {file.split("/")[-2] for file in table.read(version).inputFiles()}
        for version in (None, 11)
    )
    superseded = {commit_dir.split("/")[-1] for commit_dir in table.superseded()}
    assert (
        len(current) == 2
        and superseded
        == {path.name for path in tmp_path.iterdir()} - current - previous
    )
    assert_rows_equal(table.read(), list(zip(range(12))))
    assert_rows_equal(table.read(before=11), list(zip(range(11))))


def test_write_models_upserts_by_model_id(spark, tmp_path):
    schema = "model_id long, coef array<double>, intercept double"
    write_models(
        spark.createDataFrame([(1, [1.0, 2.0], 0.5), (2, [0.1 + 0.2], None)], schema),
        tmp_path,
    )
    write_models(spark.createDataFrame([(1, [3.0], None)], schema), tmp_path)
    assert_rows_equal(
        read_models(spark, tmp_path),
        [(1, [3.0], None), (2, [0.1 + 0.2], None)],
        rel=0,
        absolute=0,
    )
    with pytest.raises(ValueError, match="intercept"):
        write_models(frame(spark, model_id=[1], coef=[[1.0]]), tmp_path)
