"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shardfit.operators.blocks import CachedBlocks
from tests.support import awkward
from tests.support.folders import DataFolder

# Reduced size limits, so that a few hundred rows exercise the code paths for very large tables.
SMALL_LIMITS = {
    "shardfit.operators.blocks.BLOCK_BYTES": 4096,
    "shardfit.operators.blocks.MAX_FETCHED_CELLS": 2000,
    "shardfit.operators.blocks.SLICE_CELLS": 64,
    "shardfit.operators.copies.COPIES_PER_RUN": 8,
    "shardfit.operators.em.SKETCH_BINS": 128,
    "shardfit.operators.em.SKETCH_FAN_IN": 2,
    "shardfit.operators.grouped.TASK_CELLS": 1600,
    "shardfit.operators.groups.MAX_GROUPS_IN_PLACE": 2,
    "shardfit.operators.joins.HOT_KEY_ROWS": 40,
    "shardfit.operators.joins.MAX_BROADCAST_BYTES": 700,
    "shardfit.operators.metrics.TASKS_PER_SKETCH": 2,
    "shardfit.operators.mixture_fits.TASK_VALUES": 100,
    "shardfit.operators.ranges.ROWS_PER_RANGE": 8,
    "shardfit.operators.sharding.TIED_ROWS_PER_TASK": 32,
    "shardfit.operators.sparse.TASK_ENTRIES": 50,
    "shardfit.sources.tables.MAX_MERGED_COMMITS": 2,
}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.01,awkward,unusable",
        help="folders to run the queries on: awkward, unusable, empty, or any folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "folder", metafunc.config.getoption("data").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def small_limits(monkeypatch):
    for name, value in SMALL_LIMITS.items():
        monkeypatch.setattr(name, value)


@pytest.fixture
def weights_in_a_table(monkeypatch):
    """Treat every sparse model as too wide to broadcast, and split its weights into several slices."""
    monkeypatch.setattr("shardfit.operators.sparse.MAX_WEIGHTS", 1)
    monkeypatch.setattr("shardfit.operators.sparse.TASK_ENTRIES", 1)
    monkeypatch.setattr("shardfit.operators.sparse_joined.SLICE_CELLS", 200)


@pytest.fixture(scope="session")
def folder(request, tmp_path_factory):
    builders = {
        "awkward": awkward.tables,
        "unusable": awkward.unusable_tables,
        "empty": dict,
    }
    if request.param not in builders:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"set TEST_DATA_DIR to the folder that holds {request.param}",
                pytrace=False,
            )
        return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    return DataFolder.write(
        tmp_path_factory.mktemp(request.param), builders[request.param]()
    )


@pytest.fixture
def data(folder, request):
    if folder.name.startswith("awkward"):
        request.getfixturevalue("small_limits")
    return folder


@pytest.fixture
def fetched(spark, monkeypatch):
    """Return a list that records every Arrow table collected to the driver by ``toArrow``."""
    df_class = type(spark.range(0))
    tables, original_to_arrow = [], df_class.toArrow

    def spy_to_arrow(self):
        tables.append(original_to_arrow(self))
        return tables[-1]

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    return tables


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records each ``CachedBlocks.total`` call, i.e. each pass over the cached blocks."""
    calls, original_total = [], CachedBlocks.total

    def spy_total(self, *args):
        calls.append(args)
        return original_total(self, *args)

    monkeypatch.setattr(CachedBlocks, "total", spy_total)
    return calls
