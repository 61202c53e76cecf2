"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Intermediate tables published by a query are written to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module reimplements the matching module's queries in DuckDB SQL as an independent check.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = "loading preparation fits sharded sites wide models evaluation mixtures backfills".split()


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
