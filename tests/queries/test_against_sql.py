"""Test that every query with a SQL equivalent matches DuckDB's rows, column names and types."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from shardfit import plans
from tests.support.compare import assert_rows_equal

# These queries sum many terms that largely cancel, so they need an absolute rather than a relative tolerance.
ABSOLUTE_TOLERANCES = {
    "logistic_gradient": 1e-8,
    "logistic_hessian": 1e-8,
    "mixture_em_step": 1e-9,
}


def find_queries_with_sql():
    for name, query in plans.all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_sql(spark, data, query, sql):
    actual = query(spark, data.path).toArrow()
    expected = data.table(sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(
        actual, expected, absolute=ABSOLUTE_TOLERANCES.get(query.__name__, 1e-12)
    )
