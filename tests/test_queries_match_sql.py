"""Tests that every query with reference SQL returns the same rows and types as that SQL run in DuckDB."""

from __future__ import annotations

from importlib import import_module, util

import pytest

from tests.comparing import assert_matches_sql
from wardcast.plans.catalogue import discover_queries

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return util.find_spec(module) and getattr(
        import_module(module), f"{name.upper()}_SQL", None
    )


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "uniform_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )
