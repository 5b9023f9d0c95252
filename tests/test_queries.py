"""Compare each query against its reference SQL, where defined, on the sample and edge-case datasets."""

from __future__ import annotations

import sys

import pytest

from curbflow.catalog import discover_queries
from tests.comparing import assert_matches_sql
from tests.concurrently import submit_selected_cases

QUERIES = discover_queries()
SQL = {
    name: vars(sys.modules[query.__module__]).get(f"{name.upper()}_SQL")
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    data_dirs = {"sample": str(data_root / "sf0.001"), "awkward": awkward_dir}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]), SQL[name], data_dirs[data]
        )

    yield from submit_selected_cases(request, compare)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name, sql in SQL.items() if sql])
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()
