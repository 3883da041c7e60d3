"""Tests that each Spark query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_table, run_sql
from tillfold.catalog import PACKAGES, get_all_queries, get_package_queries


def _collect_statements() -> dict[str, str]:
    statements = {}
    for package in PACKAGES:
        if find_spec(f"tillfold.{package}.sql"):
            constants = vars(import_module(f"tillfold.{package}.sql"))
            statements |= {
                name: constants[name.upper()]
                for name in get_package_queries(package)
                if name.upper() in constants
            }
    return statements


STATEMENTS = _collect_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test's query. Small queries leave cores idle, so they run concurrently."""

    def run_query(name, data_dir):
        return get_all_queries()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(
            run_query, name, request.getfixturevalue(f"{dataset}_dir")
        )
        for name, dataset in (
            (case["name"], case.get("tables", "empty")) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(f"{tables}_dir"))
    assert_same_table(results[name, tables].result(), expected)
