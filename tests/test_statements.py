"""Verify that each query with a SQL statement returns the same results as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import hourbook
from hourbook.catalog import PACKAGES, find_queries
from hourbook.statements import build_statement
from tests.support import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if build_statement(query)
}


def compare(spark, folder: str, name: str) -> int:
    result_df = QUERIES_WITH_SQL[name](spark, folder)
    row_count = assert_matches_sql(
        result_df, folder, build_statement(QUERIES_WITH_SQL[name])
    )
    plan = get_physical_plan(result_df)
    assert not any(
        slow_op in plan
        for slow_op in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
    )
    return row_count


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {}
        for item in request.session.items:
            if item.function is test_query_matches_its_statement:
                tables, name = (item.callspec.params[key] for key in ("tables", "name"))
                folder = request.getfixturevalue(f"{tables}_folder")
                futures[tables, name] = pool.submit(compare, spark, folder, name)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_its_statement(comparisons, tables, name):
    assert comparisons[tables, name].result() > 0


def test_every_sql_file_has_matching_query():
    package_root = Path(hourbook.__file__).parent
    sql_files = (
        file
        for package in PACKAGES
        for file in package_root.glob(f"{package}/sql/*.sql")
    )
    assert sorted(file.stem for file in sql_files) == sorted(QUERIES_WITH_SQL)
