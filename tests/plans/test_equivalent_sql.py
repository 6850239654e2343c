"""Check that every query with equivalent SQL exactly matches DuckDB's result for that SQL."""

import pytest

from tests.support.results import assert_tables_equal
from tests.support.sessions import (
    LARGE_INPUT_SETTINGS,
    create_session_with_settings,
    started_ahead,
)
from tests.support.tables import run_sql
from tidewheel.plans.catalog import get_all_queries, get_equivalent_sql

QUERIES = get_all_queries()
SQL = {
    name: sql for name, query in QUERIES.items() if (sql := get_equivalent_sql(query))
}
SETTINGS = {"sample": {}, "odd": LARGE_INPUT_SETTINGS, "empty": {}}


@pytest.fixture(scope="module")
def folders(sample_tables, odd_tables, empty_tables):
    return {"sample": sample_tables, "odd": odd_tables, "empty": empty_tables}


@pytest.fixture(scope="module")
def query_results(request, spark, folders):
    def run_query(name, tables):
        return QUERIES[name](
            create_session_with_settings(spark, SETTINGS[tables]), folders[tables]
        ).toArrow()

    with started_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_equivalent_sql(request, query_results, folders, tables, name):
    actual = query_results[request.node.nodeid].result()
    assert_tables_equal(actual, run_sql(SQL[name], folders[tables]))
    assert len(actual) > 0 or tables == "empty"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_sql_returns_no_rows_for_empty_input(
    request, query_results, tables, name
):
    assert len(query_results[request.node.nodeid].result()) == 0
