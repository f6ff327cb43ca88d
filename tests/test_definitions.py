"""Check that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, get_data_dir, run_sql, write_tables
from tillhouse.cli import discover_queries
from tillhouse.definitions import list_definition_names, definition

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in list_definition_names()]


@pytest.fixture(scope="module", params=["odd_shop", "sf0.01", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "odd_shop":
        return request.getfixturevalue("odd_shop")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return get_data_dir(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently as planning dominates run time."""
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_names = dict.fromkeys(
        test.callspec.params["name"] for test in module_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(results, data_dir, name):
    expected = run_sql(data_dir, definition(name))
    assert_tables_equal(results[name].result(), expected)
