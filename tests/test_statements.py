"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadlake.catalog import discover_queries
from leadlake.statements import has_statement, render_statement
from tests.support import (
    JSON_COLUMNS,
    assert_same_rows,
    data_dir,
    plans_for_large_tables,
    run_sql,
    write_tables,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(filter(has_statement, QUERIES))

# These queries serialize nested values as JSON strings, which are compared after parsing.
JSON_OUTPUT_QUERIES = (
    "extract_submissions",
    "extract_questions",
    "daily_slice",
    "stream_bronze_ingest",
)


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Run the queries for the class's selected tests concurrently and yield futures by name.

    Running these small queries one at a time would leave cores idle.
    """
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def assert_query_matches_sql(name, folder, results):
    expected = run_sql(render_statement(name), folder)
    assert expected.num_rows > 0
    assert_same_rows(
        results[name].result(),
        expected,
        JSON_COLUMNS if name in JSON_OUTPUT_QUERIES else (),
    )


class TestOnTheSharedData:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder():
        return data_dir("sf0.01")

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, name, folder, results):
        assert_query_matches_sql(name, folder, results)


class TestOnOddRowsWithThePlansForLargeTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(spark, odd_dir):
        with plans_for_large_tables(spark):
            yield odd_dir

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, name, folder, results):
        assert_query_matches_sql(name, folder, results)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", sorted(QUERIES))
    def test_query(self, name, folder, results):
        if name in QUERIES_WITH_SQL:
            assert_same_rows(
                results[name].result(), run_sql(render_statement(name), folder)
            )
        else:
            assert results[name].result().num_rows == 0
