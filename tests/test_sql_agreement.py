"""Check that each query with a reference SQL statement returns the same columns and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stopflow.registry import QUERIES
from tests.comparing import STATEMENTS, assert_matches_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a (columns, rows) future per selected query. Queries run concurrently to save time."""

    def run_query(name: str) -> tuple[list, list]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.callspec.id: pool.submit(run_query, item.callspec.id)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    columns, rows = results[name].result()
    assert rows
    assert_matches_sql(columns, rows, STATEMENTS[name], data_dir)
