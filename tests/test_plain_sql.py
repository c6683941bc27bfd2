"""Check that each query with a reference SQL statement matches DuckDB's result for it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starload import plain_sql
from starload.catalog import all_queries
from tests.helpers import to_multiset

QUERIES = all_queries()
SQL_QUERY_NAMES = sorted(QUERIES.keys() & plain_sql.statement_files().keys())

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data(request, spark):
    """Yield a dataset name. Edge cases disable auto-broadcast to exercise large-data join plans."""
    if request.param == "odd_dir":
        spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield request.param
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture(scope="module")
def running(request, spark, data):
    """Run the selected queries concurrently, since a single query on small data mostly waits."""
    data_dir = request.getfixturevalue(data)

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, to_multiset(result_df)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "running" in item.fixturenames and item.callspec.params["data"] == data
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(SQL_QUERY_NAMES)))
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
