"""Tests that each built-in query with a SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyward.cli import ready_made_queries
from tests.support import STATEMENTS, assert_matches_statement

QUERIES = {
    name: query for name, query in ready_made_queries().items() if name in STATEMENTS
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, odd_dir, usual_dir, name):
    def check_query(data_dir):
        assert_matches_statement(QUERIES[name](spark, data_dir), name, data_dir)

    with ThreadPoolExecutor() as pool:
        edge_case_future = pool.submit(check_query, odd_dir)
        check_query(usual_dir)
        edge_case_future.result()
