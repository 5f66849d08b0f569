"""Tests that each built-in query with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from jobmill.queries.catalogue import get_all_queries, get_reference_sql
from tests.comparison import assert_same_rows, run_sql

WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("query", WITH_SQL.values(), ids=WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(get_reference_sql(query), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
