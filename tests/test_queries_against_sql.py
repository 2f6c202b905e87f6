"""Tests that compare every named query with an exact result to its DuckDB reference SQL."""

import pytest

from tallygrove.catalog import named_queries
from tallygrove.operators import joins
from tests.support import (
    LARGE_DATA_CONF,
    assert_documented_schema,
    assert_matches_sql,
    settings,
)

QUERIES_WITH_SQL = {name: query for name, query in named_queries().items() if query.sql}

pytestmark = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


def test_matches_sql_and_documented_schema_on_sample_tables(spark, medium_data, query):
    result_df = query.run(spark, medium_data)
    assert_documented_schema(result_df, query.run.__name__)
    assert_matches_sql(result_df, query.sql, medium_data)


def test_matches_sql_on_edge_cases_with_salted_keys(
    spark, odd_data, monkeypatch, query
):
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 2)
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(query.run(spark, odd_data), query.sql, odd_data)


def test_matches_sql_on_empty_tables(spark, empty_data, query):
    assert_matches_sql(query.run(spark, empty_data), query.sql, empty_data)
