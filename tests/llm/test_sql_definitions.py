"""Test the queries that can be expressed in SQL against their SQL definitions."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, get_fixture_dir
from tillwise.catalog import get_sql_definition
from tillwise.llm import queries


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_components]
)
def test_query_matches_sql_definition(spark, query):
    data_dir = get_fixture_dir("sf0.01")
    assert_matches_sql(query(spark, data_dir), get_sql_definition(query), data_dir)
