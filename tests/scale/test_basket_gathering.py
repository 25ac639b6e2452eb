"""Test that baskets are aggregated directly from sales lines."""

from __future__ import annotations

from tests.support import rows
from tillwise.operators import itemsets
from tillwise.storage import materialize


def test_ordinary_baskets_are_not_materialized_at_item_level(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    monkeypatch.setattr(itemsets, "materialize", materialize_spy)
    lines_df = spark.range(40).selectExpr("id div 4 AS sale", "id % 3 AS product")
    baskets = itemsets.Baskets.of(lines_df, ["sale"], "product")
    assert rows(baskets.ordinary) == [([0, 1, 2],)] * 10
    assert max(df.count() for df in materialized_dfs) == 10
