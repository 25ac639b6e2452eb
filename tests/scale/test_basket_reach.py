"""Test that pairs that cannot reach minimum support are pruned before the bulk basket join."""

from __future__ import annotations

from tests.support import rows
from tillwise.operators.itemsets import _prune_candidates


def test_keeps_pair_only_if_both_items_can_cover_support_shortfall(spark):
    candidates_df = spark.sql("VALUES (1, 2, 3), (1, 3, 3), (1, 4, 4), (4, 5, 5)").toDF(
        "a", "b", "baskets"
    )
    bulk_counts_df = spark.sql("VALUES (1, 4), (2, 2), (3, 1)")
    result_df = _prune_candidates(
        candidates_df, bulk_counts_df, ["a", "b"], min_baskets=5
    )
    assert rows(result_df, "a", "b", "baskets") == [(1, 2, 3), (4, 5, 5)]
