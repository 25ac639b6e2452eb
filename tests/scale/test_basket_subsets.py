"""Test that an itemset prefix is generated only if its basket has enough items to complete it."""

from __future__ import annotations

from tests.support import rows
from tillwise.operators.itemsets import _extend_with_later_item


def test_skips_prefixes_with_too_few_remaining_items(spark):
    baskets_df = spark.sql(
        "SELECT * FROM VALUES (array(1, 2, 3, 4)), (array(5)) AS baskets(items)"
    )
    prefixes_df = _extend_with_later_item(baskets_df, "first", to_follow=2)
    assert rows(prefixes_df, "first", "items") == [(1, [2, 3, 4]), (2, [3, 4])]
