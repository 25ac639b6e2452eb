"""Test that the backfill minimises shuffles of the sales data."""

from __future__ import annotations

import re

from tests.scale.support import sales
from tillwise.plans.trends.periods import kpi_history


def test_daily_and_first_occurrences_of_sales_code_share_one_shuffle(spark, capsys):
    products_df = spark.sql("SELECT 'P1' AS product_id, 2.50 AS unit_price")
    kpi_history(sales(spark, 100), products_df).explain()
    plan = capsys.readouterr().out
    assert len(re.findall("Exchange hashpartitioning.*sales_code", plan)) == 1
