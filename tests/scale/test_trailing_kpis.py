"""Test that rolling KPIs minimise shuffles and split a skewed store across partitions."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import functions as F

from tests.samples import at, line
from tests.scale.support import sales
from tests.support import assert_matches_sql, write_tables
from tillwise import catalog
from tillwise.operators import joins
from tillwise.plans.trends.periods import rolling_store_kpis, compute_rolling_kpis


def test_revenue_and_distinct_products_share_one_shuffle_of_priced_lines(spark, capsys):
    products_df = spark.sql("SELECT 'P1' AS product_id, 2.50 AS unit_price")
    compute_rolling_kpis(sales(spark, 100), products_df).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange hashpartitioning.*store_id.*product_id", plan)
    assert plan.count("Exchange hashpartitioning(store_id") == 3


def test_partition_count_scales_with_rows_and_skewed_store_is_split(spark, monkeypatch):
    monkeypatch.setattr(joins, "GATHERED_ROWS_PER_TASK", 5000)
    skewed_store_id = F.expr("if(sales_code % 3 = 0, -1, sales_code % 1000)")
    lines_df = sales(spark, 100_000).withColumn("store_id", skewed_store_id)
    partitioned_df = joins.repartition_skewed(
        lines_df, ["store_id"], "product_id", like=lines_df
    )
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and len(partition_sizes) > 16
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_splitting_skewed_store_preserves_results_on_edge_cases(
    many_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "KEY_SAMPLE", 1.0)
    # Consecutive dates are 27, 28, 1 and 29 days apart.
    days = ("2023-12-20", "2024-01-16", "2024-02-13 23:59", "2024-02-14", "2024-03-14")
    lines = [
        line(None, day, store_id, product_id, quantity)
        for i, day in enumerate(days)
        for store_id in ("S", "", None)
        for product_id in ("P", "Q", "", None, f"X{i}", f"Y{i % 2}")
        for quantity in (2**62, 2**62, -1, None)
    ]
    lines += [line(1, days[0], "T", None, None), (1, None, "S", "P", 1, at(days[0]))]
    products = [("P", "Coat", Decimal(3))] * 2 + [
        ("Q", "Hat", None),
        (None, "Belt", Decimal(7)),
    ]
    data_dir = write_tables(tmp_path, till_lines=lines, products=products)
    result_df = rolling_store_kpis(many_tasks, data_dir)
    assert_matches_sql(
        result_df, catalog.get_sql_definition(rolling_store_kpis), data_dir
    )
