"""Test the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import get_fixture_dir, rows, spark_settings
from tillwise.operators.kpis import store_revenue
from tillwise.operators.pricing import price_lines, with_revenue
from tillwise.operators.timelines import as_of_join
from tillwise.plans.estimates.samples import audit_sample
from tillwise.plans.merchandise.products import top_products_per_store
from tillwise.plans.report.messages import board_message, manager_messages
from tillwise.plans.report.one_store import store_sales_detail
from tillwise.plans.report.scorecard import store_scorecard, whole_day_scorecard
from tillwise.plans.trends.periods import kpi_history
from tillwise.sources.tables import Tables


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df: DataFrame) -> str:
        df.collect()
        with spark_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize(
    "job", [store_scorecard, whole_day_scorecard, manager_messages, board_message]
)
def test_report_pushes_down_year_filter_and_avoids_python_udfs(spark, final_plan, job):
    plan = final_plan(job(spark, get_fixture_dir("sf0.001")))
    scans = [node for node in plan.splitlines() if "till_lines" in node]
    assert 1 <= len(scans) <= 2
    for scan in scans:
        assert (
            "GreaterThanOrEqual(sale_date,2024-01-01" in scan
            and "received_at" not in scan
        )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("job", [top_products_per_store, audit_sample])
def test_top_n_per_store_is_applied_before_shuffle(spark, final_plan, job):
    plan = final_plan(job(spark, get_fixture_dir("sf0.001")))
    assert re.search("WindowGroupLimit.*Partial", plan) and "ReusedExchange" in plan


@pytest.fixture
def bestseller(spark):
    """Yield skewed lines (a third on one product) and prices, with auto-broadcast and AQE off."""
    lines = spark.range(200_000, numPartitions=8).selectExpr(
        "id % 50 AS store_id",
        "if(id % 3 = 0, 0, id % 5000) AS product_id",
        "hash(id) AS quantity",
        "CAST(DATE '2024-03-01' + INT(id % 200) AS TIMESTAMP_NTZ) AS sale_date",
    )
    products = spark.range(10_000).selectExpr(
        "id % 5000 AS product_id", "id AS unit_price"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with spark_settings(spark, shuffle_join_conf):
        yield lines, products


def at_the_price_then(lines: DataFrame, products: DataFrame) -> DataFrame:
    price_changes = products.selectExpr("*", "TIMESTAMP_NTZ '2024-02-01' AS sale_date")
    price_changes = price_changes.filter("unit_price < 5000")
    return as_of_join(lines, price_changes, "product_id", "sale_date", "unit_price")


@pytest.mark.parametrize("join", [price_lines, with_revenue, at_the_price_then])
def test_hot_key_is_split_across_partitions_without_aqe(bestseller, join):
    counts_df = join(*bestseller).groupBy(F.spark_partition_id()).count()
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == (400_000 if join is price_lines else 200_000)
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_splitting_hot_key_preserves_revenue(bestseller):
    lines, products = bestseller
    by_store = lines.join(products, "product_id").groupBy("store_id")
    expected = by_store.agg(F.sum(F.col("quantity") * F.col("unit_price")))
    assert rows(store_revenue(lines, products)) == rows(expected)


def test_backfill_scans_sales_at_most_twice(spark, final_plan):
    tables = Tables(spark, get_fixture_dir("sf0.001"))
    assert (
        final_plan(kpi_history(tables.lines, tables.products)).count("till_lines") <= 2
    )


def test_store_filter_is_pushed_down_to_scan(spark, final_plan):
    plan = final_plan(
        store_sales_detail(spark, get_fixture_dir("sf0.001"), store_id="S000001")
    )
    (scan,) = [node for node in plan.splitlines() if "till_lines" in node]
    assert "EqualTo(store_id,S000001)" in scan
