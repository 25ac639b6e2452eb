"""Product performance: top sellers, ABC classes, return rates and price elasticity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import first_report_date, sale_day, week_start
from tillwise.functions.numbers import as_double, zero_if_null, safe_divide, total
from tillwise.operators.filters import filter_not_null, filter_purchases
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.kpis import aggregate_product_sales
from tillwise.operators.ordering import (
    BAND,
    assign_range_bands,
    running_totals,
    top_per_group,
)
from tillwise.operators.periods import filter_ytd
from tillwise.operators.pricing import (
    filter_valid_edits,
    latest_edit,
    stays_listed,
    with_revenue,
)
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sources.tables import Tables
from tillwise.storage import tidy

TOP_PRODUCTS = 5

# A product gets the first class whose limit exceeds the cumulative revenue percentage before it.
CLASS_LIMITS = {"A": 80, "B": 95}
LAST_CLASS = "C"

MIN_OBSERVED_WEEKS = 8


def get_top_products(
    lines: DataFrame, products: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each store's ``top_n`` products by revenue, with their share of store revenue."""
    sales = aggregate_product_sales(
        filter_not_null(lines, "store_id"), products, ["store_id"]
    ).filter("matched")
    sales = sales.withColumn("revenue", zero_if_null("revenue"))
    store_totals = sales.groupBy("store_id").agg(
        F.sum("revenue").alias("store_revenue")
    )
    top_products = top_per_group(
        sales, ["store_id"], [F.desc("revenue"), "product_id"], top_n
    )
    return top_products.join(store_totals, "store_id").select(
        "store_id",
        "position",
        "product_id",
        as_double("revenue"),
        F.col("quantity").alias("units"),
        F.when(
            F.col("store_revenue") > 0, safe_divide("revenue", "store_revenue")
        ).alias("share"),
    )


def assign_abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, adding cumulative share and ABC class."""
    order_by = [F.desc("revenue"), "product_id"]
    sales = aggregate_product_sales(lines, products, []).filter(F.col("revenue") > 0)
    banded = assign_range_bands(sales.select("product_id", "revenue"), [], order_by)
    increments = {"position": F.lit(1), "so_far": F.col("revenue")}
    ranked = running_totals(banded, [], order_by, increments, band=F.col(BAND))
    ranked = ranked.withColumn("whole", banded.select(F.sum("revenue")).scalar())
    preceding_revenue = F.col("so_far") - F.col("revenue")
    classes = [
        F.when(preceding_revenue * 100 < F.col("whole") * limit, name)
        for name, limit in CLASS_LIMITS.items()
    ]
    return ranked.select(
        "product_id",
        as_double("revenue"),
        "position",
        safe_divide("so_far", "whole").alias("cumulative_share"),
        F.coalesce(*classes, F.lit(LAST_CLASS)).alias("abc_class"),
    )


def compute_return_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute per-product unit counts, return rate, returning store count and returned value."""
    quantity = F.col("quantity")
    counts = (
        filter_not_null(lines, "product_id")
        .groupBy("product_id")
        .agg(
            total(quantity, where=quantity > 0).alias("units_sold"),
            total(-quantity, where=quantity < 0).alias("units_returned"),
            F.count_distinct(F.when(quantity < 0, F.col("store_id"))).alias(
                "returning_stores"
            ),
        )
    )
    return with_revenue(
        counts.withColumn("quantity", F.col("units_returned")), products
    ).select(
        "product_id",
        "units_sold",
        "units_returned",
        safe_divide("units_returned", "units_sold").alias("return_rate"),
        "returning_stores",
        zero_if_null("revenue").cast("double").alias("returned_value"),
    )


def estimate_elasticities(lines: DataFrame, price_edits: DataFrame) -> DataFrame:
    """Estimate each product's elasticity by log-log regression of weekly unit share on price.

    Using the share controls for effects common to all products, such as seasonality.
    """
    weekly_units = (
        filter_purchases(filter_not_null(lines, "sale_date"))
        .groupBy("product_id", week_start(sale_day(), "Sunday").alias("week"))
        .agg(F.sum("quantity").alias("units"))
    )
    weekly_totals = weekly_units.groupBy("week").agg(F.sum("units").alias("all_units"))
    shares = lookup_join(weekly_units, weekly_totals, ["week"]).withColumn(
        "share", safe_divide("units", "all_units")
    )

    # An edit applies from the first week that starts at or after its effective time. Keeping only
    # the latest edit per week bounds each product's price history by the number of weeks.
    effective_week = week_start(
        F.date_add(first_report_date(F.col("effective_at")), 6), "Sunday"
    )
    price = F.struct(F.when(stays_listed(), F.col("unit_price")).alias("price"))
    price_changes = filter_valid_edits(price_edits).groupBy(
        "product_id", effective_week.alias("week")
    )
    price_changes = price_changes.agg(latest_edit(price).alias("edit"))
    product_window = Window.partitionBy("product_id").orderBy("week")
    return (
        union_by_name(shares, price_changes)
        .withColumn(
            "price", F.last("edit", ignorenulls=True).over(product_window)["price"]
        )
        .filter(F.col("share").isNotNull() & (F.col("price") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("week_count"),
            F.count_distinct("price").alias("price_count"),
            F.regr_slope(F.log("share"), F.log("price")).alias("elasticity"),
        )
        .filter(
            (F.col("week_count") >= MIN_OBSERVED_WEEKS) & (F.col("price_count") > 1)
        )
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each store's top five products by year-to-date revenue, with their revenue share."""
    tables = Tables(spark, data_dir)
    return get_top_products(filter_ytd(tables.lines, report_date), tables.products)


@tidy
def product_abc_classes(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Classify products by year-to-date revenue using ABC (Pareto) analysis.

    Class A accounts for the first 80% of the chain's revenue, B the next 15% and C the rest.
    """
    tables = Tables(spark, data_dir)
    return assign_abc_classes(filter_ytd(tables.lines, report_date), tables.products)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate, exposing returns that net revenue hides.

    Many ``returning_stores`` suggest a product issue; a single one suggests a store issue.
    """
    tables = Tables(spark, data_dir)
    return compute_return_rates(tables.lines, tables.products)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity: -2 means a 1% price increase cuts units sold by 2%.

    Requires at least eight weeks with sales at a known price and two distinct prices per product.
    """
    tables = Tables(spark, data_dir)
    return estimate_elasticities(tables.lines, tables.read("price_edits"))
