"""Estimates from mergeable sketches whose size does not depend on the number of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start, sale_day
from tillwise.operators.filters import filter_not_null, filter_purchases
from tillwise.operators.kpis import compute_tickets
from tillwise.operators.periods import grain_columns
from tillwise.sinks.tables import SavedTable
from tillwise.sources.schemas import SALE_KEY
from tillwise.sources.tables import Tables

# HyperLogLog sketches of 2^13 buckets: about 4 KB, with a standard error of about 1.1%.
_HLL_BITS = 13

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of sales divided by this value.
_QUANTILE_ACCURACY = 2_000

# A bestseller appears on at least 0.5% of a month's lines. A sketch of this size overcounts by
# less than 0.025% of the lines, so a 0.45% threshold on the estimate has no false negatives.
_MAX_TRACKED_PRODUCTS = 10_000
_MIN_BESTSELLER_SHARE = 0.0045
# At most this many products can each account for 0.4% of the lines.
_MAX_BESTSELLERS = 250


def _with_month(lines: DataFrame) -> DataFrame:
    return filter_not_null(lines, "sale_date").withColumn(
        "sale_month", month_start(sale_day())
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch, hashing first because it takes one column and ignores empty strings."""
    digest = F.when(F.col(columns[-1]).isNotNull(), F.xxhash64(*columns))
    return F.hll_sketch_agg(digest, _HLL_BITS)


def _distinct_estimate(sketch_column: str) -> Column:
    """Return an aggregate that estimates the distinct count across a group's sketches.

    A sketch's estimate depends on insertion order. Merging the sketch with itself removes that
    dependency, so the same values always give the same estimate.
    """
    merged = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """Compute the exact line count and HLL sketches of products and sales per store and month."""
    return (
        _with_month(filter_not_null(lines, "store_id"))
        .groupBy("store_id", F.col("sale_month").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            _distinct_sketch("product_id").alias("products"),
            _distinct_sketch(*SALE_KEY).alias("sales"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per store and year, and chain-wide per month and per year."""
    grains = [["store_id", "year"], ["year", "month"], ["year"]]
    return (
        summaries.withColumn("year", F.trunc("month", "year"))
        .groupingSets(grains, "store_id", "year", "month")
        .agg(
            F.sum("line_count").alias("line_count"),
            _distinct_estimate("products").alias("approx_products"),
            _distinct_estimate("sales").alias("approx_sales"),
        )
        .select(*grain_columns(), "line_count", "approx_products", "approx_sales")
    )


def monthly_ticket_quantiles(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the exact sale count and approximate ticket quantiles per month."""
    ticket = F.col("ticket").cast("double")
    probabilities = list(TICKET_QUANTILES.values())
    monthly_stats = (
        compute_tickets(_with_month(lines), products, ["sale_month"])
        .groupBy("sale_month")
        .agg(
            F.count("*").alias("sale_count"),
            F.percentile_approx(ticket, probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantiles = [
        F.get("quantiles", i).alias(name) for i, name in enumerate(TICKET_QUANTILES)
    ]
    return monthly_stats.select("sale_month", "sale_count", *quantiles)


def monthly_bestsellers(lines: DataFrame) -> DataFrame:
    """Return the products that appear on roughly 0.5% or more of a month's purchase lines."""
    top_products = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(_MAX_BESTSELLERS),
        F.lit(_MAX_TRACKED_PRODUCTS),
    )
    return (
        filter_purchases(_with_month(lines))
        .groupBy("sale_month")
        .agg(top_products.alias("leaders"), F.count("*").alias("month_lines"))
        .select("sale_month", F.inline("leaders"), "month_lines")
        .withColumnsRenamed({"item": "product_id", "count": "approx_lines"})
        .filter(F.col("approx_lines") >= _MIN_BESTSELLER_SHARE * F.col("month_lines"))
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct products and sales by store and year, and for the whole chain.

    All estimates come from small sketches saved per store and month. Distinct counts are not
    additive, but sketches are mergeable, so other periods can be queried without rescanning sales.
    """
    summaries = monthly_summaries(Tables(spark, data_dir).lines)
    saved = SavedTable.under(spark, output_dir, "monthly_sketches").save(summaries)
    return roll_up_summaries(saved)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the chain-wide p50, p90 and p99 ticket size for each month.

    The quantiles show whether the average-ticket target is realistic for a typical sale.
    """
    tables = Tables(spark, data_dir)
    return monthly_ticket_quantiles(tables.lines, tables.products)


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy hitters: products that appear on at least 0.5% of its lines.

    There are no false negatives. The error in ``approx_lines`` is under 0.1% of the month's lines.
    """
    return monthly_bestsellers(Tables(spark, data_dir).lines)
