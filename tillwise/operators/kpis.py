"""Aggregations for the three KPIs: revenue, product diversity and average ticket.

Revenue requires a match in the price list, but the two counts do not: an unmatched product adds
no revenue but still counts toward distinct products and sales. Counts are exact. They shuffle on
the counted column as well as the grouping keys, so a very large store is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import average_ticket, total
from tillwise.operators.filters import filter_not_null
from tillwise.operators.periods import store_lines_by_day, store_lines_by_period
from tillwise.operators.pricing import with_revenue
from tillwise.settings import KPIS, PERIODS
from tillwise.sources.schemas import SALE_KEY

STORE_DAY = ("store_id", "sale_day")


def store_revenue(
    lines: DataFrame, products: DataFrame, by: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Sum ``revenue`` for each group with a price list match, even if the price is null."""
    matched = with_revenue(lines, products, how="inner")
    return matched.groupBy(*by).agg(total("revenue").alias("revenue"))


def daily_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``revenue`` for each store and calendar ``sale_day`` with a price list match."""
    return store_revenue(store_lines_by_day(lines), products, STORE_DAY)


def compute_tickets(
    lines: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum revenue per group and sale as ``ticket``, which is 0 if no product matches."""
    priced = with_revenue(filter_not_null(lines, *SALE_KEY), products)
    return priced.groupBy(*by, *SALE_KEY).agg(total("revenue").alias("ticket"))


def count_distinct_products(
    lines: DataFrame, by: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Count distinct product ids per group as ``distinct_products``."""
    return lines.groupBy(*by).agg(
        F.count_distinct("product_id").alias("distinct_products")
    )


def sale_count(lines: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Count distinct sale codes per group as ``distinct_sales``."""
    return lines.groupBy(*by).agg(
        F.count_distinct("sales_code").alias("distinct_sales")
    )


def count_first_occurrences(
    lines: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Count, per store and day, the values of ``column`` seen for the first time that year."""
    first_seen = lines.groupBy("store_id", F.year("sale_day"), column).agg(
        F.min("sale_day").alias("sale_day")
    )
    return first_seen.groupBy(*STORE_DAY).agg(F.count(column).alias(output_col))


def revenue_with_sale_counts(
    revenue: DataFrame, sale_counts: DataFrame, by: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Join each group's sale count to its revenue and derive ``avg_ticket``."""
    avg_ticket = average_ticket("revenue", "distinct_sales")
    return revenue.join(sale_counts, list(by)).withColumn("avg_ticket", avg_ticket)


def aggregate_product_sales(
    lines: DataFrame, products: DataFrame, by: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute net ``quantity``, ``revenue`` and ``matched`` per group and product.

    Lines are pre-aggregated before the price join, so a hot key has only one row per group.
    """
    quantities = lines.groupBy(*by, "product_id").agg(
        total("quantity").alias("quantity")
    )
    return with_revenue(quantities, products, scope, summed=True)


def kpis_by(
    lines: DataFrame, products: DataFrame, by: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the three KPIs and sale count per group, and flag whether any line ``matched``."""
    revenue = (
        aggregate_product_sales(lines, products, by, scope)
        .groupBy(*by)
        .agg(
            total("revenue").alias("revenue"),
            F.count("product_id").alias("distinct_products"),
            F.bool_or("matched").alias("matched"),
        )
    )
    return revenue_with_sale_counts(revenue, sale_count(lines, by), by)


def kpis_by_period(
    lines: DataFrame, products: DataFrame, report_date: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the KPIs for each ``period`` and store with a price list match."""
    period_lines = store_lines_by_period(lines, report_date)
    kpis = kpis_by(period_lines, products, [*scope, "period", "store_id"], scope)
    return kpis.filter("matched").drop("matched")


def revenue_by_period(
    lines: DataFrame, products: DataFrame, report_date: date
) -> DataFrame:
    """Compute only the revenue of ``kpis_by_period``, avoiding the two distinct counts."""
    period_lines = store_lines_by_period(lines, report_date)
    return store_revenue(period_lines, products, ["period", "store_id"])


def pivot_kpis(
    kpis: DataFrame, scope: Sequence[str] = (), keep_idle_ytd: bool = False
) -> DataFrame:
    """Pivot to one row per store (``revenue_daily``, ... ``avg_ticket_ytd``), money as doubles.

    Stores without daily KPIs are dropped unless ``keep_idle_ytd`` is set.
    """
    kpis = kpis.withColumn("revenue", F.col("revenue").cast("double"))
    pivoted = kpis.groupBy(*scope, "store_id").agg(
        *(
            F.max(F.when(F.col("period") == period, F.col(kpi))).alias(
                f"{kpi}_{period}"
            )
            for period in PERIODS
            for kpi in KPIS
        )
    )
    return pivoted if keep_idle_ytd else filter_not_null(pivoted, "revenue_daily")
