"""Store rankings and revenue summaries for the board.

Every listed store that sold a listed product in a period is ranked in it, with or without a
manager. Stores without sales are excluded, so they are never reported as the worst.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import quotient_sort_keys, safe_divide
from tillwise.operators.kpis import kpis_by_period, revenue_by_period
from tillwise.operators.ordering import with_position
from tillwise.operators.rankings import best_store, with_store_name, worst_store
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sources.tables import Tables
from tillwise.storage import tidy


def listed_revenue(tables: Tables, report_date: date) -> DataFrame:
    """Return the revenue and name of each store eligible for ranking, by period."""
    revenue = revenue_by_period(tables.lines, tables.products, report_date)
    return with_store_name(revenue, tables.stores)


def summarize_revenue(store_revenue: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the ``best`` and ``worst`` store, store count and total revenue per period."""
    return store_revenue.groupBy(*scope, "period").agg(
        best_store().alias("best"),
        worst_store().alias("worst"),
        F.count("*").alias("store_count"),
        F.sum("revenue").alias("total_revenue"),
    )


def rank_on_each_kpi(kpis: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each listed store's ``value`` and ``position`` for every period and KPI."""
    fractions = {
        "revenue": (F.col("revenue"), F.lit(1)),
        "distinct_products": (F.col("distinct_products"), F.lit(1)),
        "avg_ticket": (F.col("revenue"), F.col("distinct_sales")),
    }
    kpi_structs = [
        F.struct(
            F.lit(kpi).alias("kpi"), amount.alias("amount"), divisor.alias("divisor")
        )
        for kpi, (amount, divisor) in fractions.items()
    ]
    kpi_values = with_store_name(kpis, stores).select(
        "period", "store_id", "store_name", F.inline(F.array(*kpi_structs))
    )
    exact_sort_key = F.struct(*quotient_sort_keys(F.col("amount"), F.col("divisor")))
    kpi_values = kpi_values.withColumns(
        {"value": safe_divide("amount", "divisor"), "exact": exact_sort_key}
    )
    ranked = with_position(kpi_values, ["period", "kpi"], [F.desc("exact"), "store_id"])
    return ranked.select("period", "kpi", "store_id", "store_name", "value", "position")


def board_summary(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Summarize the best store, the worst store and the chain's total revenue for the board.

    Returns one daily and one year-to-date row. A period with no ranked stores is omitted.
    """
    summary = summarize_revenue(listed_revenue(Tables(spark, data_dir), report_date))
    best_worst_columns = [
        column
        for prefix in ("best", "worst")
        for column in (
            F.col(f"{prefix}.store_id").alias(f"{prefix}_store_id"),
            F.col(f"{prefix}.store_name").alias(f"{prefix}_store_name"),
            F.col(f"{prefix}.revenue").cast("double").alias(f"{prefix}_revenue"),
        )
    ]
    return summary.select(
        "period",
        *best_worst_columns,
        "store_count",
        F.col("total_revenue").cast("double"),
    )


@tidy
def kpi_rankings(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Rank stores by daily and year-to-date revenue, distinct products and average ticket.

    The non-revenue KPIs let small stores compete. Average tickets are compared as exact
    fractions, so equal values tie. Ties are broken by store id.
    """
    tables = Tables(spark, data_dir)
    kpis = kpis_by_period(tables.lines, tables.products, report_date)
    return rank_on_each_kpi(kpis, tables.stores)
