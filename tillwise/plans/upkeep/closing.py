"""Year-end close: turn raw sales into final figures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import average_ticket, total
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import aggregate_product_sales, sale_count
from tillwise.operators.periods import filter_days
from tillwise.plans.intake.feed import ACCEPTED, parse_feed
from tillwise.plans.upkeep.sales import apply_corrections, ignored_corrections
from tillwise.session import bounded_tasks, run_concurrently
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sinks.tables import SavedTable
from tillwise.sources.schemas import LINE_COLUMNS, SALE_KEY
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, resolve_output_folder, tidy


def without_copies(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and count ``dropped`` duplicates. Lines with no sales code are all kept."""
    # Co-locating a sale's lines greatly improves compression.
    partitioned = filter_not_null(lines, "sales_code").repartition(
        *SALE_KEY, "sale_date"
    )
    grouped = partitioned.groupBy(*LINE_COLUMNS)
    duplicate_count = F.count("*") - 1
    deduplicated = grouped.agg(
        F.min("received_at").alias("received_at"), duplicate_count.alias("dropped")
    )
    return union_by_name(deduplicated, lines.filter(F.isnull("sales_code")))


def build_revenue_bridge(
    opening_lines: DataFrame,
    feed_lines: DataFrame,
    duplicates: DataFrame,
    closed_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Reconcile each store's opening revenue to its closing KPIs by feed, duplicates and corrections."""
    steps = {
        "opening_revenue": opening_lines,
        "feed_change": feed_lines,
        "copies_change": duplicates.withColumn(
            "quantity", -F.col("dropped") * F.col("quantity")
        ),
        "closing_revenue": closed_lines,
    }
    lines = union_by_name(
        *(df.withColumn("step", F.lit(name)) for name, df in steps.items())
    )
    product_sales = aggregate_product_sales(
        filter_not_null(lines, "store_id"), products, ["store_id", "step"]
    )
    opening, feed_delta, dedup_delta, closing = (
        total("revenue", where=F.col("step") == name) for name in steps
    )
    amounts = {
        "opening_revenue": opening,
        "feed_change": feed_delta,
        "copies_change": dedup_delta,
        "corrections_change": closing - opening - feed_delta - dedup_delta,
        "closing_revenue": closing,
    }
    is_closed = F.col("step") == "closing_revenue"
    return (
        union_by_name(
            product_sales, sale_count(filter_not_null(closed_lines, "store_id"))
        )
        .groupBy("store_id")
        .agg(
            *(amount.cast("double").alias(name) for name, amount in amounts.items()),
            F.count(F.when(is_closed, F.col("product_id"))).alias("distinct_products"),
            average_ticket(closing, F.max("distinct_sales")).alias("avg_ticket"),
        )
    )


@tidy
def year_end_close(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_REPORT_DATE.year,
    output_dir: str | None = None,
) -> DataFrame:
    """Close a year: add the till feed, deduplicate, apply corrections and publish final KPIs.

    Returns each store's KPIs with the revenue change from each step. Also saves the closed lines
    and all excluded records with their reasons. Only this year's partition of each table is
    overwritten, and the KPIs are written last.
    """
    tables, output_dir = Tables(spark, data_dir), resolve_output_folder(
        spark, output_dir
    )

    def save(name: str, df: DataFrame) -> DataFrame:
        return (
            SavedTable.under(spark, output_dir, name)
            .part("year", year)
            .save(df)
            .drop("year")
        )

    def filter_year(lines: DataFrame) -> DataFrame:
        return filter_days(lines, date(year, 1, 1), date(year, 12, 31))

    def widen_quantity(lines: DataFrame) -> DataFrame:
        # A till may send any 64-bit quantity. Decimals sum without overflow, but are slow as keys.
        return lines.withColumn(
            "quantity", F.col("quantity") + F.lit(0).cast("decimal(1,0)")
        )

    feed = materialize(parse_feed(tables.read("till_feed")))
    is_accepted = F.col("status") == ACCEPTED
    corrections = tables.read("sale_corrections")
    opening_lines = filter_year(tables.received_lines)
    feed_lines = filter_year(feed.filter(is_accepted).select(*opening_lines.columns))
    rejected = (
        feed.filter(~is_accepted)
        .drop(*LINE_COLUMNS)
        .withColumnRenamed("status", "reason")
    )
    with bounded_tasks(spark, opening_lines.count()):
        deduplicated = materialize(
            without_copies(union_by_name(opening_lines, feed_lines))
        )
        duplicates = widen_quantity(deduplicated.filter(F.col("dropped") > 0))
        corrected = widen_quantity(
            filter_year(apply_corrections(deduplicated, corrections))
        )
        closed_lines, *_ = run_concurrently(
            spark,
            lambda: save("closed_lines", corrected),
            lambda: save("close_rejected_feed", rejected),
            lambda: save(
                "close_dropped_copies", duplicates.withColumn("reason", F.lit("copy"))
            ),
            lambda: save("close_ignored_corrections", ignored_corrections(corrections)),
        )
        return save(
            "closed_figures",
            build_revenue_bridge(
                opening_lines, feed_lines, duplicates, closed_lines, tables.products
            ),
        )
