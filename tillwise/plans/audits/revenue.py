"""Audits that reconcile reported revenue with till sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import dates
from tillwise.functions.numbers import as_double, zero_if_null, total
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import store_revenue
from tillwise.operators.periods import filter_ytd, in_daily, store_lines_by_day
from tillwise.operators.pricing import (
    filter_valid_edits,
    latest_edit,
    stays_listed,
    with_revenue,
)
from tillwise.operators.recipients import get_managed_store_ids
from tillwise.operators.timelines import as_of_join
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sources.schemas import SALE_KEY
from tillwise.sources.tables import ReportInputs, Tables


def reconcile(inputs: ReportInputs, report_date: date) -> DataFrame:
    """Aggregate year-to-date lines, units and revenue by the first matching exclusion reason."""
    managed_stores = get_managed_store_ids(inputs.recipients)
    store_totals = (
        with_revenue(filter_ytd(inputs.lines, report_date), inputs.products)
        .groupBy("store_id", "matched")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.bool_or(in_daily(report_date)).alias("sold_on_the_day"),
        )
        .join(inputs.stores.withColumn("listed", F.lit(True)), "store_id", "left")
        .join(managed_stores.withColumn("managed", F.lit(True)), "store_id", "left")
    )
    bucket_rules = {
        "no_store": F.col("store_id").isNull(),
        "unknown_product": ~F.col("matched"),
        "unlisted_store": F.col("listed").isNull(),
        "unmanaged_store": F.col("managed").isNull(),
        "idle_store": ~F.col("sold_on_the_day"),
        "reported": F.lit(True),
    }
    bucket = F.coalesce(
        *(F.when(condition, name) for name, condition in bucket_rules.items())
    )
    all_buckets = store_totals.sparkSession.tvf.explode(F.lit(list(bucket_rules))).toDF(
        "bucket"
    )
    return (
        union_by_name(store_totals.withColumn("bucket", bucket), all_buckets)
        .groupBy("bucket")
        .agg(
            total("line_count").alias("line_count"),
            total("units").alias("units"),
            total("revenue").cast("double").alias("revenue"),
        )
    )


def summarize_missed_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize the lines and revenue missed by daily reports, per store and month."""
    day = F.col("sale_day")
    received_at = F.col("received_at")
    is_timed = ~dates.is_midnight(F.col("sale_date"))
    is_late = ~is_timed & (received_at >= dates.arrival_deadline(day))
    return (
        with_revenue(store_lines_by_day(lines), products)
        .withColumns({"timed": is_timed, "late": is_late})
        .groupBy("store_id", dates.month_start(day).alias("sale_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("timed").alias("timed_lines"),
            F.count_if("late").alias("late_lines"),
            total("revenue", F.col("timed") | F.col("late"))
            .cast("double")
            .alias("missed_revenue"),
            F.max(F.when(F.col("late"), F.datediff(received_at, day))).alias(
                "max_delay_days"
            ),
        )
    )


def month_end_drift(lines: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Compare reported and current year-to-date totals per month end and store.

    Each line maps to two month ends: the first report that should include it (``due``) and the
    first that did (``seen``). Aggregating by both covers all twelve reports without duplicating lines.
    """
    due = F.last_day(dates.first_report_date(F.col("sale_date")))
    seen = F.greatest(
        due, F.last_day(dates.first_report_date_after_arrival(F.col("received_at")))
    )
    year_lines = filter_not_null(filter_ytd(lines, date(year, 12, 31)), "store_id")
    dated_lines = year_lines.withColumns({"due": due, "seen": seen})
    cohort_keys = ["store_id", "due", "seen"]
    line_totals = (
        with_revenue(dated_lines, products)
        .groupBy(*cohort_keys)
        .agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    sale_counts = (
        filter_not_null(dated_lines, "sales_code")
        .groupBy(*SALE_KEY)
        .agg(F.min("due").alias("due"), F.min("seen").alias("seen"))
        .groupBy(*cohort_keys)
        .agg(F.count("*").alias("sales"))
    )
    was_reported = F.col("seen") <= F.col("report_date")
    return (
        union_by_name(line_totals, sale_counts)
        .withColumn("month", F.explode(F.sequence(F.month("due"), F.lit(12))))
        .withColumn(
            "report_date", F.last_day(F.make_date(F.lit(year), "month", F.lit(1)))
        )
        .groupBy("report_date", "store_id")
        .agg(
            total("lines", where=~was_reported).alias("added_lines"),
            total("revenue", where=was_reported)
            .cast("double")
            .alias("reported_revenue"),
            total("revenue").cast("double").alias("final_revenue"),
            total("sales", where=was_reported).alias("reported_sales"),
            total("sales").alias("final_sales"),
        )
        .filter(F.col("added_lines") > 0)
    )


def restate_revenue(
    lines: DataFrame, products: DataFrame, edits: DataFrame, report_date: date
) -> DataFrame:
    """Compute each store's year-to-date revenue at current prices and at time-of-sale prices."""
    # Only the latest edit before the year matters, so clamp earlier edits to the start of the year.
    valid_from = F.greatest(
        "effective_at", dates.start_of_day(date(report_date.year, 1, 1))
    )
    price_history = (
        filter_valid_edits(edits)
        .filter(F.col("effective_at") <= dates.start_of_day(report_date))
        .groupBy("product_id", valid_from.alias("sale_date"))
        .agg(
            latest_edit(F.when(stays_listed(), F.col("unit_price"))).alias("price_then")
        )
    )
    ytd_lines = filter_not_null(filter_ytd(lines, report_date), "store_id")
    historic_totals = (
        as_of_join(ytd_lines, price_history, "product_id", "sale_date", "price_then")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("line_count"),
            total(F.col("quantity") * F.col("price_then")).alias("historic_revenue"),
            F.count_if(F.col("price_then").isNull()).alias("unpriced_lines"),
        )
    )
    # Consecutive joins on product_id would share one shuffle, preventing either from splitting
    # skewed partitions. Compute current revenue in a separate pass instead.
    return historic_totals.join(
        store_revenue(ytd_lines, products), "store_id", "left"
    ).select(
        "store_id",
        "line_count",
        zero_if_null("revenue").cast("double").alias("current_revenue"),
        as_double("historic_revenue"),
        "unpriced_lines",
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Classify year-to-date lines into six buckets to show what each report excludes.

    A line goes to the first match among ``no_store``, ``unknown_product``, ``unlisted_store``,
    ``unmanaged_store``, ``idle_store`` and ``reported``. The board's ranking includes the last
    three; the listed stores' scorecards include only the last.
    """
    return reconcile(Tables(spark, data_dir).report_inputs(), report_date)


def missed_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much daily reports understated each store's sales, by month.

    A daily report excludes lines that are ``timed`` (not timestamped at midnight) or ``late``
    (received after the next morning's run).
    """
    tables = Tables(spark, data_dir)
    return summarize_missed_lines(tables.received_lines, tables.products)


def snapshot_drift(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Find stale month-end reports in the report date's year.

    Returns one row per store and month end whose year-to-date period received lines after the
    report was sent, with the ``reported`` and ``final`` revenue and sale counts.
    """
    tables = Tables(spark, data_dir)
    return month_end_drift(tables.received_lines, tables.products, report_date.year)


def revenue_at_sale_price(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Measure how applying current prices to the whole year affects each store's revenue.

    ``current_revenue`` is the reported figure. ``historic_revenue`` uses the price in effect at
    each sale and excludes ``unpriced_lines``, which had no price at that time.
    """
    tables = Tables(spark, data_dir)
    return restate_revenue(
        tables.lines, tables.products, tables.read("price_edits"), report_date
    )
