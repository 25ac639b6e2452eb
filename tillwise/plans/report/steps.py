"""Standalone jobs for each step of the daily report.

These expose the intermediate results between the raw sales lines and the final message, so a
disputed figure can be traced. They use the same operators as the report itself.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import dates, naming, numbers, parsing, text
from tillwise.functions.numbers import as_double
from tillwise.operators import (
    columns,
    kpis,
    periods,
    pricing,
    rankings,
    recipients,
    scoring,
)
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.plans.report.board import listed_revenue
from tillwise.plans.report.detail import sales_detail
from tillwise.plans.report.exports import export_store_workbooks
from tillwise.plans.report.outbox import resolve_attachments
from tillwise.settings import BOARD, DEFAULT_REPORT_DATE, DEFAULT_TARGETS, Targets
from tillwise.sources.schemas import LINE_COLUMNS
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, resolve_output_folder, tidy

_STORE_PERIOD = ("period", "store_id")


def daily_lines(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the sales lines for the daily KPIs, timestamped at midnight on the report date."""
    return periods.filter_daily(Tables(spark, data_dir).lines, report_date)


def ytd_lines(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the sales lines for the year-to-date KPIs."""
    return periods.filter_ytd(Tables(spark, data_dir).lines, report_date)


def managed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines for stores that have a report recipient."""
    tables = Tables(spark, data_dir)
    lines = recipients.filter_managed_stores(tables.lines, tables.recipients)
    return columns.project_columns(lines, LINE_COLUMNS)


def presentable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines with human-readable headers for spreadsheet export."""
    lines = columns.project_columns(Tables(spark, data_dir).lines, LINE_COLUMNS)
    return columns.display_headers(lines)


def matched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales line to every price list entry for its product."""
    tables = Tables(spark, data_dir)
    priced_lines = pricing.price_lines(tables.lines, tables.products)
    return priced_lines.select(*LINE_COLUMNS, as_double("unit_price"))


def line_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for each priced line as quantity times unit price."""
    tables = Tables(spark, data_dir)
    priced_lines = pricing.with_line_revenue(
        pricing.price_lines(tables.lines, tables.products)
    )
    return priced_lines.select(*LINE_COLUMNS, as_double("revenue"))


def named_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced lines for listed stores, enriched with product and store names."""
    tables = Tables(spark, data_dir)
    enriched = pricing.enrich_sales(tables.lines, tables.products, tables.stores)
    return enriched.select(
        *LINE_COLUMNS, "product_name", "store_name", as_double("unit_price")
    )


def store_revenues(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each store's revenue for each period in which it sold a listed product."""
    tables = Tables(spark, data_dir)
    revenue = kpis.revenue_by_period(tables.lines, tables.products, report_date)
    return revenue.select(*_STORE_PERIOD, as_double("revenue"))


def product_diversities(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count distinct products sold per store and period, including unlisted products."""
    lines = periods.store_lines_by_period(Tables(spark, data_dir).lines, report_date)
    return kpis.count_distinct_products(lines, _STORE_PERIOD)


def sale_counts(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count distinct sales codes per store and period."""
    lines = periods.store_lines_by_period(Tables(spark, data_dir).lines, report_date)
    return kpis.sale_count(lines, _STORE_PERIOD)


def average_tickets(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the average ticket, revenue and sale count per store and period."""
    tables = Tables(spark, data_dir)
    lines = periods.store_lines_by_period(tables.lines, report_date)
    ticket_metrics = kpis.revenue_with_sale_counts(
        kpis.store_revenue(lines, tables.products, _STORE_PERIOD),
        kpis.sale_count(lines, _STORE_PERIOD),
        _STORE_PERIOD,
    )
    return ticket_metrics.withColumn("revenue", as_double("revenue"))


def daily_ytd_kpis(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return daily and year-to-date KPIs in wide format for stores with report date sales."""
    tables = Tables(spark, data_dir)
    return kpis.pivot_kpis(
        kpis.kpis_by_period(tables.lines, tables.products, report_date)
    )


def scored_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Score the six KPIs of every store with report date sales, including unmanaged stores."""
    wide_kpis = daily_ytd_kpis(spark, data_dir, report_date=report_date)
    return scoring.unpivot_kpis(wide_kpis, ["store_id"], targets)


def target_tally(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Count stores by period, KPI and status to show whether each target differentiates them."""
    scored = scored_kpis(spark, data_dir, report_date=report_date, targets=targets)
    return scored.groupBy("period", "kpi", "status").agg(
        F.count("*").alias("store_count")
    )


def format_store_kpis(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Format each store's KPIs as they appear in the messages."""
    tables = Tables(spark, data_dir)
    return kpis.kpis_by_period(tables.lines, tables.products, report_date).select(
        *_STORE_PERIOD,
        numbers.format_currency(F.col("revenue")).alias("revenue"),
        numbers.format_count(F.col("distinct_products")).alias("distinct_products"),
        numbers.format_currency(F.col("avg_ticket")).alias("avg_ticket"),
    )


def get_listed_store_revenues(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the name and revenue per period of each store eligible for ranking."""
    revenue = listed_revenue(Tables(spark, data_dir), report_date)
    return revenue.select(*_STORE_PERIOD, "store_name", as_double("revenue"))


def build_revenue_ranking(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the board's daily and year-to-date revenue rankings without writing workbooks."""
    ranked = rankings.rank_stores(listed_revenue(Tables(spark, data_dir), report_date))
    return ranked.select(*_STORE_PERIOD, "store_name", as_double("revenue"), "position")


def _select_store_per_period(
    tables: Tables, report_date: date, agg_expr: Column
) -> DataFrame:
    selected = (
        listed_revenue(tables, report_date)
        .groupBy("period")
        .agg(agg_expr.alias("store"))
    )
    return selected.select("period", "store.*").withColumn(
        "revenue", as_double("revenue")
    )


def get_best_stores(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the highest-ranked store by revenue for each period."""
    return _select_store_per_period(
        Tables(spark, data_dir), report_date, rankings.best_store()
    )


def get_worst_stores(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the lowest-ranked store by revenue for each period."""
    return _select_store_per_period(
        Tables(spark, data_dir), report_date, rankings.worst_store()
    )


def get_manager_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store report recipients with the first name used in their greeting."""
    managers = recipients.manager_recipients(Tables(spark, data_dir).recipients)
    return managers.withColumn("first_name", text.first_name(F.col("manager")))


def get_board_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipient of the board message."""
    return recipients.board_recipient(Tables(spark, data_dir).recipients)


def build_message_subjects(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the subject line for each manager and board message."""
    tables = Tables(spark, data_dir)
    mailing_list = tables.recipients
    addressees = union_by_name(
        recipients.manager_recipients(mailing_list),
        recipients.board_recipient(mailing_list),
    )
    subject = F.when(
        F.col("store_id") == BOARD, naming.board_subject(report_date)
    ).otherwise(naming.manager_subject(report_date, F.col("store_name")))
    enriched = addressees.join(tables.stores, "store_id", "left")
    return enriched.select("source_row", "store_id", subject.alias("subject"))


def workbook_paths(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each listed store's slug, workbook path and path validation flags.

    ``is_safe`` marks slugs that are safe to use in a path, and ``collides`` marks slugs shared with
    another store. A collision rejects both workbooks only if both stores have sales to export.
    """
    slug = naming.store_slug(F.col("store_name"))
    stores = Tables(spark, data_dir).stores.select("store_id", slug.alias("slug"))
    slug_counts = stores.groupBy("slug").agg(F.count("*").alias("claims"))
    return lookup_join(stores, slug_counts, ["slug"]).select(
        "store_id",
        "slug",
        naming.store_workbook_path(report_date, F.col("slug")).alias("file_path"),
        naming.is_safe_slug(F.col("slug")).alias("is_safe"),
        (F.col("claims") > 1).eqNullSafe(True).alias("collides"),
    )


@tidy
def attachment_check(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the store workbooks and return each manager's attachments and missing file count."""
    inputs = Tables(spark, data_dir).report_inputs()
    detail = materialize(sales_detail(inputs, report_date))
    manifest = export_store_workbooks(
        detail, report_date, resolve_output_folder(spark, output_dir)
    )
    path = naming.store_workbook_path(
        report_date, naming.store_slug(F.col("store_name"))
    )
    managers = recipients.manager_recipients(inputs.recipients)
    expected_attachments = managers.join(inputs.stores, "store_id", "left").withColumn(
        "wanted", F.array(path)
    )
    return resolve_attachments(expected_attachments, manifest).select(
        "source_row",
        "store_id",
        F.array_join("attachments", ";").alias("attachments"),
        F.size("missing").alias("missing_count"),
    )


def build_run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting period and new line count for each run date with new sales lines."""
    run_date = F.date_add(
        dates.first_report_date_after_arrival(F.col("received_at")), 1
    )
    lines = Tables(spark, data_dir).received_lines
    runs = lines.groupBy(run_date.alias("run_date")).agg(
        F.count("*").alias("new_lines")
    )
    run_periods = runs.withColumn("covers", dates.report_period(F.col("run_date")))
    labels = [
        dates.format_report_date(F.col("covers.report_date"), style).alias(
            f"{style}_label"
        )
        for style in ("full", "short", "file")
    ]
    return run_periods.select("run_date", "covers.*", *labels, "new_lines")


def feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the till feed with its parsed value and record count.

    Duplicate deliveries of the same ``feed_id`` are counted once.
    """
    date_text = F.trim(F.get(F.split("raw_text", ","), 1))
    feed = Tables(spark, data_dir).read("till_feed")
    record_count = F.count_distinct("feed_id").alias("records")
    date_counts = feed.groupBy(date_text.alias("date_text")).agg(record_count)
    return date_counts.withColumn(
        "sale_date", parsing.parse_sale_date(F.col("date_text"))
    )
