"""Year-to-date sales detail behind each manager's KPIs, and its snapshot archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import arrival_deadline, format_report_date
from tillwise.functions.numbers import as_double, total
from tillwise.operators.periods import filter_ytd
from tillwise.operators.pricing import enrich_sales, with_line_revenue
from tillwise.operators.recipients import filter_managed_stores
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import ReportInputs, Tables
from tillwise.storage import tidy


def sales_detail(
    inputs: ReportInputs, report_date: date, also: Sequence[str] = ()
) -> DataFrame:
    """Return one row per year-to-date line and matching product row for listed, managed stores.

    ``also`` names additional sales line columns to include.
    """
    stores = filter_managed_stores(inputs.stores, inputs.recipients, inputs.scope)
    lines = filter_ytd(inputs.lines, report_date)
    return enrich_sales(lines, inputs.products, stores, inputs.scope).select(
        *inputs.store_key,
        "sales_code",
        format_report_date(F.col("sale_date"), "full").alias("sale_day"),
        "product_name",
        "store_name",
        "quantity",
        "unit_price",
        *also,
    )


def save_snapshot(
    inputs: ReportInputs, report_date: date, archive: SavedTable
) -> DataFrame:
    """Overwrite the archive's ``report_date`` partition with the sales detail and return it.

    Snapshots are cumulative for the year, so values must never be summed across snapshots.
    """
    return archive.part("report_date", report_date).save(
        sales_detail(inputs, report_date)
    )


def ytd_sales_detail(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the rows of all managers' workbooks as one table, for auditing reported figures.

    Each year-to-date line of a listed, managed store appears once per price of its product.
    """
    detail = sales_detail(Tables(spark, data_dir).report_inputs(), report_date)
    return detail.withColumn("unit_price", as_double("unit_price"))


@tidy
def snapshot_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the last two days' sales detail, then restate the latest with late-arriving lines.

    A missing snapshot is backfilled from the lines received before its cutoff. The restatement
    overwrites only its own partition. Returns the row count and revenue per snapshot and store.
    """
    tables = Tables(spark, data_dir)
    archive = SavedTable.under(spark, output_dir, "snapshots")

    def write_snapshot(snapshot_date: date, lines: DataFrame) -> None:
        inputs = ReportInputs.of(
            lines, tables.products, tables.stores, tables.recipients
        )
        save_snapshot(inputs, snapshot_date, archive)

    for snapshot_date in (report_date - timedelta(days=1), report_date):
        if not archive.part("report_date", snapshot_date).exists():
            write_snapshot(
                snapshot_date,
                tables.received_lines.filter(
                    F.col("received_at") < arrival_deadline(snapshot_date)
                ),
            )
    write_snapshot(report_date, tables.received_lines)

    return (
        with_line_revenue(archive.read())
        .groupBy("report_date", "store_id")
        .agg(
            F.count("*").alias("row_count"),
            total("revenue").cast("double").alias("revenue"),
        )
    )
