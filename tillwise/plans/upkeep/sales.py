"""Tables derived from the consolidated sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.pricing import enrich_sales, with_line_revenue
from tillwise.sinks.tables import SavedTable
from tillwise.sources.schemas import LINE_COLUMNS, SALE_KEY
from tillwise.sources.tables import Tables
from tillwise.storage import resolve_output_folder, tidy

_REQUIRED_CORRECTION_COLUMNS = (*SALE_KEY, "new_lines")


def ignored_corrections(corrections: DataFrame) -> DataFrame:
    """Return distinct corrections with a null sale key or ``new_lines``, adding a ``reason``."""
    reasons = [
        F.when(F.col(name).isNull(), f"no_{name}")
        for name in _REQUIRED_CORRECTION_COLUMNS
    ]
    return filter_not_null(
        corrections.withColumn("reason", F.coalesce(*reasons)), "reason"
    ).distinct()


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all lines of each corrected sale with those from its latest correction.

    An empty ``new_lines`` array voids the sale, and a sale missing from ``lines`` is inserted.
    New lines carry their ``correction_id`` and use ``corrected_at`` as ``received_at``. The
    operation is idempotent.
    """
    valid_corrections = filter_not_null(corrections, *_REQUIRED_CORRECTION_COLUMNS)
    payload = F.struct("correction_id", "corrected_at", "sale_date", "new_lines")
    latest_corrections = valid_corrections.groupBy(*SALE_KEY).agg(
        F.max_by(payload, F.struct("corrected_at", "correction_id")).alias("latest")
    )
    corrected = latest_corrections.select(
        *SALE_KEY, "latest.*", F.inline("latest.new_lines")
    )
    corrected = corrected.withColumnRenamed("corrected_at", "received_at")
    unchanged = lookup_join(
        lines, latest_corrections.select(*SALE_KEY), SALE_KEY, "left_anti"
    )
    return union_by_name(unchanged, corrected).select(
        *LINE_COLUMNS, "received_at", "correction_id"
    )


def sale_corrections_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge store restatements and voids into the sales and save the result.

    Returns the corrected lines. Invalid corrections are saved to a separate table with a reason.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    corrections = tables.read("sale_corrections")
    quarantine_table = SavedTable.under(spark, output_dir, "ignored_corrections")
    quarantine_table.save(ignored_corrections(corrections))
    merged = apply_corrections(tables.received_lines, corrections)
    return (
        SavedTable.under(spark, output_dir, "corrected_sales")
        .save(merged)
        .drop("received_at")
    )


@tidy
def priced_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save a denormalized sales table that analysts can query without joins.

    Each joined row includes the store name, product name, unit price and revenue. Lines with no
    matching product are dropped; lines with no matching store are kept with a null store name.
    """
    tables = Tables(spark, data_dir)
    enriched = with_line_revenue(
        enrich_sales(tables.lines, tables.products, tables.stores, how="left")
    )
    dimensions = [
        "sales_code",
        "sale_date",
        "store_id",
        "store_name",
        "product_id",
        "product_name",
    ]
    saved = SavedTable.under(spark, output_dir, "priced_lines").save(
        enriched.select(*dimensions, "quantity", "unit_price", "revenue")
    )
    return saved.select(
        *dimensions, "quantity", as_double("unit_price"), as_double("revenue")
    )
