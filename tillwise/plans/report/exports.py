"""Workbook exports attached to the daily report emails."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import naming
from tillwise.functions.numbers import as_double, zero_if_null
from tillwise.operators.columns import display_header
from tillwise.operators.joins import lookup_join
from tillwise.operators.rankings import rank_stores
from tillwise.plans.report.board import listed_revenue
from tillwise.plans.report.detail import sales_detail
from tillwise.settings import DEFAULT_REPORT_DATE, PERIODS
from tillwise.sinks.tables import SavedTable
from tillwise.sinks.workbooks import SheetLayout, export_workbooks
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, resolve_output_folder, tidy

# All workbook paths are relative to this subfolder of the run's output folder.
WORKBOOK_FOLDER = "workbooks"

STORE_SHEET = SheetLayout(
    columns=(
        "sales_code",
        "sale_day",
        "product_name",
        "store_name",
        "quantity",
        "unit_price",
    ),
    headers=(
        "Sales Code",
        "Date",
        "Product Name",
        "Store Name",
        "Quantity",
        "Unit Price",
    ),
    sort_by=("sale_day", "sales_code"),
)

_RANKING_COLUMNS = ("store_id", "store_name", "revenue")
RANKING_SHEET = SheetLayout(
    columns=_RANKING_COLUMNS,
    headers=tuple(map(display_header, _RANKING_COLUMNS)),
    sort_by=("position",),
)


def get_report_partition(
    spark: SparkSession, output_dir: str, name: str, report_date: date
) -> SavedTable:
    """Return the ``report_date`` partition of an output table."""
    return SavedTable.under(spark, output_dir, name).part("report_date", report_date)


def plan_store_workbooks(
    detail: DataFrame, report_date: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count``, ``file_path`` and export ``status`` of each store's workbook.

    A store is rejected if its name would cause path traversal out of the workbook folder, or a
    path collision with another store: a manager must never receive another store's sales.
    """
    row_counts = detail.groupBy(*scope, "store_id", "store_name").agg(
        F.count("*").alias("row_count")
    )
    stores = materialize(
        row_counts.withColumn("slug", naming.store_slug(F.col("store_name")))
    )
    slug_counts = stores.groupBy(*scope, "slug").agg(F.count("*").alias("claims"))
    is_exportable = naming.is_safe_slug(F.col("slug")) & (F.col("claims") == 1)
    path = naming.store_workbook_path(report_date, F.col("slug"), scope)
    return lookup_join(stores, slug_counts, [*scope, "slug"]).select(
        *scope,
        "store_id",
        F.when(is_exportable, "written").otherwise("rejected").alias("status"),
        F.when(is_exportable, path).alias("file_path"),
        "row_count",
    )


def export_store_workbooks(
    detail: DataFrame,
    report_date: date,
    output_dir: str,
    scope: Sequence[str] = (),
    layout: SheetLayout = STORE_SHEET,
) -> DataFrame:
    """Write each store's sales detail into its own folder, and return the saved manifest."""
    return export_workbooks(
        rows=detail,
        books=plan_store_workbooks(detail, report_date, scope),
        keys=[*scope, "store_id"],
        layout=layout,
        folder=f"{output_dir}/{WORKBOOK_FOLDER}",
        manifest=get_report_partition(
            detail.sparkSession, output_dir, "store_workbooks", report_date
        ),
    )


def publish_rankings(
    store_revenue: DataFrame,
    report_date: date,
    output_dir: str,
    chains: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rank stores by revenue per period, and return the saved rankings and workbook manifest.

    For multi-chain reports, ``chains`` holds the scope columns of each chain.
    """
    scope = [] if chains is None else chains.columns
    path = naming.ranking_workbook_path(report_date, F.col("period"), scope)
    ranked = rank_stores(store_revenue, "revenue", [*scope, "period"]).select(
        *scope, "period", "position", *_RANKING_COLUMNS, path.alias("file_path")
    )
    rankings = get_report_partition(
        store_revenue.sparkSession, output_dir, "rankings", report_date
    ).save(ranked)
    return rankings, export_ranking_workbooks(rankings, report_date, output_dir, chains)


def export_ranking_workbooks(
    rankings: DataFrame,
    report_date: date,
    output_dir: str,
    chains: DataFrame | None = None,
) -> DataFrame:
    """Write a workbook for each period, even if it is empty, and return the saved manifest."""
    spark = rankings.sparkSession
    chains = spark.range(1, numPartitions=1).select() if chains is None else chains
    keys = [*chains.columns, "period"]
    row_counts = rankings.groupBy(*keys).agg(F.count("*").alias("row_count"))
    path = naming.ranking_workbook_path(report_date, F.col("period"), chains.columns)
    workbooks = (
        chains.withColumn("period", F.explode(F.lit(list(PERIODS))))
        .join(row_counts, keys, "left")
        .withColumns({"row_count": zero_if_null("row_count"), "file_path": path})
    )
    return export_workbooks(
        rows=rankings.drop("file_path"),
        books=workbooks,
        keys=keys,
        layout=RANKING_SHEET,
        folder=f"{output_dir}/{WORKBOOK_FOLDER}",
        manifest=get_report_partition(
            spark, output_dir, "ranking_workbooks", report_date
        ),
    )


@tidy
def store_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each managed store's year-to-date sales to a separate workbook.

    Returns the manifest, with each store's status (``written``, or ``rejected`` because of its
    name), file path, file count and row count.
    """
    detail = materialize(
        sales_detail(Tables(spark, data_dir).report_inputs(), report_date)
    )
    manifest = export_store_workbooks(
        detail, report_date, resolve_output_folder(spark, output_dir)
    )
    return manifest.select("store_id", "status", "file_path", "file_count", "row_count")


@tidy
def ranking_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the board's two revenue rankings, one workbook per period.

    Returns the rows of both rankings, each with its position and workbook path.
    """
    store_revenue = listed_revenue(Tables(spark, data_dir), report_date)
    rankings, _ = publish_rankings(
        store_revenue, report_date, resolve_output_folder(spark, output_dir)
    )
    return rankings.select(
        "period",
        "position",
        "store_id",
        "store_name",
        as_double("revenue"),
        "file_path",
    )
