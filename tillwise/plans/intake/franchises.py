"""Franchise reports, built from one folder of input files per franchise.

IDs are only unique within a folder, so the folder is part of every key. All franchises are
processed together in a few Spark jobs, with no per-franchise loop.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double, total
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import kpis_by_period, aggregate_product_sales, pivot_kpis
from tillwise.operators.periods import filter_ytd
from tillwise.plans.intake.files import parse_files, get_rejects, get_valid_rows
from tillwise.plans.report.run import DailyReport, run_daily_report
from tillwise.session import run_concurrently
from tillwise.settings import (
    DEFAULT_MAIL,
    DEFAULT_REPORT_DATE,
    DEFAULT_RUN_DATE,
    DEFAULT_TARGETS,
    MailSettings,
    Targets,
    get_report_date,
)
from tillwise.sinks.tables import SavedTable
from tillwise.sources.files import get_file_checks, parent_folder
from tillwise.sources.schemas import (
    FILE_SCHEMAS,
    LINE_COLUMNS,
    PRODUCTS_FILE,
    RECIPIENTS_FILE,
    SALES_FILE,
    STORES_FILE,
)
from tillwise.sources.tables import ReportInputs, Tables
from tillwise.storage import materialize, resolve_output_folder, tidy

SCOPE = ("folder",)

# Just below the maximum value of a monetary sum, which has 36 integer digits.
_MAX_TURNOVER = 0.99e36


def _with_folder(df: DataFrame) -> DataFrame:
    return df.withColumn("folder", parent_folder(F.col("file_path")))


def _extract_table(records: DataFrame, file_name: str) -> DataFrame:
    return _with_folder(get_valid_rows(records, file_name))


def _parse_sales_lines(records: DataFrame) -> DataFrame:
    """Parse the sales lines into typed columns and materialize them for reuse.

    Quantities are cast to decimal so that extreme values in one folder cannot overflow a sum and
    fail the job for every franchise.
    """
    lines = materialize(
        _extract_table(records, SALES_FILE).select(*SCOPE, *LINE_COLUMNS)
    )
    return lines.withColumn("quantity", F.col("quantity").cast("decimal(20,0)"))


def find_overflowing_sales(
    lines: DataFrame, products: DataFrame, report_date: date
) -> DataFrame:
    """Return ``folder``, ``file_path`` and ``reason`` for sales files whose revenue may overflow.

    Sales and returns are summed as absolute values, using doubles to avoid overflow. The result is
    an upper bound on any sum in the report.
    """
    abs_lines = filter_ytd(lines, report_date).withColumn(
        "quantity", F.abs(as_double("quantity"))
    )
    abs_prices = products.withColumn("unit_price", F.abs(as_double("unit_price")))
    turnover = (
        aggregate_product_sales(abs_lines, abs_prices, SCOPE, SCOPE)
        .groupBy(*SCOPE)
        .sum("revenue")
    )
    return materialize(
        turnover.filter(F.col("sum(revenue)") > _MAX_TURNOVER).select(
            "folder",
            F.concat("folder", F.lit(f"/{SALES_FILE}")).alias("file_path"),
            F.lit("revenue_overflow").alias("reason"),
        )
    )


def find_missing_files(files: DataFrame) -> DataFrame:
    """Return the paths of the required input files missing from each folder."""
    folders = _with_folder(files).select("folder").distinct()
    paths = F.array(*(F.concat("folder", F.lit(f"/{name}")) for name in FILE_SCHEMAS))
    expected = folders.select(
        F.explode(paths).alias("file_path"), F.lit("absent").alias("reason")
    )
    return expected.join(files, "file_path", "left_anti")


def find_complete_folders(records: DataFrame) -> DataFrame:
    """Return the folders in which all four input files are present and valid."""
    valid_files = _with_folder(get_file_checks(records).filter(F.col("status") == "ok"))
    return (
        valid_files.groupBy("folder")
        .count()
        .filter(F.col("count") == len(FILE_SCHEMAS))
        .select("folder")
    )


def build_franchise_inputs(
    records: DataFrame, lines: DataFrame, folders: DataFrame
) -> ReportInputs:
    """Build the report inputs for ``folders``, deduplicating stores by keeping the first row."""
    stores = (
        filter_not_null(_extract_table(records, STORES_FILE), "store_id")
        .groupBy("folder", "store_id")
        .agg(F.min_by("store_name", "source_row").alias("store_name"))
    )
    products = _extract_table(records, PRODUCTS_FILE)
    recipients = _extract_table(records, RECIPIENTS_FILE)
    tables = (lines, products, stores, recipients)
    return ReportInputs.of(
        *(table.join(folders, "folder", "left_semi") for table in tables), SCOPE
    )


def summarize_folders(
    files: DataFrame, processed_folders: DataFrame, report: DailyReport
) -> DataFrame:
    """Return one row per folder with its status and, if processed, its report's summary metrics."""
    row_marker = F.lit(1)
    combined = union_by_name(
        _with_folder(files).select("folder"),
        processed_folders.withColumn("is_done", F.lit(True)),
        report.rankings.select(
            "folder", "period", "position", "store_id", "revenue"
        ).filter(F.col("period") == "ytd"),
        report.detail.select("folder", row_marker.alias("detail_row")),
        report.outbox.select("folder", row_marker.alias("message")),
    )
    is_done = F.bool_or("is_done")
    metrics = {
        "ranked_stores": F.count("position"),
        "revenue_ytd": total("revenue").cast("double"),
        "best_store_id": F.min_by("store_id", "position"),
        "detail_rows": F.count("detail_row"),
        "message_count": F.count("message"),
    }
    return combined.groupBy("folder").agg(
        F.when(is_done, "done").otherwise("rejected").alias("status"),
        *(F.when(is_done, metric).alias(name) for name, metric in metrics.items()),
    )


@tidy
def folder_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute franchise store KPIs without running the full report.

    Requires only each folder's sales and product workbooks. Returns one row per store that sold a
    listed product on the report date, with daily and year-to-date KPI columns. Folders whose
    revenue may overflow are excluded and recorded in the quarantine table.
    """
    records = parse_files(
        Tables(spark, data_dir).source_files, SALES_FILE, PRODUCTS_FILE
    )
    quarantine = SavedTable.under(spark, output_dir, "folder_kpis_quarantine")
    lines = _parse_sales_lines(records)
    products = _extract_table(records, PRODUCTS_FILE)
    overflows = find_overflowing_sales(lines, products, report_date)
    quarantine.save(
        union_by_name(
            get_rejects(records, SALES_FILE, PRODUCTS_FILE), overflows.drop("folder")
        )
    )
    valid_lines = lines.join(overflows, "folder", "left_anti")
    return pivot_kpis(kpis_by_period(valid_lines, products, report_date, SCOPE), SCOPE)


@tidy
def folder_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    mail: MailSettings = DEFAULT_MAIL,
    targets: Targets = DEFAULT_TARGETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily report for all franchises in one batch, starting from their source files.

    A folder with a missing or invalid file, or revenue that may overflow, is ``rejected`` without
    blocking the others, and the reason is recorded in the quarantine table. Workbooks are written
    to one folder per franchise, and all messages are published together as the final step. Returns
    a summary of each folder's report.
    """
    report_date = get_report_date(run_date)
    output_dir = resolve_output_folder(spark, output_dir)
    files = Tables(spark, data_dir).source_files
    quarantine = SavedTable.under(spark, output_dir, "quarantine").part(
        "report_date", report_date
    )
    records = parse_files(files, *FILE_SCHEMAS)
    lines = _parse_sales_lines(records)
    overflows = find_overflowing_sales(
        lines, _extract_table(records, PRODUCTS_FILE), report_date
    )
    rejects = union_by_name(
        get_rejects(records, *FILE_SCHEMAS),
        find_missing_files(files),
        overflows.drop("folder"),
    )
    valid_folders, _ = run_concurrently(
        spark,
        lambda: materialize(
            find_complete_folders(records).join(overflows, "folder", "left_anti")
        ),
        lambda: quarantine.save(rejects),
    )
    inputs = build_franchise_inputs(records, lines, valid_folders)
    report = run_daily_report(
        inputs, report_date, output_dir, mail, targets, chains=valid_folders
    )
    return summarize_folders(files, valid_folders, report)
