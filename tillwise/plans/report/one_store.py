"""Rerun the report for a single store, after a sales correction or a lost email."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.naming import store_slug
from tillwise.functions.numbers import as_double, total
from tillwise.operators.filters import filter_store
from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import kpis_by_period, pivot_kpis
from tillwise.operators.pricing import with_line_revenue
from tillwise.plans.report import exports
from tillwise.plans.report.detail import sales_detail
from tillwise.plans.report.messages import compose_manager_messages
from tillwise.plans.report.outbox import assemble_outbox
from tillwise.plans.report.scorecard import KPI_COLUMNS, score_stores
from tillwise.settings import (
    BOARD,
    DEFAULT_MAIL,
    DEFAULT_REPORT_DATE,
    DEFAULT_STORE,
    DEFAULT_TARGETS,
    MailSettings,
    Targets,
)
from tillwise.sinks.tables import SavedTable
from tillwise.sinks.workbooks import export_workbooks
from tillwise.sources.tables import ReportInputs, Tables
from tillwise.storage import materialize, resolve_output_folder, tidy


@dataclass(frozen=True)
class StoreReport:
    """The saved outputs and pivoted KPIs of a single-store run."""

    kpis: DataFrame
    scorecard: DataFrame
    detail: DataFrame
    outbox: DataFrame


def filter_inputs_by_store(inputs: ReportInputs, store_id: str) -> ReportInputs:
    """Filter the inputs to one store. The predicate is pushed down to the sales scan."""
    dfs_by_name = {
        name: getattr(inputs, name) for name in ("lines", "stores", "recipients")
    }
    return replace(
        inputs, **{name: filter_store(df, store_id) for name, df in dfs_by_name.items()}
    )


def run_store_report(
    inputs: ReportInputs,
    store_id: str,
    report_date: date,
    output_dir: str,
    mail: MailSettings,
    targets: Targets = DEFAULT_TARGETS,
) -> StoreReport:
    """Overwrite one store's workbook and its scorecard, manifest and outbox rows for the date.

    The outbox is written last. The store's detail goes to a separate ``store_detail`` table,
    because the chain's snapshot is far too large to rewrite for one store.
    """
    if store_id == BOARD:
        raise ValueError(f"{BOARD} is not a store")
    spark = inputs.lines.sparkSession
    store_inputs = filter_inputs_by_store(inputs, store_id)

    def get_store_slice(table_name: str) -> SavedTable:
        return exports.get_report_partition(
            spark, output_dir, table_name, report_date
        ).only("store_id", store_id)

    wide_kpis = materialize(
        pivot_kpis(
            kpis_by_period(store_inputs.lines, store_inputs.products, report_date)
        )
    )
    scorecard = get_store_slice("scorecard").save(
        score_stores(store_inputs, wide_kpis, targets)
    )
    detail_partition = exports.get_report_partition(
        spark, output_dir, "store_detail", report_date
    )
    # Store ids may contain any character, so use a hash as the partition folder name.
    store_folder = f"id{sha256(store_id.encode()).hexdigest()[:32]}"
    detail = detail_partition.part("store_folder", store_folder).save(
        sales_detail(store_inputs, report_date)
    )

    detail_with_collision = union_by_name(
        detail, _find_path_collision(inputs, store_inputs, report_date)
    )
    manifest = export_workbooks(
        rows=detail,
        books=filter_store(
            exports.plan_store_workbooks(detail_with_collision, report_date), store_id
        ),
        keys=["store_id"],
        layout=exports.STORE_SHEET,
        folder=f"{output_dir}/{exports.WORKBOOK_FOLDER}",
        manifest=get_store_slice("store_workbooks"),
    )
    messages = compose_manager_messages(
        store_inputs, wide_kpis, report_date, targets, mail.sign_off
    )
    outbox = get_store_slice("outbox").save(assemble_outbox(messages, manifest, mail))
    return StoreReport(wide_kpis, scorecard, detail, outbox)


def _find_path_collision(
    inputs: ReportInputs, store_inputs: ReportInputs, report_date: date
) -> DataFrame:
    """Return one detail row from any other store with the same workbook path, if one exists."""
    slug = store_slug(F.col("store_name"))
    other_stores = inputs.stores.join(store_inputs.stores, "store_id", "left_anti")
    colliding_stores = other_stores.filter(
        slug == store_inputs.stores.select(F.max(slug)).scalar()
    )
    colliding_detail = sales_detail(
        replace(inputs, stores=colliding_stores), report_date
    )
    return colliding_detail.limit(0 if colliding_stores.isEmpty() else 1)


def store_sales_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    store_id: str = DEFAULT_STORE,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Return one store's year-to-date sales detail without reading other stores' rows."""
    store_inputs = filter_inputs_by_store(
        Tables(spark, data_dir).report_inputs(), store_id
    )
    return sales_detail(store_inputs, report_date).withColumn(
        "unit_price", as_double("unit_price")
    )


@tidy
def one_store_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store_id: str = DEFAULT_STORE,
    report_date: date = DEFAULT_REPORT_DATE,
    mail: MailSettings = DEFAULT_MAIL,
    targets: Targets = DEFAULT_TARGETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rerun one store's daily report, leaving all other outputs in the folder unchanged.

    Returns the store's messages, each with its six KPIs and sales detail row count and revenue.
    """
    inputs = Tables(spark, data_dir).report_inputs()
    output_dir = resolve_output_folder(spark, output_dir)
    report = run_store_report(inputs, store_id, report_date, output_dir, mail, targets)
    green_count = report.scorecard.select(
        F.count_if(F.col("status") == "green").cast("int")
    )
    detail = with_line_revenue(report.detail)
    return report.outbox.join(report.kpis, "store_id", "left").select(
        "source_row",
        "store_id",
        "recipient",
        "subject",
        "body",
        F.get("attachments", 0).alias("first_attachment"),
        F.size("attachments").alias("attached_count"),
        *KPI_COLUMNS,
        green_count.scalar().alias("green_count"),
        detail.select(F.count("*")).scalar().alias("detail_rows"),
        detail.select(total("revenue").cast("double")).scalar().alias("detail_revenue"),
    )
