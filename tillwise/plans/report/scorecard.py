"""Daily and year-to-date store KPIs, scored against targets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.numbers import as_double
from tillwise.operators.joins import lookup_join
from tillwise.operators.kpis import kpis_by_period, pivot_kpis
from tillwise.operators.periods import truncate_ytd_to_days
from tillwise.operators.recipients import get_managed_store_ids
from tillwise.operators.scoring import unpivot_kpis
from tillwise.settings import (
    DEFAULT_REPORT_DATE,
    DEFAULT_TARGETS,
    KPIS,
    PERIODS,
    Targets,
)
from tillwise.sources.schemas import TABLE_SCHEMAS
from tillwise.sources.tables import ReportInputs, Tables

KPI_COLUMNS = tuple(f"{kpi}_{period}" for period in PERIODS for kpi in KPIS)


def score_stores(
    inputs: ReportInputs, wide_kpis: DataFrame, targets: Targets
) -> DataFrame:
    """Score ``wide_kpis`` against ``targets``, returning six rows per managed store."""
    join_keys = inputs.store_key
    managed_stores = get_managed_store_ids(inputs.recipients, inputs.scope).join(
        inputs.stores, join_keys, "left"
    )
    return unpivot_kpis(
        managed_stores.join(wide_kpis, join_keys, "left"),
        [*join_keys, "store_name"],
        targets,
    )


def join_recipient_kpis(inputs: ReportInputs, wide_kpis: DataFrame) -> DataFrame:
    """Left join each recipient to their store's name and KPIs."""
    store_kpis = inputs.stores.join(wide_kpis, inputs.store_key, "full")
    return lookup_join(inputs.recipients, store_kpis, inputs.store_key)


def period_kpis(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the base KPIs used by every report, with one row per store and period.

    Each row has revenue, distinct products, distinct sales and the average ticket. A store appears
    in each period in which it sold a listed product, even if it is missing from the stores table.
    """
    tables = Tables(spark, data_dir)
    return kpis_by_period(tables.lines, tables.products, report_date).select(
        "period",
        "store_id",
        as_double("revenue"),
        "distinct_products",
        "distinct_sales",
        "avg_ticket",
    )


def store_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Score each managed store against its six targets.

    Each store has one row per period and KPI, with the value, target and a ``green`` or ``red``
    status. A store that sold no listed product on the report date gets six ``no_data`` rows, so
    its manager still receives a report and can see that sales are missing.
    """
    inputs = Tables(spark, data_dir).report_inputs()
    kpis = kpis_by_period(inputs.lines, inputs.products, report_date)
    return score_stores(inputs, pivot_kpis(kpis), targets)


def whole_day_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Build the scorecard over full calendar days, for tills that record the time of day.

    Periods are scored independently, so a store with no daily sales keeps its year-to-date values.
    """
    tables = Tables(spark, data_dir)
    kpis = kpis_by_period(
        truncate_ytd_to_days(tables.lines, report_date), tables.products, report_date
    )
    wide_kpis = pivot_kpis(kpis, keep_idle_ytd=True)
    managed_kpis = get_managed_store_ids(tables.recipients).join(
        wide_kpis, "store_id", "left"
    )
    return unpivot_kpis(managed_kpis, ["store_id"], targets).drop("kpi_order")


def recipient_kpis(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return a mail-merge table of recipients with their store's name and six KPIs."""
    inputs = Tables(spark, data_dir).report_inputs()
    kpis = kpis_by_period(inputs.lines, inputs.products, report_date)
    joined = join_recipient_kpis(inputs, pivot_kpis(kpis))
    return joined.select(*TABLE_SCHEMAS["recipients"], "store_name", *KPI_COLUMNS)
