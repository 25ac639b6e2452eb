"""Score stores against store-specific target overrides."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double, target_status
from tillwise.operators.filters import filter_not_null
from tillwise.operators.kpis import kpis_by_period, pivot_kpis
from tillwise.plans.report.scorecard import score_stores
from tillwise.settings import DEFAULT_REPORT_DATE, DEFAULT_TARGETS, Targets
from tillwise.sources.schemas import MONEY_TYPE
from tillwise.sources.tables import Tables
from tillwise.storage import materialize

_TARGET_KEY = ["store_id", "period", "kpi"]


def get_effective_targets(store_targets: DataFrame, report_date: date) -> DataFrame:
    """Return the latest override per target key as of ``report_date``, unless its target is null."""
    entry = F.struct(F.col("target").alias("own_target"), "valid_from")
    latest = (
        store_targets.filter(F.col("valid_from") <= report_date)
        .groupBy(*_TARGET_KEY)
        .agg(F.max_by(entry, F.struct("valid_from", "target_id")).alias("entry"))
    )
    return filter_not_null(latest.select(*_TARGET_KEY, "entry.*"), "own_target")


def own_target_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Score each managed store against its effective overrides, falling back to chain targets.

    ``origin`` identifies which target applied on the report date, and ``valid_from`` is the
    override's effective date. An entry with a null target reverts the store to the chain target.
    """
    tables = Tables(spark, data_dir)
    kpis = materialize(kpis_by_period(tables.lines, tables.products, report_date))
    scored = score_stores(tables.report_inputs(), pivot_kpis(kpis), targets)
    overrides = get_effective_targets(tables.read("store_targets"), report_date)
    # Compare money as decimals and avoid division, so an average ticket exactly on target is green.
    kpi, target = F.col("kpi"), F.col("target")
    product_count = F.when(kpi == "distinct_products", F.col("distinct_products"))
    actual = product_count.otherwise(F.col("revenue"))
    threshold = target * F.when(kpi == "avg_ticket", F.col("distinct_sales")).otherwise(
        1
    )
    return (
        scored.join(overrides, _TARGET_KEY, "left")
        .join(kpis, ["store_id", "period"], "left")
        .withColumn("target", F.coalesce("own_target", target.cast(MONEY_TYPE)))
        .select(
            "store_id",
            "store_name",
            "period",
            "kpi",
            "value",
            as_double("target"),
            F.when(F.isnull("own_target"), "chain").otherwise("own").alias("origin"),
            "valid_from",
            target_status(F.when(F.isnotnull("value"), actual), threshold).alias(
                "status"
            ),
        )
    )
