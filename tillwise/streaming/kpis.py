"""Streaming jobs that incrementally update sales KPIs and store rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.kpis import STORE_DAY, kpis_by, store_revenue
from tillwise.operators.periods import store_lines_by_day
from tillwise.operators.rankings import with_store_name, rank_stores
from tillwise.sources.tables import Tables
from tillwise.streaming.line_log import LineLog
from tillwise.streaming.runs import StreamRun

_DAILY_KPIS_SCHEMA = (
    "store_id string, sale_day date, revenue double, distinct_products bigint, "
    "distinct_sales bigint, avg_ticket double"
)


def compute_store_day_kpis(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute KPIs for each store and ``sale_day`` with at least one matched product."""
    kpis = kpis_by(lines, products, STORE_DAY).filter("matched")
    return kpis.withColumn("revenue", as_double("revenue"))


def rank_stores_by_year(revenue: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank listed stores by revenue per year and compute each store's gap to the leader."""
    enriched = with_store_name(revenue, stores)
    max_revenue = enriched.groupBy("sale_year").agg(F.max("revenue").alias("highest"))
    return lookup_join(
        rank_stores(enriched, by=["sale_year"]), max_revenue, ["sale_year"]
    ).select(
        "sale_year",
        "store_id",
        "store_name",
        as_double("revenue"),
        "position",
        (F.col("highest") - F.col("revenue")).cast("double").alias("behind_leader"),
    )


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of KPIs per store and calendar day, accepting arbitrarily late data.

    Each micro-batch recomputes and upserts only the store-days for which it contains lines.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, "daily_kpis")
    line_log = LineLog(run)
    kpi_table = run.table("kpis", _DAILY_KPIS_SCHEMA, keys=STORE_DAY)

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        new_lines = line_log.append(lines, batch_id)
        store_day_lines = union_by_name(
            new_lines, line_log.earlier_like(new_lines, "store_id", batch_id)
        )
        kpi_table.write(
            compute_store_day_kpis(store_day_lines, tables.products), batch_id
        )

    run.catch_up(
        store_lines_by_day(tables.stream("till_lines", files_per_batch)), upsert_batch
    )
    return kpi_table.read()


def stream_year_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each year's revenue ranking, with every store's gap to the leader.

    The ranking is derived from running totals, so no sale is read twice. Each line uses the list
    price at ingestion time and is not repriced.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, "year_ranking")
    lines = store_lines_by_day(tables.stream("till_lines", files_per_batch))
    lines_with_year = lines.withColumn("sale_year", F.year("sale_day"))
    totals = store_revenue(lines_with_year, tables.products, ["sale_year", "store_id"])
    return run.keep_derived(
        "ranking", totals, lambda revenue: rank_stores_by_year(revenue, tables.stores)
    )
