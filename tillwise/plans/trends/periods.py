"""Report KPIs for periods other than the current daily and year-to-date ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import first_report_date, is_midnight
from tillwise.functions.numbers import (
    as_double,
    average_ticket,
    zero_if_null,
    safe_divide,
    total,
)
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import PIECE, repartition_skewed, union_by_name
from tillwise.operators.kpis import STORE_DAY, sale_count, store_revenue
from tillwise.operators.periods import (
    grain_columns,
    in_ytd,
    store_lines_by_day,
    year_before,
)
from tillwise.operators.pricing import with_revenue
from tillwise.session import bounded_tasks
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import Tables
from tillwise.storage import tidy

SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 28


def kpi_history(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the daily and year-to-date KPIs as of every past report date.

    A year-to-date distinct count increases by one on a value's first occurrence, so running sums
    give the counts for all dates without counting any line more than once.
    """
    sale_ts = F.col("sale_date")
    report_lines = store_lines_by_day(lines).withColumn(
        "sale_day", first_report_date(sale_ts)
    )
    # Lines timestamped after 00:00 on 31 December fall after the last report of their year.
    report_lines = report_lines.filter(F.year("sale_day") == F.year(sale_ts))
    report_lines = report_lines.withColumn("is_daily", is_midnight(sale_ts))
    units = F.sum("quantity").alias("quantity")

    def aggregate_by_day(column: str) -> DataFrame:
        """Group by value, store day and ``is_daily``, flagging each value's first row per year."""
        # The aggregation and window share one shuffle. Nulls are never counted, so they can be
        # partitioned by day instead of by year.
        day = F.col("sale_day")
        keys = [column, "store_id", "span"]
        span = F.when(F.isnull(column), day).otherwise(F.trunc(day, "year"))
        partitioned = report_lines.withColumn("span", span).repartition(*keys)
        daily_units = partitioned.groupBy(*keys, "sale_day", "is_daily").agg(units)
        year_window = Window.partitionBy(*keys)
        return daily_units.withColumn(
            "is_new", F.row_number().over(year_window.orderBy("sale_day")) == 1
        )

    is_daily = F.col("is_daily")
    is_new = F.col("is_new")
    daily_totals = (
        union_by_name(
            with_revenue(aggregate_by_day("product_id"), products, summed=True),
            aggregate_by_day("sales_code"),
        )
        # Shuffle before aggregating: a task has few rows per store day, and those rows are
        # narrower than their partial aggregates.
        .repartition(*STORE_DAY)
        .groupBy(*STORE_DAY)
        .agg(
            total("revenue").alias("new_revenue"),
            total("revenue", where=is_daily).alias("daily_revenue"),
            F.bool_or(F.col("matched") & is_daily).alias("has_report"),
            F.count(F.when(is_daily, F.col("product_id"))).alias("distinct_products"),
            F.count(F.when(is_daily, F.col("sales_code"))).alias("distinct_sales"),
            F.count(F.when(is_new, F.col("product_id"))).alias("new_products"),
            F.count(F.when(is_new, F.col("sales_code"))).alias("new_sales"),
        )
    )

    def ytd_sum(column: str) -> Column:
        ytd_window = Window.partitionBy("store_id", F.year("sale_day")).orderBy(
            "sale_day"
        )
        return F.sum(column).over(ytd_window)

    history = daily_totals.select(
        F.col("sale_day").alias("report_date"),
        "store_id",
        F.col("daily_revenue").cast("double").alias("revenue_daily"),
        F.col("distinct_products").alias("distinct_products_daily"),
        average_ticket("daily_revenue", "distinct_sales").alias("avg_ticket_daily"),
        ytd_sum("new_revenue").cast("double").alias("revenue_ytd"),
        ytd_sum("new_products").alias("distinct_products_ytd"),
        average_ticket(ytd_sum("new_revenue"), ytd_sum("new_sales")).alias(
            "avg_ticket_ytd"
        ),
        "has_report",
    )
    return history.filter("has_report").drop("has_report")


def roll_up_kpis(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up store and chain KPIs by month and by year, with exact distinct counts.

    In intermediate results, month 0 marks the yearly total and a null store the chain total.
    """
    dated_lines = store_lines_by_day(lines).withColumns(
        {"year": F.trunc("sale_day", "year"), "month": F.month("sale_day")}
    )
    month_and_year = F.explode(F.array("month", F.lit(0)))
    store_and_chain = F.explode(F.array("store_id", F.lit(None)))
    group_keys = ["store_id", "year", "month"]
    revenue = store_revenue(dated_lines, products, group_keys).withColumn(
        "month", month_and_year
    )

    with_bitmask = dated_lines.withColumn("months", F.expr("1 | shiftleft(1, month)"))
    sales = _count_by_month(_build_month_bitmasks(with_bitmask, "sales_code"), "sales")
    store_products = _build_month_bitmasks(with_bitmask, "product_id")
    chain_products = _build_month_bitmasks(
        store_products.withColumn("store_id", F.lit(None)), "product_id"
    )
    # Revenue and sale counts are additive across stores; distinct product counts are not.
    metrics = union_by_name(
        union_by_name(revenue, sales).withColumn("store_id", store_and_chain),
        _count_by_month(union_by_name(store_products, chain_products), "products"),
    )
    totals = metrics.groupBy(*group_keys).agg(
        F.sum("revenue").alias("revenue"),
        total("products").alias("distinct_products"),
        total("sales").alias("distinct_sales"),
    )
    month = F.when(F.col("month") > 0, F.add_months("year", F.col("month") - 1))
    return filter_not_null(totals.withColumn("month", month), "revenue").select(
        *grain_columns(),
        as_double("revenue"),
        "distinct_products",
        "distinct_sales",
        average_ticket("revenue", "distinct_sales").alias("avg_ticket"),
    )


def _build_month_bitmasks(df: DataFrame, column: str) -> DataFrame:
    """Return one row per store, year and value, with a bitmask of the ``months`` it occurs in.

    This lets the yearly and monthly distinct counts share one shuffle.
    """
    grouped = filter_not_null(df, column).groupBy("store_id", "year", column)
    return grouped.agg(F.bit_or("months").alias("months"))


def _count_by_month(bitmasks: DataFrame, output_column: str) -> DataFrame:
    counts = F.array(*(F.sum(F.getbit("months", F.lit(month))) for month in range(13)))
    counts_by_year = bitmasks.groupBy("store_id", "year").agg(counts.alias("counts"))
    return counts_by_year.select(
        "store_id", "year", F.posexplode("counts").alias("month", output_column)
    )


def _flag_window_transitions(product_days: DataFrame, window_days: int) -> DataFrame:
    """Flag whether a product ``enters`` a store's trailing window and later ``leaves`` it.

    Leaving takes effect ``window_days`` after the row's day. ``product_days`` must have one row per
    product and store day, with all of a store's rows for a product in the same ``PIECE`` bucket.
    """
    day = F.col("sale_day")
    product_window = Window.partitionBy("store_id", PIECE, "product_id").orderBy(
        "sale_day"
    )

    def is_outside_window(adjacent_day: Column) -> Column:
        return adjacent_day.isNull() | (
            F.abs(F.datediff(day, adjacent_day)) > window_days
        )

    previous_day = F.lag(day).over(product_window)
    next_day = F.lead(day).over(product_window)
    return product_days.withColumns(
        {
            "enters": is_outside_window(previous_day),
            "leaves": is_outside_window(next_day),
        }
    )


def compute_rolling_kpis(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute trailing 7- and 28-day revenue and exact 28-day distinct products per store day."""
    dated_lines = store_lines_by_day(lines)
    priced_lines = with_revenue(filter_not_null(dated_lines, "product_id"), products)
    # Lines with a null product only mark a trading day, so they bypass the join and cannot skew it.
    null_product_days = dated_lines.filter(F.isnull("product_id")).select(*STORE_DAY)
    # The per-product window and the daily sums share one shuffle of the priced lines.
    product_days = (
        repartition_skewed(priced_lines, ["store_id"], "product_id", like=dated_lines)
        .groupBy(*STORE_DAY, PIECE, "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    daily_totals = (
        union_by_name(
            _flag_window_transitions(product_days, LONG_WINDOW_DAYS), null_product_days
        )
        .groupBy(*STORE_DAY)
        .agg(
            total("revenue").alias("revenue"),
            F.count_if("enters").alias("entering"),
            F.count_if("leaves").alias("leaving"),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("day_number")
    short_window = store_window.rangeBetween(1 - SHORT_WINDOW_DAYS, 0)
    long_window = store_window.rangeBetween(1 - LONG_WINDOW_DAYS, 0)
    expired_window = store_window.rangeBetween(
        Window.unboundedPreceding, -LONG_WINDOW_DAYS
    )
    distinct_products = F.sum("entering").over(store_window) - zero_if_null(
        F.sum("leaving").over(expired_window)
    )
    return daily_totals.withColumn("day_number", F.unix_date("sale_day")).select(
        *STORE_DAY,
        as_double("revenue"),
        F.sum(daily_totals["revenue"])
        .over(short_window)
        .cast("double")
        .alias("revenue_7d"),
        F.sum(daily_totals["revenue"])
        .over(long_window)
        .cast("double")
        .alias("revenue_28d"),
        distinct_products.alias("distinct_products_28d"),
        F.count("*").over(long_window).cast("int").alias("trading_days_28d"),
    )


def compare_years(
    lines: DataFrame, products: DataFrame, report_date: date
) -> DataFrame:
    """Compare each store's year to date with the same period of the prior year."""
    period_lines = filter_not_null(lines, "store_id").filter(
        in_ytd(report_date) | in_ytd(year_before(report_date))
    )
    period_lines = period_lines.withColumn("is_current", in_ytd(report_date))
    group_keys = ["store_id", "is_current"]
    is_current = F.col("is_current")
    is_prior = ~F.col("is_current")
    kind = F.when(F.bool_and(is_current), "new").when(F.bool_and(is_prior), "lost")
    store_totals = (
        union_by_name(
            store_revenue(period_lines, products, group_keys),
            sale_count(period_lines, group_keys),
        )
        .groupBy("store_id")
        .agg(
            kind.otherwise("comparable").alias("kind"),
            total("revenue", where=is_current).alias("revenue"),
            total("revenue", where=is_prior).alias("prior_revenue"),
            total("distinct_sales", where=is_current).alias("distinct_sales"),
            total("distinct_sales", where=is_prior).alias("prior_sales"),
        )
    )
    prior_revenue = F.col("prior_revenue")
    sales_delta = F.col("distinct_sales") - F.col("prior_sales")
    return store_totals.withColumns(
        {
            "revenue": as_double("revenue"),
            "prior_revenue": as_double("prior_revenue"),
            "growth": F.when(
                prior_revenue > 0,
                safe_divide(F.col("revenue") - prior_revenue, prior_revenue),
            ),
            "volume_effect": safe_divide(sales_delta * prior_revenue, "prior_sales"),
        }
    )


@tidy
def kpi_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill and save each store's KPIs for every past report date.

    Use it to start a trend analysis, or to restate history after sales or prices have changed.
    """
    tables = Tables(spark, data_dir)
    history = kpi_history(tables.lines, tables.products)
    with bounded_tasks(spark, tables.lines.count()):
        return SavedTable.under(spark, output_dir, "kpi_history").save(history)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs by calendar month and year, per store and for the chain as store ``ALL``.

    Revenue is additive from one ``grain`` to the next. Distinct counts are not, so they are
    recomputed at each grain.
    """
    tables = Tables(spark, data_dir)
    return roll_up_kpis(tables.lines, tables.products)


def rolling_store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's trailing 7- and 28-day KPIs, which smooth out daily variation.

    There is one row per store day with lines. Windows span calendar days, including idle ones.
    """
    tables = Tables(spark, data_dir)
    return compute_rolling_kpis(tables.lines, tables.products)


def year_over_year_kpis(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compare each store's year-to-date KPIs with the same dates of the prior year.

    A store is ``comparable``, ``new`` or ``lost``. ``volume_effect`` is the revenue change due to
    the number of sales, valued at last year's average ticket; the rest is due to ticket size.
    """
    tables = Tables(spark, data_dir)
    return compare_years(tables.lines, tables.products, report_date)
