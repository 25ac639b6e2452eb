"""Store performance against targets over time. Days are whole calendar days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.numbers import (
    money,
    zero_if_null,
    safe_divide,
    target_status,
    total,
)
from tillwise.operators.filters import filter_listed_stores
from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import (
    STORE_DAY,
    daily_revenue,
    count_first_occurrences,
    kpis_by,
)
from tillwise.operators.periods import (
    filter_days,
    in_ytd,
    store_lines_by_day,
    year_before,
)
from tillwise.operators.pricing import with_revenue
from tillwise.settings import (
    DEFAULT_REPORT_DATE,
    DEFAULT_TARGETS,
    PeriodTargets,
    Targets,
)
from tillwise.sources.tables import Tables
from tillwise.storage import materialize

MIN_STREAK_DAYS = 7


def compute_monthly_hit_rates(
    lines: DataFrame, products: DataFrame, daily_targets: PeriodTargets
) -> DataFrame:
    """Count trading days and the days each target was met, per store and month."""
    sales = F.col("distinct_sales")
    revenue_met = F.col("revenue") >= money(daily_targets.revenue)
    diversity_met = F.col("distinct_products") >= daily_targets.distinct_products
    ticket_met = (sales > 0) & (
        F.col("revenue") >= sales * money(daily_targets.avg_ticket)
    )
    return (
        kpis_by(store_lines_by_day(lines), products, STORE_DAY)
        .filter("matched")
        .groupBy("store_id", month_start(F.col("sale_day")).alias("sale_month"))
        .agg(
            _count_days(F.lit(True)).alias("trading_days"),
            _count_days(revenue_met).alias("revenue_days"),
            _count_days(diversity_met).alias("diversity_days"),
            _count_days(ticket_met).alias("ticket_days"),
            _count_days(revenue_met & diversity_met & ticket_met).alias(
                "all_green_days"
            ),
        )
        .withColumn("all_green_rate", safe_divide("all_green_days", "trading_days"))
    )


def _count_days(condition: Column) -> Column:
    return F.count_if(condition).cast("int")


def find_miss_streaks(
    store_days: DataFrame, target: float, min_days: int = MIN_STREAK_DAYS
) -> DataFrame:
    """Find streaks of calendar days below ``target``, given each trading day's ``revenue``.

    A streak is bounded by on-target days or by the start or end of the store's history, so idle
    days are counted without generating rows for them.
    """
    day = F.col("sale_day")
    is_hit = F.col("revenue") >= money(target)
    store_window = Window.partitionBy("store_id").orderBy("sale_day")
    with_streak_keys = store_days.withColumns(
        {
            "hits_so_far": F.count_if(is_hit).over(store_window),
            "idle_through": F.coalesce(
                F.date_sub(F.lead(day).over(store_window), 1), day
            ),
        }
    )
    streaks = with_streak_keys.groupBy("store_id", "hits_so_far").agg(
        F.min(F.date_add(day, is_hit.cast("int"))).alias("start_day"),
        F.max("idle_through").alias("end_day"),
        _count_days(~is_hit).alias("trading_days"),
        total("revenue", where=~is_hit).alias("revenue"),
    )
    streak_days = F.datediff("end_day", "start_day") + 1
    return streaks.filter(streak_days >= min_days).select(
        "store_id",
        "start_day",
        "end_day",
        streak_days.alias("streak_days"),
        (streak_days - F.col("trading_days")).alias("idle_days"),
        (streak_days * money(target) - F.col("revenue"))
        .cast("double")
        .alias("shortfall"),
    )


def find_target_reached_dates(
    lines: DataFrame, products: DataFrame, annual_targets: PeriodTargets
) -> DataFrame:
    """Return the totals per store and year, and the first day each reached its target."""
    increments = union_by_name(
        daily_revenue(lines, products),
        count_first_occurrences(
            store_lines_by_day(lines), "product_id", "new_products"
        ),
    ).withColumn("sale_year", F.year("sale_day"))
    ytd_window = Window.partitionBy("store_id", "sale_year").orderBy("sale_day")

    def day_if_reached(column: str, target: Column | int) -> Column:
        return F.when(F.sum(column).over(ytd_window) >= target, F.col("sale_day"))

    return (
        increments.withColumn(
            "revenue_day", day_if_reached("revenue", money(annual_targets.revenue))
        )
        .withColumn(
            "products_day",
            day_if_reached("new_products", annual_targets.distinct_products),
        )
        .groupBy("store_id", "sale_year")
        .agg(
            total("revenue").cast("double").alias("revenue"),
            safe_divide(total("revenue"), F.lit(annual_targets.revenue)).alias(
                "attainment"
            ),
            F.min("revenue_day").alias("revenue_reached_on"),
            total("new_products").alias("distinct_products"),
            F.min("products_day").alias("products_reached_on"),
        )
    )


def compute_store_pacing(
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    report_date: date,
    target: float,
) -> DataFrame:
    """Compare each listed store's year-to-date revenue with the prorated ``target``.

    The target is prorated by the share of last year's revenue the chain had earned by the same
    date. This requires a complete prior year, with sales in its first week and in every month.
    Otherwise, it falls back to the elapsed share of the year's days.
    """
    year_end = date(report_date.year, 12, 31)
    two_year_lines = filter_days(lines, date(report_date.year - 1, 1, 1), report_date)
    is_last_year = F.year("sale_date") < report_date.year
    # Bit 0 marks the year's first week, and bits 1 to 12 mark its months.
    coverage_mask = F.expr(
        "shiftleft(1, month(sale_date)) | int(dayofyear(sale_date) <= 7)"
    )
    store_totals = materialize(
        with_revenue(two_year_lines, products, how="inner")
        .groupBy("store_id")
        .agg(
            total("revenue", where=in_ytd(report_date)).alias("this_year"),
            total("revenue", where=in_ytd(year_before(report_date))).alias("by_then"),
            total("revenue", where=is_last_year).alias("last_year"),
            F.bit_or(F.when(is_last_year, coverage_mask)).alias("traded"),
        )
    )
    seasonal_share = safe_divide(F.sum("by_then"), F.sum("last_year"))
    calendar_share = report_date.timetuple().tm_yday / year_end.timetuple().tm_yday
    use_seasonal_share = (
        (F.bit_count(F.bit_or("traded")) == 13)
        & (seasonal_share > 0)
        & (seasonal_share <= 1)
    )
    expected_share = F.when(use_seasonal_share, seasonal_share).otherwise(
        calendar_share
    )
    revenue = zero_if_null("this_year").cast("double")
    share = F.col("share_due")
    days_left = F.lit((year_end - report_date).days)
    return (
        stores.join(store_totals, "store_id", "left")
        .withColumn("share_due", store_totals.select(expected_share).scalar())
        .select(
            "store_id",
            revenue.alias("revenue"),
            (share * target).alias("paced_target"),
            target_status(revenue, share * target).alias("status"),
            (revenue / share).alias("projected_revenue"),
            safe_divide(F.greatest(target - revenue, F.lit(0)), days_left).alias(
                "needed_per_day"
            ),
        )
    )


def target_pacing(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Report whether each store is on pace for the annual revenue target, and the run rate needed.

    The scorecard compares the year to date with the full-year target, so for most of the year
    it is red even for a store that is on pace.
    """
    tables = Tables(spark, data_dir)
    target = targets.ytd.revenue
    return compute_store_pacing(
        tables.lines, tables.products, tables.stores, report_date, target
    )


def target_hit_rates(
    spark: SparkSession, data_dir: str, *, targets: Targets = DEFAULT_TARGETS
) -> DataFrame:
    """Count how often each store met each of its daily targets, by month.

    Only trading days count: those on which the store sold a listed product.
    """
    tables = Tables(spark, data_dir)
    return compute_monthly_hit_rates(tables.lines, tables.products, targets.daily)


def target_miss_streaks(
    spark: SparkSession, data_dir: str, *, targets: Targets = DEFAULT_TARGETS
) -> DataFrame:
    """List streaks of seven or more consecutive days below the daily revenue target.

    A day without sales between a listed store's first and last trading day counts as a miss.
    ``shortfall`` is the total gap between target and revenue over the streak.
    """
    tables = Tables(spark, data_dir)
    store_days = filter_listed_stores(
        daily_revenue(tables.lines, tables.products), tables.stores
    )
    return find_miss_streaks(store_days, targets.daily.revenue)


def annual_target_dates(
    spark: SparkSession, data_dir: str, *, targets: Targets = DEFAULT_TARGETS
) -> DataFrame:
    """Return the dates each store first reached its annual revenue and diversity targets, by year.

    A date is null if the target was never reached. It is kept even if later returns bring the
    total back below the target.
    """
    tables = Tables(spark, data_dir)
    return find_target_reached_dates(tables.lines, tables.products, targets.ytd)
