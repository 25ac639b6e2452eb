"""Store revenue analysis: rankings, ticket distribution, anomalies and trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import week_start
from tillwise.functions.numbers import (
    as_double,
    money,
    zero_if_null,
    safe_divide,
    total,
)
from tillwise.operators.filters import filter_listed_stores
from tillwise.operators.joins import lookup_join
from tillwise.operators.kpis import (
    STORE_DAY,
    daily_revenue,
    store_revenue,
    compute_tickets,
)
from tillwise.operators.ordering import running_totals
from tillwise.operators.periods import filter_ytd, store_lines_by_day
from tillwise.operators.rankings import rank_stores
from tillwise.settings import DEFAULT_REPORT_DATE, DEFAULT_TARGETS, Targets
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, tidy

TICKET_PERCENTILES = {"p25": 25, "median": 50, "p90": 90}
MIN_DAYS_PER_WEEKDAY = 8
ANOMALY_MAD_THRESHOLD = 6
MIN_TREND_DAYS = 28

# Tickets are whole cents, so a bucket of this width holds at most 10,000 distinct values.
_TICKET_BUCKET_WIDTH = 100


def compute_weekly_ranks(
    lines: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute each listed store's weekly rank, previous week's rank and best rank to date."""
    monday = week_start(F.col("sale_day"), "Monday")
    weekly_lines = store_lines_by_day(lines).withColumn("week_start", monday)
    revenue = filter_listed_stores(
        store_revenue(weekly_lines, products, ["week_start", "store_id"]), stores
    )
    store_window = Window.partitionBy("store_id").orderBy("week_start")
    was_ranked = F.datediff("week_start", F.lag("week_start").over(store_window)) == 7
    previous_position = F.when(was_ranked, F.lag("position").over(store_window))
    return rank_stores(revenue, by=["week_start"]).select(
        "week_start",
        "store_id",
        as_double("revenue"),
        "position",
        previous_position.alias("previous_position"),
        (previous_position - F.col("position")).alias("places_gained"),
        F.min("position").over(store_window).alias("best_position"),
    )


def compute_ticket_distribution(sales: DataFrame, target: float) -> DataFrame:
    """Compute each store's exact ``ticket`` percentiles and share of sales that reach ``target``.

    Equal tickets are counted rather than sorted, and running counts are computed by ticket
    bucket, so no task ever holds all of a store's sales.
    """
    ticket = F.col("ticket")
    ticket_counts = materialize(sales.groupBy("store_id", "ticket").count())
    store_counts = ticket_counts.groupBy("store_id").agg(F.sum("count").alias("sales"))
    bucket = F.floor(ticket.cast("double") / _TICKET_BUCKET_WIDTH)
    cumulative_counts = running_totals(
        ticket_counts, ["store_id"], ["ticket"], {"place": F.col("count")}, bucket
    )
    percentiles = [
        F.min(F.when(F.col("place") * 100 >= F.col("sales") * percent, ticket))
        .cast("double")
        .alias(name)
        for name, percent in TICKET_PERCENTILES.items()
    ]
    on_target_count = total("count", where=ticket >= money(target))
    return (
        lookup_join(cumulative_counts, store_counts, ["store_id"])
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("sale_count"),
            F.min(ticket).cast("double").alias("min_ticket"),
            *percentiles,
            F.max(ticket).cast("double").alias("max_ticket"),
            safe_divide(on_target_count, F.sum("count")).alias("share_on_target"),
        )
    )


def _lower_median(values: Column) -> Column:
    return F.element_at(F.sort_array(values), F.ceil(F.size(values) / 2).cast("int"))


def detect_anomalous_days(store_days: DataFrame) -> DataFrame:
    """Return the days whose ``revenue`` is far from the median for their store and weekday.

    Distance is measured in median absolute deviations (MAD), which are robust to outliers. Each
    collected group is one store and weekday, so it grows by only one entry per week.
    """
    revenues = F.col("days.revenue")
    median = F.col("usual")
    mad = F.col("spread")
    weekday_stats = (
        store_days.groupBy("store_id", F.weekday("sale_day"))
        .agg(F.collect_list(F.struct("sale_day", "revenue")).alias("days"))
        .filter(F.size("days") >= MIN_DAYS_PER_WEEKDAY)
        .withColumn("usual", _lower_median(revenues))
        .withColumn(
            "spread", _lower_median(F.transform(revenues, lambda r: F.abs(r - median)))
        )
    )
    deviation = F.col("revenue") - median
    return (
        weekday_stats.select("store_id", "usual", "spread", F.inline("days"))
        .filter(F.abs(deviation) > ANOMALY_MAD_THRESHOLD * F.nullif(mad, F.lit(0)))
        .select(
            *STORE_DAY,
            *map(as_double, ("revenue", "usual", "spread")),
            safe_divide(deviation, mad).alias("score"),
        )
    )


def fit_linear_trends(store_days: DataFrame) -> DataFrame:
    """Fit a least-squares line to each store's daily ``revenue``, treating idle days as zero.

    No rows are generated for idle days: their count determines what they add to the sums of squares.
    """
    revenue = F.col("revenue")
    day_number = F.unix_date("sale_day")
    store_stats = store_days.groupBy("store_id").agg(
        F.min("sale_day").alias("first_day"),
        (F.max(day_number) - F.min(day_number) + 1).alias("day_count"),
        F.count("*").alias("traded"),
        F.sum(revenue).alias("sum"),
        # Twice the sum of (day - midpoint) * revenue, computed in decimals to stay exact.
        (
            2 * F.sum(day_number * revenue)
            - (F.min(day_number) + F.max(day_number)) * F.sum(revenue)
        ).alias("tilt"),
        # Rounding error would give constant revenue a tiny variance and a spurious fit.
        zero_if_null(F.when(F.min(revenue) < F.max(revenue), F.var_pop(revenue))).alias(
            "variance"
        ),
    )
    n = F.col("day_count").cast("double")
    trading_days = F.col("traded")
    ss_xx = n * (n * n - 1) / 12
    ss_xy = F.col("tilt").cast("double") / 2
    ss_yy = trading_days * (
        F.col("variance")
        + (n - trading_days) / n * safe_divide("sum", trading_days) ** 2
    )
    return store_stats.filter(F.col("day_count") >= MIN_TREND_DAYS).select(
        "store_id",
        "first_day",
        "day_count",
        safe_divide("sum", n).alias("mean_revenue"),
        safe_divide(ss_xy, ss_xx).alias("slope"),
        safe_divide(ss_xy * ss_xy, ss_xx * ss_yy).alias("r_squared"),
    )


@tidy
def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by weekly revenue and report week-over-week rank changes.

    Weeks start on Monday. ``places_gained`` is null for a store that was not ranked the week
    before.
    """
    tables = Tables(spark, data_dir)
    return compute_weekly_ranks(tables.lines, tables.products, tables.stores)


@tidy
def ticket_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Return each store's year-to-date ticket distribution, as one bulk order can skew the mean.

    Percentiles are exact and never interpolated. ``share_on_target`` is the fraction of sales
    that individually reach the average-ticket target.
    """
    tables = Tables(spark, data_dir)
    sales = compute_tickets(filter_ytd(tables.lines, report_date), tables.products)
    return compute_ticket_distribution(sales, targets.ytd.avg_ticket)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store days with anomalous revenue.

    A day's ``score`` is its deviation from the median for its store and weekday, divided by the
    median absolute deviation (``spread``). Days with an absolute score above six are listed.
    """
    tables = Tables(spark, data_dir)
    return detect_anomalous_days(daily_revenue(tables.lines, tables.products))


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to daily revenue for each listed store with four or more weeks of history.

    ``slope`` is the change in revenue per day, and ``r_squared`` is the share of variance the
    trend explains.
    """
    tables = Tables(spark, data_dir)
    store_days = daily_revenue(tables.lines, tables.products)
    return fit_linear_trends(filter_listed_stores(store_days, tables.stores))
