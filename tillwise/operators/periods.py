"""Filters that assign sales lines to reporting periods.

The cutoff is *midnight* at the start of the report date, because most tills timestamp a sale at
midnight of its trading day. A line timestamped 10:30 on the report date is in neither period, and
enters the year to date a day later. Apply ``truncate_ytd_to_days`` to use calendar dates instead.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import format_report_date, start_of_day, sale_day
from tillwise.operators.filters import filter_not_null
from tillwise.settings import PERIODS, ALL_STORES


def in_daily(report_date: date) -> Column:
    """Return a predicate for lines in the daily period."""
    return F.col("sale_date") == start_of_day(report_date)


def in_ytd(report_date: date) -> Column:
    """Return a predicate for year-to-date lines. Using a range lets the scan skip other years."""
    year_start = date(report_date.year, 1, 1)
    return F.col("sale_date").between(
        start_of_day(year_start), start_of_day(report_date)
    )


def year_before(day: date) -> date:
    """Return the same date a year earlier, or 28 February for a leap day."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year - 1, day.month, 28 if is_leap_day else day.day)


def filter_daily(lines: DataFrame, report_date: date) -> DataFrame:
    """Return the lines timestamped exactly at midnight of the report date."""
    return lines.filter(in_daily(report_date))


def filter_ytd(lines: DataFrame, report_date: date) -> DataFrame:
    """Return the lines from 1 January through midnight of the report date."""
    return lines.filter(in_ytd(report_date))


def store_lines_by_period(lines: DataFrame, report_date: date) -> DataFrame:
    """Explode lines with a non-null store id into one row per ``period`` they belong to."""
    periods = F.when(in_daily(report_date), F.lit(list(PERIODS))).otherwise(
        F.lit(["ytd"])
    )
    ytd_lines = filter_ytd(lines, report_date).filter(F.col("store_id").isNotNull())
    return ytd_lines.withColumn("period", F.explode(periods))


def filter_days(lines: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the lines within an inclusive range of calendar days."""
    timestamp = F.col("sale_date")
    next_day = last_day + timedelta(days=1)
    return lines.filter(
        (timestamp >= start_of_day(first_day)) & (timestamp < start_of_day(next_day))
    )


def truncate_ytd_to_days(lines: DataFrame, report_date: date) -> DataFrame:
    """Return the year's lines through the end of the report date, truncated to midnight."""
    ytd_lines = filter_days(lines, date(report_date.year, 1, 1), report_date)
    return ytd_lines.withColumn("sale_date", start_of_day(sale_day()))


def store_lines_by_day(lines: DataFrame) -> DataFrame:
    """Drop lines with a null store id or date, and add the calendar ``sale_day``."""
    return filter_not_null(lines, "store_id", "sale_date").withColumn(
        "sale_day", sale_day()
    )


def grain_columns() -> list[Column]:
    """Build ``grain``, ``span`` and ``store_id`` for rows grouped by store, year and month.

    A null ``store_id`` marks a chain-wide total, and a null ``month`` a yearly total.
    """
    store, month = F.col("store_id"), F.col("month")
    store_grain = F.when(store.isNull(), "chain").otherwise("store")
    time_grain = F.when(month.isNull(), "year").otherwise("month")
    span = F.coalesce(
        format_report_date(month, "month"), format_report_date(F.col("year"), "year")
    )
    return [
        F.concat_ws("_", store_grain, time_grain).alias("grain"),
        span.alias("span"),
        F.coalesce(store, F.lit(ALL_STORES)).alias("store_id"),
    ]
