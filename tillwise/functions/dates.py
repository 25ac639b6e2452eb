"""Date and time column expressions.

Timestamps are local (``timestamp_ntz``). Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival cutoff: the morning run includes lines that head office received before this hour.
RUN_HOUR = 6

DATE_STYLES = {
    "full": "yyyy/MM/dd",
    "short": "MM/dd",
    "file": "yyyy_MM_dd",
    "month": "yyyy-MM",
    "year": "yyyy",
}


def start_of_day(day: date | Column) -> Column:
    """Return midnight at the start of ``day``."""
    return F.lit(day.isoformat() if isinstance(day, date) else day).cast(
        "timestamp_ntz"
    )


def local_timestamp_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hours(num_hours: int) -> Column:
    """Return an interval of ``num_hours`` hours for timestamp arithmetic."""
    return F.make_dt_interval(hours=F.lit(num_hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from ``start`` to a later ``end``."""
    return (end - start).cast("long")


def sale_day() -> Column:
    """Cast a line's ``sale_date`` to a date."""
    return F.col("sale_date").cast("date")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def week_start(day: Column, first_weekday: str) -> Column:
    """Return the latest ``first_weekday`` (such as ``"Monday"``) on or before ``day``."""
    return F.date_sub(F.next_day(day, first_weekday), 7)


def is_midnight(timestamp: Column) -> Column:
    return timestamp == start_of_day(timestamp.cast("date"))


def first_report_date(timestamp: Column) -> Column:
    """Return the first date that starts at or after ``timestamp``.

    Reports cover data through 00:00 on their date, so this is the first to include the timestamp.
    """
    day = timestamp.cast("date")
    return F.when(is_midnight(timestamp), day).otherwise(F.date_add(day, 1))


def arrival_deadline(report_date: date | Column) -> Column:
    """Return the run time for a report date. Lines received at or after this cutoff are late."""
    return start_of_day(F.date_add(F.lit(report_date), 1)) + hours(RUN_HOUR)


def first_report_date_after_arrival(received_at: Column) -> Column:
    """Return the first report date whose arrival cutoff is after ``received_at``."""
    return (received_at - hours(RUN_HOUR)).cast("date")


def report_period(run_date: Column) -> Column:
    """Return a struct of the report date (the day before ``run_date``), its year and YTD bounds."""
    report_date = F.date_sub(run_date, 1)
    return F.struct(
        report_date.alias("report_date"),
        F.year(report_date).alias("report_year"),
        start_of_day(F.trunc(report_date, "year")).alias("ytd_from"),
        start_of_day(report_date).alias("ytd_through"),
    )


def format_report_date(day: date | Column, style: str) -> Column:
    """Format a date using one of the ``DATE_STYLES``."""
    return F.date_format(F.lit(day).cast("date"), DATE_STYLES[style])


def month_label(day: Column) -> Column:
    """Return the month partition value, such as ``2024-11``, or ``undated`` for a null date."""
    return F.coalesce(format_report_date(day, "month"), F.lit("undated"))
