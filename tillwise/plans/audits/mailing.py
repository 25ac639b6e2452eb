"""Audits of recipient coverage and report delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import total
from tillwise.functions.text import normalize_for_matching
from tillwise.operators.joins import union_by_name
from tillwise.operators.periods import filter_ytd
from tillwise.settings import BOARD, DEFAULT_REPORT_DATE
from tillwise.sources.tables import Tables


def audit_recipient_coverage(
    lines: DataFrame, stores: DataFrame, recipients: DataFrame, report_date: date
) -> DataFrame:
    """Return every store id found in any of the three tables, with its first failed check."""
    normalized_email = F.nullif(normalize_for_matching(F.col("email")), F.lit(""))
    store_stats = union_by_name(
        stores.select("store_id", F.lit(True).alias("listed")),
        recipients.groupBy("store_id").agg(
            F.count("*").alias("recipient_rows"),
            F.count_distinct(normalized_email).alias("addresses"),
        ),
        filter_ytd(lines, report_date)
        .groupBy("store_id")
        .agg(F.count("*").alias("ytd_lines")),
    )
    counts = [
        total(name).alias(name) for name in ("recipient_rows", "addresses", "ytd_lines")
    ]
    finding = (
        F.when(~F.col("listed"), "unlisted")
        .when(F.col("recipient_rows") == 0, "no_recipient")
        .when(F.col("addresses") == 0, "no_address")
        .when(F.col("ytd_lines") == 0, "no_sales")
        .otherwise("ok")
    )
    return (
        store_stats.filter(F.col("store_id") != BOARD)
        .groupBy("store_id")
        .agg((F.count("listed") > 0).alias("listed"), *counts)
        .withColumn("finding", finding)
    )


def audit_deliveries(mail_log: DataFrame) -> DataFrame:
    """Count recipients with successful, duplicate, failed or skipped deliveries per report date."""
    recipient_key = ["store_id", "email"]
    recipient_stats = (
        mail_log.select(
            "attempt_id", "logged_at", "report_date", *recipient_key, "outcome"
        )
        .distinct()
        .groupBy("report_date", *recipient_key)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("outcome") == "sent").alias("sent"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
        )
    )
    first_date = F.min("report_date").over(Window.partitionBy(*recipient_key))
    daily_stats = (
        recipient_stats.withColumn("is_new", F.col("report_date") == first_date)
        .groupBy("report_date")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count_if(F.col("sent") > 0).alias("delivered"),
            F.count_if(F.col("sent") > 1).alias("doubled"),
            F.count_if(F.col("sent") == 0).alias("undelivered"),
            F.count_if("is_new").alias("newcomers"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
    )
    # A previously seen recipient with no attempt on this date counts as skipped. Both windows in
    # this job hold at most one row per calendar day.
    cumulative_recipients = F.sum("newcomers").over(Window.orderBy("report_date"))
    skipped = cumulative_recipients - F.col("delivered") - F.col("undelivered")
    return daily_stats.withColumn("newcomers", skipped).withColumnRenamed(
        "newcomers", "skipped"
    )


def recipient_coverage(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Check that every store has a report recipient and year-to-date sales.

    A store's ``finding`` is the first that applies of ``unlisted``, ``no_recipient``,
    ``no_address``, ``no_sales`` and ``ok``.
    """
    tables = Tables(spark, data_dir)
    return audit_recipient_coverage(
        tables.lines, tables.stores, tables.recipients, report_date
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mail log with one row per report date.

    Recipients are counted as ``delivered`` (also ``doubled`` if sent more than once),
    ``undelivered`` (no attempt succeeded) or ``skipped`` (attempted on an earlier date but not on
    this one).
    """
    return audit_deliveries(Tables(spark, data_dir).read("mail_log"))
