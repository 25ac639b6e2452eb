"""Compose the manager and board emails, one row per message."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import naming
from tillwise.functions.text import first_name
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import kpis_by_period, pivot_kpis
from tillwise.operators.recipients import (
    board_recipient,
    get_managed_store_ids,
    manager_recipients,
)
from tillwise.operators.scoring import scores
from tillwise.plans.report import markup
from tillwise.plans.report.board import listed_revenue, summarize_revenue
from tillwise.plans.report.scorecard import join_recipient_kpis
from tillwise.settings import (
    DEFAULT_MAIL,
    DEFAULT_REPORT_DATE,
    DEFAULT_TARGETS,
    PERIODS,
    MailSettings,
    Targets,
)
from tillwise.sources.tables import ReportInputs, Tables

_HIGHLIGHTS = {
    f"{prefix}_{period}": (prefix, period)
    for period in PERIODS
    for prefix in ("best", "worst")
}


def compose_manager_messages(
    inputs: ReportInputs,
    wide_kpis: DataFrame,
    report_date: date,
    targets: Targets,
    sign_off: str,
) -> DataFrame:
    """Build one message per manager row in the mailing list.

    The ``wanted`` column lists the path of the expected workbook attachment.
    """
    managers = manager_recipients(join_recipient_kpis(inputs, wide_kpis))
    manager_name = first_name(F.col("manager"))
    store_name = F.col("store_name")
    workbook_path = naming.store_workbook_path(
        report_date, naming.store_slug(store_name), inputs.scope
    )
    green_count = sum(
        (score.status == "green").cast("int") for score in scores(targets)
    )
    return managers.select(
        *inputs.scope,
        "source_row",
        "store_id",
        F.col("email").alias("recipient"),
        manager_name.alias("first_name"),
        naming.manager_subject(report_date, store_name).alias("subject"),
        F.array(workbook_path).alias("wanted"),
        green_count.alias("green_count"),
        markup.render_manager_body(
            manager_name, store_name, report_date, targets, sign_off
        ).alias("body"),
    )


def compose_board_messages(
    inputs: ReportInputs, store_revenue: DataFrame, report_date: date, sign_off: str
) -> DataFrame:
    """Build one message per mailing list with a board row, from the ranked stores' revenue."""
    scope = inputs.scope
    addressee = board_recipient(inputs.recipients, scope).select(
        *scope, F.struct("source_row", "store_id", "email").alias("addressee")
    )
    # Union the addressee and both period summaries (up to three rows), then aggregate to one row.
    combined = union_by_name(addressee, summarize_revenue(store_revenue, scope))
    highlights = [
        F.max(
            F.when(
                F.col("period") == period, markup.format_store_revenue(F.col(prefix))
            )
        ).alias(name)
        for name, (prefix, period) in _HIGHLIGHTS.items()
    ]
    aggregated = combined.groupBy(*scope).agg(
        F.max("addressee").alias("addressee"), *highlights
    )
    workbook_paths = [
        naming.ranking_workbook_path(report_date, period, scope) for period in PERIODS
    ]
    return filter_not_null(aggregated, "addressee").select(
        *scope,
        "addressee.source_row",
        "addressee.store_id",
        F.col("addressee.email").alias("recipient"),
        naming.board_subject(report_date).alias("subject"),
        *_HIGHLIGHTS,
        F.array(*workbook_paths).alias("wanted"),
        markup.render_board_body(report_date, sign_off).alias("body"),
    )


def kpi_table_html(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Render each managed store's daily and year-to-date KPI tables as HTML and plain text."""
    tables = Tables(spark, data_dir)
    wide_kpis = pivot_kpis(kpis_by_period(tables.lines, tables.products, report_date))
    rendered_tables = [
        F.struct(
            F.lit(period).alias("period"),
            F.lit(markup.TITLES[period]).alias("title"),
            F.concat_ws("|", *markup.kpi_cells(period, targets)).alias("cell_text"),
            F.concat_ws("|", *(s.status for s in scores(targets, [period]))).alias(
                "colours"
            ),
            markup.render_kpi_table(period, targets).alias("html"),
        )
        for period in PERIODS
    ]
    managed_kpis = get_managed_store_ids(tables.recipients).join(
        wide_kpis, "store_id", "left"
    )
    return managed_kpis.select("store_id", F.inline(F.array(*rendered_tables)))


def manager_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Compose the daily email for every manager, with their store's two KPI tables.

    Missing values render as ``n/a`` and never cause a message to be dropped. Addresses are not
    yet redirected, and ``attachment`` is the expected workbook path.
    """
    inputs = Tables(spark, data_dir).report_inputs()
    wide_kpis = pivot_kpis(kpis_by_period(inputs.lines, inputs.products, report_date))
    messages = compose_manager_messages(
        inputs, wide_kpis, report_date, targets, mail.sign_off
    )
    with_path = messages.withColumn("wanted", F.get("wanted", 0))
    return with_path.withColumnRenamed("wanted", "attachment")


def board_message(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Compose the board's email about the best and worst stores by revenue.

    It goes to the first board row of the mailing list; without one the result is empty.
    """
    tables = Tables(spark, data_dir)
    store_revenue = listed_revenue(tables, report_date)
    message = compose_board_messages(
        tables.report_inputs(), store_revenue, report_date, mail.sign_off
    )
    attachments = F.array_join("wanted", ";").alias("attachments")
    return message.select("recipient", "subject", *_HIGHLIGHTS, attachments, "body")
