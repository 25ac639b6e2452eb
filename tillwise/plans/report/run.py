"""End-to-end daily report pipeline, from the four input tables to the outbox."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import kpis_by_period, pivot_kpis
from tillwise.operators.rankings import with_store_name
from tillwise.plans.report import exports
from tillwise.plans.report.detail import save_snapshot
from tillwise.plans.report.messages import (
    compose_board_messages,
    compose_manager_messages,
)
from tillwise.plans.report.outbox import assemble_outbox
from tillwise.plans.report.scorecard import score_stores
from tillwise.session import run_concurrently
from tillwise.settings import (
    BOARD,
    DEFAULT_MAIL,
    DEFAULT_REPORT_DATE,
    DEFAULT_RUN_DATE,
    DEFAULT_TARGETS,
    MailSettings,
    Targets,
    get_report_date,
)
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import ReportInputs, Tables
from tillwise.storage import materialize, resolve_output_folder, tidy


@dataclass(frozen=True)
class DailyReport:
    """Outputs of a single run, read back from its output directory."""

    scorecard: DataFrame
    detail: DataFrame
    rankings: DataFrame
    store_manifest: DataFrame
    outbox: DataFrame


def run_daily_report(
    inputs: ReportInputs,
    report_date: date,
    output_dir: str,
    mail: MailSettings,
    targets: Targets = DEFAULT_TARGETS,
    chains: DataFrame | None = None,
) -> DailyReport:
    """Write the tables, workbooks and outbox for ``report_date`` under ``output_dir``.

    KPIs are computed once and reused for the scorecard, rankings and messages. The outbox is
    written last, so a failed run publishes no messages. Each output overwrites only its own
    report date, so any failed run can safely be retried.

    If ``inputs`` has scope columns, ``chains`` lists the scope values to report on.
    """
    spark = inputs.lines.sparkSession
    scope = inputs.scope
    if list(scope) != ([] if chains is None else chains.columns):
        raise ValueError("chains must hold exactly the scope columns of the inputs")

    def save_partition(name: str, df: DataFrame) -> DataFrame:
        return exports.get_report_partition(spark, output_dir, name, report_date).save(
            df
        )

    archive = SavedTable.under(spark, output_dir, "sales_detail")
    kpis, detail = run_concurrently(
        spark,
        lambda: materialize(
            kpis_by_period(inputs.lines, inputs.products, report_date, scope)
        ),
        lambda: save_snapshot(inputs, report_date, archive),
    )
    wide_kpis = pivot_kpis(kpis, scope)
    named_kpis = with_store_name(kpis, inputs.stores, scope)
    scorecard, store_manifest, (rankings, board_manifest) = run_concurrently(
        spark,
        lambda: save_partition("scorecard", score_stores(inputs, wide_kpis, targets)),
        lambda: exports.export_store_workbooks(detail, report_date, output_dir, scope),
        lambda: exports.publish_rankings(named_kpis, report_date, output_dir, chains),
    )

    messages = union_by_name(
        compose_manager_messages(
            inputs, wide_kpis, report_date, targets, mail.sign_off
        ),
        compose_board_messages(inputs, named_kpis, report_date, mail.sign_off),
    )
    manifest = union_by_name(
        store_manifest, board_manifest.withColumn("store_id", F.lit(BOARD))
    )
    outbox = save_partition("outbox", assemble_outbox(messages, manifest, mail, scope))
    return DailyReport(scorecard, detail, rankings, store_manifest, outbox)


@tidy
def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    mail: MailSettings = DEFAULT_MAIL,
    targets: Targets = DEFAULT_TARGETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily report for the day before ``run_date`` and return each output's row count."""
    report_date = get_report_date(run_date)
    inputs = Tables(spark, data_dir).report_inputs()
    report = run_daily_report(
        inputs, report_date, resolve_output_folder(spark, output_dir), mail, targets
    )
    outputs = {
        "store_scorecard": report.scorecard,
        "ytd_sales_detail": report.detail,
        "store_workbooks": report.store_manifest,
        "ranking_workbooks": report.rankings,
        "message_outbox": report.outbox,
    }
    row_counts = [
        df.select(
            F.lit(name).alias("output_name"),
            F.lit(report_date).alias("report_date"),
            F.count("*").alias("row_count"),
        )
        for name, df in outputs.items()
    ]
    return union_by_name(*row_counts)


@tidy
def message_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    mail: MailSettings = DEFAULT_MAIL,
    targets: Targets = DEFAULT_TARGETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the messages and workbooks for ``report_date`` and return the messages.

    Only workbooks that were written are attached. ``missing_count`` counts the rest.
    """
    inputs = Tables(spark, data_dir).report_inputs()
    report = run_daily_report(
        inputs, report_date, resolve_output_folder(spark, output_dir), mail, targets
    )
    return report.outbox.select(
        "source_row",
        "kind",
        "report_date",
        "sender",
        "recipient",
        "subject",
        "body",
        F.get("attachments", 0).alias("first_attachment"),
        F.size("attachments").alias("attached_count"),
        F.size("missing").alias("missing_count"),
    )
