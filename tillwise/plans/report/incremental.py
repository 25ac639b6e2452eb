"""Incremental daily scorecard, computed from saved summaries and newly received lines.

A *summary* pre-aggregates all lines processed so far, and has the same columns. It holds one row
per store and product, with the summed quantity, and one per store and sales code. Prices are not
stored, so the current price list always applies to the whole year.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import (
    arrival_deadline,
    hours,
    is_midnight,
    start_of_day,
    sale_day,
)
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import kpis_by_period, pivot_kpis
from tillwise.plans.report.scorecard import score_stores
from tillwise.settings import (
    DEFAULT_REPORT_DATE,
    DEFAULT_TARGETS,
    Targets,
    get_report_date,
)
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import ReportInputs, Tables
from tillwise.storage import resolve_output_folder

# Two daily runs, a rerun of the second to simulate a restart, and a year-end run.
DEFAULT_RUNS = (
    get_report_date(DEFAULT_REPORT_DATE),
    DEFAULT_REPORT_DATE,
    DEFAULT_REPORT_DATE,
    date(DEFAULT_REPORT_DATE.year, 12, 31),
)


def summarize(lines: DataFrame, report_date: date) -> DataFrame:
    """Aggregate ``lines`` to the fewest rows that preserve the KPIs from ``report_date`` onward.

    Lines before the report date only affect year-to-date KPIs, so they are truncated to January 1.
    Later lines keep their date, and whether their timestamp was exactly midnight.
    """
    sale_ts = F.col("sale_date")
    year_start = start_of_day(date(report_date.year, 1, 1))
    normalized_ts = (
        F.when(sale_ts < start_of_day(report_date), year_start)
        .when(is_midnight(sale_ts), sale_ts)
        .otherwise(start_of_day(sale_day()) + hours(12))
    )
    normalized_lines = (
        filter_not_null(lines, "store_id")
        .filter(sale_ts >= year_start)
        .withColumn("sale_date", normalized_ts)
    )
    by_product = filter_not_null(normalized_lines, "product_id").groupBy(
        "store_id", "sale_date", "product_id"
    )
    sales_codes = filter_not_null(normalized_lines, "sales_code").select(
        "store_id", "sale_date", "sales_code"
    )
    return union_by_name(
        by_product.agg(F.sum("quantity").alias("quantity")), sales_codes.distinct()
    )


class RunningScorecard:
    """The summaries and scorecards in an output folder, partitioned by report date."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.summaries = SavedTable.under(spark, output_dir, "scorecard_summaries")
        self.open_summary = SavedTable.under(
            spark, output_dir, "scorecard_open_summary"
        )
        self.scorecards = SavedTable.under(spark, output_dir, "running_scorecard")

    def base_date(self, report_date: date) -> date | None:
        """Return the latest summary date before ``report_date``, so a rerun uses the same base."""
        saved_dates = map(date.fromisoformat, self.summaries.part_values())
        return max((day for day in saved_dates if day < report_date), default=None)

    def advance(
        self,
        inputs: ReportInputs,
        report_date: date,
        targets: Targets = DEFAULT_TARGETS,
        is_open: bool = False,
    ) -> DataFrame:
        """Merge ``inputs.lines``, received since the base date's run, and save the scorecard.

        An ``is_open`` run has no arrival cutoff, so later runs cannot tell which lines it missed.
        Its summary is saved separately and never used as a base.
        """
        lines = inputs.lines
        base_date = self.base_date(report_date)
        if base_date:
            base_summary = self.summaries.part("report_date", base_date).read()
            lines = union_by_name(lines, base_summary.drop("report_date"))
        summary_table = (
            self.open_summary
            if is_open
            else self.summaries.part("report_date", report_date)
        )
        summary = summary_table.save(summarize(lines, report_date))
        wide_kpis = pivot_kpis(kpis_by_period(summary, inputs.products, report_date))
        scorecard = score_stores(inputs, wide_kpis, targets)
        return self.scorecards.part("report_date", report_date).save(scorecard)


def incremental_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dates: Sequence[date] = DEFAULT_RUNS,
    to_the_end: bool = True,
    targets: Targets = DEFAULT_TARGETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the scorecard incrementally for each report date, without rescanning the year.

    Each run reads the lines received between the previous run's cutoff and its own. With
    ``to_the_end``, the last run reads all remaining lines. Late-arriving lines count toward the
    year to date once received, and do not change earlier scorecards. Returns every saved scorecard
    with its ``report_date``.
    """
    tables = Tables(spark, data_dir)
    received_at = F.col("received_at")
    running_scorecard = RunningScorecard(
        spark, resolve_output_folder(spark, output_dir)
    )
    for report_date in sorted(report_dates):
        lines = tables.received_lines
        is_open = to_the_end and report_date == max(report_dates)
        if base_date := running_scorecard.base_date(report_date):
            lines = lines.filter(received_at >= arrival_deadline(base_date))
        if not is_open:
            lines = lines.filter(received_at < arrival_deadline(report_date))
        inputs = ReportInputs.of(
            lines, tables.products, tables.stores, tables.recipients
        )
        running_scorecard.advance(inputs, report_date, targets, is_open)
    scorecards = running_scorecard.scorecards.read()
    return scorecards.select("report_date", *scorecards.drop("report_date").columns)
