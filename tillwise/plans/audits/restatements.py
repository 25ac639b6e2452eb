"""Restatement audits: changes to emailed KPI statuses and to archived sales lines."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import (
    arrival_deadline,
    format_report_date,
    is_midnight,
    sale_day,
)
from tillwise.functions.numbers import (
    as_double,
    average_ticket,
    zero_if_null,
    target_status,
    total,
)
from tillwise.functions.text import format_template
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    lookup_join,
    union_by_name,
)
from tillwise.operators.kpis import kpis_by, aggregate_product_sales
from tillwise.operators.ordering import running_totals
from tillwise.operators.periods import filter_days, filter_ytd
from tillwise.plans.report.detail import sales_detail
from tillwise.plans.upkeep.prices import apply_price_edits
from tillwise.plans.upkeep.sales import apply_corrections
from tillwise.session import get_max_parallelism, unsorted_joins
from tillwise.settings import BOARD, DEFAULT_REPORT_DATE, DEFAULT_TARGETS, KPIS, Targets
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import ReportInputs, Tables
from tillwise.storage import materialize, shuffles_freed, tidy, workspace

NOTICE_SUBJECT = "Correction to the report of {day} for store {store}"

_REPORT = ["store_id", "report_date"]
_DELIVERY = ["report_date", "store_id", "email"]
_SAME_LINE = ("store_id", "sales_code", "sale_day", "product_id", "quantity")
_COPIES_PER_PAGE = 4096
# Kept small because rows take many times their on-disk size during aggregation.
_ARCHIVED_BYTES_PER_TASK = 2 * 1024 * 1024


def get_latest_deliveries(mail_log: DataFrame) -> DataFrame:
    """Return the latest successful ``sent_at`` for each store report and email address."""
    sent = mail_log.filter((F.col("outcome") == "sent") & (F.col("store_id") != BOARD))
    return sent.groupBy(*_DELIVERY).agg(F.max("logged_at").alias("sent_at"))


def kpis_as_sent(
    lines: DataFrame, products: DataFrame, send_events: DataFrame
) -> DataFrame:
    """Compute each report's daily KPIs (``sent``) from the lines received before each ``sent_at``.

    A product or sale counts from its first arrival, so the KPIs are running totals over arrival
    time. This avoids duplicating lines for a report that was sent multiple times.
    """
    matched_sales = aggregate_product_sales(
        lines, products, [*_REPORT, "received_at"]
    ).filter("matched")
    one = F.lit(1)

    def get_first_arrivals(column: str, name: str) -> DataFrame:
        grouped = filter_not_null(lines, column).groupBy(*_REPORT, column)
        return grouped.agg(
            F.min("received_at").alias("received_at"), one.alias(name)
        ).drop(column)

    events = union_by_name(
        matched_sales.select(*_REPORT, "received_at", "revenue", one.alias("matches")),
        get_first_arrivals("product_id", "distinct_products"),
        get_first_arrivals("sales_code", "distinct_sales"),
        send_events.withColumn("received_at", F.col("sent_at")),
    )
    metrics = ("revenue", "matches", "distinct_products", "distinct_sales")
    increments = events.groupBy(*_REPORT, "received_at", "sent_at").agg(
        *(total(name).alias(name) for name in metrics)
    )
    order = ["received_at", F.asc_nulls_last("sent_at")]
    cumulative = running_totals(
        increments, _REPORT, order, {name: F.col(name) for name in metrics}
    )
    sent_totals = filter_not_null(cumulative, "sent_at").filter(F.col("matches") > 0)
    return sent_totals.select(*_REPORT, "sent_at", _kpi_values().alias("sent"))


def find_status_changes(tables: Tables, targets: Targets) -> DataFrame:
    """Return each delivery's daily KPIs whose current status differs from the status sent."""
    deliveries = materialize(get_latest_deliveries(tables.read("mail_log")))
    first_day, last_day = deliveries.agg(
        F.min("report_date"), F.max("report_date")
    ).first()

    def get_reported_lines(lines: DataFrame) -> DataFrame:
        in_range = (
            filter_days(lines, first_day, last_day) if first_day else lines.limit(0)
        )
        dated = in_range.withColumn("report_date", sale_day())
        daily = dated.filter(is_midnight(F.col("sale_date")))
        return materialize(
            lookup_join(
                daily, deliveries.select(*_REPORT).distinct(), _REPORT, "left_semi"
            )
        )

    lines = tables.received_lines
    send_events = deliveries.select(*_REPORT, "sent_at")
    corrected_lines = get_reported_lines(
        apply_corrections(lines, tables.read("sale_corrections"))
    )
    final_kpis = kpis_by(corrected_lines, tables.products, _REPORT).filter("matched")

    def build_comparison(kpi: str) -> Column:
        target = F.lit(targets.of("daily", kpi))
        fields = [F.lit(kpi).alias("kpi"), F.col("sent_at"), target.alias("target")]
        for version in ("sent", "final"):
            value = F.col(version)[kpi]
            status = target_status(value, target)
            fields += [
                value.alias(f"{version}_value"),
                status.alias(f"{version}_status"),
            ]
        return F.struct(*fields)

    sent_kpis = kpis_as_sent(get_reported_lines(lines), tables.products, send_events)
    return (
        lookup_join(
            deliveries,
            final_kpis.select(*_REPORT, _kpi_values().alias("final")),
            _REPORT,
        )
        .join(sent_kpis, [*_REPORT, "sent_at"], "left")
        .select(*_DELIVERY, F.inline(F.array(*map(build_comparison, KPIS))))
        .filter(F.col("sent_status") != F.col("final_status"))
    )


def _kpi_values() -> Column:
    avg_ticket = average_ticket("revenue", "distinct_sales")
    values = [F.col("revenue"), F.col("distinct_products"), avg_ticket]
    return F.struct(
        *(value.cast("double").alias(kpi) for kpi, value in zip(KPIS, values))
    )


def compare_snapshots(old: DataFrame, new: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Return the rows ``added``, ``removed`` or ``repriced`` between two sales detail snapshots.

    Identical rows cancel one for one (a multiset difference). The remaining old and new rows for
    each line key are paired in ascending price order.
    """
    signed = union_by_name(
        old.withColumn("sign", F.lit(-1)), new.withColumn("sign", F.lit(1))
    )
    num_partitions = max(min_tasks, get_max_parallelism(signed.sparkSession))
    price_window = Window.partitionBy(*_SAME_LINE, "is_new").orderBy(
        F.asc_nulls_last("unit_price")
    )
    net_count = F.col("surplus")
    last = F.col("last")
    page = F.col("page")
    first = last - F.abs(net_count) + 1
    page_starts = F.sequence(
        first - first % _COPIES_PER_PAGE, last, F.lit(_COPIES_PER_PAGE)
    )
    positions = F.sequence(
        F.greatest(page, first), F.least(page + _COPIES_PER_PAGE - 1, last)
    )
    is_new = F.col("is_new")
    price = F.col("unit_price")
    paired = (
        # Shuffle first: matching old and new rows are only co-located afterwards, so a map-side
        # aggregation would buffer the entire scan.
        signed.repartition(num_partitions, *_SAME_LINE)
        .groupBy(*_SAME_LINE, "unit_price")
        .agg(F.sum("sign").alias("surplus"))
        .filter(net_count != 0)
        .withColumn("is_new", net_count > 0)
        .withColumn("last", F.sum(F.abs(net_count)).over(price_window) - 1)
        # Explode duplicates in pages to spread skewed line keys across tasks.
        # Old and new pages share boundaries, so rows are paired without another shuffle.
        .withColumn("page", F.explode(page_starts))
        .repartition(num_partitions, *_SAME_LINE, "page")
        .withColumn("place", F.explode(positions))
        .groupBy(*_SAME_LINE, "page", "place")
        .agg(
            F.when(F.count("*") == 2, "repriced")
            .when(F.bool_or(is_new), "added")
            .otherwise("removed")
            .alias("change"),
            F.max(F.when(~is_new, price)).alias("old_price"),
            F.max(F.when(is_new, price)).alias("new_price"),
        )
    )
    delta = zero_if_null("quantity") * (
        zero_if_null("new_price") - zero_if_null("old_price")
    )
    return paired.withColumn("revenue_change", delta).select(
        "change",
        *_SAME_LINE,
        *map(as_double, ("old_price", "new_price", "revenue_change")),
    )


def inputs_as_of(tables: Tables, report_date: date) -> ReportInputs:
    """Build report inputs with lines, corrections and price edits as of a date's morning run."""
    deadline = arrival_deadline(report_date)
    lines = apply_corrections(
        tables.received_lines.filter(F.col("received_at") < deadline),
        tables.read("sale_corrections").filter(F.col("corrected_at") < deadline),
    )
    edits = tables.read("price_edits").filter(F.col("effective_at") < deadline)
    products = materialize(apply_price_edits(tables.products, edits))
    return ReportInputs.of(lines, products, tables.stores, tables.recipients)


def _save_detail(
    inputs: ReportInputs, report_date: date, partition: SavedTable
) -> None:
    with workspace(), unsorted_joins(partition.spark), shuffles_freed(partition.spark):
        if not fits_broadcast(inputs.products):
            # A non-broadcast price join scans for hot keys first, so materialize the lines to
            # avoid computing the corrections twice.
            inputs = replace(
                inputs, lines=materialize(filter_ytd(inputs.lines, report_date))
            )
        partition.save(sales_detail(inputs, report_date, also=["product_id"]))


@tidy
def restatement_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Targets = DEFAULT_TARGETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Find daily KPI statuses that changed after they were emailed, and queue notices.

    Late-arriving lines and corrections can change a status to green, red or no data. Each affected
    delivery gets one notice in ``restatement_notices``; a later run adds another only if the
    changes differ. Returns each changed KPI with its sent and final value and status.
    """
    status_changes = materialize(find_status_changes(Tables(spark, data_dir), targets))
    change_text = F.format_string(
        "%s: was %s, is now %s", "kpi", "sent_status", "final_status"
    )
    day = format_report_date(F.col("report_date"), "full")
    notices = status_changes.groupBy(*_DELIVERY).agg(
        format_template(NOTICE_SUBJECT, day=day, store=F.col("store_id")).alias(
            "subject"
        ),
        F.sort_array(F.collect_list("kpi")).alias("kpis"),
        F.array_join(F.sort_array(F.collect_list(change_text)), "\n").alias("body"),
    )
    queue = SavedTable.under(spark, output_dir, "restatement_notices")
    queue.add_unseen(notices, [*_DELIVERY, "body"])
    return status_changes


@tidy
def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    since: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List the lines added, removed or repriced between two audit snapshots.

    The baseline is the snapshot for ``since``, by default the previous month end. A snapshot missing
    from the archive is backfilled as of its morning run; existing ones are never modified.
    ``revenue_change`` sums to the revenue difference between the two snapshots.
    """
    tables = Tables(spark, data_dir)
    archive = SavedTable.under(spark, output_dir, "audit_snapshots")

    def get_or_create_snapshot(day: date) -> DataFrame:
        partition = archive.part("report_date", day)
        if not partition.exists():
            _save_detail(inputs_as_of(tables, day), day, partition)
        return partition.read()

    since = since or report_date.replace(day=1) - timedelta(days=1)
    old = get_or_create_snapshot(since)
    new = get_or_create_snapshot(report_date)
    archived_bytes = estimate_size_bytes(old) + estimate_size_bytes(new)
    return compare_snapshots(
        old, new, min_tasks=archived_bytes // _ARCHIVED_BYTES_PER_TASK
    )
