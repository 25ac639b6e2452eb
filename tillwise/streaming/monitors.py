"""Streaming monitors that detect store inactivity and return spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import hours, month_label, seconds_between
from tillwise.functions.numbers import total
from tillwise.operators.filters import filter_not_null, filter_listed_stores
from tillwise.operators.joins import union_by_name
from tillwise.sources.tables import Tables
from tillwise.storage import materialize
from tillwise.streaming.runs import StreamRun

INACTIVITY_THRESHOLD_HOURS = 72

RETURN_WINDOW_DAYS = 7
MIN_RETURNED_UNITS = 10
# Flag a window when the ratio of sold to returned units is at or below this value.
SOLD_PER_RETURN_THRESHOLD = 5

_ARRIVAL_BOUNDS_SCHEMA = "store_id string, first timestamp_ntz, last timestamp_ntz"
_INACTIVITY_GAP_SCHEMA = (
    "store_id string, silent_since timestamp_ntz, resumed_at timestamp_ntz, silent_seconds bigint, "
    "month string"
)


def compute_arrival_spans(lines: DataFrame) -> DataFrame:
    """Compute the ``first`` and ``last`` arrival time per store and tumbling window.

    Windows are ``INACTIVITY_THRESHOLD_HOURS`` long, so none can contain an entire inactivity gap.
    These two timestamps are therefore enough to detect gaps, even if lines arrive out of order.
    """
    tumbling_window = F.window("received_at", f"{INACTIVITY_THRESHOLD_HOURS} hours")
    spans = lines.groupBy("store_id", tumbling_window).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return spans.drop("window")


def find_changed_gaps(
    spans: DataFrame, arrival_bounds: DataFrame, closed_gaps: DataFrame
) -> DataFrame:
    """Return closed gaps added or changed by new ``spans``, keyed by store and ``resumed_at``.

    ``arrival_bounds`` holds each store's previous ``first`` and ``last`` arrival time, and
    ``closed_gaps`` holds the existing inactivity gaps that a new span may overlap. A gap that no
    longer qualifies is returned as a tombstone with a null ``silent_since``.
    """
    closed_gaps = closed_gaps.join(spans, "store_id", "left_semi")
    all_bounds = union_by_name(
        spans, arrival_bounds.join(spans, "store_id", "left_semi")
    )
    endpoints = union_by_name(
        all_bounds.select("store_id", F.explode(F.array("first", "last")).alias("at")),
        closed_gaps.withColumn("at", F.explode(F.array("silent_since", "resumed_at"))),
    )
    store_window = Window.partitionBy("store_id").orderBy("at")
    gap_end = F.col("at")
    gap_start = F.col("since")
    candidate_gaps = (
        endpoints.groupBy("store_id", "at")
        .agg(
            F.min("resumed_at").alias("ends"), F.max("resumed_at").alias("quiet_until")
        )
        .withColumn("since", F.lag("at").over(store_window))
        .withColumn(
            "quiet_until",
            F.lag(F.max("quiet_until").over(store_window)).over(store_window),
        )
        .join(arrival_bounds, "store_id", "left")
    )
    overlaps_history = (gap_start < F.col("last")) & (gap_end > F.col("first"))
    had_no_arrivals = ~overlaps_history.eqNullSafe(True) | (
        gap_end <= F.col("quiet_until")
    )
    is_inactive = had_no_arrivals & (
        gap_end > gap_start + hours(INACTIVITY_THRESHOLD_HOURS)
    )
    return candidate_gaps.filter(is_inactive | (gap_end == F.col("ends"))).select(
        "store_id",
        F.when(is_inactive, gap_start).alias("silent_since"),
        gap_end.alias("resumed_at"),
        F.when(is_inactive, seconds_between(gap_start, gap_end)).alias(
            "silent_seconds"
        ),
    )


def find_open_gaps(arrival_bounds: DataFrame) -> DataFrame:
    """Return ongoing inactivity gaps, measured up to the latest arrival across all stores."""
    last_arrival = F.col("last")
    global_last_arrival = F.col("end")
    return (
        arrival_bounds.withColumn("end", arrival_bounds.select(F.max("last")).scalar())
        .filter(global_last_arrival > last_arrival + hours(INACTIVITY_THRESHOLD_HOURS))
        .select(
            "store_id",
            last_arrival.alias("silent_since"),
            F.lit(None).cast("timestamp_ntz").alias("resumed_at"),
            seconds_between(last_arrival, global_last_arrival).alias("silent_seconds"),
        )
    )


def aggregate_return_windows(lines: DataFrame) -> DataFrame:
    """Sum units sold and returned per store and sliding window, and flag return spikes.

    Only windows with at least ``MIN_RETURNED_UNITS`` are emitted. Returned units never decrease,
    so an emitted window keeps passing the filter and a later update can reset ``flagged`` to false.
    """
    quantity = F.col("quantity")
    units_returned = F.col("units_returned")
    sliding_window = F.window("sale_date", f"{RETURN_WINDOW_DAYS} days", "1 day")
    return (
        filter_not_null(lines, "store_id", "sale_date", "quantity")
        .groupBy("store_id", sliding_window)
        .agg(
            total(quantity, where=quantity > 0).alias("units_sold"),
            total(-quantity, where=quantity < 0).alias("units_returned"),
        )
        .filter(units_returned >= MIN_RETURNED_UNITS)
        .select(
            "store_id",
            F.col("window.start").cast("date").alias("window_start"),
            "units_sold",
            "units_returned",
            (units_returned * SOLD_PER_RETURN_THRESHOLD >= F.col("units_sold")).alias(
                "flagged"
            ),
        )
    )


def stream_silent_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of gaps in which a listed store sent no data for over three days.

    A gap more often indicates a failed upload than a closed store. While a gap is open,
    ``resumed_at`` is null and its duration is measured up to the latest arrival across all stores.
    Each micro-batch reads one state row per store and upserts only the gaps it closes or shortens.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, "silent_stores")
    bounds_table = run.table("extents", _ARRIVAL_BOUNDS_SCHEMA)
    gaps_table = run.table(
        "silences",
        _INACTIVITY_GAP_SCHEMA,
        keys=["store_id", "resumed_at"],
        by_month="month",
    )

    def prepare_for_write(gaps: DataFrame) -> DataFrame:
        month = month_label(F.col("resumed_at"))
        return filter_listed_stores(gaps, tables.stores).withColumn("month", month)

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        spans = materialize(compute_arrival_spans(lines), spark)
        previous_bounds = bounds_table.read_last_batch(batch_id)
        # A batch can only shorten gaps that end after its earliest arrival.
        first_month = spans.select(month_label(F.min("first"))).first()[0]
        existing_gaps = gaps_table.read(batch_id, F.col("month") >= first_month)
        changed_gaps = find_changed_gaps(
            spans, previous_bounds, filter_not_null(existing_gaps, "silent_since")
        )
        bounds_aggs = F.min("first").alias("first"), F.max("last").alias("last")
        updated_bounds = bounds_table.write_anew(
            union_by_name(spans, previous_bounds).groupBy("store_id").agg(*bounds_aggs),
            batch_id,
        )
        gaps_table.write_provisional(prepare_for_write(find_open_gaps(updated_bounds)))
        gaps_table.write(prepare_for_write(changed_gaps), batch_id)

    arrivals = tables.stream("till_lines", files_per_batch).select(
        "store_id", "received_at"
    )
    run.catch_up(arrivals, upsert_batch)
    return union_by_name(
        filter_not_null(gaps_table.read(), "silent_since"),
        gaps_table.read_provisional(),
    ).drop("month")


def stream_return_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of seven-day windows in which a store had unusually high returns.

    Windows slide by one day. A window is flagged while its returns are at least ten units
    and at least a fifth of the units sold.
    """
    run = StreamRun(spark, output_dir, "return_spikes")
    updates = aggregate_return_windows(
        Tables(spark, data_dir).stream("till_lines", files_per_batch)
    )
    windows_table = run.table(
        "windows", updates.schema, keys=["store_id", "window_start"]
    )
    run.catch_up(updates, windows_table.write, mode="update")
    return windows_table.read().filter("flagged").drop("flagged")
