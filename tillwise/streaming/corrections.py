"""Match incoming corrections to the sales lines they restate.

Either stream can lag the other indefinitely, so a stream-stream join could never evict state.
Arrivals are stored in a table instead, and each micro-batch matches only the corrections that are
new or whose sale has new lines. Both tables are partitioned by month, and a micro-batch reads only
the partitions that overlap the time windows of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import hours, local_timestamp_lit, month_label
from tillwise.functions.numbers import zero_if_null, total
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.ordering import running_totals
from tillwise.sources.schemas import SALE_KEY
from tillwise.sources.tables import Tables
from tillwise.storage import materialize
from tillwise.streaming.runs import StreamRun

# A line counts as recent if it was received within this window around the correction.
LOOKBACK_HOURS = 168
LOOKAHEAD_HOURS = 24

_ARRIVAL_SCHEMA = (
    "store_id string, sales_code bigint, received_at timestamp_ntz, lines bigint, units bigint, "
    "month string"
)
_CORRECTION_COLUMNS = ("correction_id", *SALE_KEY, "corrected_at", "new_units")
_MATCHED_CORRECTION_SCHEMA = (
    "correction_id bigint, store_id string, sales_code bigint, corrected_at timestamp_ntz, "
    "recent_lines bigint, old_units bigint, new_units bigint, needs_review boolean, month string"
)


def aggregate_sale_arrivals(lines: DataFrame) -> DataFrame:
    """Count ``lines`` and sum ``units`` per sale and arrival timestamp."""
    grouped = filter_not_null(lines, *SALE_KEY, "received_at").groupBy(
        *SALE_KEY, "received_at"
    )
    return grouped.agg(F.count("*").alias("lines"), total("quantity").alias("units"))


def match_corrections(corrections: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Enrich each correction with its sale's line and unit totals within its time window.

    The totals are the difference between the sale's running totals at the window boundaries,
    which avoids a many-to-many join for sales with many corrections and arrivals.
    """
    window_start = F.col("corrected_at") - hours(LOOKBACK_HOURS)
    window_end = F.col("corrected_at") + hours(LOOKAHEAD_HOURS)
    earliest, latest = corrections.agg(F.min(window_start), F.max(window_end)).first()
    in_range = F.lit(False)
    if earliest is not None:
        in_range = F.col("received_at").between(
            local_timestamp_lit(earliest), local_timestamp_lit(latest)
        )
    sale_keys = corrections.select(*SALE_KEY).distinct()
    candidate_arrivals = lookup_join(
        arrivals.filter(in_range), sale_keys, SALE_KEY, "left_semi"
    )

    # Bounds are inclusive: on a tie, the start sorts before arrivals (sign 0) and the end after.
    boundaries = F.array(
        F.struct(window_start.alias("received_at"), F.lit(-1).alias("sign")),
        F.struct(window_end.alias("received_at"), F.lit(1).alias("sign")),
    )
    boundary_events = filter_not_null(corrections, *SALE_KEY).select(
        "correction_id", *SALE_KEY, F.inline(boundaries)
    )
    cumulative = running_totals(
        union_by_name(candidate_arrivals.withColumn("sign", F.lit(0)), boundary_events),
        SALE_KEY,
        ["received_at", "sign", "correction_id"],
        {"lines_so_far": F.col("lines"), "units_so_far": F.col("units")},
    )
    window_totals = cumulative.groupBy("correction_id").agg(
        F.sum(F.col("sign") * F.col("lines_so_far")).alias("recent_lines"),
        F.sum(F.col("sign") * F.col("units_so_far")).alias("old_units"),
    )
    return (
        corrections.join(window_totals, "correction_id", "left")
        .fillna(0, subset=["recent_lines", "old_units"])
        .withColumn("needs_review", F.col("recent_lines") == 0)
    )


def stream_correction_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of corrections with the units originally reported for each sale.

    A correction is flagged ``needs_review`` if no line of its sale was received in the week before
    it or the day after, meaning that the sale is either old or never reached head office.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, "correction_matches")
    arrivals = run.table("arrivals", _ARRIVAL_SCHEMA, by_month="month")
    matches = run.table(
        "checked", _MATCHED_CORRECTION_SCHEMA, keys=["correction_id"], by_month="month"
    )
    received_at = F.col("received_at")
    corrected_at = F.col("corrected_at")
    lookback = hours(LOOKBACK_HOURS)
    lookahead = hours(LOOKAHEAD_HOURS)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_arrivals = aggregate_sale_arrivals(events).withColumn(
            "month", month_label(received_at)
        )
        new_arrivals = arrivals.write(new_arrivals, batch_id)
        month_filter = matches.months_of(
            new_arrivals, received_at - lookahead, received_at + lookback
        )
        candidates = matches.read(batch_id, month_filter)
        affected = lookup_join(
            candidates, new_arrivals.select(*SALE_KEY).distinct(), SALE_KEY, "left_semi"
        )
        pending = (
            union_by_name(filter_not_null(events, "correction_id"), affected)
            .select(*_CORRECTION_COLUMNS)
            .distinct()
        )
        pending = materialize(pending.withColumn("month", month_label(corrected_at)))
        month_filter = arrivals.months_of(
            pending, corrected_at - lookback, corrected_at + lookahead
        )
        recent_arrivals = arrivals.read(months=month_filter)
        matches.write(
            match_corrections(pending, recent_arrivals.drop("month")), batch_id
        )

    new_units = F.aggregate(
        "new_lines.quantity",
        F.lit(0).cast("long"),
        lambda acc, units: acc + zero_if_null(units),
    )
    corrections = tables.stream("sale_corrections", files_per_batch)
    lines = tables.stream("till_lines", files_per_batch)
    event_stream = union_by_name(
        corrections.withColumn("new_units", new_units).select(*_CORRECTION_COLUMNS),
        lines.select(*SALE_KEY, "received_at", "quantity"),
    )
    run.catch_up(event_stream, process_batch)
    return matches.read().drop("corrected_at", "month")
