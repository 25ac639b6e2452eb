"""Emit an alert when a store reaches its daily revenue target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import start_of_day, month_label, seconds_between
from tillwise.functions.numbers import money, zero_if_null
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.kpis import STORE_DAY
from tillwise.operators.ordering import running_totals
from tillwise.operators.periods import store_lines_by_day
from tillwise.operators.pricing import with_revenue
from tillwise.settings import DEFAULT_TARGETS, Targets
from tillwise.sources.tables import Tables
from tillwise.storage import materialize
from tillwise.streaming.runs import StreamRun

_STORE_DAY = "store_id string, sale_day date"
_ARRIVAL = f"{_STORE_DAY}, received_at timestamp_ntz, revenue decimal(38,2)"
_BALANCE = f"{_STORE_DAY}, balance decimal(38,2), announced boolean, sale_month string"
_ALERT = (
    f"{_STORE_DAY}, reached_at timestamp_ntz, revenue_then double, provisional boolean"
)


def advance(balances: DataFrame, arrivals: DataFrame, target: float) -> DataFrame:
    """Add ``arrivals`` (``revenue`` per store day and timestamp) to the previous ``balances``.

    Returns the updated balance of each store day with arrivals. ``reached_at`` and
    ``revenue_then`` are set only when the target is reached for the first time.
    """
    received_at = F.col("received_at")
    hour = zero_if_null(
        F.floor(seconds_between(start_of_day(F.col("sale_day")), received_at) / 3600)
    )
    # Hourly totals and within-hour running sums reuse this shuffle if all keys are non-nullable.
    repartitioned = filter_not_null(arrivals, *STORE_DAY).repartition(*STORE_DAY, hour)
    cumulative = running_totals(
        repartitioned, STORE_DAY, [received_at], {"gain": F.col("revenue")}, band=hour
    )
    running_balance = zero_if_null("balance") + F.col("gain")
    already_alerted = F.col("announced").eqNullSafe(True)
    target_reached = running_balance >= money(target)
    alert_time = F.when(target_reached & ~already_alerted, received_at)
    return (
        lookup_join(cumulative, balances, STORE_DAY)
        .groupBy(*STORE_DAY)
        .agg(
            F.max_by(running_balance, received_at).alias("balance"),
            F.bool_or(already_alerted | target_reached).alias("announced"),
            F.min(alert_time).alias("reached_at"),
            F.min_by(running_balance, alert_time).cast("double").alias("revenue_then"),
        )
    )


def _select_alerts(updated_balances: DataFrame, provisional: bool) -> DataFrame:
    return filter_not_null(updated_balances, "reached_at").withColumn(
        "provisional", F.lit(provisional)
    )


def _materialize_with_bounds(arrivals: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return materialized ``arrivals``, their latest timestamp and a filter on their sale months.

    Both metrics are observed during the write, avoiding a scan. Task retries affect neither.
    """
    observation = Observation()
    max_received_at = F.max("received_at").cast("string").alias("latest")
    months = F.collect_set(month_label(F.col("sale_day"))).alias("months")
    materialized = materialize(arrivals.observe(observation, max_received_at, months))
    return (
        materialized,
        F.lit(observation.get["latest"]).cast("timestamp_ntz"),
        F.col("sale_month").isin(observation.get["months"]),
    )


def stream_target_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Targets = DEFAULT_TARGETS,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert per store day, at the time its revenue first reaches the target.

    Files must arrive in ``received_at`` order. Later product returns neither retract nor repeat
    an alert. Lines with the same timestamp count together and may span two micro-batches, so the
    latest timestamp is buffered until a later one arrives. Its alerts are written immediately,
    marked ``provisional``, and replaced by the next micro-batch.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, "target_alerts")
    balances = run.table("balances", _BALANCE, keys=STORE_DAY, by_month="sale_month")
    arrival_buffer = run.table("held_back", _ARRIVAL)
    alerts = run.table("alerts", _ALERT)
    target = targets.daily.revenue
    received_at = F.col("received_at")
    sale_day = F.col("sale_day")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        priced_lines = with_revenue(
            store_lines_by_day(lines), tables.products, how="inner"
        )
        arrivals = union_by_name(
            priced_lines, arrival_buffer.read_last_batch(before=batch_id)
        )
        arrivals = arrivals.groupBy(*STORE_DAY, received_at).agg(
            F.sum("revenue").alias("revenue")
        )
        arrivals, max_received_at, month_filter = _materialize_with_bounds(arrivals)
        pending = arrival_buffer.write_anew(
            arrivals.filter(received_at == max_received_at), batch_id
        )
        finalized = arrivals.filter(received_at < max_received_at)
        updated_balances = materialize(
            advance(balances.read(batch_id, month_filter), finalized, target)
        )
        balances.write(
            updated_balances.withColumn("sale_month", month_label(sale_day)), batch_id
        )
        provisional_balances = advance(
            balances.read(months=balances.months_of(pending, sale_day)), pending, target
        )
        # Overwrite provisional alerts first so that the table never contains a duplicate alert.
        alerts.write_provisional(_select_alerts(provisional_balances, provisional=True))
        alerts.write(_select_alerts(updated_balances, provisional=False), batch_id)

    run.catch_up(tables.stream("till_lines", files_per_batch), process_batch)
    return union_by_name(alerts.read(), alerts.read_provisional()).drop("provisional")
