"""Sales history table: every received line, loaded nightly and partitioned by sale month."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.dates import (
    RUN_HOUR,
    local_timestamp_lit,
    month_label,
    sale_day,
)
from tillwise.functions.numbers import total
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sinks.tables import SavedTable
from tillwise.sources.schemas import TABLE_SCHEMAS, to_ddl
from tillwise.sources.tables import Tables
from tillwise.storage import resolve_output_folder


class SalesHistory:
    """Incrementally loaded sales lines, with a ledger of committed loads.

    Each load starts at the high-water mark of the last complete load and is committed to the
    ledger only after its lines are written, so a failed load is overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.lines = SavedTable.under(spark, output_dir, "sales_history")
        self.ledger = SavedTable.under(spark, output_dir, "sales_history_loads")

    def load(self, lines: DataFrame, received_before: datetime | None = None) -> None:
        """Append lines missing from the complete loads, up to ``received_before`` if given.

        A load without a cutoff is never complete, because more lines may still arrive in its time
        range. It is provisional: readers see it like any other until the next load overwrites it.
        """
        complete_loads = [entry for entry in self._entries() if entry.received_before]
        high_water_mark = max(
            (entry.received_before for entry in complete_loads), default=datetime.min
        )
        if received_before and received_before <= high_water_mark:
            return

        received_at = F.col("received_at")
        start = local_timestamp_lit(high_water_mark)
        end = (
            local_timestamp_lit(received_before)
            if received_before
            else F.lit(None).cast("timestamp_ntz")
        )
        new_lines = lines.filter(
            (received_at >= start) & (end.isNull() | (received_at < end))
        )
        earlier_lines = lines.filter(received_at < start)
        if complete_loads and earlier_lines.count() != sum(
            entry.line_count for entry in complete_loads
        ):
            # Include late-arriving lines whose timestamps fall within an already complete load.
            loaded_lines = self.read().filter(F.col("load_no") <= len(complete_loads))
            new_lines = new_lines.union(
                earlier_lines.exceptAll(loaded_lines.select(*lines.columns))
            )

        # Rebalance to avoid small or unevenly sized files, regardless of each month's volume.
        new_lines = new_lines.withColumn("sale_month", month_label(sale_day())).hint(
            "rebalance", "sale_month"
        )
        saved = self.lines.part("load_no", len(complete_loads) + 1).save(
            new_lines, partition_by=["sale_month"]
        )
        entry = saved.select(
            start.alias("received_from"),
            end.alias("received_before"),
            F.count("*").alias("line_count"),
        )
        self.ledger.part("load_no", len(complete_loads) + 1).save(entry)

    def read(self) -> DataFrame:
        """Read the lines of all committed loads, including ``load_no`` and ``sale_month``."""
        column_types = {
            **TABLE_SCHEMAS["till_lines"],
            "load_no": "int",
            "sale_month": "string",
        }
        saved = self.lines.read(StructType.fromDDL(to_ddl(column_types)))
        return saved.filter(F.col("load_no") <= len(self.ledger.part_values()))

    def _entries(self) -> list[Row]:
        return self.ledger.read().collect() if self.ledger.exists() else []


def sales_history_load(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the sales history with the last two nightly loads and any lines received since.

    Repeating a complete load is a no-op, so the latest nightly load is safely rerun before the
    provisional one. Returns the line count, units and store count per sale month and load.
    """
    lines = Tables(spark, data_dir).received_lines
    history = SalesHistory(spark, resolve_output_folder(spark, output_dir))
    previous_cutoff = datetime.combine(report_date, time(RUN_HOUR))
    latest_cutoff = previous_cutoff + timedelta(days=1)
    for received_before in (previous_cutoff, latest_cutoff, latest_cutoff, None):
        history.load(lines, received_before)
    return (
        history.read()
        .groupBy("sale_month", "load_no")
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("units"),
            F.count_distinct("store_id").alias("store_count"),
        )
    )
