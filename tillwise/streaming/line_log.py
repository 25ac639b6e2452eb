"""Persistent log of the till lines processed by a stream.

Exact distinct counts and deduplication require the full line history, since late-arriving data can
belong to any day. Using Spark's state store would put the whole sales history on the executors'
disks and reload it on every start. The history is stored in a table instead, so each micro-batch
reads only the days it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, sale_day
from tillwise.sources.schemas import LINE_COLUMNS, TABLE_SCHEMAS, to_ddl
from tillwise.storage import materialize
from tillwise.streaming.runs import StreamRun

_LOG_SCHEMA = {
    **{name: TABLE_SCHEMAS["till_lines"][name] for name in LINE_COLUMNS},
    "sale_day": "date",
    "sale_month": "string",
}


class LineLog:
    """Append-only log of till lines, partitioned by sale month and sorted by ``sale_day``."""

    def __init__(self, run: StreamRun) -> None:
        self.table = run.table("lines", to_ddl(_LOG_SCHEMA), by_month="sale_month")

    def append(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's lines to the log and return the persisted rows."""
        dated_lines = lines.withColumns(
            {"sale_day": sale_day(), "sale_month": month_label(sale_day())}
        )
        sorted_lines = dated_lines.sortWithinPartitions("sale_month", "sale_day")
        return self.table.write(sorted_lines, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def earlier_like(
        self, lines: DataFrame, key_column: str, batch_id: int
    ) -> DataFrame:
        """Return lines from earlier batches that match ``lines`` on sale day and ``key_column``."""
        history = self.table.read(before=batch_id)
        if batch_id == 0:
            return history
        join_key = F.struct(key_column, sale_day().alias("day"))
        batch_keys = materialize(lines.select(join_key.alias("key")).distinct())
        # Collect the few affected days as literals for partition pruning and predicate pushdown.
        days = (
            batch_keys.select("key.day", month_label(F.col("key.day")))
            .distinct()
            .collect()
        )
        month_filter = F.col("sale_month").isin({month for _, month in days})
        day_filter = F.col("sale_day").isNull() | F.col("sale_day").isin(
            [day for day, _ in days if day]
        )
        return history.filter(month_filter & day_filter).join(
            batch_keys, join_key == F.col("key"), "left_semi"
        )
