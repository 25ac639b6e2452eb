"""Streaming sink tables with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.dates import month_label
from tillwise.sinks.tables import SavedTable

PARTS_PER_MERGE = 16

_PROVISIONAL = "provisional"
_BATCH_RANGE_SEPARATOR = "to"


def _format_batch_range(batches: range) -> str:
    return (
        f"{batches[0]}{_BATCH_RANGE_SEPARATOR}{batches[-1]}"
        if len(batches) > 1
        else str(batches[0])
    )


@dataclass(frozen=True)
class StreamTable:
    """A table partitioned by batch, so a replayed batch idempotently overwrites its own output.

    Without ``keys`` the table is append-only. With ``keys``, each partition holds changed rows and
    reads return the latest row per key. Every ``PARTS_PER_MERGE`` completed partitions covering the
    same number of batches are compacted into one, so partition count and write amplification grow
    only logarithmically with the number of batches. ``by_month`` names a month label column used
    to subpartition each batch partition.
    """

    saved: SavedTable
    schema: StructType
    keys: Sequence[str] = ()
    by_month: str = ""

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append or upsert a batch and return the persisted rows. Earlier reads become stale."""
        written_df = self._save(df, batch_id)
        compaction_size = 1
        while batch_id and batch_id % (compaction_size * PARTS_PER_MERGE) == 0:
            compaction_size *= PARTS_PER_MERGE
        compaction_range = range(batch_id - compaction_size, batch_id)
        source_partitions = [
            partition
            for partition in self._current(batch_id)
            if partition[0] in compaction_range
        ]
        if len(source_partitions) > 1:
            self._save(
                self._read(source_partitions), _format_batch_range(compaction_range)
            )
        if compaction_size > 1:
            self._retire(set(self._parts()) - set(self._current(None)))
        return written_df

    def write_anew(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a full snapshot, retaining the previous one in case this batch is replayed."""
        written_df = self._save(df, batch_id)
        self._retire(self._current(batch_id)[:-1])
        return written_df

    def write_provisional(self, df: DataFrame) -> None:
        """Overwrite the provisional partition, which holds rows a later batch may still change."""
        self._save(df, _PROVISIONAL)

    def read(
        self, before: int | None = None, months: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was prior to batch ``before`` and filtered by ``months``."""
        return self._read(self._current(before), months)

    def read_last_batch(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot written by ``write_anew``, prior to batch ``before`` if given."""
        return self._read(self._current(before)[-1:])

    def read_provisional(self) -> DataFrame:
        partition = self.saved.part("batch", _PROVISIONAL)
        return (
            partition.read(self.schema).drop("batch")
            if partition.exists()
            else self._read([])
        )

    def months_of(self, df: DataFrame, *timestamps: Column) -> Column:
        """Build a partition pruning predicate for the months of ``timestamps`` in ``df``."""
        labels = df.select(F.explode(F.array(*map(month_label, timestamps)))).distinct()
        return F.col(self.by_month).isin([label for (label,) in labels.collect()])

    def _save(self, df: DataFrame, partition_value: object) -> DataFrame:
        partition = self.saved.part("batch", partition_value)
        subpartition_columns = [self.by_month] if self.by_month else []
        return partition.save(df.select(*self.schema.names), subpartition_columns).drop(
            "batch"
        )

    def _retire(self, partitions: Sequence[range] | set[range]) -> None:
        for partition in partitions:
            self.saved.part("batch", _format_batch_range(partition)).retire()

    def _parts(self) -> list[range]:
        batch_bounds = [
            value.split(_BATCH_RANGE_SEPARATOR)
            for value in self.saved.part_values()
            if value != _PROVISIONAL
        ]
        return [range(int(bounds[0]), int(bounds[-1]) + 1) for bounds in batch_bounds]

    def _current(self, before: int | None) -> list[range]:
        """List active partitions in batch order, skipping leftovers of an interrupted compaction."""
        active: list[range] = []
        for partition in sorted(
            self._parts(), key=lambda partition: (partition.start, -partition.stop)
        ):
            if (before is None or partition.stop <= before) and not (
                active and partition[0] in active[-1]
            ):
                active.append(partition)
        return active

    def _read(
        self, partitions: Sequence[range], months: Column | None = None
    ) -> DataFrame:
        if not partitions:
            return self.saved.spark.createDataFrame([], self.schema).limit(0)
        # Empty partitions may have no files, so partition discovery could miss the batch column.
        read_schema = StructType(list(self.schema)).add("batch", "string")
        df = self.saved.read_parts(
            "batch", map(_format_batch_range, partitions), read_schema
        )
        df = df if months is None else df.filter(months)
        if not self.keys or len(partitions) == 1:
            return df.drop("batch")
        last_batch_id = F.substring_index(
            F.col("batch").cast("string"), _BATCH_RANGE_SEPARATOR, -1
        ).cast("long")
        latest_row = F.max_by(F.struct(*self.schema.names), last_batch_id)
        return df.groupBy(*self.keys).agg(latest_row.alias("latest")).select("latest.*")
