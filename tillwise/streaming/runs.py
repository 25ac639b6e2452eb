"""Run streaming queries over all available input, with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sinks.tables import SavedTable
from tillwise.storage import materialize, resolve_output_folder, workspace
from tillwise.streaming.tables import StreamTable

# State without a watermark outgrows the heap, so default to RocksDB. Session settings override this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamRun:
    """Manage one streaming job's checkpoint and tables under an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str) -> None:
        self.spark = spark
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        by_month: str = "",
    ) -> StreamTable:
        """Return an append-only table, or an upsert table if ``keys`` are given."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return StreamTable(
            SavedTable.under(self.spark, self.folder, name), schema, keys, by_month
        )

    def catch_up(
        self,
        stream: DataFrame,
        on_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Pass all unprocessed input to ``on_batch`` in micro-batches, then stop."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with workspace():
                on_batch(batch_df, batch_id)

        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch_with_cleanup)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(self.spark):
            query = writer.start()
        query.awaitTermination()

    def keep_derived(
        self,
        name: str,
        aggregate: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rebuild a table on every micro-batch from a small, complete-mode streaming aggregate."""
        table = SavedTable.under(self.spark, self.folder, name)

        def refresh_table(batch_df: DataFrame, _: int) -> None:
            # The stream's session has adaptive query execution disabled, so use the caller's.
            table.save(transform(materialize(batch_df, self.spark)))

        self.catch_up(aggregate, refresh_table, mode="complete")
        if not table.exists():
            table.save(transform(self.spark.createDataFrame([], aggregate.schema)))
        return table.read()
