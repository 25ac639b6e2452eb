"""Compaction of the small files that nightly loads leave in a history partitioned by sale month."""

from __future__ import annotations

import math
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.numbers import total
from tillwise.session import BYTES_PER_TASK, run_concurrently
from tillwise.sinks.tables import SavedTable
from tillwise.sources.schemas import TABLE_SCHEMAS, to_ddl

TARGET_FILE_BYTES = 128 * 1024 * 1024

_MAX_CONCURRENT_MONTHS = 8


def get_partition_file_stats(
    spark: SparkSession, path: str
) -> dict[str, tuple[int, int]]:
    """Return the data file count and total size in bytes of each month partition."""
    month = F.regexp_extract("path", r"/sale_month=([^/]*)/[^/]*\z", 1)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    stats = (
        reader.load(path, "binaryFile")
        .groupBy(month)
        .agg(F.count("*"), F.sum("length"))
    )
    return {sale_month: (count, size) for sale_month, count, size in stats.collect()}


def repartition_by_time(lines: DataFrame, files: int, runs: int) -> DataFrame:
    """Range-partition by time into ``files`` partitions, each with ``runs`` separately sorted runs.

    This lets the reports' date filters skip most files and pages, and no task sorts a whole file.
    """
    partitioned = lines.repartitionByRange(
        files * runs, "sale_date", F.xxhash64(*lines.columns)
    )
    sorted_lines = partitioned.sortWithinPartitions("sale_date")
    if runs == 1:
        return sorted_lines
    with_file_id = sorted_lines.withColumn(
        "_file", F.floor(F.spark_partition_id() / runs).cast("int")
    )
    return with_file_id.repartitionById(files, "_file").drop("_file")


def compact_history(
    spark: SparkSession, path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each month partition of ``path`` whose files average under half the target size.

    ``path`` holds ``sale_month=`` partitions, as does each load of a ``SalesHistory``. A partition
    is replaced only once its rewrite is complete, so an interrupted run loses no data and the next
    run compacts the remaining months. Returns each month's summary statistics, read from the
    compacted history, and its file counts before and after.
    """
    if target_file_bytes <= 0:
        raise ValueError("target_file_bytes must be positive")
    history = SavedTable(spark, path)
    history.finish_swaps()

    def compact_partition(month: str, size: int) -> None:
        partition = history.part("sale_month", month)
        num_files = math.ceil(size / target_file_bytes)
        runs_per_file = math.ceil(size / num_files / BYTES_PER_TASK)
        partition.save(
            repartition_by_time(
                partition.read().drop("sale_month"), num_files, runs_per_file
            )
        )

    initial_stats = current_stats = get_partition_file_stats(spark, path)
    # Compaction may improve compression enough that a month needs a second, final pass.
    while pending_rewrites := [
        partial(compact_partition, month, size)
        for month, (count, size) in current_stats.items()
        if count > 1 + 2 * size / target_file_bytes
    ]:
        for batch in batched(pending_rewrites, _MAX_CONCURRENT_MONTHS):
            run_concurrently(spark, *batch)
        current_stats = get_partition_file_stats(spark, path)

    file_stats = spark.createDataFrame(
        [
            (month, initial_stats[month][0], *stats)
            for month, stats in current_stats.items()
        ],
        "sale_month string, files_before bigint, files_after bigint, bytes_after bigint",
    )
    lines = history.read(
        StructType.fromDDL(
            to_ddl({**TABLE_SCHEMAS["till_lines"], "sale_month": "string"})
        )
    )
    line_stats = lines.groupBy("sale_month").agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("units"),
        F.count_distinct("store_id").alias("store_count"),
        F.count_distinct(F.col("received_at").cast("date")).alias("load_count"),
    )
    return line_stats.join(file_stats, "sale_month")
