"""Shared Spark helpers for the corpus operators.

A document table has a bigint ``doc_id`` and a string ``text``. All operators treat null text as
empty and each row as a separate document, even if its ID is null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import estimate_size_bytes
from tillwise.storage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_MIN_BYTES_PER_TASK = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if the scan is too small to use all cores."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _MIN_BYTES_PER_TASK
        else df
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of the text, used as a key for matching exact duplicates."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_row_key(docs: DataFrame, key_column: str) -> DataFrame:
    """Add a unique bigint row key that is stable across recomputation.

    Use ``doc_id`` if it is unique and non-null. Otherwise, generate IDs and materialize the result.
    """
    row_count, distinct_id_count = docs.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return docs.withColumn(key_column, F.col("doc_id").cast("long"))
    return materialize(docs.withColumn(key_column, F.monotonically_increasing_id()))


def task_count(spark: SparkSession, work_units: int) -> int:
    """Return a task count that uses all cores and gives each task a few expensive work units."""
    return max(2 * spark.sparkContext.defaultParallelism, work_units // 3)


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
