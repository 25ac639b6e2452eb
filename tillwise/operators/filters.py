"""Row filters based on column values. See ``periods`` for date filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep line items with a product id and a positive quantity, which excludes returns."""
    return filter_not_null(lines, "product_id").filter(F.col("quantity") > 0)


def filter_store(lines: DataFrame, store_id: str) -> DataFrame:
    """Keep one store's line items, for investigating a single report."""
    return lines.filter(F.col("store_id") == store_id)


def filter_listed_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep rows whose ``store_id`` appears in ``stores``."""
    return df.join(stores, "store_id", "left_semi")
