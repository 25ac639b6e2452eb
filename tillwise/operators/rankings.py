"""Rank stores by a metric in descending order, breaking ties by ascending store id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ordering import with_position


def with_store_name(
    metrics: DataFrame, stores: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``store_name`` to per-store metrics, dropping rows with no match in ``stores``."""
    return metrics.join(stores, [*scope, "store_id"])


def rank_stores(
    metrics: DataFrame, metric: str = "revenue", by: Sequence[str] = ("period",)
) -> DataFrame:
    """Add each store's ``position`` within its group. Stores with a null metric rank last."""
    return with_position(metrics, by, [F.desc_nulls_last(metric), "store_id"])


def _rank_key(metric: str) -> Column:
    return F.struct(F.col(metric).isNull(), -F.col(metric), "store_id")


def best_store(metric: str = "revenue") -> Column:
    """Aggregate to the id, name and metric of the top-ranked store, without sorting."""
    return F.min_by(F.struct("store_id", "store_name", metric), _rank_key(metric))


def worst_store(metric: str = "revenue") -> Column:
    """Aggregate to the id, name and metric of the bottom-ranked store."""
    return F.max_by(F.struct("store_id", "store_name", metric), _rank_key(metric))
