"""Row numbers and running aggregates over groups that are too large for one task.

A plain window sorts each group in a single task, which does not scale to "all stores of a period"
or "all lines of the largest store". Here each group is split into *bands*, contiguous ranges of
its sort order. Bands are processed in parallel, then joined to a table with one row per band
that holds the aggregate of the group's preceding bands. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import zero_if_null
from tillwise.storage import materialize

BAND = "_band"

Order = Sequence[Column | str]


def assign_range_bands(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by``, and add the partition id as ``BAND``.

    Spark samples the range boundaries, so the result is materialized immediately: every later
    use, and every retry after a lost executor, must see the same bands.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(BAND, F.spark_partition_id()))


def _accumulate(
    banded: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    band_key = [*keys, BAND]
    start = Window.unboundedPreceding
    prior_bands_window = Window.partitionBy(*keys).orderBy(BAND).rowsBetween(start, -1)
    running_window = (
        Window.partitionBy(*band_key).orderBy(*order_by).rowsBetween(start, 0)
    )
    prior_aggs = [
        aggregate(name).over(prior_bands_window).alias(name) for name in values
    ]
    carryover = (
        banded.groupBy(*band_key)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(*band_key, *prior_aggs)
        .dropna(how="all", subset=list(values))
        .select(*band_key, F.struct(*values).alias("_carried"))
    )
    running_cols = {
        name: combine(aggregate(value).over(running_window), F.col("_carried")[name])
        for name, value in values.items()
    }
    return (
        banded.join(carryover, band_key, "left")
        .withColumns(running_cols)
        .drop(BAND, "_carried")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
    band: Column | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``amounts``.

    ``order_by`` must have no ties. To avoid the materialization in ``assign_range_bands``, pass a
    ``band`` expression that increases with the sort order and has a bounded row count per value.
    """
    banded = (
        assign_range_bands(df, keys, order_by)
        if band is None
        else df.withColumn(BAND, band)
    )
    return _accumulate(
        banded,
        keys,
        order_by,
        amounts,
        F.sum,
        lambda a, b: zero_if_null(a) + zero_if_null(b),
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str
) -> DataFrame:
    """Fill each null in ``column`` with the last preceding non-null value in its group.

    Values must increase with ``order_by``, e.g. a struct whose first field is the timestamp.
    """
    banded = assign_range_bands(df, keys, order_by)
    return _accumulate(
        banded, keys, order_by, {column: F.col(column)}, F.max, F.greatest
    )


def with_position(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return running_totals(df, keys, order_by, {"position": F.lit(1)})


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    For limits below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every task before the shuffle, so no single task receives a large group in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
