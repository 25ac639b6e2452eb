"""Join sales lines to the price list and compute revenue.

Revenue is quantity times the current list price, without discount, tax or rounding. Nothing is
deduplicated: a line *matches* every price list row with its product id, and each match adds to
its revenue. Lines with no match contribute no revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, salted_join

# These vary across a hot product's lines, so the join can be salted without reading other columns.
_STORE_AND_DATE_COLUMNS = ("store_id", "sale_date", "sale_day")


def price_lines(
    lines: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per price list match, with the product's name and ``unit_price``."""
    return _join_on_product(lines, products, scope, "inner")


def _join_on_product(
    lines: DataFrame,
    lookup_df: DataFrame,
    scope: Sequence[str],
    how: str,
    summed: bool = False,
) -> DataFrame:
    # Scoped data spans many small chains with their own bestsellers, so the join key is not skewed.
    if scope or summed:
        return lookup_join(lines, lookup_df, [*scope, "product_id"], how)
    salt_by = [
        name for name in _STORE_AND_DATE_COLUMNS if name in lines.columns
    ] or lines.columns
    return salted_join(lines, lookup_df, ["product_id"], how, salt_by)


def enrich_sales(
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    scope: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Return ``price_lines`` with ``store_name``. A ``left`` join keeps unmatched stores."""
    return price_lines(
        lookup_join(lines, stores, [*scope, "store_id"], how), products, scope
    )


def with_line_revenue(priced: DataFrame) -> DataFrame:
    """Add ``revenue``: negative for a return, null if the quantity or price is null."""
    return priced.withColumn("revenue", F.col("quantity") * F.col("unit_price"))


def with_revenue(
    lines: DataFrame,
    products: DataFrame,
    scope: Sequence[str] = (),
    how: str = "left",
    summed: bool = False,
) -> DataFrame:
    """Add ``revenue``, totaled over all price list matches, and a ``matched`` flag to each row.

    The price list is pre-aggregated to one summed price per product. This gives the same total as
    ``price_lines`` without join fan-out from duplicate products. An ``inner`` join keeps only
    matched rows. Set ``summed`` to skip salting when rows are already aggregated by product.
    """
    prices = products.groupBy(*scope, "product_id").agg(
        F.sum("unit_price").alias("unit_price"), F.lit(True).alias("matched")
    )
    priced = with_line_revenue(_join_on_product(lines, prices, scope, how, summed))
    return priced.withColumn("matched", F.col("matched").isNotNull()).drop("unit_price")


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the price edits with a non-null ``product_id`` and ``effective_at``."""
    return filter_not_null(edits, "product_id", "effective_at")


def latest_edit(value: Column) -> Column:
    """Aggregate to the ``value`` with the latest ``effective_at``, then the highest ``edit_id``."""
    return F.max_by(value, F.struct("effective_at", "edit_id"))


def stays_listed() -> Column:
    """Return a predicate for edits that keep the product listed (``withdrawn`` false or null)."""
    return ~F.col("withdrawn").eqNullSafe(True)
