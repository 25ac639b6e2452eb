"""Build the current price list and the price history from the price edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.pricing import filter_valid_edits, latest_edit, stays_listed
from tillwise.operators.timelines import merge_equal_runs
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import Tables
from tillwise.storage import tidy


def apply_price_edits(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each product's latest edit to the price list and tag every row with its ``origin``."""
    payload = F.struct("product_name", "unit_price", "withdrawn")
    latest_edits = (
        filter_valid_edits(edits)
        .groupBy("product_id")
        .agg(latest_edit(payload).alias("edit"))
    )
    existing_ids = products.select(
        "product_id", F.lit("updated").alias("origin")
    ).distinct()
    upserts = (
        latest_edits.select("product_id", "edit.*")
        .filter(stays_listed())
        .join(existing_ids, "product_id", "left")
        .fillna("inserted", subset="origin")
        .drop("withdrawn")
    )
    unchanged = lookup_join(
        products, latest_edits.select("product_id"), ["product_id"], "left_anti"
    )
    return union_by_name(unchanged.withColumn("origin", F.lit("kept")), upserts)


def build_price_intervals(edits: DataFrame) -> DataFrame:
    """Return the validity intervals of each product's prices. Withdrawals leave gaps."""
    state = F.when(stays_listed(), F.struct("unit_price"))
    states = (
        filter_valid_edits(edits)
        .groupBy("product_id", "effective_at")
        .agg(latest_edit(state).alias("state"))
    )
    intervals = merge_equal_runs(states, "product_id", "effective_at", "state")
    return intervals.filter(F.col("state").isNotNull()).select(
        "product_id",
        "valid_from",
        "valid_to",
        "state.unit_price",
        F.col("row_count").alias("edit_count"),
    )


def product_list_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest edit into the price list and save the result.

    ``origin`` is ``kept``, ``updated`` or ``inserted``. Withdrawn products are removed.
    """
    tables = Tables(spark, data_dir)
    price_list = apply_price_edits(tables.products, tables.read("price_edits"))
    saved = SavedTable.under(spark, output_dir, "price_list").save(price_list)
    return saved.withColumn("unit_price", as_double("unit_price"))


@tidy
def price_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the price history as an SCD Type 2 table for point-in-time lookups.

    ``valid_to`` is exclusive, and null for a current price. ``edit_count`` includes edits that
    did not change the price.
    """
    intervals = build_price_intervals(Tables(spark, data_dir).read("price_edits"))
    saved = SavedTable.under(spark, output_dir, "price_history").save(intervals)
    return saved.withColumn("unit_price", as_double("unit_price"))
