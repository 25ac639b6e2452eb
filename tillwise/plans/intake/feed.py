"""Ingestion of raw text records from the till feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.parsing import parse_sale_date, parse_whole_number
from tillwise.operators.joins import union_by_name
from tillwise.session import run_concurrently
from tillwise.sinks.tables import SavedTable
from tillwise.sources.schemas import LINE_COLUMNS
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, resolve_output_folder, tidy

ACCEPTED = "accepted"

# Parser and error code for each validated field, in validation order.
_FIELD_VALIDATORS = {
    "sales_code": (parse_whole_number, "bad_code"),
    "sale_date": (parse_sale_date, "bad_date"),
    "quantity": (parse_whole_number, "bad_quantity"),
}


def split_record(raw_text: Column | str) -> Column:
    """Split a record into trimmed fields, converting empty fields to null."""
    return F.transform(
        F.split(raw_text, ","), lambda field: F.nullif(F.trim(field), F.lit(""))
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed and add each record's ``status`` and, if accepted, five typed fields."""
    records = feed.distinct().withColumn("fields", split_record("raw_text"))
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(LINE_COLUMNS)
    }
    values = dict(raw_fields)
    status = F.when(~F.size("fields").eqNullSafe(len(LINE_COLUMNS)), "bad_shape")
    for name, (parse, error_code) in _FIELD_VALIDATORS.items():
        values[name] = parse(raw_fields[name])
        status = status.when(
            raw_fields[name].isNotNull() & values[name].isNull(), error_code
        )
    return records.withColumn("status", status.otherwise(ACCEPTED)).select(
        *feed.columns,
        "status",
        *(
            F.when(F.col("status") == ACCEPTED, value).alias(name)
            for name, value in values.items()
        ),
    )


def load_feed(feed: DataFrame, output_dir: str) -> DataFrame:
    """Append new records to the accepted or quarantine table and return the union of both."""
    spark = feed.sparkSession
    parsed = materialize(parse_feed(feed))
    is_accepted = F.col("status") == ACCEPTED
    lines = SavedTable.under(spark, output_dir, "feed_lines")
    quarantine = SavedTable.under(spark, output_dir, "feed_quarantine")
    accepted, rejected = run_concurrently(
        spark,
        lambda: lines.add_unseen(
            parsed.filter(is_accepted).drop("status", "raw_text"), ["feed_id"]
        ),
        lambda: quarantine.add_unseen(
            parsed.filter(~is_accepted).drop(*LINE_COLUMNS), ["feed_id"]
        ),
    )
    return union_by_name(accepted.withColumn("status", F.lit(ACCEPTED)), rejected)


@tidy
def till_feed_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest comma-separated till records as typed lines.

    Returns each record's ``status``: ``accepted`` or its first validation error. Invalid records
    are quarantined with their raw text. The load is idempotent on ``feed_id``, so redeliveries and
    reruns do not create duplicates.
    """
    feed = Tables(spark, data_dir).read("till_feed")
    loaded = load_feed(feed, resolve_output_folder(spark, output_dir))
    return loaded.select("feed_id", "status", *LINE_COLUMNS)
