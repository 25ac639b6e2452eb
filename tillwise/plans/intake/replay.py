"""Reprocess quarantined sales with more lenient parsing rules than the initial loads use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double
from tillwise.functions.parsing import COMMON_DATE_FORMATS, parse_decimal_number
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import union_by_name
from tillwise.plans.intake.feed import split_record, till_feed_load
from tillwise.plans.intake.files import ingest_sales_workbooks
from tillwise.session import run_concurrently
from tillwise.sinks.tables import SavedTable
from tillwise.sources.files import cell_date
from tillwise.sources.schemas import LINE_COLUMNS
from tillwise.storage import materialize, resolve_output_folder, tidy

RECOVERED = "recovered"

_RECORD_KEY = ("source", "record_no")


def union_quarantines(
    feed_quarantine: DataFrame, sheet_quarantine: DataFrame
) -> DataFrame:
    """Union both quarantine tables as ``source, record_no, raw_cells, numeric_cells``."""
    return union_by_name(
        feed_quarantine.select(
            F.lit("till_feed").alias("source"),
            F.col("feed_id").alias("record_no"),
            split_record("raw_text").alias("raw_cells"),
        ),
        filter_not_null(sheet_quarantine, "source_row").select(
            F.col("file_path").alias("source"),
            F.col("source_row").alias("record_no"),
            "raw_cells",
            "numeric_cells",
        ),
    )


def reparse_records(records: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Add each record's new ``status`` and, if it is recovered, its five typed fields."""

    def get_cell(name: str) -> Column:
        index = LINE_COLUMNS.index(name)
        text = F.get("raw_cells", index)
        is_number = F.get("numeric_cells", index)
        return F.struct(text.alias("text"), is_number.alias("is_number"))

    raw_columns = {name: get_cell(name)["text"] for name in LINE_COLUMNS}
    code_cell = get_cell("sales_code")
    normalized_code = F.regexp_replace(code_cell["text"], r"(\.[0-9]*[1-9])0+\z", "$1")
    parsed_columns = raw_columns | {
        "sales_code": F.when(code_cell["is_number"], normalized_code).otherwise(
            code_cell["text"]
        ),
        "sale_date": cell_date(get_cell("sale_date"), date_formats),
        "quantity": parse_decimal_number(raw_columns["quantity"]),
    }
    status = (
        F.when(~F.size("raw_cells").eqNullSafe(len(LINE_COLUMNS)), "bad_shape")
        .when(raw_columns["sale_date"].isNotNull() & F.isnull("sale_date"), "bad_date")
        .when(
            raw_columns["quantity"].isNotNull() & F.isnull("quantity"), "bad_quantity"
        )
        .otherwise(RECOVERED)
    )
    recovered_columns = {
        name: F.when(F.col("status") == RECOVERED, F.col(name)) for name in LINE_COLUMNS
    }
    return (
        records.withColumns(parsed_columns)
        .withColumn("status", status)
        .withColumns(recovered_columns)
    )


@tidy
def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
    output_dir: str | None = None,
) -> DataFrame:
    """Recover sales quarantined only for a non-integer code, fractional quantity or date format.

    Loads the feed and sales workbooks first so that their quarantine tables are up to date.
    Recovered records are appended idempotently to ``recovered_sales``. The rest are written to
    ``replay_quarantine`` with their raw values and new rejection reason. Returns both sets.
    """
    output_dir = resolve_output_folder(spark, output_dir)

    def get_table(name: str) -> SavedTable:
        return SavedTable.under(spark, output_dir, name)

    run_concurrently(
        spark,
        lambda: till_feed_load(spark, data_dir, output_dir=output_dir),
        lambda: ingest_sales_workbooks(spark, data_dir, output_dir=output_dir),
    )
    quarantines = (
        get_table("feed_quarantine").read(),
        get_table("franchise_sales_quarantine").read(),
    )
    records = materialize(
        reparse_records(union_quarantines(*quarantines), date_formats)
    )
    valid_records = records.filter(F.col("status") == RECOVERED).select(
        *_RECORD_KEY, *LINE_COLUMNS
    )
    recovered = get_table("recovered_sales").add_unseen(valid_records, _RECORD_KEY)
    unrecovered = records.join(recovered, list(_RECORD_KEY), "left_anti").drop(
        *LINE_COLUMNS
    )
    rejects = get_table("replay_quarantine").save(unrecovered)
    combined = union_by_name(recovered.withColumn("status", F.lit(RECOVERED)), rejects)
    return combined.select(
        *_RECORD_KEY, "status", *LINE_COLUMNS[:-1], as_double("quantity")
    )
