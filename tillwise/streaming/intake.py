"""Streaming ingestion and deduplication of sales lines and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import total
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import union_by_name
from tillwise.plans.intake.files import parse_files, get_rejects, get_valid_rows
from tillwise.sources.files import get_file_checks, is_file
from tillwise.sources.schemas import LINE_COLUMNS, SALES_FILE
from tillwise.sources.tables import Tables
from tillwise.streaming.line_log import LineLog
from tillwise.streaming.runs import StreamRun

_SALES_SCHEMA = (
    "file_path string, source_row bigint, sales_code bigint, sale_date timestamp_ntz, "
    "store_id string, product_id string, quantity bigint"
)
_QUARANTINE_SCHEMA = (
    "file_path string, source_row bigint, reason string, raw_cells array<string>"
)
_LEDGER_SCHEMA = (
    "file_path string, status string, loaded_rows bigint, quarantined_rows bigint, units bigint, "
    "first_sale timestamp_ntz, last_sale timestamp_ntz"
)


def first_copies(lines: DataFrame, existing_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that are not in ``existing_lines``.

    Lines with a null ``sales_code`` cannot be identified as duplicates and are always kept.
    """
    lines = lines.select(*LINE_COLUMNS)
    line_struct = F.struct(*LINE_COLUMNS).alias("line")
    distinct_lines = filter_not_null(lines, "sales_code").distinct().select(line_struct)
    new_lines = distinct_lines.join(
        existing_lines.select(line_struct), "line", "left_anti"
    ).select("line.*")
    return union_by_name(new_lines, lines.filter(F.col("sales_code").isNull()))


def filter_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the earliest version of each file whose path is not yet in the ledger."""
    earliest = F.min(F.struct("modified_at", "file_bytes")).alias("earliest")
    new_files = files.join(ledger, "file_path", "left_anti")
    return (
        new_files.groupBy("file_path").agg(earliest).select("file_path", "earliest.*")
    )


def build_file_ledger(
    records: DataFrame, valid_rows: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return each file's status, loaded and quarantined row counts, units and sale date range."""
    combined = union_by_name(
        get_file_checks(records),
        valid_rows,
        rejects.select("file_path", F.col("source_row").alias("bad_row")),
    )
    return combined.groupBy("file_path").agg(
        F.when(F.bool_or(F.col("status") == "ok"), "loaded")
        .otherwise("rejected")
        .alias("status"),
        F.count("source_row").alias("loaded_rows"),
        F.count("bad_row").alias("quarantined_rows"),
        # Sum as decimal so that extreme quantities in one file cannot overflow and fail the stream.
        total(F.col("quantity").cast("decimal(20,0)")).try_cast("long").alias("units"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def stream_first_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a sales table in which lines with a ``sales_code`` are deduplicated.

    Duplicates are detected no matter how long after the original they arrive.
    """
    run = StreamRun(spark, output_dir, "first_copies")
    line_log = LineLog(run)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        existing_lines = line_log.earlier_like(
            filter_not_null(lines, "sales_code"), "sales_code", batch_id
        )
        line_log.append(first_copies(lines, existing_lines), batch_id)

    lines = Tables(spark, data_dir).stream("till_lines", files_per_batch)
    run.catch_up(lines.select(*LINE_COLUMNS), process_batch)
    return line_log.read().select(*LINE_COLUMNS)


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each newly submitted sales workbook to the franchises' sales table.

    Returns the ledger of per-file ingestion results. Paths already in the ledger are skipped,
    and invalid files are quarantined without failing the stream.
    """
    run = StreamRun(spark, output_dir, "file_intake")
    sales = run.table("sales", _SALES_SCHEMA)
    quarantine = run.table("quarantine", _QUARANTINE_SCHEMA)
    ledger = run.table("ledger", _LEDGER_SCHEMA)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        records = parse_files(
            filter_new_files(files, ledger.read(before=batch_id)), SALES_FILE
        )
        valid_rows = sales.write(get_valid_rows(records, SALES_FILE), batch_id)
        rejects = quarantine.write(get_rejects(records, SALES_FILE), batch_id)
        ledger.write(build_file_ledger(records, valid_rows, rejects), batch_id)

    files = Tables(spark, data_dir).stream("source_files", files_per_batch)
    run.catch_up(files.filter(is_file(SALES_FILE)), process_batch)
    return ledger.read()
