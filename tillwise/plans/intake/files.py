"""Validation and ingestion of the four files that each franchise submits.

An invalid file or row never fails a job. It goes to a quarantine table with the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double, zero_if_null
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.session import run_concurrently
from tillwise.settings import BOARD
from tillwise.sinks.tables import SavedTable
from tillwise.sources.files import (
    get_file_checks,
    is_file,
    read_file_records,
    get_rejected_records,
    typed_rows,
)
from tillwise.sources.schemas import (
    FILE_SCHEMAS,
    PRODUCTS_FILE,
    RECIPIENTS_FILE,
    SALES_FILE,
    STORES_FILE,
)
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, resolve_output_folder, tidy


def parse_files(files: DataFrame, *file_names: str) -> DataFrame:
    """Parse and materialize the named files for reuse by ``get_valid_rows`` and ``get_rejects``."""
    return materialize(
        read_file_records(files, {name: FILE_SCHEMAS[name] for name in file_names})
    )


def get_valid_rows(records: DataFrame, file_name: str) -> DataFrame:
    """Return valid rows from all files with this name, using the chain tables' column names."""
    rows = typed_rows(records.filter(is_file(file_name)), FILE_SCHEMAS[file_name])
    return rows.withColumnRenamed("date", "sale_date")


def get_rejects(records: DataFrame, *file_names: str) -> DataFrame:
    """Return the rejected files and rows for the given file names."""
    return union_by_name(
        *(
            get_rejected_records(records.filter(is_file(name)), FILE_SCHEMAS[name])
            for name in file_names
        )
    )


def check_files(files: DataFrame) -> DataFrame:
    """Return ``status``, ``headers`` and ``missing`` for every file, including ignored ones."""
    is_expected = F.greatest(*map(is_file, FILE_SCHEMAS))
    ignored = files.filter(~is_expected).select(
        "file_path", F.lit("ignored").alias("status")
    )
    checks = union_by_name(
        get_file_checks(read_file_records(files, FILE_SCHEMAS)), ignored
    )
    return checks.withColumns(
        {name: F.array_join(name, "|") for name in ("headers", "missing")}
    )


def load_files(
    files: DataFrame, file_name: str, table: str, output_dir: str | None
) -> DataFrame:
    """Load the named files into ``table`` and ``<table>_quarantine`` and return the valid rows."""
    spark = files.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)
    records = parse_files(files, file_name)
    target = SavedTable.under(spark, output_dir, table)
    quarantine = SavedTable.under(spark, output_dir, f"{table}_quarantine")
    valid_rows, _ = run_concurrently(
        spark,
        lambda: target.save(get_valid_rows(records, file_name)),
        lambda: quarantine.save(get_rejects(records, file_name)),
    )
    return valid_rows


def source_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate franchise files and report problems before anything is loaded.

    A file's status is ``ok``, ``unreadable``, ``colliding_columns``, ``missing_columns``, or
    ``ignored`` if it is not one of the four expected inputs.
    """
    return check_files(Tables(spark, data_dir).source_files)


@tidy
def ingest_sales_workbooks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load every franchise's ``sales.xlsx`` into a single typed table.

    Columns may be in any order, and dates may be Excel serial numbers or text. Rows with an
    unparseable code, date or quantity are quarantined. ``source_row`` identifies the original row.
    """
    files = Tables(spark, data_dir).source_files
    return load_files(files, SALES_FILE, "franchise_sales", output_dir)


@tidy
def ingest_product_workbooks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Turn every franchise's ``products.xlsx`` into rows of one saved price list.

    A price must be a number, and is rounded to the cent. ``id_rows`` says how often a file lists
    the row's product, because each listing earns revenue.
    """
    files = Tables(spark, data_dir).source_files
    products = load_files(files, PRODUCTS_FILE, "franchise_products", output_dir)
    join_keys = ["file_path", "product_id"]
    counts = products.groupBy(*join_keys).agg(F.count("*").alias("id_rows"))
    return lookup_join(products, counts, join_keys).select(
        "file_path",
        "source_row",
        "product_id",
        "product_name",
        as_double("unit_price"),
        zero_if_null("id_rows").alias("id_rows"),
    )


@tidy
def ingest_recipient_workbooks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load every franchise's ``emails.xlsx`` into a single recipients table.

    A row's ``kind`` is ``manager``, or ``board`` for its file's first board row. Later board rows
    receive no email and are marked ``unused``.
    """
    files = Tables(spark, data_dir).source_files
    recipients = load_files(files, RECIPIENTS_FILE, "franchise_recipients", output_dir)
    is_board = F.col("store_id") == BOARD
    first_board_rows = (
        recipients.filter(is_board)
        .groupBy("file_path")
        .agg(F.min("source_row").alias("first"))
    )
    kind = (
        F.when(F.col("source_row") == F.col("first"), "board")
        .when(is_board, "unused")
        .otherwise("manager")
    )
    return (
        lookup_join(recipients, first_board_rows, ["file_path"])
        .withColumn("kind", kind)
        .drop("first")
    )


@tidy
def ingest_store_lists(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load every franchise's ``stores.csv`` into a single stores table.

    Columns are resolved from each file's header. Text is kept verbatim and duplicates are retained.
    """
    files = Tables(spark, data_dir).source_files
    return load_files(files, STORES_FILE, "franchise_stores", output_dir)
