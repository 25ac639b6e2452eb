"""Parse CSV exports and submitted files into typed rows.

Workbooks are not splittable, so submitted files are parallelised per file. Each file is parsed
once into *records*, from which the file checks, typed rows and quarantined rows are derived.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions import parsing
from tillwise.functions.numbers import total
from tillwise.operators.columns import (
    conform_to_schema,
    normal_header,
    normalize_headers,
)
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import union_by_name
from tillwise.session import get_max_parallelism, register_pickle_by_value
from tillwise.sources.cells import DAMAGE, Cells, csv_rows, sheet_rows, uses_1904_dates
from tillwise.sources.schemas import FRACTIONAL_TYPE, MONEY_TYPE, Schema
from tillwise.sources.sheet_blocks import sheet_blocks
from tillwise.storage import resolve_arrow_path, materialize

# Each file produces one `status` record and, if the status is ok, one record per data row.
# `cells` holds the required columns in schema order, regardless of their order in the file.
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "status": pa.string(),
        "headers": pa.list_(pa.string()),
        "missing": pa.list_(pa.string()),
        "source_row": pa.int64(),
        "cells": pa.list_(pa.struct({"text": pa.string(), "is_number": pa.bool_()})),
        "uses_1904": pa.bool_(),
    }
)
# A directory listing entry. `size` is null for directories.
_FILE_ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
_RECORDS_PER_BATCH = 10_000
_BYTES_PER_TASK = 64 * 1024 * 1024
_FORMATS = ("xlsx", "csv")

DateParser = Callable[[Column], Column]


def parent_folder(path: Column) -> Column:
    """Return the part of the path before its last slash, or an empty string if it has none."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def is_file(name: str) -> Column:
    """Return whether ``file_path`` points to a file with exactly this name inside any folder."""
    return F.col("file_path").endswith(f"/{name}")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    formats: Sequence[str] = parsing.YEAR_FIRST_FORMATS,
    quoted_line_breaks: bool = False,
    names: str = "*",
) -> DataFrame:
    """Read the CSV files under ``path`` that match the ``names`` glob, mapping columns by header.

    ``NA`` is read as a string. Large files are split across tasks unless ``quoted_line_breaks``
    is set. The read fails on inconsistent headers, a wrong field count, a value of the wrong
    type, or a date that matches none of ``formats``.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    # Disable column pruning: missing fields are only detected when the whole record is parsed.
    reader = reader.options(
        columnPruning=False, recursiveFileLookup=True, pathGlobFilter=names
    )
    raw_df = normalize_headers(reader.csv(path, multiLine=quoted_line_breaks))

    def parse_date_column(name: str) -> Column:
        format_error = F.raise_error(
            F.concat(F.lit(f"{name} is in no accepted format: "), name)
        )
        parsed = parsing.parse_sale_date(F.col(name), formats)
        return F.when(F.col(name).isNotNull(), F.coalesce(parsed, format_error))

    date_columns = [
        name for name in raw_df.columns if schema.get(name) == "timestamp_ntz"
    ]
    return conform_to_schema(
        raw_df.withColumns({name: parse_date_column(name) for name in date_columns}),
        schema,
        path,
    )


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the workbooks and CSV files under a folder, with paths relative to its parent.

    Spark's ``binaryFile`` source silently skips empty files and names that start with ``_`` or
    ``.``, as some store names do. Instead, executors list the directory tree one level at a time
    and then read the files.
    """
    file_system, root = resolve_arrow_path(spark, folder)
    parent = root[: root.rfind("/") + 1]

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            entries = (
                {"file_path": info.path.removeprefix(parent), "size": info.size}
                for info in file_system.get_file_info(FileSelector(parent + path))
                if info.type == FileType.Directory
                or info.is_file
                and info.extension in _FORMATS
            )
            for chunk in batched(entries, _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, _FILE_ENTRY_SCHEMA)

    @F.arrow_udf("binary")
    def read_bytes(paths: pa.Array) -> pa.Array:
        streams = (
            file_system.open_input_file(parent + path) for path in paths.to_pylist()
        )
        return pa.array([stream.readall() for stream in streams], pa.binary())

    register_pickle_by_value()
    root_path = F.lit(root.removeprefix(parent)).alias("file_path")
    folders = spark.range(1, numPartitions=1).select(root_path)
    folder_count = 1
    listings = []
    total_bytes = 0
    while folder_count:
        repartitioned = folders.repartition(
            min(folder_count, get_max_parallelism(spark)), "file_path"
        )
        listings.append(
            materialize(
                repartitioned.mapInArrow(
                    list_entries, from_arrow_schema(_FILE_ENTRY_SCHEMA)
                )
            )
        )
        folders = listings[-1].where(F.isnull("size"))
        folder_count, level_bytes = (
            listings[-1].agg(F.count_if(F.isnull("size")), total("size")).first()
        )
        total_bytes += level_bytes
    paths = filter_not_null(union_by_name(*listings), "size").repartition(
        1 + total_bytes // _BYTES_PER_TASK, "file_path"
    )
    return paths.select("file_path", read_bytes("file_path").alias("file_bytes"))


def scan_workbooks(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    formats: Sequence[str] = parsing.YEAR_FIRST_FORMATS,
) -> DataFrame:
    """Read the first sheet of every workbook under a folder into one typed DataFrame.

    Dates are either strings in one of ``formats`` or serial dates in the workbook's date system.
    Intended for trusted input: an invalid file or cell fails the query, whereas the intake jobs
    quarantine it.
    """

    def parse_date(cell: Column) -> Column:
        date_1904 = parsing.parse_day_serial(cell["text"], parsing.SERIAL_EPOCH_1904)
        is_1904 = cell["is_number"] & F.col("uses_1904")
        return F.when(is_1904, date_1904).otherwise(cell_date(cell, formats))

    files = scan_files(spark, folder).where(F.col("file_path").endswith(".xlsx"))
    records = _open(files.withColumn("needed", F.lit(list(schema))))
    # The explode blocks predicate pushdown, so each cell is parsed only once.
    parsed = records.withColumn(
        "values", F.explode(F.array(F.struct(*_parse_cells(schema, parse_date))))
    )
    typed_columns = [F.col("values")[name].alias(name) for name in schema]
    reason = _rejection_reason(schema, typed_columns)
    error_message = F.concat_ws(
        " ", F.lit("cannot load"), "file_path", "source_row", reason
    )
    is_data_row = F.when(reason.isNull(), F.col("status").isNull()).otherwise(
        F.raise_error(error_message)
    )
    return parsed.where(is_data_row).select("file_path", "source_row", *typed_columns)


def read_file_records(files: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """Parse the ``files`` whose name is a key of ``schemas`` into records."""
    required_by_file = [
        F.when(is_file(name), F.lit(list(schema))) for name, schema in schemas.items()
    ]
    return _open(
        filter_not_null(
            files.withColumn("needed", F.coalesce(*required_by_file)), "needed"
        )
    )


def get_file_checks(records: DataFrame) -> DataFrame:
    """Return the ``status``, ``headers`` and ``missing`` headers of each parsed file."""
    return filter_not_null(records, "status").select(
        "file_path", "status", "headers", "missing"
    )


def typed_rows(records: DataFrame, schema: Schema) -> DataFrame:
    """Return the rows that conform to ``schema``, with their ``file_path`` and ``source_row``."""
    return _apply_schema(
        records.where(F.col("status").isNull() & _rejection_reason(schema).isNull()),
        schema,
    )


def get_rejected_records(records: DataFrame, schema: Schema) -> DataFrame:
    """Return invalid files (null ``source_row``) and rows, with a ``reason`` and the raw cells."""
    return records.select(
        "file_path",
        "source_row",
        _rejection_reason(schema).alias("reason"),
        F.col("cells.text").alias("raw_cells"),
        F.col("cells.is_number").alias("numeric_cells"),
    ).dropna(subset="reason")


def cell_date(cell: Column, formats: Sequence[str] = parsing.DATE_FORMATS) -> Column:
    """Parse a cell as a timestamp: a serial date if ``is_number``, otherwise a date string."""
    serial = F.when(cell["is_number"], parsing.parse_day_serial(cell["text"]))
    return serial.otherwise(parsing.parse_sale_date(cell["text"], formats))


def _parse_cell(index: int, data_type: str, date_parser: DateParser) -> Column:
    cell = F.get("cells", index)
    if data_type == "string":
        return cell["text"]
    if data_type == "bigint":
        return parsing.parse_whole_number(cell["text"])
    if data_type == "timestamp_ntz":
        return date_parser(cell)
    if data_type == FRACTIONAL_TYPE:
        return parsing.parse_decimal_number(cell["text"]).cast(FRACTIONAL_TYPE)
    if data_type == MONEY_TYPE:
        return F.when(cell["is_number"], parsing.parse_price(cell["text"]))
    raise ValueError(f"cells cannot be read as {data_type}")


def _parse_cells(schema: Schema, date_parser: DateParser = cell_date) -> list[Column]:
    return [
        _parse_cell(i, schema[name], date_parser).alias(name)
        for i, name in enumerate(schema)
    ]


def _apply_schema(records: DataFrame, schema: Schema) -> DataFrame:
    return records.select("file_path", "source_row", *_parse_cells(schema))


def _rejection_reason(schema: Schema, values: Sequence[Column] = ()) -> Column:
    """Return the file's error status or the first cell error, or null for a valid record."""
    cell_errors = [
        F.when(F.get("cells", i).isNotNull() & value.isNull(), f"bad_{name}")
        for i, (name, value) in enumerate(zip(schema, values or _parse_cells(schema)))
    ]
    return F.coalesce(F.nullif(F.col("status"), F.lit("ok")), *cell_errors)


def _open(files: DataFrame) -> DataFrame:
    """Repartition files across all cores and parse them; parsing costs far more than a shuffle."""
    register_pickle_by_value()
    files = files.select("file_path", "file_bytes", "needed")
    repartitioned = files.repartition(
        get_max_parallelism(files.sparkSession), "file_path"
    )
    return repartitioned.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content, required_columns in zip(*batch.columns):
            yield from _read_file_batches(
                path.as_py(), content.as_py(), required_columns.as_py()
            )


def _read_file_batches(
    path: str, content: bytes, required_columns: Sequence[str]
) -> list[pa.RecordBatch]:
    """Parse a file into record batches, buffering them so that a truncated file emits no rows."""
    if not path.endswith(".csv"):
        with suppress(*DAMAGE):
            return list(_read_sheet_blocks(path, content, required_columns))
    records = _iter_file_records(path, content, required_columns)
    try:
        return [
            _to_record_batch(chunk) for chunk in batched(records, _RECORDS_PER_BATCH)
        ]
    except DAMAGE:
        return [_to_record_batch([{"file_path": path, "status": "unreadable"}])]


def _read_sheet_blocks(
    path: str, content: bytes, required_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read a regularly structured sheet in blocks; the vectorised ``_iter_file_records``."""
    file_metadata = _to_record_batch(
        [{"file_path": path, "uses_1904": uses_1904_dates(content)}]
    )
    header_check, column_indexes = _validate_header({}, required_columns)
    for block in sheet_blocks(content):
        if block.numbers[0] == 1:
            header_check, column_indexes = _validate_header(
                block.first_row(), required_columns
            )
        if header_check["status"] == "ok":
            cells = block.pick([column_indexes[name] for name in required_columns])
            not_null_mask = cells.values.is_valid().to_numpy(zero_copy_only=False)
            is_data_row = not_null_mask.reshape(len(cells), -1).any(axis=1) & (
                block.numbers > 1
            )
            columns = {
                name: pa.repeat(file_metadata[name][0], len(cells))
                for name in _RECORD_SCHEMA.names
            }
            columns |= {"source_row": block.numbers, "cells": cells}
            yield pa.record_batch(columns, _RECORD_SCHEMA).filter(is_data_row)
    yield _to_record_batch([{"file_path": path, **header_check}])


def _to_record_batch(records: Sequence[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_file_records(
    path: str, content: bytes, required_columns: Sequence[str]
) -> Iterator[dict]:
    is_csv = path.endswith(".csv")
    uses_1904 = not is_csv and uses_1904_dates(content)
    header_check, column_indexes = _validate_header({}, required_columns)
    for row_number, row in csv_rows(content) if is_csv else sheet_rows(content):
        if row_number == 1:
            header_check, column_indexes = _validate_header(row, required_columns)
        elif header_check["status"] == "ok":
            cells = [row.get(column_indexes[name]) for name in required_columns]
            # Skip blank sheet rows, which are padding. Blank CSV records are intentional.
            if is_csv or any(cells):
                yield dict(
                    file_path=path,
                    source_row=row_number,
                    cells=cells,
                    uses_1904=uses_1904,
                )
    yield {"file_path": path, **header_check}


def _validate_header(
    row: Cells, required_columns: Sequence[str]
) -> tuple[dict, dict[str, int]]:
    """Validate a header row, returning the result and the column index of each header."""
    headers = [normal_header(row[index][0]) for index in sorted(row)]
    column_indexes = dict(zip(headers, sorted(row)))
    missing = [name for name in required_columns if name not in column_indexes]
    if len(column_indexes) < len(headers):
        status = "colliding_columns"
    else:
        status = "missing_columns" if missing else "ok"
    return {"status": status, "headers": headers, "missing": missing}, column_indexes
