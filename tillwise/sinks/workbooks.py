"""Write any number of Excel workbooks in a single Spark job.

Rows are repartitioned by output file, sorted within partitions and streamed to the writer. A
workbook that exceeds the sheet row limit is split into numbered files written by separate tasks,
so a very large store does not become a bottleneck.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.naming import numbered_path, numbered_paths
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import running_totals
from tillwise.session import get_max_parallelism, register_pickle_by_value
from tillwise.sinks.tables import SavedTable
from tillwise.sinks.xlsx import pack_workbook
from tillwise.storage import resolve_arrow_path, materialize

# Excel allows 1,048,576 rows per sheet, and one is reserved for the header.
MAX_SHEET_ROWS = 1_048_575


@dataclass(frozen=True)
class SheetLayout:
    """A sheet's columns, headers and sort keys (ascending, nulls last)."""

    columns: Sequence[str]
    headers: Sequence[str]
    sort_by: Sequence[str]
    rows_per_file: int = MAX_SHEET_ROWS

    @property
    def sort_columns(self) -> list[str]:
        """``sort_by`` plus the remaining columns as tiebreakers, for a deterministic row order."""
        return list(dict.fromkeys([*self.sort_by, *self.columns]))

    def order(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.sort_columns]


def export_workbooks(
    rows: DataFrame,
    books: DataFrame,
    keys: Sequence[str],
    layout: SheetLayout,
    folder: str,
    manifest: SavedTable,
) -> DataFrame:
    """Write workbooks under ``folder``, then save and return their manifest.

    ``books`` defines one workbook per value of ``keys``, with its ``row_count`` and relative
    ``file_path``. A null path skips the workbook. The manifest is ``books`` plus a ``file_count``
    column. Files listed in the previous manifest but not in the new one are truncated to the
    header row, so no stale rows remain alongside the new ones. Files of skipped workbooks are
    left untouched.
    """
    required_files = F.greatest(
        F.ceil(F.col("row_count") / layout.rows_per_file), F.lit(1)
    )
    file_count = (
        F.when(F.col("file_path").isNull(), 0).otherwise(required_files).cast("int")
    )
    books = materialize(books.withColumn("file_count", file_count))

    header_only_files = _list_output_files(books.filter(F.col("row_count") == 0))
    if manifest.exists():
        previous_books = manifest.read().join(
            books.filter(F.isnull("file_path")), list(keys), "left_anti"
        )
        stale_files = _list_output_files(previous_books).join(
            _list_output_files(books), "file_path", "left_anti"
        )
        header_only_files = header_only_files.union(stale_files)
    output_rows = _assign_rows_to_files(rows, books, keys, layout).unionByName(
        header_only_files.withColumn("copies", F.lit(0)), allowMissingColumns=True
    )
    _write_workbooks(output_rows, layout, folder)
    return manifest.save(books)


def _list_output_files(books: DataFrame) -> DataFrame:
    paths = numbered_paths(F.col("file_path"), F.col("file_count"))
    return books.select(F.explode(paths).alias("file_path"))


def _assign_rows_to_files(
    rows: DataFrame, books: DataFrame, keys: Sequence[str], layout: SheetLayout
) -> DataFrame:
    """Assign each row its output ``file_path`` and the number of ``copies`` to write there."""

    def join_file_paths(selected_books: DataFrame) -> DataFrame:
        joined = lookup_join(
            rows, selected_books.select(*keys, "file_path"), keys, "inner"
        )
        return joined.select("file_path", *layout.sort_columns)

    single_file_rows = join_file_paths(
        books.filter(F.col("file_count") == 1)
    ).withColumn("copies", F.lit(1))
    multi_file_books = books.filter(F.col("file_count") > 1)
    if multi_file_books.isEmpty():
        return single_file_rows
    return single_file_rows.unionByName(
        _split_across_files(join_file_paths(multi_file_books), layout)
    )


def _split_across_files(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Split oversized workbooks into numbered files by row position.

    Sorting cannot distinguish duplicate rows, so they are grouped and counted instead. A group
    that spans a file boundary has its count divided between the files.
    """
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    row_counts = running_totals(
        row_counts, ["file_path"], layout.order(), {"last": F.col("copies")}
    )
    max_rows = layout.rows_per_file
    file_number = F.col("number")
    end = F.col("last")
    start = end - F.col("copies")
    file_numbers = F.sequence(F.ceil((start + 1) / max_rows), F.ceil(end / max_rows))
    copies_in_file = F.least(end, file_number * max_rows) - F.greatest(
        start, (file_number - 1) * max_rows
    )
    return row_counts.withColumn("number", F.explode(file_numbers)).select(
        numbered_path(F.col("file_path"), file_number).alias("file_path"),
        *layout.sort_columns,
        copies_in_file.cast("int").alias("copies"),
    )


def _write_workbooks(output_rows: DataFrame, layout: SheetLayout, folder: str) -> None:
    register_pickle_by_value()
    sorted_rows = (
        output_rows.repartition(
            get_max_parallelism(output_rows.sparkSession), "file_path"
        )
        .withColumn("is_row", F.explode_outer(F.array_repeat(F.lit(True), "copies")))
        .sortWithinPartitions("file_path", *layout.order())
        .select("file_path", "is_row", *layout.columns)
    )
    write_partition = partial(
        _write_files,
        *resolve_arrow_path(output_rows.sparkSession, folder),
        layout.headers,
    )
    sorted_rows.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches at file boundaries, dropping placeholder rows and helper columns."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for path, (start, end) in zip(runs.values.to_pylist(), bounds):
            file_batch = batch.slice(start, end - start)
            yield path, file_batch.drop_columns(["file_path", "is_row"]).filter(
                file_batch["is_row"]
            )


def _write_files(
    file_system: FileSystem,
    root: str,
    headers: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each of a partition's files atomically, so the task can be retried safely."""
    for path, file_batches in groupby(
        _split_batches_by_file(batches), key=itemgetter(0)
    ):
        workbook_bytes = pack_workbook(headers, map(itemgetter(1), file_batches))
        parent = posixpath.dirname(f"{root}/{path}")
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        file_system.create_dir(parent)
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(workbook_bytes)
        file_system.move(temp_path, f"{root}/{path}")
        yield pa.record_batch({"file_path": [path]})
