"""Read input tables from a data folder and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.columns import (
    conform_to_schema,
    normalize_headers,
    project_columns,
)
from tillwise.sources.files import scan_files
from tillwise.sources.schemas import (
    LINE_COLUMNS,
    TABLE_SCHEMAS,
    to_ddl,
    resolve_line_schema,
)
from tillwise.storage import is_single_file, glob_paths


@dataclass(frozen=True)
class ReportInputs:
    """The four input tables of the daily report.

    ``scope`` lists the columns, present in all four, that identify independent chains. IDs are
    only joined within a scope, which lets a single job report on thousands of franchises.
    """

    lines: DataFrame
    products: DataFrame
    stores: DataFrame
    recipients: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        products: DataFrame,
        stores: DataFrame,
        recipients: DataFrame,
        scope: tuple[str, ...] = (),
    ) -> ReportInputs:
        """Select the columns that the report requires, raising an error if any is missing."""
        return cls(
            project_columns(lines, [*scope, *LINE_COLUMNS], "till_lines"),
            project_columns(products, [*scope, *TABLE_SCHEMAS["products"]], "products"),
            project_columns(stores, [*scope, *TABLE_SCHEMAS["stores"]], "stores"),
            project_columns(
                recipients, [*scope, *TABLE_SCHEMAS["recipients"]], "recipients"
            ),
            scope,
        )

    @property
    def store_key(self) -> list[str]:
        return [*self.scope, "store_id"]


class Tables:
    """Reader for the ``NAME.parquet`` tables under ``data_dir``, each a file or a folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read the given ``columns`` of a table, or all its declared columns by default."""
        df = normalize_headers(self.spark.read.parquet(self._path(name)))
        schema = (
            resolve_line_schema(dict(df.dtypes))
            if name == "till_lines"
            else TABLE_SCHEMAS[name]
        )
        return conform_to_schema(
            df, {column: schema[column] for column in columns or schema}, name
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest first, including files that arrive later.

        A stream would read a missing column as nulls, so existing files are validated first.
        """
        if not self._has(name):
            raise FileNotFoundError(f"{self.data_dir} holds no {name}.parquet")
        path = self._path(name)
        if is_single_file(self.spark, path) or glob_paths(self.spark, f"{path}/[!_.]*"):
            project_columns(
                self.spark.read.parquet(path), list(TABLE_SCHEMAS[name]), name
            )
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob, so the streaming source also accepts a single file.
        return reader.parquet(f"{self.data_dir}/{{{name}}}.parquet")

    def report_inputs(self) -> ReportInputs:
        return ReportInputs.of(self.lines, self.products, self.stores, self.recipients)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _has(self, name: str) -> bool:
        return bool(glob_paths(self.spark, self._path(name)))

    @cached_property
    def lines(self) -> DataFrame:
        """The sales lines. Most jobs do not need ``received_at``, so the source may omit it."""
        return self.read("till_lines", LINE_COLUMNS)

    @cached_property
    def received_lines(self) -> DataFrame:
        """The sales lines, including ``received_at``."""
        return self.read("till_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("stores")

    @cached_property
    def recipients(self) -> DataFrame:
        return self.read("recipients")

    @cached_property
    def source_files(self) -> DataFrame:
        """The table of submitted files, falling back to the raw files under ``data_dir``."""
        if self._has("source_files"):
            return self.read("source_files")
        return scan_files(self.spark, self.data_dir)
