"""Parquet tables that reruns can overwrite without losing or duplicating rows.

An in-place overwrite loses the old data if the job fails, so data is written to a staging
directory and swapped in once complete. The table directory only ever contains current rows and
can be read by any Parquet reader::

    scorecard/report_date=2024-11-29/        current data
    _versions/scorecard/staged/ID-PART/       an in-progress or interrupted write
    _versions/scorecard/replaced/ID-PART/     the version replaced by that write

A swap takes two renames. If a job fails between them, the next table access completes the swap.
Old versions are never deleted; ``SavedTable.superseded`` lists those a retention job can remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.storage import glob_paths, move_folder, resolve_output_folder, path_exists

_SUCCESS_MARKER = "/_SUCCESS"


@dataclass(frozen=True)
class SavedTable:
    """A table at ``path``, or one partition such as a report date. Each assumes a single writer."""

    spark: SparkSession
    path: str
    part_folder: str = ""
    row_filter: Column | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, output_dir: str | None, name: str
    ) -> SavedTable:
        """Return the table called ``name`` in the output directory."""
        return cls(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")

    def part(self, column: str, value: object) -> SavedTable:
        """Return a partition that can be overwritten independently. Reads include ``column``."""
        return replace(self, part_folder=f"{self.part_folder}/{column}={value}")

    def only(self, column: str, value: object) -> SavedTable:
        """Scope to matching rows. Saving rewrites the other rows too, so use on small partitions."""
        return replace(self, row_filter=F.col(column).eqNullSafe(value))

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the contents with ``df``, even if it is empty, and return the saved rows."""
        if self.exists() and self.row_filter is not None:
            retained_rows = self._load([self._folder]).filter(~self.row_filter)
            df = df.unionByName(retained_rows.select(*df.columns))
        version = self._new_version()
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self._versions}/staged/{version}", partitionBy=list(partition_by) or None
        )
        if path_exists(self.spark, self._folder):
            move_folder(
                self.spark, self._folder, f"{self._versions}/replaced/{version}"
            )
        move_folder(self.spark, f"{self._versions}/staged/{version}", self._folder)
        return self._own_rows(self._load([self._folder], df.schema))

    def add_unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append rows with new keys as the next ``load_no`` partition and return the full table."""
        load_numbers = [int(value) for value in self.part_values()]
        if load_numbers:
            existing_keys = self.read(df.schema).select(F.struct(*keys).alias("seen"))
            df = df.join(existing_keys, F.struct(*keys) == F.col("seen"), "left_anti")
        self.part("load_no", max(load_numbers, default=0) + 1).save(df)
        return self.read(df.schema)

    def retire(self) -> None:
        """Remove this partition from the table and archive it with the replaced versions."""
        move_folder(
            self.spark, self._folder, f"{self._versions}/replaced/{self._new_version()}"
        )

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        self.finish_swaps()
        return path_exists(self.spark, self._folder)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. Pass ``schema`` if the table is partitioned and may be empty."""
        if not self.exists():
            raise FileNotFoundError(f"nothing is saved under {self._folder}")
        return self._own_rows(self._load([self._folder], schema))

    def part_values(self) -> list[str]:
        """List the values of all committed partitions."""
        self.finish_swaps()
        markers = glob_paths(self.spark, f"{self._folder}/*=*{_SUCCESS_MARKER}")
        return [
            marker.removesuffix(_SUCCESS_MARKER).rpartition("=")[2]
            for marker in markers
        ]

    def read_parts(
        self, column: str, values: Iterable[object], schema: StructType
    ) -> DataFrame:
        """Read the current rows of the given partitions."""
        return self._load(
            [self.part(column, value)._folder for value in values], schema
        )

    def superseded(self) -> list[str]:
        """List the directories of replaced versions across the whole table."""
        self.finish_swaps()
        return glob_paths(self.spark, f"{self._versions}/replaced/*")

    def finish_swaps(self) -> None:
        """Commit fully staged versions whose save was interrupted after archiving the old one."""
        for marker in glob_paths(
            self.spark, f"{self._versions}/staged/*{_SUCCESS_MARKER}"
        ):
            staging_dir = marker.removesuffix(_SUCCESS_MARKER)
            version = staging_dir.rpartition("/")[2]
            if path_exists(self.spark, f"{self._versions}/replaced/{version}"):
                move_folder(
                    self.spark,
                    staging_dir,
                    self.path + unquote(version.partition("-")[2]),
                )

    @property
    def _folder(self) -> str:
        return self.path + self.part_folder

    @property
    def _versions(self) -> str:
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return f"{parent or '.'}/_versions/{name}"

    def _new_version(self) -> str:
        return f"{uuid.uuid4().hex}-{quote(self.part_folder, safe='=')}"

    def _own_rows(self, df: DataFrame) -> DataFrame:
        return df if self.row_filter is None else df.filter(self.row_filter)

    def _load(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        return self.spark.read.option("basePath", self.path).load(
            paths, "parquet", schema
        )
