"""Helpers for renaming, selecting and casting DataFrame columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_header(header: str) -> str:
    """Convert a header to snake case, e.g. ``Store ID`` to ``store_id``.

    Whitespace is not trimmed, so a padded header maps to a different name.
    """
    return header.lower().replace(" ", "_")


def display_header(name: str) -> str:
    """Convert a column name to title case, e.g. ``store_id`` to ``Store Id``."""
    return name.replace("_", " ").title()


def _rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    names = [rename(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case."""
    return _rename_columns(df, normal_header)


def display_headers(df: DataFrame) -> DataFrame:
    """Rename all columns to title case for display."""
    return _rename_columns(df, display_header)


def project_columns(
    df: DataFrame, names: Sequence[str], label: str = "the table"
) -> DataFrame:
    """Select the named columns in order, raising ``ValueError`` if any are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{label} lacks the columns {', '.join(missing)}")
    return df if list(names) == df.columns else df.select(*names)


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    value = F.col(name)
    if source_type in ("float", "double"):
        # Treat NaN as null. Otherwise it would pass every target check and turn sums into NaN.
        value = F.when(~F.isnan(value), value)
    if target_type == "bigint" and source_type.startswith(
        ("float", "double", "decimal")
    ):
        value = F.when(
            value % 1 != 0, F.raise_error(f"{name} holds a fraction")
        ).otherwise(value)
    return value.cast(target_type)


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], label: str = "the table"
) -> DataFrame:
    """Normalize headers, then select and cast columns to ``schema``. Extra columns are dropped."""
    df = project_columns(normalize_headers(df), list(schema), label)
    casts = {
        name: _cast_column(name, source_type, schema[name])
        for name, source_type in df.dtypes
        if source_type != schema[name]
    }
    return df.withColumns(casts) if casts else df
