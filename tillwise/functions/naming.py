"""Column expressions for email subjects and exported workbook paths."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.dates import format_report_date
from tillwise.functions.text import casefold, format_template, na_if_null

# Subjects and file names that recipients' mail rules and folders rely on.
MANAGER_SUBJECT_TEMPLATE = "OnePage {day} - {store}"
BOARD_SUBJECT_TEMPLATE = "Daily and YTD Store Revenue Rankings - {day}"
STORE_WORKBOOK_PATH_TEMPLATE = "{slug}/{slug}_{day}_sales.xlsx"
RANKING_WORKBOOK_PATH_TEMPLATE = "board_of_directors/{period}_ranking_{day}.xlsx"

MAX_SLUG_BYTES = 200


def manager_subject(report_date: date, store_name: Column) -> Column:
    day = format_report_date(report_date, "full")
    return format_template(
        MANAGER_SUBJECT_TEMPLATE, day=day, store=na_if_null(store_name)
    )


def board_subject(report_date: date) -> Column:
    return format_template(
        BOARD_SUBJECT_TEMPLATE, day=format_report_date(report_date, "full")
    )


def store_slug(store_name: Column) -> Column:
    """Build a path slug by case-folding the store name and replacing spaces with underscores."""
    return F.translate(casefold(store_name), " ", "_")


def is_safe_slug(slug: Column) -> Column:
    """Check that a slug is a single, portable directory name with no path traversal."""
    return (
        slug.isNotNull()
        & ~slug.isin("", ".", "..")
        & (F.octet_length(slug) <= MAX_SLUG_BYTES)
        & ~slug.rlike(r"[/\\\p{Cc}]")
    )


def own_folder(name: Column) -> Column:
    """Return ``name`` if it is a safe directory name, otherwise ``~`` plus its SHA-256 hash."""
    is_safe = name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,99}\z")
    return F.when(is_safe, name).otherwise(F.concat(F.lit("~"), F.sha2(name, 256)))


def _prefix_with_scope(path: Column, scope_cols: Sequence[str]) -> Column:
    folders = [
        format_template("{folder}/", folder=own_folder(F.col(name).cast("string")))
        for name in scope_cols
    ]
    return F.concat(*folders, path)


def store_workbook_path(
    report_date: date, slug: Column, scope_cols: Sequence[str] = ()
) -> Column:
    """Return a store's workbook path relative to the workbook directory; null for a null slug."""
    day = format_report_date(report_date, "file")
    return _prefix_with_scope(
        format_template(STORE_WORKBOOK_PATH_TEMPLATE, slug=slug, day=day), scope_cols
    )


def ranking_workbook_path(
    report_date: date, period: Column | str, scope_cols: Sequence[str] = ()
) -> Column:
    """Return a period's ranking workbook path relative to the workbook directory."""
    day = format_report_date(report_date, "file")
    return _prefix_with_scope(
        format_template(RANKING_WORKBOOK_PATH_TEMPLATE, period=period, day=day),
        scope_cols,
    )


def numbered_path(path: Column, file_number: Column) -> Column:
    """Return the path of a workbook's n-th file: ``a.xlsx``, ``a_2.xlsx``, ``a_3.xlsx``, etc."""
    suffix = format_template("_{number}.xlsx", number=file_number.cast("string"))
    return F.when(file_number == 1, path).otherwise(
        F.regexp_replace(path, F.lit(r"\.xlsx\z"), suffix)
    )


def numbered_paths(path: Column, file_count: Column) -> Column:
    """Return a workbook's file paths in order, or an empty array if it has no files."""
    paths = F.transform(
        F.sequence(F.lit(1), file_count), lambda n: numbered_path(path, n)
    )
    return F.when(file_count > 0, paths).otherwise(F.array().cast("array<string>"))
