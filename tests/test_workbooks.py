"""Tests for exported workbooks, read back with the test suite's own XLSX reader."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.samples import line
from tests.samples import SMALL_CHAIN_DATE as DAY
from tests.spreadsheets import sheet
from tests.support import rows
from tillwise.plans.report import exports
from tillwise.plans.report.detail import sales_detail
from tillwise.sources.tables import Tables

HEADER = ["Sales Code", "Date", "Product Name", "Store Name", "Quantity", "Unit Price"]
NORTH = "workbooks/north_market/north_market_2024_03_01_sales"


def list_output_files(output_dir: Path) -> list[str]:
    folder = output_dir / "workbooks"
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def export(spark, data_dir: str, output_dir: Path, rows_per_file: int):
    detail_df = sales_detail(Tables(spark, data_dir).report_inputs(), DAY)
    layout = replace(exports.STORE_SHEET, rows_per_file=rows_per_file)
    return exports.export_store_workbooks(
        detail_df, DAY, str(output_dir), layout=layout
    )


def test_sheet_is_sorted_by_date_and_code_with_nulls_last(spark, chain_with, tmp_path):
    lines = [
        line(None, "2024-02-01", "S01", "X6", None),
        line(10, "2024-02-01", "S01", "X1", -1),
        line(9, "2024-02-01 18:00", "S01", "X2", 2),
        line(2**63 - 1, "2024-01-31", "S01", "X3", 1),
    ]
    output_dir = tmp_path / "a folder, 100% odd"
    data_dir = chain_with(till_lines=lines)
    exports.store_workbooks(
        spark, data_dir, report_date=DAY, output_dir=str(output_dir)
    )
    assert sheet(output_dir / f"{NORTH}.xlsx") == [
        HEADER,
        [2**63 - 1, "2024/01/31", "Cap", "North Market", 1, 150],
        [9, "2024/02/01", "Shirt", "North Market", 2, 250],
        [10, "2024/02/01", "Coat", "North Market", -1, 500],
        [None, "2024/02/01", "Swatch", "North Market", None, None],
    ]


def test_special_characters_and_long_text_round_trip(spark, chain_with, tmp_path):
    # These synthetic names cover text that an XML parser or spreadsheet could misinterpret.
    names = [
        "=1+1",
        " <a> & 'b' ",
        "line\r\nbreak",
        "bell\x07",
        "_x0041_",
        "😀" * 9_000,
        "007",
    ]
    data_dir = chain_with(
        products=[(f"P{i}", name, Decimal("0.10")) for i, name in enumerate(names)],
        till_lines=[
            line(i, "2024-03-01", "S01", f"P{i}", 1) for i in range(len(names))
        ],
    )
    exports.store_workbooks(spark, data_dir, report_date=DAY, output_dir=str(tmp_path))
    assert [row[2] for row in sheet(tmp_path / f"{NORTH}.xlsx")[1:]] == names


def test_rejects_unsafe_or_colliding_store_names(spark, chain_with, tmp_path):
    stores = [
        ("S01", "Große Gasse"),
        ("S02", "GROSSE GASSE"),
        ("S03", "../out"),
        ("S04", "Safe"),
    ]
    manifest_df = export(spark, chain_with(stores=stores), tmp_path, rows_per_file=100)
    assert rows(manifest_df, "store_id", "status", "file_count", "row_count") == [
        ("S01", "rejected", 0, 5),
        ("S02", "rejected", 0, 2),
        ("S03", "rejected", 0, 2),
        ("S04", "written", 1, 2),
    ]
    assert list_output_files(tmp_path) == ["safe/safe_2024_03_01_sales.xlsx"]
    assert len(list(tmp_path.rglob("*.xlsx"))) == 1


def test_large_workbook_is_split_into_numbered_files(many_tasks, chain_with, tmp_path):
    codes = [*range(20), *[20] * 23, *range(21, 28)]
    lines = [line(code, "2024-02-01", "S01", "X1", 1) for code in reversed(codes)]
    lines.append(line(1, "2024-02-01", "S02", "X1", 1))
    manifest_df = export(
        many_tasks, chain_with(till_lines=lines), tmp_path, rows_per_file=10
    )
    assert rows(manifest_df, "store_id", "file_count", "row_count") == [
        ("S01", 5, 50),
        ("S02", 1, 1),
    ]
    sheets = [
        sheet(tmp_path / f"{NORTH}{suffix}.xlsx")
        for suffix in ("", "_2", "_3", "_4", "_5")
    ]
    assert all(
        len(sheet_rows) == 11 and sheet_rows[0] == HEADER for sheet_rows in sheets
    )
    assert [row[0] for sheet_rows in sheets for row in sheet_rows[1:]] == codes
    assert len(list_output_files(tmp_path)) == 6


def test_rerun_overwrites_only_its_report_date(
    spark, small_chain, chain_with, tmp_path
):
    exports.store_workbooks(
        spark, small_chain, report_date=date(2024, 1, 5), output_dir=tmp_path
    )
    export(spark, small_chain, tmp_path, rows_per_file=3)
    export(
        spark,
        chain_with(till_lines=[line(77, "2024-03-01", "S01", "X1", 1)]),
        tmp_path,
        3,
    )
    codes_by_file = {
        path.rpartition("/")[2]: [
            row[0] for row in sheet(tmp_path / "workbooks" / path)[1:]
        ]
        for path in list_output_files(tmp_path)
    }
    assert {name: codes for name, codes in codes_by_file.items() if codes} == {
        "north_market_2024_01_05_sales.xlsx": [3],
        "north_market_2024_03_01_sales.xlsx": [77],
    }


def test_rankings_are_sorted_and_include_header_when_empty(
    many_tasks, small_chain, tmp_path
):
    day = date(2024, 2, 15)
    exports.ranking_workbooks(
        many_tasks, small_chain, report_date=day, output_dir=str(tmp_path)
    )
    folder = tmp_path / "workbooks/board_of_directors"
    header = ["Store Id", "Store Name", "Revenue"]
    assert sheet(folder / "daily_ranking_2024_02_15.xlsx") == [header]
    assert sheet(folder / "ytd_ranking_2024_02_15.xlsx") == [
        header,
        ["S01", "North Market", 1_650_000],
        ["S04", "Hill Top", 300],
        ["S06", "Sample Room", 0],
    ]
