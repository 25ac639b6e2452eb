"""Tests for source file ingestion. All files built here, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.samples import at
from tests.spreadsheets import build_xlsx_package, build_row_xml, sheet, build_workbook
from tests.support import (
    get_fixture_dir,
    query,
    rows,
    spark_settings,
    write_table,
    write_tables,
)
from tillwise.operators.columns import (
    conform_to_schema,
    display_headers,
    normalize_headers,
)
from tillwise.plans.intake import files, franchises
from tillwise.plans.intake.feed import till_feed_load
from tillwise.plans.report import sql as report_sql
from tillwise.sinks.tables import SavedTable
from tillwise.sources.files import scan_csv, scan_workbooks
from tillwise.sources.schemas import FILE_SCHEMAS, TABLE_SCHEMAS
from tillwise.streaming.intake import stream_file_intake

SALES_HEADER = ["Sales Code", "Date", "Store ID", "Product ID", "Quantity"]
PRODUCT_HEADER = ["Product ID", "Product Name", "Unit Price"]


def write_source_files(folder, contents: dict[str, bytes]) -> str:
    file_rows = [
        (path, at("2024-11-30"), content) for path, content in contents.items()
    ]
    return write_tables(folder / "in", source_files=file_rows)


def make_franchise_files(name: str, price: int) -> dict[str, bytes]:
    return {
        f"{name}/sales.xlsx": build_workbook(
            SALES_HEADER,
            [1, 45625, "F1", 7, 2],
            [2, "2024/11/01", "F2", "7", 3],
            [3, "?", "F1", 7, 1],
        ),
        f"{name}/products.xlsx": build_workbook(PRODUCT_HEADER, [7, "Scarf", price]),
        f"{name}/emails.xlsx": build_workbook(
            ["Store ID", "Manager", "Email"],
            ["F1", "Al Ash", "al@example.org"],
            ["BOARD"],
        ),
        f"{name}/stores.csv": b"Store ID,Store Name\nF1,Quay\nF2,Mall\nF1,Later Name\n,No Id\n",
    }


def test_source_file_check_assigns_first_matching_status(spark, tmp_path):
    valid_workbook = build_workbook(
        ["QUANTITY", None, "Note", "date", "store id", "Product_ID", "Sales Code"]
    )
    data_dir = write_source_files(
        tmp_path,
        {
            "a/sales.xlsx": valid_workbook,
            "a/~$sales.xlsx": valid_workbook,
            "a/stores.csv": b"\xef\xbb\xbf\r\nStore ID ,,Store Name\r\n",
            "b/sales.xlsx": valid_workbook[:-30],
            "b/stores.csv": b"store id,STORE_ID\n",
            "c/sales.xlsx": build_xlsx_package(
                build_row_xml(1, SALES_HEADER) + build_row_xml(2, [1]) + "<row>"
            ),
            "c/stores.csv": b'store_id,store_name\nF1,"never closed\n',
            "d/emails.xlsx": build_xlsx_package(
                build_row_xml(2, ["Store ID", "Manager", "Email"])
            ),
            "d/stores.csv": b"",
            "e/stores.csv": b"store_id,store_name\nF1,S\xfcd\n",
        },
    )
    assert rows(files.source_file_check(spark, data_dir)) == [
        ("a/sales.xlsx", "ok", "quantity|note|date|store_id|product_id|sales_code", ""),
        ("a/stores.csv", "missing_columns", "store_id_|store_name", "store_id"),
        ("a/~$sales.xlsx", "ignored", None, None),
        ("b/sales.xlsx", "unreadable", None, None),
        ("b/stores.csv", "colliding_columns", "store_id|store_id", "store_name"),
        ("c/sales.xlsx", "unreadable", None, None),
        ("c/stores.csv", "unreadable", None, None),
        ("d/emails.xlsx", "missing_columns", "", "store_id|manager|email"),
        ("d/stores.csv", "unreadable", None, None),
        ("e/stores.csv", "unreadable", None, None),
    ]


def test_sales_ingest_casts_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    content = build_workbook(
        [*SALES_HEADER, "Note"],
        [2**53 + 1, 45625.4375, " s1 ", Decimal("1.013E+3"), 2.0],
        ["-07", "2024-11-29 10:30:00", 12, 10.5, ""],
        [None, None, None, None, None, "only a note"],
        [1.5, 45625, "S", "P", 1],
        [1, "2024-02-30", "S", "P", 1],
        [1, "45625", "S", "P", 1],
        [1, 45625, "S", "P", " 1"],
        [2**63, 45625, "S", "P", 1],
    )
    data_dir = write_source_files(
        tmp_path, {"a/sales.xlsx": content, "b/sales.xlsx": b"no workbook"}
    )
    for _ in range(2):
        loaded_df = files.ingest_sales_workbooks(
            spark, data_dir, output_dir=str(tmp_path)
        )
    assert rows(loaded_df.drop("file_path")) == [
        (2, 2**53 + 1, at("2024-11-29 10:30"), " s1 ", "1013", 2),
        (3, -7, at("2024-11-29 10:30"), "12", "10.5", None),
    ]
    quarantine_df = SavedTable.under(
        spark, str(tmp_path), "franchise_sales_quarantine"
    ).read()
    assert rows(quarantine_df, "source_row", "reason") == [
        (5, "bad_sales_code"),
        (6, "bad_date"),
        (7, "bad_date"),
        (8, "bad_quantity"),
        (9, "bad_sales_code"),
        (None, "unreadable"),
    ]


def test_product_ingest_rounds_prices_to_cents_and_counts_duplicate_ids(
    spark, tmp_path
):
    prices = [
        ["A", None, 2.675],
        ["A", None, -0.005],
        [None, "X", "19.99"],
        [None, "X", 19.989999],
    ]
    content = build_workbook(PRODUCT_HEADER, *prices, ["A", "Too Dear", 10**16], ["B"])
    data_dir = write_source_files(tmp_path, {"a/products.xlsx": content})
    loaded_df = files.ingest_product_workbooks(spark, data_dir)
    assert rows(loaded_df, "source_row", "product_id", "unit_price", "id_rows") == [
        (2, "A", 2.68, 2),
        (3, "A", -0.01, 2),
        (5, None, 19.99, 0),
        (7, "B", None, 1),
    ]


def test_reads_all_xlsx_cell_types(spark, tmp_path):
    shared_strings = "<si><t>BOARD</t></si><si><r><t>Al </t></r><r><t>Ash</t></r><rPh><t>x</t></rPh></si>"
    content = build_xlsx_package(
        build_row_xml(1, ["Store ID", "Manager", "Email"])
        + '<row><c t="b"><v>1</v></c><c s="1"/><c t="str"><f>A1</f><v>al@example.org</v></c></row>'
        + '<row r="7"><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA7"><v>5</v></c></row>'
        + '<row><c t="s"><v>0</v></c><c r="C8" t="e"><v>#N/A</v></c></row>',
        shared_strings,
    )
    data_dir = write_source_files(tmp_path, {"a/emails.xlsx": content})
    loaded_df = files.ingest_recipient_workbooks(spark, data_dir)
    assert rows(loaded_df.drop("file_path")) == [
        (2, "TRUE", None, "al@example.org", "manager"),
        (7, "BOARD", "Al Ash", None, "board"),
        (8, "BOARD", None, "#N/A", "unused"),
    ]


def test_store_list_ingest_preserves_text_verbatim(spark, tmp_path):
    long_name = "x" * 200_000
    content = (
        f'Store Name,Store ID\r\n"A, ""B""\r\nC",NA,extra\n\n 5" ,\n""\n{long_name},F9'
    )
    data_dir = write_source_files(tmp_path, {"a/stores.csv": content.encode()})
    loaded_df = files.ingest_store_lists(spark, data_dir)
    assert rows(loaded_df.drop("file_path")) == [
        (2, "NA", 'A, "B"\r\nC'),
        (3, None, ' 5" '),
        (4, None, None),
        (5, "F9", long_name),
    ]


def test_franchises_are_reported_separately_and_failures_are_isolated(spark, tmp_path):
    contents = (
        make_franchise_files("north", 10)
        | make_franchise_files("../south", 100)
        | make_franchise_files("broken", 1)
    )
    contents |= {"broken/emails.xlsx": b"", "stray.txt": b""}
    data_dir = write_source_files(tmp_path, contents)
    output_dir = tmp_path / "out"
    for _ in range(2):
        summary_df = franchises.folder_report_run(
            spark, data_dir, output_dir=str(output_dir)
        )
    assert rows(summary_df) == [
        ("", "rejected", None, None, None, None, None),
        ("../south", "done", 2, 500, "F2", 1, 2),
        ("broken", "rejected", None, None, None, None, None),
        ("north", "done", 2, 50, "F2", 1, 2),
    ]
    workbook_dir = output_dir / "workbooks"
    assert sheet(workbook_dir / "north/quay/quay_2024_11_29_sales.xlsx")[1][-1] == 10
    outbox = SavedTable.under(spark, str(output_dir), "outbox").read().collect()
    attachments = {
        workbook_dir / path for message in outbox for path in message.attachments
    }
    assert (
        len(outbox) == 4
        and len(attachments) == 6
        and attachments == set(tmp_path.rglob("*.xlsx"))
    )
    quarantine_df = SavedTable.under(spark, str(output_dir), "quarantine").read()
    reason_counts = dict(rows(quarantine_df.groupBy("reason").count()))
    assert reason_counts == {"absent": 4, "bad_date": 3, "unreadable": 1}


def test_quantity_overflow_does_not_fail_jobs(spark, tmp_path):
    overflow_workbook = build_workbook(
        SALES_HEADER, *[[1, 45625, "F1", 7, 2**63 - 1]] * 2
    )
    data_dir = write_source_files(
        tmp_path,
        make_franchise_files("north", 1) | {"north/sales.xlsx": overflow_workbook},
    )
    assert rows(franchises.folder_report_run(spark, data_dir), "revenue_ytd") == [
        (2.0**64,)
    ]
    assert rows(stream_file_intake(spark, data_dir), "loaded_rows", "units") == [
        (2, None)
    ]


def test_revenue_overflow_quarantines_only_affected_folder(spark, tmp_path):
    overflow_workbook = build_workbook(
        SALES_HEADER, *[[1, 45625, "F1", 7, 2**63 - 1]] * 12
    )
    contents = (
        make_franchise_files("north", 10**16 - 1)
        | {"north/sales.xlsx": overflow_workbook}
        | make_franchise_files("south", 10)
    )
    data_dir = write_source_files(tmp_path / "in", contents)
    output_dir = str(tmp_path / "out")
    summary_df = franchises.folder_report_run(spark, data_dir, output_dir=output_dir)
    assert rows(summary_df, "folder", "revenue_ytd") == [("north", None), ("south", 50)]
    kpis_df = franchises.folder_kpis(spark, data_dir, output_dir=output_dir)
    assert set(rows(kpis_df, "folder")) == {("south",)}
    for table_name in ("quarantine", "folder_kpis_quarantine"):
        reasons = rows(
            spark.read.parquet(f"{output_dir}/{table_name}"), "file_path", "reason"
        )
        assert ("north/sales.xlsx", "revenue_overflow") in reasons


def test_folder_report_accepts_directory_of_raw_files(spark, tmp_path):
    (tmp_path / "my shop").mkdir()
    for path, content in make_franchise_files("my shop", 10).items():
        (tmp_path / path).write_bytes(content)
    summary_df = franchises.folder_report_run(spark, str(tmp_path / "my shop"))
    assert rows(summary_df) == [("my shop", "done", 2, 50, "F2", 1, 2)]


def reference_parse_cell(cell, data_type: str):
    """Parse a cell in plain Python using the ingestion rules. Raise ValueError if it is invalid."""
    if cell in (None, ""):
        return None
    is_number = isinstance(cell, Decimal)
    text = str(int(cell)) if is_number and cell == int(cell) else str(cell)
    if data_type == "string":
        return text
    if data_type == "bigint" and re.fullmatch("-?[0-9]{1,18}", text):
        return int(text)
    if data_type == "timestamp_ntz" and is_number:
        return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86_400))
    if data_type == "timestamp_ntz" and len(text) in (10, 19):
        return datetime.fromisoformat(text.replace("/", "-"))
    if data_type.startswith("decimal") and is_number:
        return cell.quantize(Decimal("0.01"), "ROUND_HALF_UP")
    raise ValueError(cell)


@pytest.fixture(scope="module")
def slowly_loaded(spark) -> dict[str, list[tuple]]:
    """Map each valid fixture file to its valid rows, parsed in Python as (row_number, *values)."""
    data_dir = get_fixture_dir("sf0.01")
    status_by_path = dict(
        rows(files.source_file_check(spark, data_dir), "file_path", "status")
    )
    rows_by_path = {}
    for path, content in query(
        data_dir, "SELECT file_path, file_bytes FROM source_files"
    ):
        if status_by_path[path] != "ok":
            continue
        if path.endswith(".csv"):
            raw_rows = [
                *filter(
                    None,
                    csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")),
                )
            ]
        else:
            raw_rows = sheet(content)
        headers = [str(cell).lower().replace(" ", "_") for cell in raw_rows[0]]
        schema, rows_by_path[path] = FILE_SCHEMAS[path.rpartition("/")[2]], []
        for row_number, cells in enumerate(raw_rows[1:], 2):
            record = dict(zip(headers, cells))
            try:
                values = [
                    reference_parse_cell(record.get(name), data_type)
                    for name, data_type in schema.items()
                ]
            except ValueError:
                continue
            if any(value is not None for value in values):
                rows_by_path[path].append((row_number, *values))
    return rows_by_path


@pytest.mark.parametrize(
    ("file_name", "job"),
    [
        ("sales.xlsx", files.ingest_sales_workbooks),
        ("products.xlsx", files.ingest_product_workbooks),
        ("emails.xlsx", files.ingest_recipient_workbooks),
        ("stores.csv", files.ingest_store_lists),
    ],
)
def test_ingested_fixture_files_match_python_reference(
    spark, slowly_loaded, file_name, job
):
    expected = [
        (
            path,
            *(float(value) if isinstance(value, Decimal) else value for value in row),
        )
        for path, valid_rows in slowly_loaded.items()
        if path.endswith(file_name)
        for row in valid_rows
    ]
    actual = rows(job(spark, get_fixture_dir("sf0.01")).drop("id_rows", "kind"))
    assert expected and Counter(actual) == Counter(expected)


def test_each_folder_report_matches_standalone_chain_report(
    spark, slowly_loaded, tmp_path
):
    summaries = franchises.folder_report_run(spark, get_fixture_dir("sf0.01")).collect()
    kpis = rows(franchises.folder_kpis(spark, get_fixture_dir("sf0.01")))
    assert {summary.status for summary in summaries} == {"done", "rejected"}
    for summary in summaries:
        tables = [
            slowly_loaded.get(f"{summary.folder}/{name}") for name in FILE_SCHEMAS
        ]
        sales, products, recipients, stores = (table or [] for table in tables)
        store_names = {
            store: name for _, store, name in reversed(stores) if store is not None
        }
        standalone_dir = write_tables(
            tmp_path / summary.folder,
            till_lines=[(*row[1:], at("2024-11-30")) for row in sales],
            products=[row[1:] for row in products],
            recipients=recipients,
            stores=list(store_names.items()),
        )
        actual_kpis = [row[1:] for row in kpis if row[0] == summary.folder]
        assert actual_kpis == sorted(
            query(standalone_dir, report_sql.DAILY_YTD_KPIS_SQL)
        )
        assert (summary.status == "rejected") == (None in tables)
        if summary.status == "done":
            row_counts = {
                row[0]: row[2]
                for row in query(standalone_dir, report_sql.DAILY_REPORT_RUN_SQL)
            }
            ytd_sql = f"""SELECT store_count, total_revenue, best_store_id
                       FROM ({report_sql.BOARD_SUMMARY_SQL}) WHERE period = 'ytd'"""
            [ytd_summary] = query(standalone_dir, ytd_sql) or [(0, 0, None)]
            assert summary[2:] == (
                *ytd_summary,
                row_counts["ytd_sales_detail"],
                row_counts["message_outbox"],
            )


def test_feed_reload_adds_only_new_records(spark, tmp_path):
    first_batch = [
        (1, at("2024-11-29"), "5,2024/11/29,S1,P1,2"),
        (2, at("2024-11-29"), "5,never,S1,P1,2"),
    ]
    data_dir = write_tables(tmp_path / "in", till_feed=first_batch)
    till_feed_load(spark, data_dir, output_dir=str(tmp_path))
    second_batch = [*first_batch, (3, *first_batch[0][1:])]
    write_table(
        tmp_path / "in/till_feed.parquet/later.parquet", "till_feed", second_batch
    )
    for _ in range(2):
        loaded_df = till_feed_load(spark, data_dir, output_dir=str(tmp_path))
    assert rows(loaded_df, "feed_id", "status") == [
        (1, "accepted"),
        (2, "bad_date"),
        (3, "accepted"),
    ]
    quarantine_df = SavedTable.under(spark, str(tmp_path), "feed_quarantine").read()
    assert rows(quarantine_df, "raw_text", "status") == [
        ("5,never,S1,P1,2", "bad_date")
    ]


def test_scan_csv_resolves_columns_by_header(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(
        'Note,Store Name,Store ID\nx,"A, ""B""\nC",NA\n'
    )
    df = scan_csv(
        spark, str(tmp_path), TABLE_SCHEMAS["stores"], quoted_line_breaks=True
    )
    assert rows(df) == [("NA", 'A, "B"\nC')]
    with pytest.raises(Exception, match="MALFORMED"):
        scan_csv(spark, str(tmp_path / "stores.csv"), TABLE_SCHEMAS["stores"]).collect()


def test_scan_csv_splits_large_file_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date\n" + "2024/11/29\n2024-11-29T10:30\n" * 2000)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = scan_csv(spark, str(tmp_path), {"date": "timestamp_ntz"})
        actual = rows(df.selectExpr("date", "spark_partition_id()"))
    assert len(actual) == 4000 and len({partition_id for _, partition_id in actual}) > 2
    assert {timestamp for timestamp, _ in actual} == {
        at("2024-11-29"),
        at("2024-11-29 10:30"),
    }


def test_scans_accept_custom_date_formats_and_reject_unparseable_dates(spark, tmp_path):
    (tmp_path / "_deep" / "er").mkdir(parents=True)
    (tmp_path / "_deep" / "er" / "a.xlsx").write_bytes(
        build_workbook(["Date"], ["3.2.2024"])
    )
    (tmp_path / "a.csv").write_text("Date\n3.2.2024\n")
    for scan in (scan_csv, scan_workbooks):
        df = scan(spark, str(tmp_path), {"date": "timestamp_ntz"}, formats=["d.M.yyyy"])
        assert rows(df, "date") == [(at("2024-02-03"),)]
        with pytest.raises(PySparkException, match="date"):
            scan(spark, str(tmp_path), {"date": "timestamp_ntz"}).collect()


def test_scan_workbooks_raises_on_invalid_cell(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(build_workbook(PRODUCT_HEADER, [7, "Scarf", 9.5]))
    df = scan_workbooks(spark, str(tmp_path), TABLE_SCHEMAS["products"])
    assert rows(df, "product_id", "unit_price") == [("7", Decimal("9.50"))]
    (tmp_path / "b.xlsx").write_bytes(build_workbook(PRODUCT_HEADER, [8, "Hat", "ask"]))
    with pytest.raises(PySparkException, match="b.xlsx 2 bad_unit_price"):
        scan_workbooks(spark, str(tmp_path), TABLE_SCHEMAS["products"]).collect()


def test_normalize_headers_renames_columns_and_rejects_collisions(spark):
    df = normalize_headers(spark.range(1).toDF("Store ID"))
    assert (df.columns, display_headers(df).columns) == (["store_id"], ["Store Id"])
    with pytest.raises(ValueError, match="store_id"):
        normalize_headers(spark.createDataFrame([(1, 2)], ["Store ID", "store_id"]))


def test_conform_to_schema_converts_nan_to_null_and_rejects_truncation(spark):
    df = spark.createDataFrame(
        [(float("nan"), 2.0), (1.5, 2.5)], "price double, count double"
    )
    assert rows(conform_to_schema(df, {"price": "decimal(18,2)"})) == [
        (Decimal("1.50"),),
        (None,),
    ]
    with pytest.raises(PySparkException, match="count holds a fraction"):
        conform_to_schema(df, {"count": "bigint"}).collect()
