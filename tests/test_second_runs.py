"""Test jobs that build on a previous run's output. All files and addresses are synthetic."""

from __future__ import annotations

import io
import shutil
import zipfile
from datetime import date
from decimal import Decimal

from tests import samples
from tests.samples import SMALL_CHAIN_DATE, at, line
from tests.spreadsheets import sheet, build_workbook
from tests.support import rows
from tillwise.plans.audits.restatements import restatement_notices, snapshot_changes
from tillwise.plans.intake.replay import quarantine_replay
from tillwise.plans.report.exports import store_workbooks
from tillwise.plans.report.incremental import incremental_scorecard
from tillwise.plans.report.one_store import one_store_report
from tillwise.plans.report.run import daily_report_run, message_outbox
from tillwise.plans.upkeep.closing import year_end_close
from tillwise.plans.upkeep.compaction import compact_history
from tillwise.sources.tables import Tables

DAY = "2024-11-29"
HEADER = ["Sales Code", "Date", "Store ID", "Product ID", "Quantity"]


def test_single_store_rerun_overwrites_only_its_outputs(
    spark, small_chain, chain_with, tmp_path
):
    settings = {"report_date": SMALL_CHAIN_DATE, "output_dir": str(tmp_path)}

    def read_output(name: str) -> set[tuple]:
        return {
            (row.store_id, str(row))
            for row in spark.read.parquet(f"{tmp_path}/{name}").collect()
        }

    message_outbox(spark, small_chain, **settings)
    before = {
        name: read_output(name) for name in ("scorecard", "store_workbooks", "outbox")
    }
    doubled_dir = chain_with(till_lines=samples.make_small_chain()["till_lines"] * 2)
    report = one_store_report(spark, doubled_dir, store_id="S01", **settings)
    assert rows(report, "revenue_daily", "attached_count", "detail_rows") == [
        (2000, 1, 10)
    ]
    for name, previous_rows in before.items():
        assert {store for store, _ in read_output(name) ^ previous_rows} == {"S01"}
        assert len(read_output(name)) == len(previous_rows)
    row_counts = {
        path.parent.name: len(sheet(path)) for path in tmp_path.rglob("*_sales.xlsx")
    }
    assert (row_counts["north_market"], row_counts["river_walk"]) == (11, 3)


def test_new_path_collision_does_not_overwrite_workbook(spark, chain_with, tmp_path):
    settings = {"report_date": SMALL_CHAIN_DATE, "output_dir": str(tmp_path)}
    store_workbooks(spark, chain_with(stores=[("S01", "Twin")]), **settings)
    (path,) = tmp_path.rglob("*.xlsx")
    content = path.read_bytes()
    data_dir = chain_with(stores=[("S01", "Twin"), ("S02", "TWIN")])
    report = one_store_report(spark, data_dir, store_id="S01", **settings)
    assert rows(report, "attached_count") == [(0,)] and path.read_bytes() == content


def test_incremental_scorecard_reuses_and_reprices_saved_summaries(
    spark, chain_with, tmp_path
):
    def run_job(day: int, lines: list[tuple], price: int) -> list[tuple]:
        data_dir = chain_with(till_lines=lines, products=[("P", None, Decimal(price))])
        settings = {"to_the_end": False, "output_dir": str(tmp_path)}
        result = incremental_scorecard(
            spark, data_dir, report_dates=[date(2024, 11, day)], **settings
        )
        kpis = rows(
            result.filter("store_id = 'S01'"),
            "report_date",
            "period",
            "kpi_order",
            "value",
        )
        return [value for *_, value in kpis]

    early_line = line(2, DAY, "S01", "P", 4, received="2024-11-28")
    assert (
        run_job(28, [line(1, "2024-11-28", "S01", "P", 1), early_line], 10)
        == [10, 1, 10] * 2
    )
    late_line = line(1, "2024-11-28", "S01", "P", 2, received="2024-11-29 06:00")
    assert run_job(29, [late_line], 100) == [10, 1, 10] * 2 + [400, 1, 400, 700, 1, 350]


def test_restatement_notice_is_queued_once(spark, chain_with, tmp_path):
    sent_at = "2024-11-30 06:10"
    data_dir = chain_with(
        till_lines=[
            line(1, DAY, "S01", "X1", 1),
            line(2, DAY, "S01", "X1", 1, received=sent_at),
        ],
        mail_log=[(1, at(sent_at), date(2024, 11, 29), "S01", None, "sent", None)],
    )
    for _ in range(2):
        restated_kpis = restatement_notices(spark, data_dir, output_dir=str(tmp_path))
    assert rows(restated_kpis, "kpi", "sent_value", "final_value") == [
        ("revenue", 500, 1000)
    ]
    queued = spark.read.parquet(f"{tmp_path}/restatement_notices")
    assert rows(queued, "body") == [("revenue: was red, is now green",)]


def test_snapshot_diff_reuses_archived_snapshots(spark, chain_with, tmp_path):
    data_dir = chain_with(
        till_lines=[
            line(1, "2024-10-01", "S01", "X1", 2),
            line(2, "2024-10-01", "S01", "X4", 1),
        ],
        sale_corrections=[
            (1, 2, "S01", at("2024-10-01"), at("2024-11-01 06:00"), [("X3", 1)])
        ],
        price_edits=[(1, "X1", at("2024-11-10"), "Coat", Decimal(450), False)],
    )
    for source_dir in (data_dir, chain_with(till_lines=[])):
        changes = snapshot_changes(spark, source_dir, output_dir=str(tmp_path))
        actual = rows(changes, "change", "revenue_change")
        assert actual == [("added", 150), ("removed", -100), ("repriced", -100)]


def test_year_end_close_rerun_overwrites_only_that_year(spark, chain_with, tmp_path):
    records = [
        "1,2024-11-29,S01,X1,1",
        "2,2024-12-31 23:59:59,S01,X2,1",
        "3,never,S01,X1,1",
    ]
    data_dir = chain_with(
        till_lines=[
            line(1, DAY, "S01", "X1", 1),
            line(7, "2023-06-01", "S01", "X4", 1),
        ],
        till_feed=[(index, at(DAY), record) for index, record in enumerate(records)],
        sale_corrections=[(1, 7, "S01", at("2024-01-01"), at(DAY), [("X4", 3)])],
    )
    for year in (2023, 2024, 2024):
        year_end_close(spark, data_dir, year=year, output_dir=str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/closed_figures")) == [
        ("S01", 100, 0, 0, -100, 0, 0, None, 2023),
        ("S01", 500, 750, -500, 300, 1050, 3, 350, 2024),
    ]
    duplicates = spark.read.parquet(f"{tmp_path}/close_dropped_copies")
    assert rows(duplicates, "sales_code", "dropped", "reason") == [(1, 1, "copy")]


def test_quarantine_replay_recovers_each_record_once(spark, chain_with, tmp_path):
    fields = [
        ("T-1", "11/29/2024 10:30", "-1.5"),
        ("T-2", "13.2.2024", "1"),
        ("T-3", "3-2-2024T10:30:05", ""),
        ("T-4", "2024-11/29", "x"),
        ("T-5", "2024-11-29 24:00", "1"),
        ("6", "", "9223372036854775807.5"),
    ]
    records = [f"{code},{day},S01,X1,{units}" for code, day, units in fields] + [
        None,
        "1,,,,1",
    ]
    xlsx = build_workbook(
        HEADER, [Decimal("1.50"), 45625, "F", 7, 0.25], ["A", "45625", "F", 7, 1]
    )
    data_dir = chain_with(
        till_feed=[(index, at(DAY), record) for index, record in enumerate(records)],
        source_files=[("a/sales.xlsx", at(DAY), xlsx), ("b/sales.xlsx", at(DAY), b"")],
    )
    for _ in range(2):
        replayed = quarantine_replay(spark, data_dir, output_dir=str(tmp_path))
    assert [row[2:] for row in rows(replayed.drop("store_id", "product_id"))] == [
        ("recovered", "1.5", at(DAY), 0.25),
        ("bad_date", None, None, None),
        ("recovered", "T-1", at("2024-11-29 10:30"), -1.5),
        ("recovered", "T-2", at("2024-02-13"), 1),
        ("recovered", "T-3", at("2024-03-02 10:30:05"), None),
        ("bad_date", None, None, None),
        ("bad_date", None, None, None),
        ("bad_quantity", None, None, None),
        ("bad_shape", None, None, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/recovered_sales").count() == 4


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, messy_chain, tmp_path
):
    lines = Tables(spark, messy_chain).received_lines
    path = tmp_path / "history"
    lines.repartition(12).write.parquet(f"{path}/sale_month=2024-01")
    lines.coalesce(1).write.parquet(f"{path}/sale_month=undated")
    compacted_files = set(path.glob("sale_month=undated/*"))
    for files_before in (12, 1):
        file_counts = rows(
            compact_history(spark, str(path)), "files_before", "files_after"
        )
        assert file_counts == [(1, 1), (files_before, 1)]
    assert set(path.glob("sale_month=undated/*")) == compacted_files
    assert rows(spark.read.parquet(str(path)), *lines.columns) == rows(
        lines.union(lines)
    )
