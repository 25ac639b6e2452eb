"""Test that reruns and interrupted jobs neither lose nor duplicate saved data."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.samples import SMALL_CHAIN_DATE, at, line
from tests.support import rows
from tillwise.plans.report.detail import snapshot_archive
from tillwise.plans.report.outbox import outbox_resume
from tillwise.plans.report.run import message_outbox
from tillwise.plans.trends.periods import kpi_backfill
from tillwise.plans.upkeep.history import SalesHistory, sales_history_load
from tillwise.plans.upkeep.prices import apply_price_edits
from tillwise.plans.upkeep.sales import apply_corrections, sale_corrections_merge
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import Tables
from tillwise.storage import (
    glob_paths,
    materialize,
    move_folder,
    shared_folder,
    tidy,
    workspace,
)


def test_failed_save_leaves_previous_rows_readable(spark, tmp_path):
    table = SavedTable.under(spark, str(tmp_path), "numbers")
    assert not table.exists()
    table.save(spark.range(3))
    failing_col = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="stopped"):
        table.save(spark.range(8).select(failing_col.alias("id")))
    assert spark.read.parquet(table.path).count() == 3 and table.superseded() == []

    table.save(table.read().filter("id > 0"))
    assert rows(spark.read.parquet(table.path)) == [(1,), (2,)]
    assert spark.read.parquet(*table.superseded()).count() == 3


def test_save_interrupted_between_renames_is_recovered(spark, tmp_path, monkeypatch):
    table = SavedTable.under(spark, str(tmp_path), "numbers")
    table.part("day", 1).save(spark.range(3))

    def move_then_fail(*args):
        move_folder(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("tillwise.sinks.tables.move_folder", move_then_fail)
        table.part("day", 1).save(spark.range(5))
    assert table.read().count() == 5


@pytest.mark.parametrize(
    ("job", "name"), [(message_outbox, "outbox"), (outbox_resume, "mail_queue")]
)
def test_external_reader_sees_no_duplicates_after_rerun(
    spark, small_chain, tmp_path, job, name
):
    for _ in range(2):
        job(spark, small_chain, report_date=SMALL_CHAIN_DATE, output_dir=str(tmp_path))
    source_rows = pq.read_table(tmp_path / name)["source_row"].to_pylist()
    assert sorted(source_rows) == [1, 2, 3, 4, 5, 6]


def test_next_day_run_preserves_previous_snapshot(spark, chain_with, tmp_path):
    late_line = line(2, "2024-11-29", "S01", "X1", 1, received="2024-12-05")
    data_dir = chain_with(till_lines=[line(1, "2024-11-29", "S01", "X1", 1), late_line])
    for day in (29, 30):
        report_date = date(2024, 11, day)
        df = snapshot_archive(
            spark, data_dir, report_date=report_date, output_dir=str(tmp_path)
        )
    assert rows(df, "report_date", "row_count") == [
        (date(2024, 11, day), 2) for day in (29, 30)
    ]


def test_late_arriving_lines_are_ingested_after_open_ended_load(
    spark, chain_with, tmp_path
):
    times = ["29 12:00", "30 07:00", "30 06:30", "30 07:00", "30 22:00", "01 09:00"]
    lines = [
        line(1, "2024-11-01", "S01", "X1", 1, received=f"2024-11-{time}")
        for time in times
    ]
    for day, num_delivered in ((29, 2), (30, 5), (30, 6)):
        settings = {"report_date": date(2024, 11, day), "output_dir": str(tmp_path)}
        loads = sales_history_load(
            spark, chain_with(till_lines=lines[:num_delivered]), **settings
        )
        assert sum(count for (count,) in rows(loads, "line_count")) == num_delivered


def test_job_keeps_only_temp_tables_referenced_by_its_result(
    spark, tmp_path, monkeypatch
):
    # Isolate the test, as other applications may be using the session's shared folder.
    monkeypatch.setattr("tillwise.storage.shared_folder", lambda _: str(tmp_path))

    def list_temp_tables() -> set[str]:
        return set(glob_paths(spark, f"{tmp_path}/tillwise-work-*"))

    @tidy
    def job():
        max_id = materialize(materialize(spark.range(5))).select(F.max("id")).scalar()
        return materialize(spark.range(2)).withColumn("largest", max_id)

    before = list_temp_tables()
    assert rows(job()) == [(0, 4), (1, 4)] and len(list_temp_tables() - before) == 2
    with workspace():
        job()
    assert len(list_temp_tables() - before) == 2


def test_temp_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_blank_output_dir_is_rejected_instead_of_resolving_to_root(spark):
    with pytest.raises(ValueError, match="output_dir"):
        SavedTable.under(spark, "", "scorecard")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_load_interrupted_before_ledger_commit_is_retried(spark, messy_chain, tmp_path):
    lines = Tables(spark, messy_chain).received_lines
    history = SalesHistory(spark, str(tmp_path))
    history.load(lines, at("2024-06-01"))
    first_load_count = history.read().count()
    uncommitted_df = lines.withColumn("sale_month", F.lit("2024-06"))
    history.lines.part("load_no", 2).save(uncommitted_df, ["sale_month"])
    assert 0 < history.read().count() == first_load_count

    for received_before in (at("2024-06-01"), at("2024-10-01"), None, None):
        history.load(lines, received_before)
    assert rows(history.read(), *lines.columns) == rows(lines)
    assert sorted(history.ledger.part_values()) == ["1", "2", "3"]


@pytest.mark.parametrize(
    "job", [sales_history_load, kpi_backfill, sale_corrections_merge]
)
def test_job_is_idempotent(spark, messy_chain, tmp_path, job):
    first, second = (
        rows(job(spark, messy_chain, output_dir=str(tmp_path))) for _ in range(2)
    )
    assert first and first == second


def test_corrections_merge_is_idempotent(spark, messy_chain, tmp_path):
    sale_corrections_merge(spark, messy_chain, output_dir=str(tmp_path))
    merged_df = SavedTable.under(spark, str(tmp_path), "corrected_sales").read()
    corrections = Tables(spark, messy_chain).read("sale_corrections")
    assert rows(apply_corrections(merged_df, corrections)) == rows(merged_df)
    ignored_df = SavedTable.under(spark, str(tmp_path), "ignored_corrections").read()
    reasons = {reason for (reason,) in rows(ignored_df, "reason")}
    assert reasons == {"no_store_id", "no_sales_code", "no_new_lines"}


def test_apply_price_edits_is_idempotent(spark, messy_chain):
    tables = Tables(spark, messy_chain)
    first = apply_price_edits(tables.products, tables.read("price_edits")).drop(
        "origin"
    )
    assert rows(
        apply_price_edits(first, tables.read("price_edits")).drop("origin")
    ) == rows(first)
