"""Streaming output must not depend on batch boundaries, input order or restarts."""

from __future__ import annotations

import os
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.samples import at, line
from tests.spreadsheets import build_workbook
from tests.support import (
    assert_matches_sql,
    get_fixture_dir,
    rows,
    write_table,
    write_tables,
)
from tillwise import catalog
from tillwise.operators import joins
from tillwise.plans.intake.files import ingest_sales_workbooks
from tillwise.sinks.tables import SavedTable
from tillwise.streaming import runs
from tillwise.streaming.alerts import stream_target_alerts
from tillwise.streaming.corrections import stream_correction_matches
from tillwise.streaming.intake import stream_file_intake, stream_first_copies
from tillwise.streaming.kpis import stream_daily_kpis, stream_year_ranking
from tillwise.streaming.monitors import stream_return_spikes, stream_silent_stores

LINE_STREAMS = [
    stream_correction_matches,
    stream_daily_kpis,
    stream_first_copies,
    stream_return_spikes,
    stream_silent_stores,
    stream_target_alerts,
    stream_year_ranking,
]


def append_table_file(data_dir: str, table: str, records: list[tuple]) -> None:
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = Path(data_dir, f"{table}.parquet")
    mtimes = [path.stat().st_mtime for path in table_dir.iterdir()]
    path = table_dir / f"delivery_{len(mtimes)}.parquet"
    write_table(path, table, records)
    os.utime(path, (max(mtimes) + 1, max(mtimes) + 1))


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after a micro-batch is written but before it is committed."""
    original_catch_up = runs.StreamRun.catch_up

    def failing_catch_up(run, stream, on_batch, mode="append"):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise OSError("the machine went down")

        original_catch_up(run, stream, write_then_fail, mode)

    def run_and_crash(job):
        with monkeypatch.context() as patch:
            patch.setattr(runs.StreamRun, "catch_up", failing_catch_up)
            with pytest.raises(StreamingQueryException, match="the machine went down"):
                job()

    return run_and_crash


@pytest.mark.parametrize("job", LINE_STREAMS)
def test_output_matches_sql_after_restarts_and_crash(
    spark, tmp_path, monkeypatch, crash, job
):
    monkeypatch.setattr("tillwise.streaming.tables.PARTS_PER_MERGE", 2)
    tables = samples.messy_chain()
    lines = tables.pop("till_lines")
    corrections = tables.pop("sale_corrections")
    random.Random(1).shuffle(lines)
    if job is stream_target_alerts:
        lines.sort(key=lambda row: row[5])
    data_dir = write_tables(tmp_path / "in", **tables)
    chunk_size = len(lines) // 4

    def run(**settings):
        return job(spark, data_dir, output_dir=str(tmp_path / "out"), **settings)

    append_table_file(data_dir, "till_lines", lines[:chunk_size])
    append_table_file(data_dir, "sale_corrections", corrections[:90])
    run()
    append_table_file(data_dir, "till_lines", lines[chunk_size : 2 * chunk_size])
    crash(run)
    append_table_file(data_dir, "till_lines", lines[2 * chunk_size : 3 * chunk_size])
    append_table_file(data_dir, "till_lines", lines[3 * chunk_size :])
    append_table_file(data_dir, "sale_corrections", corrections[90:])
    run(files_per_batch=1)
    assert len(list(tmp_path.glob("out/*/checkpoint/commits/[0-9]"))) == 4
    assert_matches_sql(run(), catalog.get_sql_definition(job), data_dir)


def test_salted_join_for_price_list_too_large_to_broadcast(
    many_tasks, messy_chain, monkeypatch
):
    monkeypatch.setattr(joins, "STREAM_BROADCAST_BYTES", 0)
    ranking_df = stream_year_ranking(many_tasks, messy_chain)
    assert_matches_sql(
        ranking_df, catalog.get_sql_definition(stream_year_ranking), messy_chain
    )


@pytest.mark.parametrize("job", LINE_STREAMS)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    for name in ("products", "stores"):
        write_table(tmp_path / f"{name}.parquet", name, [])
    for name in ("till_lines", "sale_corrections"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        stream_correction_matches,
        stream_daily_kpis,
        stream_first_copies,
        stream_silent_stores,
        stream_target_alerts,
    ],
)
def test_micro_batch_prunes_unaffected_month_partitions(spark, tmp_path, job):
    days = ("2024-01-05", "2024-01-15", "2024-05-15")
    lines = [line(code, day, "S", "P", 1) for code, day in enumerate(days)]
    data_dir = write_tables(
        tmp_path / "in",
        till_lines=lines,
        stores=[("S", "Shop")],
        products=[("P", "Hat", Decimal(9))],
        sale_corrections=[
            (code, code, "S", at(day), at(day), []) for code, day in enumerate(days)
        ],
    )
    job(spark, data_dir, output_dir=str(tmp_path))
    # Corrupt the January partitions so that any attempt to read them fails.
    january_files = {
        path: path.read_bytes() for path in tmp_path.glob("**/*month=2024-01/*.parquet")
    }
    assert january_files
    for path in january_files:
        path.write_bytes(b"damaged")

    append_table_file(data_dir, "till_lines", lines[2:])
    append_table_file(data_dir, "till_lines", [])
    job(spark, data_dir, output_dir=str(tmp_path), files_per_batch=1)
    for path, original_bytes in january_files.items():
        path.write_bytes(original_bytes)
    result_df = job(spark, data_dir, output_dir=str(tmp_path))
    assert_matches_sql(result_df, catalog.get_sql_definition(job), data_dir)


def test_stream_table_parts_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.streaming.tables.PARTS_PER_MERGE", 2)
    table = runs.StreamRun(spark, str(tmp_path), "job").table("numbers", "id bigint")
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(table.saved.part_values()) == ["0to3", "4to5", "6"]
    assert rows(spark.read.parquet(table.saved.path), "id") == [(n,) for n in range(7)]
    assert table.read(before=6).count() == 6


def test_stream_rejects_table_with_missing_column(spark, small_chain, tmp_path):
    lines_df = spark.read.parquet(f"{small_chain}/till_lines.parquet")
    lines_df.drop("quantity").write.parquet(f"{tmp_path}/till_lines.parquet")
    with pytest.raises(ValueError, match="till_lines lacks the columns quantity"):
        stream_return_spikes(spark, str(tmp_path))


def test_alerts_aggregate_same_timestamp_across_batches(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", products=[("P", "Coat", Decimal(500))])

    def ingest_and_get_alerts(quantity: int, received_at: str) -> list[tuple]:
        append_table_file(
            data_dir,
            "till_lines",
            [line(1, "2024-05-01", "S", "P", quantity, received_at)],
        )
        alerts_df = stream_target_alerts(spark, data_dir, output_dir=str(tmp_path))
        saved_df = spark.read.parquet(f"{tmp_path}/target_alerts/alerts")
        assert rows(saved_df, *alerts_df.columns) == rows(alerts_df)
        return rows(alerts_df, "reached_at", "revenue_then")

    assert ingest_and_get_alerts(2, "2024-05-01 10:00") == [
        (at("2024-05-01 10:00"), 1000)
    ]
    assert ingest_and_get_alerts(-1, "2024-05-01 10:00") == []
    assert ingest_and_get_alerts(2, "2024-05-01 11:00") == [
        (at("2024-05-01 11:00"), 1500)
    ]
    assert ingest_and_get_alerts(-3, "2024-05-01 12:00") == [
        (at("2024-05-01 11:00"), 1500)
    ]
    assert ingest_and_get_alerts(9, "2024-05-01 13:00") == [
        (at("2024-05-01 11:00"), 1500)
    ]
    assert SavedTable(spark, f"{tmp_path}/target_alerts/alerts").read().count() == 1


def test_return_spike_is_retracted_when_window_no_longer_qualifies(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", till_lines=[line(1, "2024-05-07", "S", "P", -10)]
    )
    assert stream_return_spikes(spark, data_dir, output_dir=str(tmp_path)).count() == 7
    append_table_file(data_dir, "till_lines", [line(2, "2024-05-05", "S", "P", 51)])
    assert stream_return_spikes(spark, data_dir, output_dir=str(tmp_path)).count() == 2


def test_inactivity_gap_closes_when_store_resumes(spark, tmp_path):
    lines = [line(1, "2024-05-01", "S", "P", 1), line(2, "2024-05-05", None, "P", 1)]
    data_dir = write_tables(tmp_path / "in", till_lines=lines, stores=[("S", "Quay")])
    gaps_df = stream_silent_stores(spark, data_dir, output_dir=str(tmp_path))
    assert rows(gaps_df) == [("S", at("2024-05-01"), None, 4 * 86_400)]
    append_table_file(data_dir, "till_lines", [line(3, "2024-05-06", "S", "P", 1)])
    gaps_df = stream_silent_stores(spark, data_dir, output_dir=str(tmp_path))
    assert rows(gaps_df) == [("S", at("2024-05-01"), at("2024-05-06"), 5 * 86_400)]


def test_workbook_ingestion_is_idempotent(spark, tmp_path, crash):
    # Both files are synthetic, and the second is deliberately corrupt.
    header = ["Sales Code", "Date", "Store ID", "Product ID", "Quantity"]
    content = build_workbook(
        header, [1, 45625, "F", 7, 2], [2, 45600, "F", 7, None], [3, "?", "F", 7, 1]
    )
    valid_file = ("a/sales.xlsx", at("2024-11-30"), content)
    corrupt_file = ("b/sales.xlsx", at("2024-11-30"), b"")
    data_dir = write_tables(tmp_path / "in", source_files=[valid_file])

    def run():
        return stream_file_intake(spark, data_dir, output_dir=str(tmp_path))

    crash(run)
    append_table_file(
        data_dir, "source_files", [valid_file, valid_file, corrupt_file, corrupt_file]
    )
    assert rows(run()) == [
        ("a/sales.xlsx", "loaded", 2, 1, 2, at("2024-11-04"), at("2024-11-29")),
        ("b/sales.xlsx", "rejected", 0, 0, 0, None, None),
    ]
    assert SavedTable(spark, f"{tmp_path}/file_intake/sales").read().count() == 2
    quarantine_df = SavedTable(spark, f"{tmp_path}/file_intake/quarantine").read()
    assert rows(quarantine_df, "reason") == [("bad_date",), ("unreadable",)]


def test_streaming_file_ingestion_matches_batch_job(spark, tmp_path):
    data_dir = get_fixture_dir("sf0.01")
    ingestion_log_df = stream_file_intake(spark, data_dir, output_dir=str(tmp_path))
    batch_df = ingest_sales_workbooks(spark, data_dir)
    streamed_df = SavedTable(spark, f"{tmp_path}/file_intake/sales").read()
    assert rows(streamed_df, *batch_df.columns) == rows(batch_df)
    counts = rows(
        ingestion_log_df.filter("loaded_rows > 0"), "file_path", "loaded_rows"
    )
    assert counts == rows(batch_df.groupBy("file_path").count())
