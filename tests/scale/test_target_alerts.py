"""Test that each target alerts micro-batch minimises scans of its intermediate data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.samples import at, line
from tests.support import rows, write_tables
from tillwise.streaming import alerts
from tillwise.streaming.alerts import stream_target_alerts

PRODUCTS = [
    ("P", "Coat", Decimal(300)),
    ("P", "Coat", Decimal(200)),
    ("Q", "Hat", None),
    (None, "Belt", Decimal(5000)),
]
EXCLUDED_LINES = [
    line(1, "2024-05-01", None, "P", 9, "2024-06-01"),
    line(2, "2024-05-01", "S", None, 9, "2024-06-01"),
    line(3, "2024-05-01", "S", "unlisted", 9, "2024-06-01"),
    (4, None, "S", "P", 9, at("2024-06-01")),
]


@pytest.fixture
def advances(spark, tmp_path, monkeypatch, capsys):
    """Capture the balance months read and the query plan for finalised, then pending, rows."""
    original_advance, calls = alerts.advance, []

    def advance_spy(balances_df, arrivals_df, target):
        changes_df = original_advance(balances_df, arrivals_df, target)
        changes_df.collect()
        changes_df.explain()
        plan = capsys.readouterr().out.rpartition("== Initial Plan ==")[0]
        calls.append((rows(balances_df, "sale_month"), plan))
        return changes_df

    monkeypatch.setattr(alerts, "advance", advance_spy)
    days = ("2024-01-05", "2024-05-01")
    times = ("10:00", "11:00")
    lines = [
        line(1, day, "S", "P", 1, f"{day} {time}") for day in days for time in times
    ]
    stream_target_alerts(
        spark, write_tables(tmp_path, till_lines=lines, products=PRODUCTS)
    )
    return calls


def test_finalised_rows_are_scanned_once(advances):
    _, plan = advances[0]
    assert plan.count("FileScan") == 1


def test_pending_rows_read_balances_only_for_their_months(advances):
    months, _ = advances[1]
    assert months == [("2024-05",)]


def test_nulls_and_duplicates_follow_standard_revenue_rules(spark, tmp_path):
    line_specs = [
        ("Q", 9, "09:00"),
        ("P", None, "09:30"),
        ("P", 1, "10:00"),
        ("P", 1, "10:00"),
    ]
    lines = [
        line(None, "2024-05-01", "S", *fields, f"2024-05-01 {time}")
        for *fields, time in line_specs
    ]
    lines += [
        line(5, "2024-05-02", "T", "P", 3, "2024-05-01 10:00:00.000001"),
        *EXCLUDED_LINES,
    ]
    data_dir = write_tables(tmp_path / "in", till_lines=lines, products=PRODUCTS)
    stream_target_alerts(spark, data_dir, output_dir=str(tmp_path))
    assert rows(
        spark.read.parquet(f"{tmp_path}/target_alerts/alerts").drop("batch")
    ) == [
        ("S", date(2024, 5, 1), at("2024-05-01 10:00"), 1000, False),
        ("T", date(2024, 5, 2), at("2024-05-01 10:00:00.000001"), 1500, True),
    ]


@pytest.mark.parametrize("lines", [[], EXCLUDED_LINES])
def test_empty_or_fully_filtered_batch_produces_no_alerts(many_tasks, tmp_path, lines):
    data_dir = write_tables(tmp_path, till_lines=lines, products=PRODUCTS)
    assert rows(stream_target_alerts(many_tasks, data_dir)) == []
