"""Test that archiving and comparing snapshots buffers few rows per task."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from tests.support import rows, spark_settings
from tillwise.plans.audits import restatements
from tillwise.plans.audits.restatements import compare_snapshots, snapshot_changes
from tillwise.sinks.tables import SavedTable

DETAIL_SCHEMA = (
    "store_id string, sales_code bigint, sale_day string, product_id string, quantity bigint, "
    "unit_price decimal(18,2)"
)
SALES_LINE = ("S", 1, "2024/05/01", "P", 2)


def make_snapshot(spark, line: tuple, prices: list[int | None]):
    priced_rows = [
        (*line, None if price is None else Decimal(price)) for price in prices
    ]
    return spark.createDataFrame(priced_rows, DETAIL_SCHEMA)


def test_no_aggregate_or_sort_before_first_shuffle(spark, capsys):
    compare_snapshots(
        make_snapshot(spark, SALES_LINE, [1]), make_snapshot(spark, SALES_LINE, [2])
    ).explain()
    operators = re.findall("Exchange|Aggregate|Sort", capsys.readouterr().out)
    assert operators[-1] == "Exchange" and operators.count("Exchange") == 2


def test_comparison_partition_count_scales_with_archive_size(
    spark, messy_chain, tmp_path, monkeypatch
):
    monkeypatch.setattr(restatements, "_ARCHIVED_BYTES_PER_TASK", 64, raising=False)
    changes_df = snapshot_changes(spark, messy_chain, output_dir=str(tmp_path))
    archive_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("audit_snapshots/*/*.parquet")
    )
    assert changes_df.rdd.getNumPartitions() >= archive_bytes // 64 > 8


def test_save_avoids_sort_merge_joins_and_reapplying_corrections(
    spark, messy_chain, monkeypatch, capsys
):
    original_save = SavedTable.save

    def save_spy(table, detail_df):
        detail_df.collect()
        detail_df.explain()
        plans.append(capsys.readouterr().out.partition("== Initial Plan ==")[0])
        return original_save(table, detail_df)

    plans = []
    threshold_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    original_threshold = spark.conf.get(threshold_key)
    monkeypatch.setattr(SavedTable, "save", save_spy)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        snapshot_changes(spark, messy_chain)
    assert [plan.count("ShuffledHashJoin") for plan in plans] == [3, 3]
    assert not re.search("SortMergeJoin|LeftAnti", "".join(plans))
    assert spark.conf.get(threshold_key) == original_threshold


@pytest.mark.parametrize("line", [SALES_LINE, (None,) * 5])
def test_matches_duplicates_and_nulls_across_pages(spark, monkeypatch, line):
    monkeypatch.setattr(restatements, "_COPIES_PER_PAGE", 3)
    old_df = make_snapshot(spark, line, [1, 1, 3, 3, 3, 3, 3, 9, None, None])
    new_df = make_snapshot(spark, line, [2, 2, 2, 2, 4, 4, 4, 4, 4, 4, 9, None])
    price_pairs = [(1, 2)] * 2 + [(3, 2)] * 2 + [(3, 4)] * 3 + [(None, 4)]
    expected = [("added", None, 4)] * 2 + [("repriced", *pair) for pair in price_pairs]
    assert rows(compare_snapshots(old_df, new_df)) == [
        (
            change_type,
            *line,
            old_price,
            new_price,
            (line[4] or 0) * (new_price - (old_price or 0)),
        )
        for change_type, old_price, new_price in expected
    ]


def test_handles_empty_snapshots(spark):
    empty_df = make_snapshot(spark, SALES_LINE, [])
    populated_df = make_snapshot(spark, SALES_LINE, [5, 5])
    assert rows(compare_snapshots(empty_df, empty_df)) == []
    assert (
        rows(compare_snapshots(populated_df, empty_df))
        == [("removed", *SALES_LINE, 5, None, -10)] * 2
    )
