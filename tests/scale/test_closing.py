"""Test that year-end close compares quantities as bigint, widening only for sums and output."""

from __future__ import annotations

from tillwise.plans.upkeep import closing


def test_deduplicates_before_widening_quantity_to_decimal(
    spark, small_chain, tmp_path, monkeypatch
):
    original_deduplicate = closing.without_copies
    quantity_dtypes = []

    def deduplicate_spy(lines_df):
        quantity_dtypes.append(dict(lines_df.dtypes)["quantity"])
        return original_deduplicate(lines_df)

    monkeypatch.setattr(closing, "without_copies", deduplicate_spy)
    closing.year_end_close(spark, small_chain, output_dir=str(tmp_path))
    assert quantity_dtypes == ["bigint"]
    for table_name in ("closed_lines", "close_dropped_copies"):
        assert (
            dict(spark.read.parquet(f"{tmp_path}/{table_name}").dtypes)["quantity"]
            == "decimal(21,0)"
        )
