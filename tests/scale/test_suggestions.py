"""Test that vote aggregation for product suggestions scales its task count with the vote rows."""

from __future__ import annotations

from tests.scale.support import sales, run_with_max_stage_tasks
from tillwise import session
from tillwise.plans.models.suggestions import suggest_products


def test_task_count_scales_with_vote_rows_not_just_input_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    lines_df = sales(spark, 2000)
    stores_df = lines_df.select("store_id").distinct()
    row_count, max_tasks = run_with_max_stage_tasks(
        spark, lambda: suggest_products(lines_df, stores_df).count()
    )
    assert row_count == 100 and max_tasks >= 20
