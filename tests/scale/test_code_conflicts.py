"""Test that sales code conflict detection scales its task count with the input size."""

from __future__ import annotations

from tests.scale.support import sales, run_with_max_stage_tasks
from tests.support import rows
from tillwise import session
from tillwise.plans.audits.inputs import conflicting_codes


def test_task_count_scales_with_rows_and_shuffle_config_is_restored(
    many_tasks, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    lines_df = sales(many_tasks, 1999).union(sales(many_tasks, 1).replace("S0", "S1"))
    conflicts_df, max_tasks = run_with_max_stage_tasks(
        many_tasks, lambda: conflicting_codes(lines_df)
    )
    assert rows(
        conflicts_df, "sales_code", "store_count", "day_count", "line_count"
    ) == [(0, 2, 1, 3)]
    assert max_tasks == 20
    assert many_tasks.conf.get("spark.sql.shuffle.partitions") == "8"
