"""Test that compaction builds each large file from independently sorted runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.scale.support import sales, run_with_max_stage_tasks
from tests.support import rows
from tillwise.plans.upkeep.compaction import repartition_by_time


def test_sort_parallelism_exceeds_output_file_count(spark):
    lines_df = sales(spark, 3000)
    partitioned_df = repartition_by_time(lines_df, files=2, runs=6).withColumn(
        "file", F.spark_partition_id()
    )
    actual, max_tasks = run_with_max_stage_tasks(spark, partitioned_df.collect)
    assert max_tasks == 12 and {row.file for row in actual} == {0, 1}
    assert sorted(row[:-1] for row in actual) == rows(lines_df)
    first_dates, second_dates = (
        [row.sale_date for row in actual if row.file == file_id] for file_id in (0, 1)
    )
    assert max(first_dates) <= min(second_dates)
    assert (
        sum(
            current < previous
            for previous, current in zip(first_dates, first_dates[1:])
        )
        < 6
    )
