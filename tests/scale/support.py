"""Helpers for generating synthetic sales at any scale and inspecting a job's task counts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def sales(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate sales lines, two per sale, across 10 stores and 100 days."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id div 2 AS sales_code",
        "CAST(DATE '2024-03-01' + INT(id div 2 % 100) AS TIMESTAMP_NTZ) AS sale_date",
        "concat('S', id div 2 % 10) AS store_id",
        "concat('P', pmod(hash(id), 200)) AS product_id",
        "1L AS quantity",
    )


def run_with_max_stage_tasks[T](
    spark: SparkSession, job: Callable[[], T]
) -> tuple[T, int]:
    """Run ``job`` and return its result and the maximum task count across its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    return result, max(stage.numTasks for stage in stages if stage)
