"""Test that the risk model's training data is partitioned according to its row count."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillwise.plans.models import outlook


def test_training_repartition_preserves_rows_and_bounds_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(outlook, "_DAYS_PER_TASK", 200)
    days_df = spark.range(4000, numPartitions=1).selectExpr(
        "id % 2 AS store_id", "id AS sale_day"
    )
    partition_counts_df = (
        outlook._repartition_for_training(days_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 300
