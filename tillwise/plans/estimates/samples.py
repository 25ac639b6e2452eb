"""Reproducible random samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import safe_divide
from tillwise.operators.filters import filter_not_null
from tillwise.operators.ordering import top_per_group
from tillwise.operators.periods import filter_ytd
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sources.schemas import SALE_KEY
from tillwise.sources.tables import Tables

SALES_PER_STORE = 20


def sample_sales(
    lines: DataFrame, size: int = SALES_PER_STORE, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` whole sales per store, or all sales if the store has fewer.

    Sales are ranked by a hash of the seed and sale key, so the sample is independent of row order
    and task retries. ``weight`` is the number of the store's sales each sampled sale represents.
    """
    sales = (
        filter_not_null(lines, *SALE_KEY)
        .groupBy(*SALE_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    # Referencing `line_count` keeps both `sales` subplans identical, so Spark reuses the shuffle.
    store_counts = sales.groupBy("store_id").agg(
        F.count_if(F.col("line_count") > 0).alias("store_sales")
    )
    sale_hash = F.xxhash64(F.lit(seed), *SALE_KEY)
    sampled = top_per_group(sales, ["store_id"], [sale_hash, "sales_code"], size).drop(
        "position"
    )
    weight = safe_divide("store_sales", F.least("store_sales", F.lit(size)))
    return sampled.join(store_counts, "store_id").withColumn("weight", weight)


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    seed: int = 0,
) -> DataFrame:
    """Sample twenty year-to-date sales per store for a spot check against the receipts.

    The same data and ``seed`` always produce the same sample, so an auditor can verify it.
    """
    return sample_sales(
        filter_ytd(Tables(spark, data_dir).lines, report_date), seed=seed
    )
