"""Cluster stores into peer groups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double
from tillwise.operators.clustering import run_kmeans, standardize_features
from tillwise.operators.filters import filter_not_null
from tillwise.operators.kpis import kpis_by
from tillwise.operators.ordering import with_position
from tillwise.operators.periods import filter_ytd
from tillwise.settings import DEFAULT_REPORT_DATE, KPIS
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, tidy

PEER_GROUPS = 5


def assign_peer_groups(kpis: DataFrame, num_groups: int = PEER_GROUPS) -> DataFrame:
    """Assign a ``peer_group`` to each store with positive revenue and a non-null average ticket.

    KPIs are log-transformed because differences between stores are multiplicative. Groups are
    initialized from revenue quantiles, in ascending order, then refined with k-means.
    """
    active_stores = filter_not_null(kpis, "avg_ticket").filter(F.col("revenue") > 0)
    ranked = materialize(with_position(active_stores, [], ["revenue", "store_id"]))
    initial_group = (
        F.floor((F.col("position") - 1) * num_groups / max(ranked.count(), 1)) + 1
    )
    features = standardize_features(ranked, [F.log(kpi) for kpi in KPIS])
    clustered = run_kmeans(
        ranked.withColumns({"point": features, "group": initial_group}),
        num_groups,
        len(KPIS),
    )
    return clustered.select(
        "store_id",
        as_double("revenue"),
        "distinct_products",
        "avg_ticket",
        F.col("group").alias("peer_group"),
    )


@tidy
def store_peer_groups(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Cluster stores into five peer groups by their three year-to-date KPIs.

    This allows targets to be set per ``peer_group``, since no single target suits all store sizes.
    """
    tables = Tables(spark, data_dir)
    lines = filter_not_null(filter_ytd(tables.lines, report_date), "store_id")
    return assign_peer_groups(kpis_by(lines, tables.products, ["store_id"]))
