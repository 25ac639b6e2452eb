"""Store assortment analysis: assortment gaps and store similarity."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.filters import filter_not_null, filter_listed_stores
from tillwise.operators.joins import union_by_name
from tillwise.operators.periods import filter_ytd
from tillwise.operators.similarity import find_similar_sets
from tillwise.settings import DEFAULT_REPORT_DATE, DEFAULT_TARGETS, Targets
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, tidy

MIN_SIMILARITY = Fraction(1, 2)


def get_assortments(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the distinct store-product pairs for listed stores, including unlisted products."""
    assortments = (
        filter_not_null(lines, "product_id").select("store_id", "product_id").distinct()
    )
    return materialize(filter_listed_stores(assortments, stores))


def suggest_assortment_additions(
    assortments: DataFrame, products: DataFrame, stores: DataFrame, target: int
) -> DataFrame:
    """Suggest the most widely sold products that would bring each store up to ``target`` products.

    A store's product count and shortfall add up to ``target``, so only the top ``target``
    products by store reach need to be considered.
    """
    reach = assortments.groupBy("product_id").agg(F.count("*").alias("store_reach"))
    candidates = reach.join(products.select("product_id").distinct(), "product_id")
    candidates = candidates.orderBy(F.desc("store_reach"), "product_id").limit(target)
    candidate_struct = F.struct(
        (-F.col("store_reach")).alias("order"), "product_id", "store_reach"
    )
    shortlist = candidates.select(
        F.sort_array(F.collect_list(candidate_struct))
    ).scalar()

    sold_candidates = assortments.join(candidates, "product_id", "left_semi").groupBy(
        "store_id"
    )
    by_store = union_by_name(stores.select("store_id"), assortments).groupBy("store_id")
    stores_below_target = (
        by_store.agg((target - F.count("product_id")).alias("shortfall"))
        .filter(F.col("shortfall") > 0)
        .join(
            sold_candidates.agg(F.collect_list("product_id").alias("has")),
            "store_id",
            "left",
        )
        .withColumns(
            {"shortlist": shortlist, "shortfall": F.col("shortfall").cast("int")}
        )
    )
    unsold = F.filter(
        "shortlist",
        lambda candidate: ~F.array_contains("has", candidate["product_id"]).eqNullSafe(
            True
        ),
    )
    suggestions = F.posexplode(F.slice(unsold, 1, F.col("shortfall"))).alias(
        "index", "pick"
    )
    return stores_below_target.select("store_id", "shortfall", suggestions).select(
        "store_id",
        (F.col("index") + 1).alias("position"),
        "pick.product_id",
        "pick.store_reach",
        "shortfall",
    )


@tidy
def assortment_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Suggest products to stock for each store below the annual product diversity target.

    Each store gets up to ``shortfall`` suggestions, with the most widely sold products first.
    """
    tables = Tables(spark, data_dir)
    assortments = get_assortments(filter_ytd(tables.lines, report_date), tables.stores)
    return suggest_assortment_additions(
        assortments, tables.products, tables.stores, targets.ytd.distinct_products
    )


@tidy
def similar_stores(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Find store pairs whose year-to-date assortments have a Jaccard similarity of at least 0.5.

    These stores are fair benchmarks for each other. ``similarity`` is the number of products sold
    by both divided by the number sold by either. The result is exact, with no false negatives.
    """
    tables = Tables(spark, data_dir)
    assortments = get_assortments(filter_ytd(tables.lines, report_date), tables.stores)
    pairs = find_similar_sets(assortments, "store_id", "product_id", MIN_SIMILARITY)
    return pairs.toDF("store_a", "store_b", "shared_products", "similarity")
