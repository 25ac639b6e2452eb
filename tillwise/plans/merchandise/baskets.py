"""Market basket analysis. A basket is the set of products bought in one sale, excluding returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import zero_if_null, safe_divide
from tillwise.operators.filters import filter_not_null, filter_purchases
from tillwise.operators.graphs import (
    connected_components,
    node_degrees,
    weighted_pagerank,
)
from tillwise.operators.itemsets import Baskets
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.sources.schemas import SALE_KEY
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, tidy

MIN_PAIR_BASKETS = 5
MIN_ITEMSET_BASKETS = 10
ITEMSET_SIZES = (3, 4)

# Minimum confidence, in percent and in both directions, to link two products into one family.
MIN_FAMILY_LINK_PERCENT = 2


def build_baskets(lines: DataFrame) -> Baskets:
    """Build baskets from all sales with a non-null store ID and sales code, regardless of date."""
    return Baskets.of(
        filter_purchases(filter_not_null(lines, *SALE_KEY)), SALE_KEY, "product_id"
    )


def _frequent_pairs(baskets: Baskets) -> DataFrame:
    return baskets.frequent_sets(2, MIN_PAIR_BASKETS)[2].toDF(
        "product_a", "product_b", "together"
    )


def _with_basket_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            item_counts.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}"
        )
    return pairs.select("product_a", "product_b", "together", "baskets_a", "baskets_b")


def pair_statistics(baskets: Baskets) -> DataFrame:
    """Return frequent product pairs with their lift and their confidence in both directions."""
    pairs = _with_basket_counts(
        _frequent_pairs(baskets), materialize(baskets.item_counts())
    )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "*",
        safe_divide("together", "baskets_a").alias("confidence_ab"),
        safe_divide("together", "baskets_b").alias("confidence_ba"),
        safe_divide(F.col("together") * float(baskets.count()), lift_denominator).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Return the frequent itemsets for each size in ``ITEMSET_SIZES``."""
    by_size = baskets.frequent_sets(max(ITEMSET_SIZES), MIN_ITEMSET_BASKETS)
    itemset_dfs = [
        by_size[size].select(
            F.concat_ws("|", *by_size[size].columns[:size]).alias("product_ids"),
            F.lit(size).alias("set_size"),
            F.col("baskets").alias("basket_count"),
        )
        for size in ITEMSET_SIZES
    ]
    return union_by_name(*itemset_dfs)


def find_product_families(baskets: Baskets) -> DataFrame:
    """Return each purchased product's family (connected component) and number of strong links."""
    item_counts = materialize(baskets.item_counts())
    pairs = _with_basket_counts(_frequent_pairs(baskets), item_counts)
    is_strong = F.col("together") * 100 >= MIN_FAMILY_LINK_PERCENT * F.greatest(
        "baskets_a", "baskets_b"
    )
    edges = pairs.filter(is_strong).select("product_a", "product_b", "together")
    members = (
        item_counts.select(F.col("item").alias("node"))
        .join(connected_components(edges), "node", "left")
        .select("node", F.coalesce("component", "node").alias("family_id"))
    )
    family_sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return (
        lookup_join(members, family_sizes, ["family_id"])
        .join(node_degrees(edges), "node", "left")
        .select(
            F.col("node").alias("product_id"),
            "family_id",
            "family_size",
            zero_if_null("link_count").alias("link_count"),
        )
    )


@tidy
def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product pairs that co-occur in five or more baskets, as cross-selling candidates.

    ``confidence_ab`` is the fraction of baskets containing A that also contain B. A ``lift``
    above 1 means that the pair co-occurs more often than expected by chance.
    """
    return pair_statistics(build_baskets(Tables(spark, data_dir).lines))


@tidy
def frequent_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List itemsets of three or four products that appear in ten or more baskets."""
    return find_frequent_itemsets(build_baskets(Tables(spark, data_dir).lines))


@tidy
def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families that should be planned together.

    A family is a connected component of the co-purchase graph, identified by its lowest product ID.
    Edges must meet the confidence threshold in both directions, so that a bestseller does not
    merge everything into one component.
    """
    return find_product_families(build_baskets(Tables(spark, data_dir).lines))


@tidy
def anchor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by weighted PageRank on the co-purchase graph.

    A high ``score`` indicates a product that drives purchases of others, and so should be kept in
    stock. Scores sum to 1.
    """
    edges = _frequent_pairs(build_baskets(Tables(spark, data_dir).lines))
    return weighted_pagerank(edges).withColumnRenamed("node", "product_id")
