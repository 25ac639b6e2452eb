"""Product recommendations for each store, based on stores with a similar assortment.

MinHash locality-sensitive hashing (LSH) avoids pairwise store comparisons, as in Das, Datar, Garg
and Rajaram (WWW 2007). Each store is hashed into a few buckets, and stores with similar sales are
more likely to collide. Products are scored by the share of a bucket's stores that sell them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import start_of_day
from tillwise.functions.numbers import zero_if_null, total
from tillwise.operators.filters import (
    filter_not_null,
    filter_listed_stores,
    filter_purchases,
)
from tillwise.operators.joins import lookup_join, union_by_name, tiled_join
from tillwise.operators.ordering import top_per_group, with_position
from tillwise.session import bounded_tasks
from tillwise.settings import DEFAULT_REPORT_DATE
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, tidy

SUGGESTIONS_PER_STORE = 10

_LSH_BUCKETS_PER_STORE = 8
# Stores with the same MinHash are salted into buckets of about this size. No store or product is
# dropped, and the number of candidate rows grows only linearly with the sales.
_STORES_PER_LSH_BUCKET = 32
_RANKS_PER_PAGE = 256

_STORE_PRODUCT_KEY = ["store_id", "product_id"]


def suggest_products(
    lines: DataFrame, stores: DataFrame, top_n: int = SUGGESTIONS_PER_STORE
) -> DataFrame:
    """Recommend ``top_n`` products sold only by other stores to each listed store with purchases.

    ``score`` approximates the share of stores in the same LSH buckets that sell the product. If
    there are too few candidates, the most widely sold products are appended with a score of 0.
    """
    purchase_counts = (
        filter_purchases(lines)
        .groupBy(*_STORE_PRODUCT_KEY)
        .agg(F.count("*").alias("lines"))
    )
    with bounded_tasks(lines.sparkSession, lines.count()):
        store_products = materialize(filter_listed_stores(purchase_counts, stores))
        product_reach = store_products.groupBy("product_id").agg(
            F.count("*").alias("reach")
        )
        profiles = materialize(
            _build_store_profiles(store_products, product_reach, stores.count())
        )
        bucket_members, product_shares = _build_lsh_buckets(store_products, profiles)

    # The join produces one row per store and product in each bucket.
    with bounded_tasks(
        lines.sparkSession, product_shares.agg(total("size")).first()[0]
    ):
        candidates = _score_candidates(bucket_members, product_shares).join(
            store_products, _STORE_PRODUCT_KEY, "left_anti"
        )
        top_candidates = top_per_group(
            candidates, ["store_id"], [F.desc("score"), "product_id"], top_n
        )
        lsh_suggestions = materialize(top_candidates)
    complete_stores = lsh_suggestions.filter(F.col("position") == top_n)
    fallbacks = _get_popular_candidates(
        profiles.join(complete_stores, "store_id", "left_anti"), product_reach, top_n
    )
    fallbacks = fallbacks.join(
        union_by_name(store_products, lsh_suggestions), _STORE_PRODUCT_KEY, "left_anti"
    )

    order_by = [F.desc_nulls_last("score"), "place"]
    suggestions = union_by_name(lsh_suggestions, fallbacks).withColumnRenamed(
        "position", "place"
    )
    return top_per_group(suggestions, ["store_id"], order_by, top_n).select(
        "store_id",
        "position",
        "product_id",
        zero_if_null("score").cast("double").alias("score"),
    )


def _build_store_profiles(
    store_products: DataFrame, product_reach: DataFrame, store_count: int
) -> DataFrame:
    """Compute each store's product count and weighted MinHash signature (``circles``).

    Each element is the hash of one product sampled from those the store sells. TF-IDF weights
    favour products it sells often and few others do. Products unique to the store are excluded.
    """
    weight = F.col("lines") * F.log((store_count + 1) / F.col("reach"))
    min_hashes = []
    for seed in range(_LSH_BUCKETS_PER_STORE):
        product_hash = F.xxhash64(F.lit(seed), "product_id")
        uniform = (F.shiftrightunsigned(product_hash, 12) + 0.5) / 2**52
        min_hashes.append(
            F.min_by(product_hash, F.when(F.col("reach") > 1, -F.log(uniform) / weight))
        )
    return (
        lookup_join(store_products, product_reach, ["product_id"])
        .groupBy("store_id")
        .agg(F.count("*").alias("own_products"), F.array(*min_hashes).alias("circles"))
    )


def _build_lsh_buckets(
    store_products: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each bucket's stores, and its products with their ``share`` and the bucket size."""
    store_hashes = filter_not_null(
        profiles.select("store_id", F.explode("circles").alias("lot")), "lot"
    )
    bucket_counts = store_hashes.groupBy("lot").agg(
        F.ceil(F.count("*") / _STORES_PER_LSH_BUCKET).alias("circles")
    )
    bucket_id = F.xxhash64("lot", F.pmod(F.xxhash64("lot", "store_id"), "circles"))
    bucket_members = materialize(
        lookup_join(store_hashes, bucket_counts, ["lot"]).select(
            "store_id", bucket_id.alias("circle")
        )
    )
    bucket_sizes = bucket_members.groupBy("circle").agg(F.count("*").alias("size"))
    seller_counts = (
        store_products.join(bucket_members, "store_id")
        .groupBy("circle", "product_id")
        .count()
    )
    # Adding 1 to the denominator smooths small buckets, and decimals keep the sums deterministic.
    share = (F.col("count") / (F.col("size") + 1) / _LSH_BUCKETS_PER_STORE).cast(
        "decimal(7,6)"
    )
    product_shares = lookup_join(
        seller_counts, bucket_sizes, ["circle"], "inner"
    ).withColumn("share", share)
    return bucket_members, materialize(product_shares)


def _score_candidates(
    bucket_members: DataFrame, product_shares: DataFrame
) -> DataFrame:
    """Score every product in a store's buckets by its mean share across those buckets."""
    candidates = tiled_join(
        bucket_members,
        product_shares.select("circle", "product_id", "share"),
        ["circle"],
    )
    return candidates.groupBy(*_STORE_PRODUCT_KEY).agg(F.sum("share").alias("score"))


def _get_popular_candidates(
    profiles: DataFrame, product_reach: DataFrame, top_n: int
) -> DataFrame:
    """Return just enough of the most widely sold products per store to include ``top_n`` new ones.

    Ranks are exploded in pages to avoid skew: a store with a huge assortment spans many tasks.
    """
    popular_products = with_position(product_reach, [], [F.desc("reach"), "product_id"])
    max_rank = F.col("own_products") + top_n
    page_start = F.col("first")
    page_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_PAGE))
    page_ranks = F.sequence(
        page_start, F.least(page_start + _RANKS_PER_PAGE - 1, max_rank)
    )
    return (
        profiles.withColumn("first", F.explode(page_starts))
        .repartition("store_id", "first")
        .withColumn("position", F.explode(page_ranks))
        .join(popular_products, "position")
        .select(*_STORE_PRODUCT_KEY, "position")
    )


@tidy
def product_suggestions(
    spark: SparkSession, data_dir: str, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Recommend ten new products to each store, based on the sales of similar stores.

    Only sales before the report year are used, so that year can serve as a holdout for evaluation.
    """
    tables = Tables(spark, data_dir)
    training_lines = tables.lines.filter(
        F.col("sale_date") < start_of_day(date(report_date.year, 1, 1))
    )
    return suggest_products(training_lines, tables.stores)
