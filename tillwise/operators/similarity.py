"""Jaccard set similarity self-join that avoids comparing all pairs.

Two similar sets must share one of their rarer items (prefix filtering: Bayardo, Ma and Srikant,
WWW 2007). Sets are therefore joined only on their rare items, never on the frequent items common
to all of them, and only candidate pairs that can still reach the threshold are compared in full.
Identical sets are first deduplicated to a single representative.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import safe_divide
from tillwise.operators.joins import lookup_join, union_by_name, tiled_join
from tillwise.storage import materialize


def find_similar_sets(
    members: DataFrame, owner_col: str, item_col: str, threshold: Fraction
) -> DataFrame:
    """Return every pair of owners ``a < b`` whose exact ``similarity`` is at least ``threshold``.

    ``members`` has one row per owner and item, and is read several times. ``shared`` is the size
    of a pair's intersection.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    members = members.select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("item")
    )
    representative_map = materialize(_group_identical_sets(members))
    deduplicated = members.join(
        representative_map.filter(F.col("twin") == F.col("owner")), "owner", "left_semi"
    )
    item_frequencies = deduplicated.groupBy("item").agg(F.count("*").alias("reach"))
    entries = materialize(lookup_join(deduplicated, item_frequencies, ["item"]))

    candidates = materialize(_generate_candidate_pairs(entries, threshold))
    similar_pairs = _count_shared_items(candidates, entries).filter(
        _is_similar(F.col("shared"), threshold)
    )
    return _expand_identical_sets(materialize(similar_pairs), representative_map)


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _is_similar(overlap: Column, threshold: Fraction) -> Column:
    """Test the Jaccard threshold. The ``sizes`` column must hold the sum of both set sizes."""
    return _meets_threshold(overlap, F.col("sizes") - overlap, threshold)


def _group_identical_sets(members: DataFrame) -> DataFrame:
    """Map each owner (``twin``) to the smallest ``owner`` whose set has the same 128-bit digest."""
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2)]
    set_digests = members.groupBy(F.col("owner").alias("twin")).agg(
        F.count("*").alias("size"), F.array(*digest).alias("digest")
    )
    representatives = set_digests.groupBy("size", "digest").agg(
        F.min("twin").alias("owner")
    )
    return lookup_join(set_digests, representatives, ["size", "digest"]).drop("digest")


def _compute_prefix_bounds(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's prefix bound as the ``small`` and as the ``large`` side of a pair.

    A prefix holds all of a set's items up to some ``reach``, the number of sets containing an item.
    ``rest`` is the suffix length. The window processes one row per distinct reach, not per item.
    """
    owner_window = Window.partitionBy("owner")
    frequency_counts = (
        entries.groupBy("owner", "reach")
        .count()
        .withColumn("size", F.sum("count").over(owner_window))
        .withColumn(
            "rest", F.col("size") - F.sum("count").over(owner_window.orderBy("reach"))
        )
    )
    scaled_remaining = (F.col("rest") + F.col("count")) * threshold.denominator
    scaled_min_overlap = F.col("size") * threshold.numerator
    prefix = F.struct("size", "owner", "reach", "rest")
    return frequency_counts.groupBy("owner").agg(
        F.max(F.when(scaled_remaining > scaled_min_overlap, prefix)).alias("small"),
        F.max(F.when(scaled_remaining >= scaled_min_overlap, prefix)).alias("large"),
    )


def _generate_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``owner`` with every equal-sized or larger ``partner`` passing the prefix filter."""
    with_bounds = entries.join(
        materialize(_compute_prefix_bounds(entries, threshold)), "owner"
    )
    small, large = F.col("small"), F.col("large")
    prefix_items = [
        with_bounds.filter(F.col("reach").between(2, side["reach"])).select(
            "item", side
        )
        for side in (small, large)
    ]
    # The overlap count is exact up to the end of whichever prefix ends first. Any further overlap
    # is bounded by that set's suffix length.
    suffix_length = F.when(small["reach"] <= large["reach"], small["rest"]).otherwise(
        large["rest"]
    )
    return (
        tiled_join(*prefix_items, ["item"])
        .filter((small < large) & (small["owner"] != large["owner"]))
        .filter(_meets_threshold(small["size"], large["size"], threshold))
        .groupBy("small", "large")
        .count()
        .withColumn("sizes", small["size"] + large["size"])
        .filter(_is_similar(F.col("count") + suffix_length, threshold))
        .select("small.owner", large["owner"].alias("partner"), "sizes")
    )


def _count_shared_items(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` items by looking up the smaller set's items in the larger."""
    members = entries.select("owner", "item")
    return (
        tiled_join(candidates, members, ["owner"])
        .join(members.toDF("partner", "item"), ["partner", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
    )


def _expand_identical_sets(
    similar_pairs: DataFrame, representative_map: DataFrame
) -> DataFrame:
    """Expand pairs of representatives to all their duplicates, and add pairs of identical sets."""
    owner = F.col("owner")
    partner = F.col("partner")
    size = F.col("size")
    identical_pairs = representative_map.filter(F.col("twin") != owner).select(
        owner, owner.alias("partner"), (2 * size).alias("sizes"), size.alias("shared")
    )
    pairs = union_by_name(similar_pairs, identical_pairs.distinct())
    for side, output_col in (("owner", "one"), ("partner", "other")):
        pairs = tiled_join(
            representative_map.select("owner", "twin").toDF(side, output_col),
            pairs,
            [side],
        )
    return pairs.filter((owner != partner) | (F.col("one") < F.col("other"))).select(
        F.least("one", "other").alias("a"),
        F.greatest("one", "other").alias("b"),
        "shared",
        safe_divide("shared", F.col("sizes") - F.col("shared")).alias("similarity"),
    )
