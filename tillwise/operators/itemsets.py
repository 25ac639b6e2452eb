"""Exact frequent itemset mining that handles heavily skewed basket sizes.

Following Apriori (Agrawal and Srikant, VLDB 1994), only frequent itemsets are extended by another
item. An ordinary basket generates candidates from its own short array. A *bulk* basket, which may
contain the whole catalogue, is stored as one row per item and generates candidates with a tiled
self-join distributed over many tasks.

The largest baskets skip candidate generation entirely. With a minimum support of ``m`` baskets,
each item *defers* its ``m - 1`` largest bulk baskets, and every frequent itemset still occurs in a
basket that none of its items deferred. Deferred baskets are only probed afterwards, for candidates
that can still reach ``m``. This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
It skips a fixed number of baskets per item; every other bulk basket has cost quadratic in its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import zero_if_null, total
from tillwise.operators.joins import lookup_join, union_by_name, tiled_join
from tillwise.operators.ordering import top_per_group
from tillwise.session import (
    bounded_tasks,
    get_max_parallelism,
    run_concurrently,
    register_pickle_by_value,
)
from tillwise.storage import materialize

ORDINARY_ROWS = 12


def _item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size to handle skew.

    ``ordinary`` has one sorted ``items`` array per basket; ``bulk`` has one row per basket item.
    """

    ordinary: DataFrame
    bulk: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        item: str,
        ordinary_rows: int = ORDINARY_ROWS,
    ) -> Baskets:
        """Group rows into baskets by ``key``, deduplicating their items.

        Rows are counted first so that bulk baskets are never collected into arrays.
        """
        spark = rows.sparkSession
        rows = rows.select(*key, F.col(item).alias("item"))
        with bounded_tasks(spark, rows.count()):
            row_counts = rows.groupBy(*key).count()
            bulk_keys = materialize(
                row_counts.filter(F.col("count") > ordinary_rows).select(*key)
            )
            ordinary = _collect_distinct_items(
                rows.join(bulk_keys, list(key), "left_anti"), key
            )
            bulk_rows = rows.join(bulk_keys, list(key), "left_semi").distinct()
            jobs = (lambda: materialize(ordinary), lambda: materialize(bulk_rows))
            ordinary_baskets, bulk_items = run_concurrently(spark, *jobs)
        # Size is the first field of a bulk basket's ID, so that IDs sort by basket size.
        with_size = lookup_join(
            bulk_items, bulk_items.groupBy(*key).count(), key, "inner"
        )
        bulk = with_size.select(F.struct("count", *key).alias("basket"), "item")
        return cls(ordinary_baskets, materialize(bulk))

    def count(self) -> int:
        return self.ordinary.count() + self.bulk.select("basket").distinct().count()

    def item_counts(self) -> DataFrame:
        """Return the number of ``baskets`` that contain each ``item``."""
        items = union_by_name(
            self.ordinary.select(F.explode("items").alias("item")), self.bulk
        )
        return items.groupBy("item").agg(F.count("*").alias("baskets"))

    def frequent_sets(self, max_size: int, min_baskets: int) -> dict[int, DataFrame]:
        """Return the itemsets that occur in at least ``min_baskets`` baskets.

        The result is keyed by itemset size, from 2 to ``max_size``. Each DataFrame has the items
        in ascending order as ``item_1``, ``item_2``, ... followed by the support count ``baskets``.
        """
        largest_baskets = top_per_group(
            self.bulk, ["item"], [F.desc("basket")], min_baskets - 1
        )
        deferred = materialize(
            largest_baskets.groupBy("item").agg(
                F.sort_array(F.collect_list("basket")).alias("aside")
            )
        )
        is_deferred = F.array_contains("aside", F.col("basket")).eqNullSafe(True)
        bulk_itemsets = self.bulk.join(deferred, "item", "left").filter(~is_deferred)
        bulk_itemsets = bulk_itemsets.select("basket", F.col("item").alias("item_1"))
        deferred_counts = materialize(
            deferred.select("item", F.array_size("aside").alias("spared"))
        )
        pair_count = self.ordinary.agg(
            total(F.size("items") * (F.size("items") - 1))
        ).first()[0]

        frequent: dict[int, DataFrame] = {}
        with bounded_tasks(self.bulk.sparkSession, pair_count // 2):
            for size in range(2, max_size + 1):
                item_cols = _item_columns(size)
                bulk_itemsets = _merge_itemsets(materialize(bulk_itemsets), item_cols)
                occurrences = union_by_name(
                    self._subsets(size, frequent), bulk_itemsets
                )
                candidates = occurrences.groupBy(*item_cols).agg(
                    F.count("*").alias("baskets")
                )
                candidates = _prune_candidates(
                    candidates, deferred_counts, item_cols, min_baskets
                )
                frequent[size] = materialize(
                    self._settle(candidates, deferred, item_cols, min_baskets)
                )
                bulk_itemsets = bulk_itemsets.join(
                    frequent[size], item_cols, "left_semi"
                )
        return frequent

    def _subsets(self, size: int, frequent: dict[int, DataFrame]) -> DataFrame:
        """Generate itemsets of ``size`` with ``frequent`` prefixes from the ordinary baskets."""
        subsets = self.ordinary.filter(F.size("items") >= size)
        for prefix_len, item_col in enumerate(_item_columns(size), 1):
            subsets = _extend_with_later_item(subsets, item_col, size - prefix_len)
            if prefix_len in frequent:
                subsets = subsets.join(
                    frequent[prefix_len], _item_columns(prefix_len), "left_semi"
                )
        return subsets

    def _settle(
        self,
        seen: DataFrame,
        deferred: DataFrame,
        item_cols: Sequence[str],
        min_baskets: int,
    ) -> DataFrame:
        """Add deferred baskets to the partial counts in ``seen`` and return the frequent itemsets.

        Among an itemset's per-item deferred lists, the one containing the smallest basket includes
        every basket not yet counted for that itemset, so only that list is probed.
        """
        deferred_cols = [f"aside_of_{item_col}" for item_col in item_cols]
        for item_col, name in zip(item_cols, deferred_cols):
            seen = seen.join(deferred.toDF(item_col, name), item_col, "left")
        max_extra_support = F.least(
            *(zero_if_null(F.array_size(name)) for name in deferred_cols)
        )
        probes = F.when(max_extra_support > 0, F.least(*deferred_cols)).alias("probes")
        candidates = materialize(seen.select(*item_cols, "baskets", probes))
        matches = candidates.select(*item_cols, F.explode("probes").alias("basket"))
        for item_col in item_cols:
            matches = matches.join(
                self.bulk.toDF("basket", item_col), ["basket", item_col], "left_semi"
            )
        return (
            union_by_name(candidates, matches.withColumn("baskets", F.lit(1)))
            .groupBy(*item_cols)
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )


def _collect_distinct_items(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect a sorted array of distinct ``items`` for each key.

    Uses Arrow because ``collect_set`` would sort all rows twice.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            groups = pa.Table.from_batches(buffered_batches).group_by(
                list(key), use_threads=False
            )
            items = groups.aggregate([("item", "distinct")])["item_distinct"]
            yield from pa.table({"items": items}).to_batches()

    register_pickle_by_value()
    # Repartitioning by a hash forces a separate shuffle, so upstream skewed joins can still split.
    partitioned = rows.repartition(
        get_max_parallelism(rows.sparkSession), F.xxhash64(*key)
    )
    aggregated = partitioned.mapInArrow(
        aggregate_partition, rows.select(F.array("item").alias("items")).schema
    )
    return aggregated.select(F.sort_array("items").alias("items"))


def _prune_candidates(
    seen: DataFrame,
    deferred_counts: DataFrame,
    item_cols: Sequence[str],
    min_baskets: int,
) -> DataFrame:
    """Drop candidates in ``seen`` that cannot reach ``min_baskets`` even with deferred baskets.

    The upper bound on support is checked for each item in turn.
    """
    can_reach_support = F.col("baskets") + zero_if_null("spared") >= min_baskets
    for item_col in item_cols:
        seen = seen.join(deferred_counts.toDF(item_col, "spared"), item_col, "left")
        seen = seen.filter(can_reach_support).drop("spared")
    return seen


def _extend_with_later_item(
    subsets: DataFrame, item_col: str, to_follow: int
) -> DataFrame:
    """Extend each subset with every item that has at least ``to_follow`` items after it.

    Each output row has the chosen item in ``item_col`` and only the items after it in ``items``.
    """
    eligible_items = F.slice(
        "items", 1, F.greatest(F.size("items") - to_follow, F.lit(0))
    )
    extended = subsets.select("*", F.posexplode(eligible_items).alias("at", item_col))
    remaining_items = F.slice("items", F.col("at") + 2, F.size("items"))
    return extended.withColumn("items", remaining_items).drop("at")


def _merge_itemsets(itemsets: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    """Generate candidates by joining itemsets in a basket that differ only in their last item."""
    *prefix_cols, last_col, new_col = item_cols
    merged = tiled_join(
        itemsets,
        itemsets.withColumnRenamed(last_col, new_col),
        ["basket", *prefix_cols],
    )
    return merged.filter(F.col(last_col) < F.col(new_col))
