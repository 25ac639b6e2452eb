"""Test distributed operators against brute-force references on inputs spread over many tasks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_fixture_dir, query, rows
from tillwise.operators import graphs, ordering
from tillwise.operators.clustering import run_kmeans
from tillwise.operators.filters import filter_store
from tillwise.operators.itemsets import Baskets
from tillwise.operators.joins import tiled_join
from tillwise.operators.rankings import best_store, rank_stores, worst_store
from tillwise.operators.similarity import find_similar_sets
from tillwise.operators.timelines import as_of_join, merge_equal_runs
from tillwise.plans.merchandise import sql
from tillwise.plans.merchandise.baskets import anchor_products, product_families
from tillwise.sources.tables import Tables


def reference_connected_components(edges: list[tuple]) -> dict:
    labels = {node: node for edge in edges for node in edge[:2]}
    while any(labels[a] != labels[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def test_running_totals_span_range_bands_of_hot_key(many_tasks):
    rng = random.Random(1)
    data = [
        (rng.choice("hhhhhhabc"), step, rng.choice([None, -3, 5]))
        for step in range(900)
    ]
    df = many_tasks.createDataFrame(data, "key string, step int, amount int")
    banded_df = ordering.assign_range_bands(df, ["key"], [F.desc("step")]).filter(
        "key = 'h'"
    )
    assert banded_df.select(ordering.BAND).distinct().count() > 3

    expected = []
    for key in "abch":
        group = [row for row in reversed(data) if row[0] == key]
        expected += [
            (*row, acc) for row, acc in zip(group, accumulate(r[2] or 0 for r in group))
        ]
    result = ordering.running_totals(
        df, ["key"], [F.desc("step")], {"so_far": F.col("amount")}
    )
    assert rows(result) == sorted(expected)


def test_ranks_stores_by_any_metric_with_nulls_last(many_tasks):
    data = [("daily", "B", "b", 5), ("daily", "A", "a", 5), ("daily", "C", "c", None)]
    df = many_tasks.createDataFrame(data, ["period", "store_id", "store_name", "n"])
    assert rows(rank_stores(df, "n"), "position", "store_id") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]
    best, worst = df.agg(best_store("n"), worst_store("n")).first()
    assert (best.store_id, worst.store_id) == ("A", "C")


def test_filter_store_keeps_only_matching_lines(spark, small_chain):
    lines = filter_store(Tables(spark, small_chain).lines, "S03")
    assert rows(lines, "sales_code") == [(10,), (11,)]


def test_tiled_join_distributes_hot_key_and_matches_plain_join(many_tasks):
    left = many_tasks.range(3000).select((F.col("id") % 10 == 0).alias("key"), "id")
    right = many_tasks.range(5).select(
        (F.col("id") == 0).alias("key"), F.col("id").alias("other")
    )
    joined = tiled_join(left, right, ["key"])
    assert rows(joined) == rows(left.join(right, "key"))
    assert (
        len(set(rows(joined.withColumn("task", F.spark_partition_id()), "key", "task")))
        > 4
    )


@pytest.mark.parametrize("short_timeline", [0, 10, 1000])
def test_as_of_join_on_short_and_long_timelines(many_tasks, short_timeline):
    rng = random.Random(2)
    key_times = {(rng.choice("hhhhhhhhab"), rng.randrange(5, 100)) for _ in range(80)}
    changes = [
        (*key_time, rng.choice([None, 1, 2, 3])) for key_time in sorted(key_times)
    ]
    keys = [*"hhabz", None]
    times = [None, *range(100)]
    facts = [(rng.choice(keys), rng.choice(times)) for _ in range(400)]
    facts += [("h", 50)] * 100

    def get_value_as_of(key, time):
        prior_values = [
            v for k, t, v in changes if k == key and time is not None and t <= time
        ]
        return prior_values[-1] if prior_values else None

    result = as_of_join(
        many_tasks.createDataFrame(facts, "key string, time int"),
        many_tasks.createDataFrame(changes, "key string, time int, value int"),
        *("key", "time", "value", short_timeline),
    )
    assert Counter(rows(result)) == Counter(
        (*fact, get_value_as_of(*fact)) for fact in facts
    )


def test_equal_runs_are_merged_across_range_bands(many_tasks):
    rng = random.Random(3)
    runs = [[rng.choice([None, 1, 2])] * rng.randrange(1, 12) for _ in range(80)]
    timelines = {
        "calm": [7] * 300,
        "hot": [v for run in runs for v in run],
        "once": [None],
    }
    expected = []
    for key, values in timelines.items():
        start = 0
        for value, run in groupby(values):
            end = start + len(list(run))
            expected.append(
                (key, start, end if end < len(values) else None, value, end - start)
            )
            start = end
    data = [
        (key, *entry)
        for key, values in timelines.items()
        for entry in enumerate(values)
    ]
    df = many_tasks.createDataFrame(data, "key string, time int, value int")
    assert rows(merge_equal_runs(df, "key", "time", "value")) == expected


@pytest.mark.parametrize("ordinary_rows", [0, 5, 100])
def test_frequent_itemsets_are_exact_for_any_bulk_threshold(spark, ordinary_rows):
    rng = random.Random(4)
    sizes = [1, 2, 3, 4, 5, 9, 20]
    baskets = [rng.choices(range(16), k=rng.choice(sizes)) for _ in range(50)]
    data = [
        (sale_id, item) for sale_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(data, "sale int, id int")
    grouped_baskets = Baskets.of(df, ["sale"], "id", ordinary_rows)
    assert grouped_baskets.count() == len(baskets)
    for size, result in grouped_baskets.frequent_sets(
        max_size=4, min_baskets=5
    ).items():
        counts = Counter(
            s for basket in baskets for s in combinations(sorted(set(basket)), size)
        )
        expected = sorted(
            (*itemset, count) for itemset, count in counts.items() if count >= 5
        )
        assert expected and rows(result) == expected


def test_full_catalogue_baskets_are_counted_without_expansion(spark):
    # Enumerating all item pairs in these four baskets would produce 80 billion rows.
    bulk_df = spark.range(800_000).select(F.col("id") % 4, F.floor(F.col("id") / 4))
    small_df = spark.createDataFrame(
        [(9, 1), (9, 2), (9, 3), (10, 1), (10, 2)], ["sale", "id"]
    )
    itemsets = Baskets.of(small_df.union(bulk_df), ["sale"], "id").frequent_sets(
        3, min_baskets=5
    )
    assert rows(itemsets[2]) == [(1, 2, 6), (1, 3, 5), (2, 3, 5)]
    assert rows(itemsets[3]) == [(1, 2, 3, 5)]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(4, 5)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(5)
    weights = [1 / rank for rank in range(1, 31)]
    sets = [
        {*rng.choices(range(30), weights, k=rng.randrange(1, 25))} for _ in range(150)
    ]
    sets += sets[:20] + sets[:3] * 25
    df = spark.createDataFrame(
        [(o, i) for o, s in enumerate(sets) for i in s], "o int, i int"
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert expected and rows(find_similar_sets(df, "o", "i", threshold)) == expected


def test_connected_components_on_path_star_and_cycle_graphs(many_tasks):
    path = random.Random(6).sample(range(600), 600)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(700, 900))]
    edges += [(1001, 1002), (1002, 1003), (1003, 1001), (1002, 1001)]
    result = graphs.connected_components(
        many_tasks.createDataFrame(edges, "a int, b int")
    )
    expected = [
        (node, label)
        for node, label in reference_connected_components(edges).items()
        if node != label
    ]
    assert rows(result) == sorted(expected)


def test_pagerank_is_accurate_on_slow_mixing_graphs(spark):
    edges = [(node, node + 1, 5 + node**2) for node in range(40)]
    edges += [(100, leaf, 5) for leaf in range(101, 160)] + [(200, 201, 90_000)]
    result = graphs.weighted_pagerank(
        spark.createDataFrame(edges, "a int, b int, weight long")
    )
    assert dict(rows(result, "node", "score")) == pytest.approx(
        reference_pagerank(edges), rel=1e-3
    )


def test_kmeans_reseeds_empty_clusters(spark):
    points = [0.0] * 200 + [10.0 * step for step in range(1, 21)]
    data = [
        ([point], 1 + index * 5 // len(points)) for index, point in enumerate(points)
    ]
    clustered_df = run_kmeans(
        spark.createDataFrame(data, "point array<double>, group int"), 5, 1
    )
    assert set(rows(clustered_df, "group")) == {(1,), (2,), (3,), (4,), (5,)}


@pytest.fixture(params=["given", "messy"])
def data_dir(request, messy_chain) -> str:
    return get_fixture_dir("sf0.01") if request.param == "given" else messy_chain


def test_product_families_match_reference_connected_components(spark, data_dir):
    edges = query(data_dir, sql.FAMILY_LINKS_SQL)
    labels = reference_connected_components(edges)
    members = defaultdict(list)
    for product, _ in query(data_dir, sql.BASKET_COUNTS_SQL):
        members[labels.get(product, product)].append(product)
    degree = Counter(product for edge in edges for product in edge)
    expected = [
        (p, family, len(ids), degree[p]) for family, ids in members.items() for p in ids
    ]
    assert rows(product_families(spark, data_dir)) == sorted(expected)


def test_anchor_scores_match_reference_pagerank(spark, data_dir):
    edges = [pair[:3] for pair in query(data_dir, sql.BASKET_PAIRS_SQL)]
    actual = rows(anchor_products(spark, data_dir))
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        reference_pagerank(edges), rel=1e-3
    )
    for product, link_count, link_weight, _ in actual:
        weights = [weight for a, b, weight in edges if product in (a, b)]
        assert (link_count, link_weight) == (len(weights), sum(weights))
