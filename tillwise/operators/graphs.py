"""Algorithms on an undirected graph, given as an edge list: two node columns, then a weight.

Each pass is materialized, which truncates the lineage and limits the cost of a lost executor to
one pass. Neighbours are only aggregated or joined, never collected into lists, so high-degree
nodes need no special handling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_join
from tillwise.session import register_pickle_by_value
from tillwise.storage import materialize, tidy, workspace

DAMPING = 0.85
_JUMP = 1 - DAMPING

_BATCHES_PER_CONTRACTION = 100
_STEPS_PER_PASS = 8


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    src, dst, *rest = links.columns
    return links.union(links.select(dst, src, *rest))


def node_degrees(links: DataFrame) -> DataFrame:
    """Return the degree (``link_count``) and total ``link_weight`` of each linked ``node``."""
    edges = _symmetrize_edges(links).toDF("node", "other", "weight")
    return edges.groupBy("node").agg(
        F.count("*").alias("link_count"), F.sum("weight").alias("link_weight")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. That root node has no row.

    The large-star and small-star steps of Kiveris et al. (SoCC 2014) collapse a path of any length
    in a logarithmic number of passes. Between steps, each task contracts its own edges like a
    map-side combiner, which avoids most of those passes.
    """
    endpoints = links.columns[:2]
    edges = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("component")
    )
    register_pickle_by_value()
    with workspace() as keep_only:
        while True:
            edges = materialize(
                edges.distinct().mapInArrow(_contract_edges, edges.schema).distinct()
            )
            keep_only(edges)
            if _is_star_forest(edges):
                return edges
            edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "least")
    )
    joined = lookup_join(edges, min_neighbours, ["component"])
    return joined.select("node", F.coalesce("least", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("least"))
    neighbours = lookup_join(edges, min_neighbours, ["node"], "inner").select(
        "component", "least"
    )
    return min_neighbours.union(neighbours).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "component")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into stars with the same connectivity."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        nodes = pa.chunked_array(edges[0].chunks + edges[1].chunks).unique().sort()
        src, dst = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        root = label_local_components(src, dst, len(nodes))
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], edges.column_names
        )


def label_local_components(
    node: np.ndarray, other: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node index with the smallest index in its component, within a single task.

    Edge ``i`` connects ``node[i]`` and ``other[i]``.
    """
    root = np.arange(node_count)
    while (root[node] != root[other]).any():
        lower, higher = np.sort([root[node], root[other]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root[root] != root).any():
            root = root[root]
    return root


@tidy
def weighted_pagerank(links: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return ``node_degrees`` plus a PageRank ``score`` with relative error within ``tolerance``.

    Each score is a weighted sum of the nodes' teleport terms, so the error bound is guaranteed
    once an unaccelerated step would change no score by more than ``tolerance`` times one teleport
    term. The graph is undirected, which allows Chebyshev acceleration (Golub and Varga, 1961) and
    cuts the number of steps to about a third.
    """
    # Every step joins and groups all edges, which is much faster on numeric ids than on names.
    nodes = materialize(
        node_degrees(links).withColumn("number", F.monotonically_increasing_id())
    )
    node_count, total_weight = nodes.agg(F.count("*"), F.sum("link_weight")).first()
    if not node_count:
        return nodes.drop("number").withColumn("score", F.lit(0.0))

    indexed = links.toDF("one", "other", "weight")
    for endpoint in ("one", "other"):
        indexed = indexed.join(
            nodes.select(F.col("node").alias(endpoint), "number"), endpoint
        )
        indexed = indexed.withColumn(endpoint, F.col("number")).select(
            "one", "other", "weight"
        )
    # Zero-weight self-loops carry each node's previous values, so a step needs only one join.
    self_loops = nodes.select("number", "number", F.lit(0))
    edges = materialize(
        _symmetrize_edges(indexed).union(self_loops).toDF("node", "target", "weight")
    )
    # A node's value is its score per unit of edge weight, scaled so that scores average 1.
    initial_value = _JUMP / F.col("link_weight") + DAMPING * node_count / total_weight
    state = nodes.select("number", initial_value, initial_value).toDF(
        "node", "value", "previous"
    )
    relaxations = _chebyshev_relaxations()
    max_residual = math.inf
    with workspace() as keep_only:
        while max_residual > tolerance * _JUMP:
            for relaxation in islice(relaxations, _STEPS_PER_PASS):
                state = _pagerank_step(edges, state, relaxation)
            state = materialize(state)
            keep_only(state)
            max_residual = state.agg(F.max("change")).first()[0]
    scores = state.select("node", F.col("score") / node_count).toDF("number", "score")
    return nodes.join(scores, "number").drop("number")


def _chebyshev_relaxations() -> Iterator[float]:
    yield 1.0
    relaxation = 2.0
    while True:
        relaxation = 1 / (1 - DAMPING**2 * relaxation / 4)
        yield relaxation


def _pagerank_step(edges: DataFrame, state: DataFrame, relaxation: float) -> DataFrame:
    def get_state(name: str) -> Column:
        return F.max(F.when(F.col("weight") == 0, F.col(name)))

    score = _JUMP + DAMPING * F.sum(F.col("weight") * F.col("value"))
    weight = F.sum("weight")
    # Repartition as in `lookup_join`, but across all cores: a few nodes can have many edges.
    cores = state.sparkSession.sparkContext.defaultParallelism
    return (
        edges.join(
            state.repartition(cores, F.xxhash64("node")).hint("shuffle_hash"), "node"
        )
        .groupBy(F.col("target").alias("node"))
        .agg(
            score.alias("score"),
            F.abs(score - get_state("value") * weight).alias("change"),
            (
                get_state("previous")
                + relaxation * (score / weight - get_state("previous"))
            ).alias("value"),
            get_state("value").alias("previous"),
        )
    )
