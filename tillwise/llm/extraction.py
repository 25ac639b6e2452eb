"""Extract the main text of web pages using a minimum cut (Greig, Porteous and Seheult, 1989).

Each block of a page is a graph node. A classifier's log-odds that the block is content become its
capacity from the source or, if negative, to the sink. Smoothness edges connect blocks that are
adjacent or share a DOM container. Maximum flow then finds the minimum-cost labelling, so a
two-word paragraph in an article is kept and a long teaser surrounded by links is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import text_udf
from tillwise.llm.corpus import require_positive
from tillwise.llm.html_blocks import FEATURES, Block, extract_blocks

# Log-odds weight of each feature before training, in `FEATURES` order.
PRIOR_WEIGHTS = (-3.5, 0.7, -4.0, 0.4, 0.8, 0.4, 4.0)
TRAINING_PAGES = 2000

# Log-odds adjustment for explicit markup: boilerplate (-1), unknown (0) or article (1).
_MARKUP_LOG_ODDS = {-1: -16.0, 0: 0.0, 1: 3.0}
_ADJACENT_COST = 2.4
_SIBLING_COST = 0.8
_PRIOR_STRENGTH = 0.2
_NEWTON_STEPS = 12
_CAPACITY_PER_LOG_ODDS = 20


def fit_block_classifier(
    pages_df: DataFrame, training_pages: int = TRAINING_PAGES
) -> tuple[float, ...]:
    """Fit a content vs. boilerplate logistic regression, regularized toward ``PRIOR_WEIGHTS``.

    Markup provides weak labels: blocks inside article markup are content, and blocks inside menus,
    footers and similar elements are boilerplate. The weights learned from length, link and
    position features generalize to unlabelled blocks. About ``training_pages`` pages are sampled
    by a hash of their HTML. Return ``PRIOR_WEIGHTS`` if the sample has no labelled blocks.
    """
    require_positive(training_pages=training_pages)

    def extract_examples(html_pages: list[bytes]) -> pa.Array:
        parsed = (extract_blocks(html.decode(errors="replace")) for html in html_pages)
        rows = [
            [[*b.features, b.markup > 0] for b in blocks if b.markup]
            for blocks in parsed
        ]
        # Rounding limits the distinct examples to a few thousand, regardless of the block count.
        rounded = [np.round(page, 1).tolist() for page in rows]
        return pa.array(rounded, pa.list_(pa.list_(pa.float64())))

    sample_modulus = max(1, round(pages_df.count() / training_pages))
    sample_df = pages_df.filter(F.pmod(F.xxhash64("html"), F.lit(sample_modulus)) == 0)
    example = F.explode_outer(
        text_udf(extract_examples, "array<array<double>>")("html")
    )
    example_counts = (
        sample_df.select(example.alias("example"))
        .dropna()
        .groupBy("example")
        .count()
        .collect()
    )
    if not example_counts:
        return PRIOR_WEIGHTS

    examples, counts = map(np.array, zip(*sorted(example_counts)))
    features = examples[:, :-1]
    is_content = examples[:, -1]
    sample_weights = counts / counts.sum()
    prior = weights = np.array(PRIOR_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (sample_weights * (predicted - is_content))
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        weights = weights - np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(FEATURES)),
            gradient + _PRIOR_STRENGTH * (weights - prior),
        )
    return tuple(weights.tolist())


def classify_blocks(
    html: Column | str, weights: Sequence[float] = PRIOR_WEIGHTS
) -> Column:
    """Return a page's visible blocks in order, as an array of ``(text, is_content)`` structs."""

    def label_pages(html_pages: list[bytes]) -> pa.Array:
        results = []
        for page in html_pages:
            blocks = extract_blocks(page.decode(errors="replace"))
            labels = minimum_cut(*_build_flow_network(blocks, weights))
            results.append(
                [(block.text, label) for block, label in zip(blocks, labels)]
            )
        return pa.array(
            results,
            pa.list_(pa.struct({"text": pa.string(), "is_content": pa.bool_()})),
        )

    return text_udf(label_pages, "array<struct<text: string, is_content: boolean>>")(
        html
    )


def extract_main_text(
    pages_df: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add or replace ``text`` with the content blocks of ``html``, separated by blank lines.

    Each page is labelled independently and in full, regardless of its other columns. Null HTML and
    pages with no content produce an empty string. Malformed markup is parsed on a best-effort
    basis. Ties are broken in favour of the labelling with less content.
    """
    content = F.filter(
        classify_blocks("html", weights), lambda block: block["is_content"]
    )
    return pages_df.withColumn("text", F.array_join(content["text"], "\n\n"))


def _build_flow_network(
    blocks: Sequence[Block], weights: Sequence[float]
) -> tuple[list[int], list[tuple[int, int, int]]]:
    terminal_capacities, edges = [], []
    for index, block in enumerate(blocks):
        log_odds = (
            sum(w * x for w, x in zip(weights, block.features))
            + _MARKUP_LOG_ODDS[block.markup]
        )
        terminal_capacities.append(round(log_odds * _CAPACITY_PER_LOG_ODDS))
        # A change in markup is a likely content boundary, so omit the adjacency edge there.
        if index and block.markup == blocks[index - 1].markup:
            cost = _ADJACENT_COST / (1 + block.distance) ** 2
            edges.append((index - 1, index, round(cost * _CAPACITY_PER_LOG_ODDS)))
        if block.sibling >= 0:
            edges.append(
                (block.sibling, index, round(_SIBLING_COST * _CAPACITY_PER_LOG_ODDS))
            )
    return terminal_capacities, edges


def minimum_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Find the minimum cut with the smallest source set and return whether each node is in it.

    Positive terminal capacities are edges from the source, and negative ones are edges to the
    sink. Each ``(u, v, capacity)`` edge is undirected. Flow is augmented along breadth-first trees
    from the source until the sink is unreachable. The nodes still reachable form the source set.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        queue = [node for node, remaining in enumerate(supply) if remaining > 0]
        parent, sink_nodes = dict.fromkeys(queue), []
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parent:
                    parent[neighbour] = node
                    (sink_nodes if supply[neighbour] < 0 else queue).append(neighbour)
        if not sink_nodes:
            return [node in parent for node in range(len(supply))]
        for sink_node in sink_nodes:
            path, source_node = [], sink_node
            while parent[source_node] is not None:
                path.append((parent[source_node], source_node))
                source_node = parent[source_node]
            flow = min(
                supply[source_node],
                -supply[sink_node],
                *(residual[u][v] for u, v in path),
            )
            supply[source_node] -= flow
            supply[sink_node] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
