"""Exact Jaccard similarity join on word shingles using a token-group matrix.

Following Li, Yu and Koudas (2021), similar documents are partitioned into groups, and the matrix
stores the union of each group's tokens. A query's overlap with that union is an upper bound on its
overlap with any member, so whole groups can be pruned (``token_groups.py``). To avoid checking
every query against every group, a join first evaluates the bound on the rare-token columns:

1. Tokens are sorted in a global order, rarest first. Matching sets must share several tokens of
   their *prefixes* in that order (prefix filtering; Wang, Li and Feng, 2012). Identical sets are
   deduplicated into one *node*.
2. Nodes with the same most frequent prefix token form a *family*, split into size-bounded groups.
3. Groups whose prefix unions overlap enough become candidate pairs, which are then checked using
   their full token unions.

Token order and grouping affect only performance. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_list_array,
    run_start_mask,
    iter_text_chunks,
    text_udf,
)
from tillwise.llm.corpus import require_positive, unique_column_name, with_row_key
from tillwise.llm.token_groups import TokenGroup, find_similar_pairs, compute_shingles
from tillwise.operators.graphs import connected_components, label_local_components
from tillwise.operators.joins import lookup_join, tiled_join
from tillwise.session import register_pickle_by_value
from tillwise.storage import materialize, tidy, workspace

_SKETCH_BITS = 22
_SKETCH_SLICES = 64
# The prefix length and the required prefix overlap each grow by one per this many tokens in a set.
_TOKENS_PER_EXTRA = 40
_MEMBERS_PER_GROUP = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least
    ``percent``. Each group holds about ``group_tokens`` tokens, which bounds memory use per task.
    """

    shingle_words: int = 5
    percent: int = 80
    group_tokens: int = 1 << 16

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words, group_tokens=self.group_tokens
        )
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from rows to sets.

    Each pair appears once, as ``set_id, other_set_id, n_shared, n_union``. The mapping has
    ``doc_id, n_shingles, set_id`` for every row. Rows with the same set also match each other.
    A text that is null or has no words gets its own set and matches nothing.
    """
    with workspace() as keep_only:
        join = _JaccardJoin(
            with_row_key(docs.select("doc_id", "text"), "row"), similarity
        )
        edges = materialize(
            join.links().toDF("set_id", "other_set_id", "n_shared", "n_union")
        )
        members = join.members.select(
            "doc_id", "n_shingles", F.col("node").alias("set_id")
        )
        keep_only(edges, members)
        return edges, members


@tidy
def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents and return ``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if every
    id in the component is null. A null text has no words and matches nothing. Rows with null or
    duplicate ids are matched by their own text. Other columns are ignored, and empty input
    produces empty output.
    """
    components = _compute_components(
        with_row_key(docs.select("doc_id", "text"), "row"), similarity
    )
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(components, min_ids, ["component"]).select(
        "doc_id", "n_shingles", "component_id"
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the minimum id in each component, retaining only one on ties."""
    key_col = unique_column_name(docs, "row")
    keyed_docs = with_row_key(docs, key_col)
    components = _compute_components(
        keyed_docs.select("doc_id", "text", F.col(key_col).alias("row")), similarity
    )
    first_row = F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "digest", "row"))
    canonical_rows = components.groupBy("component").agg(first_row.alias("keeper"))
    duplicate_keys = materialize(
        lookup_join(components, canonical_rows, ["component"])
        .filter("row != keeper")
        .select("row")
        .toDF(key_col)
    )
    return keyed_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def _compute_components(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    join = _JaccardJoin(rows, similarity)
    labelled = join.members.join(join.components(), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


class _JaccardJoin:
    """Holds the intermediate DataFrames for a similarity join over ``row, doc_id, text`` rows."""

    def __init__(self, rows: DataFrame, similarity: SimilarityConfig) -> None:
        register_pickle_by_value()
        self._similarity = similarity
        with workspace() as keep_only:
            summary = _summarize_shingle_set(
                _build_frequency_sketch(rows, similarity), rows, similarity
            ).alias("set")
            shingle_sets = materialize(
                rows.select("*", summary).select("row", "doc_id", "set.*")
            )
            self.members = materialize(
                _with_canonical_nodes(shingle_sets.drop("prefix"))
            )
            nodes = self.members.filter("row = node").select("row")
            self._postings = materialize(
                self._shared_tokens(shingle_sets.join(nodes, "row", "left_semi"))
            )
            keep_only(self.members, self._postings)
        # A node cannot match if it shares too few prefix tokens with all other nodes combined.
        family = F.max_by("token", F.struct("holders", -F.col("token"))).alias("family")
        candidate_nodes = (
            self._postings.groupBy("node", "size", "need")
            .agg(family, F.count("*").alias("shared"))
            .filter("shared >= need")
        )
        texts = rows.select(F.col("row").alias("node"), "text")
        weight = F.greatest(
            "size", F.lit(similarity.group_tokens // _MEMBERS_PER_GROUP)
        )
        self._nodes = materialize(
            texts.join(candidate_nodes, "node").select(
                "node", "family", weight.alias("weight"), "text"
            )
        )

    def links(self) -> DataFrame:
        """Return every matching pair as ``node, other, shared, either``."""
        grouped = self._grouped(
            self._nodes.withColumn("known", F.lit(None).cast("long"))
        )
        return self._compare(grouped, self._group_pairs(grouped), spanning=False)

    def components(self) -> DataFrame:
        """Return exact ``node, component`` labels without listing every edge in large clusters.

        Consecutive groups of a large family are compared first. Large components found this way
        are then grouped separately, and their members are not compared with each other again.
        """
        grouped = self._grouped(
            self._nodes.withColumn("known", F.lit(None).cast("long"))
        )
        large_families = grouped.filter("groups > 1")
        known_components = grouped.select(
            "node", F.col("node").alias("component")
        ).limit(0)
        if not large_families.isEmpty():
            same_or_next_group = F.explode(
                F.array("group", _group_id(F.col("part") + 1))
            ).alias("other")
            pairs = large_families.select("group", same_or_next_group).distinct()
            known_components = connected_components(
                self._compare(large_families, pairs, spanning=True)
            )
            labelled = self._nodes.select("node", "family", "weight").join(
                known_components, "node", "left"
            )
            labelled = labelled.withColumn("component", F.coalesce("component", "node"))
            is_large = F.sum("weight") * 4 >= self._similarity.group_tokens
            is_large &= F.count("*") > 1
            large_component_id = F.when(is_large, F.col("component")).alias("known")
            component_lookup = labelled.groupBy("component").agg(large_component_id)
            grouped = self._grouped(
                lookup_join(labelled, component_lookup, ["component"])
            )
        edges = self._compare(grouped, self._group_pairs(grouped), spanning=True)
        return connected_components(edges.union(known_components))

    def _shared_tokens(self, shingle_sets: DataFrame) -> DataFrame:
        """Return postings for the prefix tokens that occur in more than one node.

        ``need`` is the minimum prefix overlap for a match. ``reach`` is the positional filter: if
        this is the first shared token, the tokens from here on can only match sets up to that size.
        """
        percent = self._similarity.percent
        size = F.col("n_shingles")
        min_overlap = F.ceil(size * percent / 100)
        postings = shingle_sets.select(
            "row", "n_shingles", F.posexplode("prefix")
        ).select(
            F.col("col").alias("token"), F.col("row").alias("node"), "n_shingles", "pos"
        )
        token_counts = (
            postings.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        return lookup_join(postings, token_counts, ["token"], "inner").select(
            "token",
            "holders",
            "node",
            size.alias("size"),
            (1 + F.floor(min_overlap / _TOKENS_PER_EXTRA)).alias("need"),
            (F.floor((size - F.col("pos")) * (100 + percent) / percent) - size).alias(
                "reach"
            ),
        )

    def _grouped(self, nodes: DataFrame) -> DataFrame:
        """Split families into groups. ``clan`` identifies the known component, or else the group."""
        nodes = nodes.select(
            "node", "weight", "known", F.xxhash64("family", "known").alias("kin")
        )
        num_groups = F.ceil(F.sum("weight") / self._similarity.group_tokens)
        group_counts = nodes.groupBy("kin").agg(
            F.least(num_groups, F.ceil(F.count("*") / 4)).alias("groups")
        )
        return materialize(
            lookup_join(nodes, group_counts, ["kin"])
            .withColumn("part", F.pmod(F.xxhash64("node"), "groups"))
            .withColumn("group", _group_id(F.col("part")))
            .withColumn(
                "clan", F.xxhash64(F.isnull("known"), F.coalesce("known", "group"))
            )
        )

    def _group_pairs(self, grouped: DataFrame) -> DataFrame:
        """Return the candidate ``group, other`` pairs that pass the prefix filter.

        Each group outside a known component is also paired with itself.
        """
        matrix = materialize(
            self._postings.join(grouped.select("node", "clan"), "node")
            .groupBy("token", "clan")
            .agg(
                F.min("size").alias("size"), F.min("need").alias("need"), F.max("reach")
            )
            .toDF("token", "clan", "size", "need", "reach")
        )
        other_matrix = matrix.toDF(
            "token", *(f"other_{name}" for name in matrix.columns[1:])
        )
        position_filter = (F.col("size") <= F.col("other_reach")) & (
            F.col("other_size") <= F.col("reach")
        )
        overlap_filter = F.count("*") >= F.greatest(F.min("need"), F.min("other_need"))
        group_lookup = grouped.select("clan", "group").distinct()
        cross_group_pairs = (
            tiled_join(matrix, other_matrix, ["token"])
            .filter("clan < other_clan")
            .groupBy("clan", "other_clan")
            .agg((F.bool_or(position_filter) & overlap_filter).alias("qualifies"))
            .filter("qualifies")
            .join(group_lookup, "clan")
            .join(group_lookup.toDF("other_clan", "other"), "other_clan")
        )
        self_pairs = (
            grouped.filter(F.isnull("known")).select("group", "group").distinct()
        )
        return cross_group_pairs.select("group", "other").union(self_pairs)

    def _compare(
        self, grouped: DataFrame, pairs: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return edges for the group pairs; with ``spanning``, just enough to keep connectivity."""
        members = F.collect_list(F.struct("node", F.col("text").cast("binary"))).alias(
            "members"
        )
        group_members = self._nodes.join(grouped, "node").groupBy("group").agg(members)
        build_groups = partial(_build_groups, self._similarity.shingle_words)
        groups = materialize(
            group_members.mapInArrow(build_groups, "group long, cells array<binary>")
        )
        other_cells = F.when(F.col("group") != F.col("other"), F.col("other_cells"))
        return (
            pairs.join(groups, "group")
            .join(groups.toDF("other", "other_cells"), "other")
            .select("cells", other_cells.alias("other_cells"))
            .mapInArrow(
                partial(_join_token_groups, self._similarity.percent, spanning),
                "node long, other long"
                + ("" if spanning else ", shared long, either long"),
            )
        )


def _group_id(group_index: Column) -> Column:
    return F.xxhash64("kin", group_index)


def _with_canonical_nodes(shingle_sets: DataFrame) -> DataFrame:
    """Add ``node``: the minimum row key with the same set, or the row's own key for empty sets."""
    canonical_nodes = (
        shingle_sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    return lookup_join(shingle_sets, canonical_nodes, ["digest"]).withColumn(
        "node", F.coalesce("node", "row")
    )


def _build_frequency_sketch(
    rows: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Count shingles in a fixed-size sketch and quantize the counts to levels 0 (noise) to 15."""
    width = similarity.shingle_words

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SKETCH_BITS, np.uint32)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                np.add.at(
                    counts,
                    _sketch_indices(compute_shingles(texts, width)[0]),
                    np.uint32(1),
                )
        if counts.any():
            compressed_slices = [
                zstandard.compress(part, 1) for part in np.split(counts, _SKETCH_SLICES)
            ]
            yield pa.record_batch(
                {"slice": np.arange(_SKETCH_SLICES), "counts": compressed_slices}
            )

    def quantize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 << _SKETCH_BITS) // _SKETCH_SLICES)
        for batch in batches:
            for compressed_slice in batch["counts"]:
                totals += np.frombuffer(
                    zstandard.decompress(compressed_slice.as_py()), np.uint32
                )
        noise = np.median(totals)
        excess = np.where(totals > noise + 5 * np.sqrt(noise) + 3, totals - noise, 1)
        levels = np.minimum(np.ceil(np.log2(excess) / 2), 15).astype(np.uint8)
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "grades": [levels.tobytes()]}
        )

    partial_counts = rows.select("text").mapInArrow(
        count_shingles, "slice long, counts binary"
    )
    slices = (
        partial_counts.groupBy("slice")
        .applyInArrow(quantize_counts, "slice long, grades binary")
        .collect()
    )
    levels = b"".join(row.grades for row in sorted(slices))
    return np.frombuffer(levels or bytes(1 << _SKETCH_BITS), np.uint8)


def _sketch_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SKETCH_BITS)).view(np.int64)


def _summarize_shingle_set(
    frequency_sketch: np.ndarray, rows: DataFrame, similarity: SimilarityConfig
) -> Column:
    """Return a struct column with the size, digest and prefix of the shingle set of ``text``."""
    broadcast_sketch = rows.sparkSession.sparkContext.broadcast(frequency_sketch)
    width = similarity.shingle_words
    percent = similarity.percent

    def summarize(texts: list[bytes]) -> pa.Array:
        hashes, lengths, offsets = compute_shingles(texts, width)
        # Sort tokens by frequency level, then by descending length since long words are rarer.
        rank = broadcast_sketch.value[_sketch_indices(hashes)].astype(
            np.int64
        ) << 6 | 63 - np.minimum(lengths, 63)
        tokens = rank << 53 | hashes.view(np.int64) & (1 << 53) - 1
        sizes, digests, prefixes = [], [], []
        for start, end in pairwise(offsets.tolist()):
            doc_tokens = np.sort(tokens[start:end])
            doc_tokens = doc_tokens[run_start_mask(doc_tokens)]
            max_unmatched = len(doc_tokens) * (100 - percent) // 100
            sizes.append(len(doc_tokens))
            digests.append(hashlib.sha256(doc_tokens).digest()[:16])
            prefixes.append(
                doc_tokens[: max_unmatched + 1 + len(doc_tokens) // _TOKENS_PER_EXTRA]
            )
        prefix_array = to_list_array(
            np.concatenate(prefixes), [len(prefix) for prefix in prefixes]
        )
        columns = [pa.array(sizes, pa.int64()), pa.array(digests), prefix_array]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "prefix"])

    return text_udf(summarize, "n_shingles long, digest binary, prefix array<long>")(
        "text"
    )


def _build_groups(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        serialized_groups = []
        for members in batch["members"]:
            nodes, texts = (column.to_pylist() for column in members.values.flatten())
            serialized_groups.append(TokenGroup.of(nodes, texts, width).to_cells())
        yield pa.record_batch({"group": batch["group"], "cells": serialized_groups})


def _join_token_groups(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_arrays = []
        for pair in zip(*batch.columns):
            left, right = (
                TokenGroup.from_cells(c.as_py()) if c.is_valid else None for c in pair
            )
            edges = find_similar_pairs(left, right, percent)
            edge_arrays.append(_to_star_edges(edges[:2]) if spanning else edges)
        columns = np.concatenate(edge_arrays, axis=1)
        yield pa.record_batch(dict(zip(("node", "other", "shared", "either"), columns)))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    if edges.shape[1] < 3:
        return edges
    nodes, endpoints = np.unique(edges, return_inverse=True)
    star_edges = np.stack(
        [nodes, nodes[label_local_components(*endpoints.reshape(2, -1), len(nodes))]]
    )
    return star_edges[:, star_edges[0] != star_edges[1]]
