"""Near-duplicate detection using fingerprints that embed edit distance into Hamming distance.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016). At each step, a random walk emits
its current character, and a random bit keyed by step and character decides whether it advances.
All texts share the random bits, so walks over similar texts resynchronize after each edit and
their outputs differ in few positions. As in EmbedJoin (Zhang and Zhang, 2017), sampled positions
form locality-sensitive hashing (LSH) bands, matching bands produce candidate pairs, and candidates
are verified against the exact edit distance.

Each fingerprint slot samples one step uniformly from its entire walk, using reservoir sampling
with random draws that are also shared. The slot stores a one-byte hash of the step and character.
Fingerprints therefore have a fixed size, and the fraction of matching slots estimates the fraction
of steps at which two embeddings agree.

Walks that start at the first character drift apart on long or shifted texts, so candidates are also
generated from *anchors*: the character n-grams with the smallest hashes (MinHash), regardless of
position. An edit changes only the n-grams it overlaps, so the probability that two texts share an
anchor band depends on the edit ratio rather than the text length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    text_udf,
)
from tillwise.llm.corpus import require_positive, text_digest, text_or_empty
from tillwise.llm.edit_distance import distance_floor, within_distance
from tillwise.operators.graphs import connected_components
from tillwise.operators.joins import lookup_join, tiled_join
from tillwise.operators.ordering import top_per_group
from tillwise.session import bounded_tasks
from tillwise.storage import materialize, tidy, workspace

BAND_SLOTS = 8
MAX_EDIT_RATIO = 0.1

# End-of-text sentinel. Characters are hashed to symbols below this value.
_END_SYMBOL = 255
_BIT_PERIOD = 2048
_MIN_VECTORIZED_WALKS = 48
_PIVOT_GROWTH = 16
_PIECE_CHARS = 12
# Walks are vectorized across texts, so larger chunks need fewer array operations.
_CHUNK_BYTES = 32 << 20
# Average edits per n-gram at the distance threshold. Randomly placed edits then leave over a
# quarter of the anchors unchanged, which gives about four matching bands.
_EDITS_PER_RUN = 0.8
_MAX_ANCHOR_CHARS = 16
_ANCHOR_BANDS = 192
_NUM_ANCHORS = 3 * _ANCHOR_BANDS


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding with ``walks`` independent random walks of ``slots`` samples each.

    Fingerprints are comparable only when computed with the same settings.
    """

    walks: int = 4
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(walks=self.walks, slots=self.slots)

    @property
    def size(self) -> int:
        return self.walks * self.slots

    def fingerprint(self, text: Column | str) -> Column:
        """Return a ``size``-byte fingerprint of the full text, or zeros if it is null or empty."""

        def embed_batch(texts: list[bytes]) -> pa.Array:
            return to_binary_array(
                self.embed(texts), np.arange(len(texts) + 1) * self.size
            )

        return text_udf(embed_batch, "binary", _CHUNK_BYTES)(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching slots in two fingerprint columns (1 for equal texts)."""
        one_byte = F.lit(1)
        matching_slots = F.filter(
            F.sequence(F.lit(1), F.lit(self.size)),
            lambda slot: F.substring(left, slot, one_byte)
            == F.substring(right, slot, one_byte),
        )
        return F.size(matching_slots) / self.size

    def moves(self) -> np.ndarray:
        """Return the advance bits, indexed by step (modulo the period), walk and symbol."""
        counters = np.arange(_BIT_PERIOD * self.walks * 256 // 64, dtype=np.uint64)
        draws = mix64(mix64(np.array([self.seed])) + counters)
        bits = np.unpackbits(draws.view(np.uint8)).reshape(_BIT_PERIOD, self.walks, 256)
        bits[:, :, _END_SYMBOL] = 0
        # Guarantee that every walk advances past any character within one period.
        bits[-1, :, :_END_SYMBOL] = 1
        return bits

    def samplings(self) -> list[tuple[int, int]]:
        """Return the ``(step, slot)`` of every reservoir sample update, sorted by step."""
        slots = np.arange(self.size)
        steps = np.zeros(self.size)
        state = mix64(~mix64(slots) + np.uint64(self.seed))
        schedule = []
        while len(slots):
            schedule.extend(zip(steps.astype(np.int64).tolist(), slots.tolist()))
            state = mix64(state)
            steps = np.floor((steps + 1) * 2.0**53 / ((state >> 11) + 1))
            reachable = steps < 2**40
            slots = slots[reachable]
            steps = steps[reachable]
            state = state[reachable]
        return sorted(schedule)

    def embed(self, texts: Sequence[bytes]) -> np.ndarray:
        """Compute the fingerprints of UTF-8 texts, one row per text."""
        encoded = [encode_symbols(text) for text in texts]
        symbols = np.frombuffer(bytes([_END_SYMBOL]).join([*encoded, b""]), np.uint8)
        starts = lengths_to_offsets([len(text) + 1 for text in encoded])[:-1]
        rows = np.arange(len(texts))
        positions = np.tile(starts, (self.walks, 1))
        advance_bits = self.moves()
        schedule = self.samplings()
        salts = mix64(np.array([step for step, _ in schedule])).astype(np.uint8)
        fingerprints = np.zeros((self.size, len(texts)), np.uint8)
        current_step = 0
        for (step, slot), salt in zip(schedule, salts):
            if step > current_step:
                positions = _advance_walks(
                    symbols, advance_bits, positions, current_step, step
                )
                current_step = step
                is_active = (symbols[positions] != _END_SYMBOL).any(axis=0)
                rows = rows[is_active]
                positions = np.ascontiguousarray(positions[:, is_active])
            if not len(rows):
                break
            emitted = symbols[positions[slot // self.slots]]
            fingerprints[slot, rows[emitted != _END_SYMBOL]] = (
                emitted[emitted != _END_SYMBOL] ^ salt
            )
        return np.ascontiguousarray(fingerprints.T)


def encode_symbols(text: bytes) -> bytes:
    """Encode each character of a UTF-8 text as a one-byte symbol."""
    if text.isascii():
        return text
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    return (code_points % _END_SYMBOL).astype(np.uint8).tobytes()


def _advance_walks(
    symbols: np.ndarray,
    advance_bits: np.ndarray,
    positions: np.ndarray,
    start: int,
    stop: int,
) -> np.ndarray:
    """Advance each walk (row) over each text (column) from step ``start`` to step ``stop``."""
    if positions.size > _MIN_VECTORIZED_WALKS:
        tables = advance_bits.reshape(_BIT_PERIOD, -1)
        walk_offsets = np.indices(positions.shape)[0] * 256
        for step in range(start, stop):
            positions += tables[step % _BIT_PERIOD].take(
                walk_offsets + symbols.take(positions)
            )
        return positions
    # With only a few long texts left, a plain loop is faster than operations on tiny arrays.
    text = symbols.data
    bits = advance_bits.ravel().data
    stride = advance_bits[0].size
    for (walk, column), position in np.ndenumerate(positions):
        position = int(position)
        num_bits = advance_bits.size
        for table_offset in range(start * stride + walk * 256, stop * stride, stride):
            if (symbol := text[position]) == _END_SYMBOL:
                break
            position += bits[table_offset % num_bits + symbol]
        positions[walk, column] = position
    return positions


def anchor_length(max_edit_share: float) -> int:
    """Return the n-gram length at which enough anchors stay unchanged at this edit ratio."""
    return max(
        1,
        round(_EDITS_PER_RUN / max(max_edit_share, _EDITS_PER_RUN / _MAX_ANCHOR_CHARS)),
    )


def hash_anchor_bands(
    texts: Sequence[bytes], ngram_size: int, seed: int = 0
) -> np.ndarray:
    """Compute MinHash band hashes over character n-grams, one row per UTF-8 text.

    N-gram hashes are partitioned into bins, and the minimum of each bin is an anchor. Empty bins
    are filled by densification (Shrivastava, 2017): each copies the first non-empty bin in its own
    random probe order. Texts are padded so that n-grams extend past both ends.
    """
    padding = bytes([_END_SYMBOL]) * ngram_size
    encoded = [padding + encode_symbols(text) for text in texts]
    symbols = np.frombuffer(b"".join([*encoded, padding]), np.uint8)
    lengths = list(map(len, encoded))
    hashes = np.zeros(sum(lengths), np.uint64)
    rows = np.repeat(np.arange(len(texts)), lengths)
    for offset in range(ngram_size):
        hashes += symbols[offset : offset - ngram_size]
        hashes *= GOLDEN_RATIO_64
    # Hash each occurrence of an n-gram separately, or a few edits would dominate a repetitive text.
    for text_hashes in np.split(hashes, lengths_to_offsets(lengths)[1:-1]):
        text_hashes.sort()
    run_starts = np.flatnonzero(run_start_mask(rows, hashes))
    hashes += concat_ranges(
        np.zeros_like(run_starts), np.diff(run_starts, append=len(hashes))
    ).view(np.uint64)
    hashes = mix64(hashes ^ mix64(np.array([seed]))) >> 1
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full((len(texts), _NUM_ANCHORS), sentinel, np.uint64)
    np.minimum.at(
        min_hashes.ravel(),
        rows * _NUM_ANCHORS + (hashes % _NUM_ANCHORS).view(np.int64),
        hashes,
    )

    anchors, (rows, bins) = min_hashes.copy(), np.nonzero(min_hashes == sentinel)
    for probe_bins in (
        mix64(np.arange(_NUM_ANCHORS**2)).reshape(_NUM_ANCHORS, -1).argsort(axis=0)
    ):
        anchors[rows, bins] = probed_hashes = min_hashes[rows, probe_bins[bins]]
        rows = rows[probed_hashes == sentinel]
        bins = bins[probed_hashes == sentinel]
    bands = mix64(anchors + mix64(np.arange(_NUM_ANCHORS))).reshape(
        len(texts), _ANCHOR_BANDS, -1
    )
    return bands.sum(axis=2).view(np.int64)


@tidy
def edit_duplicates(
    docs: DataFrame,
    max_edit_share: float = MAX_EDIT_RATIO,
    embedding: EditEmbedding = EditEmbedding(),
    band_slots: int = BAND_SLOTS,
    anchor_chars: int | None = None,
) -> DataFrame:
    """Cluster near duplicates by edit distance and return ``doc_id, class_id`` for each row.

    Two texts match if they share a band (of anchors or of ``band_slots`` fingerprint slots) and
    their Levenshtein distance is at most ``max_edit_share`` of the longer text's length. Clusters
    are the connected components of these matches, and ``class_id`` is the cluster's minimum id.

    Identical texts always share a cluster, with null treated as empty. Rows with null or duplicate
    ids are clustered by their own text; ``class_id`` is null only if every id in the cluster is
    null. Other columns are ignored.

    The default ``anchor_chars`` is tuned for randomly placed edits. Evenly spaced edits change more
    anchors. Detecting them up to the distance threshold requires anchors of about
    ``0.6 / max_edit_share`` characters, and many more comparisons.
    """
    ngram_size = anchor_length(max_edit_share) if anchor_chars is None else anchor_chars
    require_positive(anchor_chars=ngram_size)
    if band_slots < 1 or embedding.slots % band_slots:
        raise ValueError("band_slots must divide the slots of a walk")
    texts = materialize(
        docs.groupBy(text_or_empty().alias("text"))
        .agg(F.min("doc_id").alias("first_id"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "size": F.length("text")}
        )
    )

    def compute_anchor_bands(chunk: list[bytes]) -> pa.Array:
        hashes = hash_anchor_bands(chunk, ngram_size, embedding.seed)
        return to_list_array(hashes.ravel(), np.full(len(chunk), _ANCHOR_BANDS))

    bands = [
        F.xxhash64(F.lit(start), F.substring("print", start + 1, band_slots))
        for start in range(0, embedding.size, band_slots)
    ]
    fingerprints = texts.select(
        "node",
        "size",
        embedding.fingerprint("text").alias("print"),
        text_udf(compute_anchor_bands, "array<long>")("text").alias("anchored"),
    )
    buckets = F.explode_outer(F.concat(F.array(*bands), "anchored"))
    members = _drop_singleton_buckets(
        fingerprints.select("node", "size", buckets.alias("bucket"))
    )
    with bounded_tasks(docs.sparkSession, texts.count() * (len(bands) + _ANCHOR_BANDS)):
        clusters = _cluster_bucket_members(
            materialize(members), texts.select("node", "text"), max_edit_share
        )

    clustered = _with_class(
        texts.select("node", "first_id", text_digest().alias("digest")), clusters
    )
    min_ids = clustered.groupBy("class").agg(F.min("first_id").alias("class_id"))
    doc_digests = docs.select("doc_id", text_digest().alias("digest"))
    return lookup_join(
        doc_digests, lookup_join(clustered, min_ids, ["class"]), ["digest"]
    ).select("doc_id", "class_id")


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop buckets with a single member (the common case) using one shuffle."""
    bucket_window = Window.partitionBy("bucket").orderBy("node")
    neighbour = F.coalesce(
        F.lag("node").over(bucket_window), F.lead("node").over(bucket_window)
    )
    return (
        members.withColumn("neighbour", neighbour)
        .dropna(subset="neighbour")
        .drop("neighbour")
    )


def _cluster_bucket_members(
    members: DataFrame, texts: DataFrame, max_edit_share: float
) -> DataFrame:
    """Compute the same components as all-pairs verification per bucket, without listing all pairs.

    Each iteration compares a few pivots per bucket with the members of other clusters, then removes
    the pivots. A bucket is finished once all its members are in one cluster, which takes a single
    pivot for near duplicates. The pivot count grows geometrically, so even a large bucket of
    dissimilar texts needs only a few iterations.
    """
    clusters = members.select("node", F.col("node").alias("component")).limit(0)
    pivot_count = 1
    # The length difference is a lower bound on edit distance, so filter on it before joining texts.
    max_distance = F.greatest("size", "pivot_size") * max_edit_share
    length_filter = F.abs(F.col("size") - F.col("pivot_size")) <= max_distance
    with workspace() as keep_only:
        while True:
            clustered = _with_class(members, clusters)
            cluster_counts = clustered.groupBy("bucket").agg(
                F.count_distinct("class").alias("classes")
            )
            unresolved_buckets = cluster_counts.filter(F.col("classes") > 1).select(
                "bucket"
            )
            clustered = materialize(
                lookup_join(clustered, unresolved_buckets, ["bucket"], "left_semi")
            )
            keep_only(clustered, clusters)
            if clustered.isEmpty():
                return clusters
            # Pick pivots from small clusters first: once they are removed, the remaining large
            # cluster needs no more comparisons.
            cluster_sizes = clustered.groupBy("bucket", "class").count()
            with_sizes = lookup_join(clustered, cluster_sizes, ["bucket", "class"])
            pivots = materialize(
                top_per_group(with_sizes, ["bucket"], ["count", "node"], pivot_count)
            )
            renamed_pivots = pivots.select("bucket", "node", "class", "size").toDF(
                "bucket", "pivot", "pivot_class", "pivot_size"
            )
            pairs = tiled_join(clustered, renamed_pivots, ["bucket"])
            candidates = pairs.filter("class != pivot_class").filter(length_filter)
            edges = _verify_candidate_pairs(
                candidates.select("node", "pivot"), texts, max_edit_share
            )
            clusters = connected_components(clusters.union(edges))
            members = clustered.join(pivots, ["bucket", "node"], "left_anti").drop(
                "class"
            )
            pivot_count *= _PIVOT_GROWTH


def _with_class(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.join(clusters, "node", "left")
    return joined.withColumn("class", F.coalesce("component", "node")).drop("component")


def edit_distance_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance by greedily aligning matching substrings."""

    def gap_cost(left_gap: str, right_gap: str) -> int:
        prefix_len = len(commonprefix([left_gap, right_gap]))
        suffix_len = len(
            commonprefix([left_gap[prefix_len:][::-1], right_gap[prefix_len:][::-1]])
        )
        return max(len(left_gap), len(right_gap)) - prefix_len - suffix_len

    cost = left_end = right_end = pos = 0
    while pos + _PIECE_CHARS <= len(left):
        search_end = right_end + _PIECE_CHARS + 4 * (pos - left_end)
        if (
            match_pos := right.find(
                left[pos : pos + _PIECE_CHARS], right_end, search_end
            )
        ) >= 0:
            cost += (
                gap_cost(left[left_end:pos], right[right_end:match_pos])
                if pos > left_end
                else 0
            )
            left_end = pos + _PIECE_CHARS
            right_end = match_pos + _PIECE_CHARS
        # The step size grows with the gap, so unrelated texts also take linear time.
        pos += max(_PIECE_CHARS, (pos - left_end) // 8)
    return cost + gap_cost(left[left_end:], right[right_end:])


def is_within_edit_threshold(left: str, right: str, max_edit_share: float) -> bool:
    """Return whether the edit distance is at most ``max_edit_share`` of the longer text's length.

    Linear-time lower and upper bounds resolve most pairs; the rest need the exact distance check.
    """
    max_distance = math.floor(max(len(left), len(right)) * max_edit_share)
    if distance_floor(left, right) > max_distance:
        return False
    return edit_distance_upper_bound(left, right) <= max_distance or within_distance(
        left, right, max_distance
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, max_edit_share: float
) -> DataFrame:
    """Return a subset of the pairs within the distance threshold that preserves connectivity."""
    node_cols = pairs.columns
    ordered_pairs = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    )
    # Pivots tend to have the smaller node id. Joining on the larger id last spreads each pivot's
    # comparisons across partitions.
    return (
        ordered_pairs.distinct()
        .join(texts.toDF("other", "other_text"), "other")
        .join(texts, "node")
        .select("node", "other", "text", "other_text")
        .mapInArrow(
            partial(_find_spanning_edges, max_edit_share), "node long, other long"
        )
    )


def _find_spanning_edges(
    max_edit_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify a partition's candidate pairs, using union-find to skip those already connected."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for batch in batches:
        edge_mask = np.zeros(len(batch), bool)
        for row, (node, other, text, other_text) in enumerate(zip(*batch.columns)):
            min_root, max_root = sorted(
                (find_root(node.as_py()), find_root(other.as_py()))
            )
            if min_root != max_root and is_within_edit_threshold(
                text.as_py(), other_text.as_py(), max_edit_share
            ):
                parents[max_root], edge_mask[row] = min_root, True
        yield batch.select(["node", "other"]).filter(edge_mask)
