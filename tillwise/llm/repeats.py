"""Exact substring deduplication across documents by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``min_bytes`` bytes. A single BWT of the whole corpus would require
a full shuffle per byte of depth, so windows are first partitioned into buckets that can be
merged independently:

1. A window's *anchor* is its minimizer: the minimum hash among its substrings of a third of its
   length. Equal windows have equal anchors. Consecutive windows sharing one form a *fragment*.
2. A window contains the anchor and, on at least one side, a *flank* of half the remaining length.
   A fragment whose anchor occurs nowhere else with either flank has no duplicates and is pruned.
3. Distinct fragments are bucketed by anchor, and a BWT is built for each shard of each bucket.
4. Each bucket's BWTs are merged (``bwt.py``). Each repeated interval yields the smallest id of a
   document containing its window, and the window is removed from all later documents.

Nothing is sampled or capped. Duplicate texts and fragments are indexed once, and a skewed anchor
(one with too many distinct fragments) is extended in stages, up to the whole window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    slice_by_weight,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_chunks,
)
from tillwise.llm.blocks import BlockShuffle, Buckets, Records
from tillwise.llm.bwt import MAX_ROWS, BwtMerge, BurrowsWheelerTransform, transform
from tillwise.llm.corpus import (
    require_positive,
    text_digest,
    unique_column_name,
    text_or_empty,
)
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.session import get_max_parallelism, register_pickle_by_value
from tillwise.storage import materialize, tidy, workspace

MIN_BYTES = 50
BUCKET_BYTES = 160_000

_SHARDS_PER_BUCKET = 4
_SEGMENT_BYTES = 1 << 13
_ANCHORS_PER_BUCKET = 1 << 20
_ANCHOR_BITS = 22
_FLANK_BITS = 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_CHUNK_BYTES = 4 << 20
_COMMON_TEXTS = 16
_CACHE_BYTES = 1 << 16
_MAX_ID = 2**63 - 1
_PIECES_PER_STAGE = 3
# The lead is the byte offset of the anchor within a fragment or one of its windows.
_LOCATION_FIELDS = ("segment", "start", "windows", "lead", "anchor")
_FLANK_FIELDS = ("left", "right")
_FRAGMENT_FIELDS = ("text_id", *_LOCATION_FIELDS, *_FLANK_FIELDS)
# NumPy dtypes for a shard's BWT and its per-string metadata.
_SHARD_DTYPES = dict(
    before="u1", whole="i4", length="i4", owner="i8", anchor="i8", key="i8"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@tidy
def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deduplicate substrings across documents, adding or replacing ``removed`` and ``kept``.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs in a document with
    a smaller ``doc_id``. ``removed`` lists the maximal spans as ``start, end``. ``kept`` is the
    remaining text, as binary because a span may end inside a character. Null text is treated as
    empty. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Other columns pass through. ``bucket_bytes`` bounds the work per merge and does not affect the
    result.
    """
    require_positive(min_bytes=min_bytes, bucket_bytes=bucket_bytes)
    if min_bytes > _SEGMENT_BYTES:
        raise ValueError(f"min_bytes must be at most {_SEGMENT_BYTES}")
    register_pickle_by_value()
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    num_bytes = F.octet_length("text")
    texts = (
        docs.filter(num_bytes >= min_bytes)
        .groupBy("text")
        .agg(F.min(doc_id).alias("owner"))
    )
    with workspace() as keep_only:
        segments = materialize(_split_segments(texts, min_bytes))
        fragments = materialize(_find_shared_fragments(segments, min_bytes))
        spans = _merge_spans(_find_repeated_windows(fragments, min_bytes, bucket_bytes))
        first_segments = segments.filter("offset = 0").join(spans, "text_id", "left")
        spans_by_digest = materialize(
            first_segments.select("digest", F.struct("owner", "spans").alias("first"))
        )
        keep_only(spans_by_digest)

    digest_col = unique_column_name(docs, "digest")
    first_col = unique_column_name(docs, "first")
    joined = lookup_join(
        docs.withColumn(digest_col, text_digest()),
        spans_by_digest.toDF(digest_col, first_col),
        [digest_col],
    )
    is_duplicate = doc_id > F.col(first_col)["owner"]
    removed = F.coalesce(
        F.when(is_duplicate, F.array(F.struct(F.lit(0), num_bytes)).cast(_SPANS_TYPE)),
        F.col(first_col)["spans"],
        F.array().cast(_SPANS_TYPE),
    )
    remaining_text = F.arrow_udf(_remove_spans, "binary")(
        text_or_empty().cast("binary"), "removed"
    )
    return (
        joined.withColumn("removed", removed)
        .drop(digest_col, first_col)
        .withColumn("kept", remaining_text)
    )


def _split_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded, overlapping segments so that each window lies in exactly one."""
    offsets = F.sequence(
        F.lit(0), F.octet_length("bytes") - min_bytes, F.lit(_SEGMENT_BYTES)
    )
    segment = F.substring(
        "bytes", F.col("offset") + 1, F.lit(_SEGMENT_BYTES + min_bytes - 1)
    )
    return (
        texts.select(
            F.monotonically_increasing_id().alias("text_id"),
            text_digest().alias("digest"),
            "owner",
            F.col("text").cast("binary").alias("bytes"),
        )
        .withColumn("offset", F.explode(offsets))
        .withColumns({"bytes": segment, "segment": F.monotonically_increasing_id()})
        .withColumn("size", F.octet_length("bytes"))
    )


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor length: about a third of a window, in whole 64-bit words if possible."""
    return min_bytes // 24 * 8 or (min_bytes + 2) // 3


def _find_shared_fragments(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Find candidate fragments that may share a window with another text.

    Returns ``text_id, owner, start, lead, anchor, fragment``.
    """
    total_bytes = segments.agg(F.sum("size")).first()[0] or 0
    estimated_anchors = 2 * total_bytes // (min_bytes - _anchor_bytes(min_bytes) + 2)
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    bucket_bits = max(
        estimated_anchors // _ANCHORS_PER_BUCKET, parallelism
    ).bit_length()

    def emit_fragments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Records]]:
        for rows, texts in iter_text_chunks(batch["bytes"], _CHUNK_BYTES):
            ids = np.stack(
                [batch[name][rows].to_numpy() for name in ("text_id", "segment")]
            )
            chunks = slice_by_weight(
                np.array([len(text) for text in texts]), _CACHE_BYTES
            )
            fragments = [
                _extract_fragments(ids[:, chunk], texts[chunk], min_bytes)
                for chunk in chunks
            ]
            records = dict(zip(_FRAGMENT_FIELDS, np.concatenate(fragments, axis=1)))
            records["anchor"] &= (1 << _ANCHOR_BITS + bucket_bits) - 1
            # Locally frequent anchors are kept globally. One representative record marks the
            # anchor as common in its bucket.
            representatives = _representative_indices(records["anchor"])
            text_hashes = mix64(records["text_id"])
            indices = np.arange(len(representatives))
            distinct_pair_mask = (
                _representative_indices(representatives + text_hashes.view(np.int64))
                == indices
            )
            records["is_common"] = (
                np.bincount(representatives, distinct_pair_mask)[representatives]
                > _COMMON_TEXTS
            )
            can_redistribute = records["is_common"] & (representatives != indices)
            text_buckets = (text_hashes >> 64 - bucket_bits).view(np.int64)
            yield np.where(
                can_redistribute, text_buckets, records["anchor"] >> _ANCHOR_BITS
            ), records

    def filter_shared_fragments(buckets: Buckets) -> Iterator[pa.RecordBatch]:
        for _, records in buckets:
            anchors = records["anchor"]
            text_ids = records["text_id"]
            common_anchors = pa.array(anchors[records["is_common"] > 0])
            keep_mask = pc.is_in(anchors, common_anchors).to_numpy(zero_copy_only=False)
            for flank in _FLANK_FIELDS:
                representatives = _representative_indices(
                    anchors << _FLANK_BITS | records[flank]
                )
                is_shared = np.zeros(len(representatives), bool)
                is_shared[representatives[text_ids != text_ids[representatives]]] = True
                keep_mask |= is_shared[representatives]
            yield pa.record_batch(
                {name: records[name][keep_mask] for name in _LOCATION_FIELDS}
            )

    shuffle = BlockShuffle((*_FRAGMENT_FIELDS, "is_common"), 1 << bucket_bits)
    blocks = shuffle.send(
        segments.select("text_id", "segment", "bytes"), emit_fragments
    )
    locations = shuffle.receive(
        blocks,
        filter_shared_fragments,
        ", ".join(f"{name} long" for name in _LOCATION_FIELDS),
    )
    start = F.col("start")
    length = F.col("windows") + min_bytes - 1
    return segments.join(materialize(locations), "segment").select(
        "text_id",
        "owner",
        (F.col("offset") + start).alias("start"),
        F.col("lead").cast("int"),
        "anchor",
        F.substring("bytes", (start + 1).cast("int"), length.cast("int")).alias(
            "fragment"
        ),
    )


def _extract_fragments(
    ids: np.ndarray, texts: Sequence[bytes], min_bytes: int
) -> np.ndarray:
    """Return a matrix with one row per ``_FRAGMENT_FIELDS`` entry and one column per fragment.

    ``ids`` holds the text id and segment id of each segment in ``texts``.
    """
    anchor_bytes = _anchor_bytes(min_bytes)
    raw_words = sliding_uint64_view(b"".join(texts))
    word_hashes = (raw_words & LOW_BYTE_MASKS[min(anchor_bytes, 8)]) * GOLDEN_RATIO_64
    word_hashes ^= word_hashes >> 29
    hashes = word_hashes * GOLDEN_RATIO_64
    for shift in range(8, anchor_bytes, 8):
        hashes = (hashes[:-8] + word_hashes[shift:]) * GOLDEN_RATIO_64

    # Pack the position into the low bits so the minimum hash also encodes its first occurrence.
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    num_candidates = min_bytes - anchor_bytes + 1
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    offsets = lengths_to_offsets([len(text) for text in texts])
    window_ends = offsets[1:] - min_bytes + 1
    is_boundary = run_start_mask(minimizers)
    is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    is_valid = bounds[:-1] < window_ends[text_indices]
    text_indices = text_indices[is_valid]
    starts = bounds[:-1][is_valid]
    window_counts = np.diff(bounds)[is_valid]
    anchor_starts = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    flanks = (
        hashes.take(
            [anchor_starts - num_candidates // 2, anchor_starts + num_candidates // 2],
            mode="clip",
        )
        >> 64 - _FLANK_BITS
    )
    fingerprints = np.vstack([mix64(hashes[anchor_starts]), flanks]).view(np.int64)
    return np.vstack(
        [
            ids[:, text_indices],
            starts - offsets[text_indices],
            window_counts,
            anchor_starts - starts,
            fingerprints,
        ]
    )


def _representative_indices(keys: np.ndarray) -> np.ndarray:
    """Map each key to the index of one representative occurrence, shared by all equal keys."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    index_by_code = np.empty(len(encoded.dictionary), int)
    index_by_code[codes] = np.arange(len(keys))
    return index_by_code[codes]


@tidy
def _find_repeated_windows(
    fragments: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return ``text_id, start, end`` for runs of windows that also occur in earlier documents."""

    def join_runs(occurrences: DataFrame, runs: DataFrame) -> DataFrame:
        joined = occurrences.withColumn("key", F.xxhash64("fragment")).join(
            runs, ["anchor", "key"]
        )
        return joined.withColumn("start", F.col("start") + F.col("skip"))

    strings, stage_pieces = _split_skewed_anchors(fragments, min_bytes, bucket_bytes)
    runs = _find_first_occurrences(strings, min_bytes, bucket_bytes)
    if stage_pieces:
        piece_runs = join_runs(union_by_name(*stage_pieces), runs)
        runs = runs.union(
            piece_runs.select("origin.*", "start", "windows", "first_owner")
        )
    end = (F.col("start") + F.col("windows") + min_bytes - 1).alias("end")
    return (
        join_runs(fragments, runs)
        .filter("owner > first_owner")
        .select("text_id", "start", end)
    )


def _split_skewed_anchors(
    fragments: DataFrame, min_bytes: int, bucket_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split skewed anchors until each anchor's strings fit in a bucket.

    Returns distinct strings that cover all windows, and the pieces produced at each stage with
    their ``start`` offset in the ``origin`` fragment.
    """

    def deduplicate(occurrences: DataFrame) -> DataFrame:
        grouped = occurrences.groupBy("anchor", "fragment", "lead")
        grouped = grouped.agg(F.min("owner").alias("owner"))
        return materialize(grouped.withColumn("length", F.octet_length("fragment")))

    strings = deduplicate(fragments)
    unskewed_strings = []
    stage_pieces = []
    origin = F.struct("anchor", F.xxhash64("fragment").alias("key"))
    pieces = strings.withColumns({"origin": origin, "start": F.lit(0)})
    num_anchor_offsets = min_bytes - _anchor_bytes(min_bytes) + 1
    for exponent in reversed(
        range(max(1, int(math.log(num_anchor_offsets, _PIECES_PER_STAGE))))
    ):
        bytes_per_anchor = strings.groupBy("anchor").agg(F.sum("length").alias("load"))
        skewed_anchors = materialize(
            bytes_per_anchor.filter(F.col("load") > bucket_bytes)
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_strings.append(strings.join(skewed_anchors, "anchor", "left_anti"))
        skewed_pieces = pieces.join(skewed_anchors, "anchor", "left_semi")
        pieces = materialize(
            _extend_anchors(skewed_pieces, min_bytes, _PIECES_PER_STAGE**exponent)
        )
        stage_pieces.append(pieces)
        strings = deduplicate(pieces)
    return union_by_name(*unskewed_strings, strings), stage_pieces


def _extend_anchors(pieces: DataFrame, min_bytes: int, band_width: int) -> DataFrame:
    """Split pieces by grouping their windows into bands of ``band_width`` anchor offsets.

    All windows in a band share a substring around the anchor, which becomes their new anchor.
    """
    lead, fragment = F.col("lead"), F.col("fragment")
    last_lead = lead - (F.octet_length(fragment) - min_bytes)
    bands = F.sequence(
        *(F.floor(value / band_width).cast("int") for value in (last_lead, lead))
    )
    shared_start = lead - F.col("band") * band_width
    shared_substring = F.substring(
        fragment, shared_start + 1, F.lit(min_bytes - band_width + 1)
    )
    piece_offset = F.greatest(shared_start - band_width + 1, F.lit(0))
    return pieces.withColumn("band", F.explode(bands)).select(
        "origin",
        "owner",
        (F.col("start") + piece_offset).alias("start"),
        (lead - piece_offset).alias("lead"),
        F.xxhash64("anchor", "band", shared_substring).alias("anchor"),
        F.substring(
            fragment, piece_offset + 1, shared_start - piece_offset + min_bytes
        ).alias("fragment"),
    )


def _find_first_occurrences(
    strings: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Build a BWT per shard, merge them by bucket and return the rows from ``_merge_bucket``."""
    num_buckets = math.ceil(
        (strings.agg(F.sum("length")).first()[0] or 1) / bucket_bytes
    )
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(num_buckets))
    num_partitions = min(num_buckets, get_max_parallelism(strings.sparkSession))
    shard_schema = ", ".join(f"`{name}` binary" for name in _SHARD_DTYPES)
    return materialize(
        strings.withColumns({"key": F.xxhash64("fragment"), "bucket": bucket})
        .withColumn("shard", F.pmod("key", F.lit(_SHARDS_PER_BUCKET)))
        .repartition(num_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(_transform_shard, f"bucket long, {shard_schema}")
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _merge_bucket(shards, min_bytes),
            "anchor long, key long, skip long, windows long, first_owner long",
        )
    )


def _transform_shard(strings: pa.Table) -> pa.Table:
    """Build a shard's BWT and serialise it as one ``_SHARD_DTYPES`` row, or more if too large."""
    rows = []
    for row_slice in slice_by_weight(strings["length"].to_numpy() + 1, MAX_ROWS // 2):
        chunk = strings[row_slice]
        arrays = transform(*from_binary_array(chunk["fragment"]))._asdict()
        arrays |= {
            name: chunk[name].to_numpy()
            for name in _SHARD_DTYPES.keys() - arrays.keys()
        }
        buffers = {
            name: arrays[name].astype(dtype).tobytes()
            for name, dtype in _SHARD_DTYPES.items()
        }
        rows.append({"bucket": chunk["bucket"][0].as_py(), **buffers})
    return pa.Table.from_pylist(rows)


def _merge_bucket(shards: pa.Table, min_bytes: int) -> pa.Table:
    """Merge BWTs and return each fragment's runs of windows first seen in the same document."""
    arrays = {
        name: [np.frombuffer(buffer, dtype) for buffer in shards[name].to_pylist()]
        for name, dtype in _SHARD_DTYPES.items()
    }
    merge = BwtMerge(
        list(map(BurrowsWheelerTransform, arrays.pop("before"), arrays.pop("whole"))),
        min_bytes,
    )
    lengths, doc_ids, anchors, keys = map(np.concatenate, arrays.values())

    window_counts = lengths - min_bytes + 1
    offsets = lengths_to_offsets(lengths)[:-1]
    string_indices = np.repeat(np.arange(len(lengths)), window_counts)
    positions = concat_ranges(offsets, window_counts)
    intervals = merge.intervals(lengths)[positions]
    min_doc_ids = np.full(len(merge.interleave), _MAX_ID)
    np.minimum.at(min_doc_ids, intervals, doc_ids[string_indices])
    run_starts = np.flatnonzero(run_start_mask(string_indices, min_doc_ids[intervals]))
    return pa.table(
        {
            "anchor": anchors[string_indices[run_starts]],
            "key": keys[string_indices[run_starts]],
            "skip": positions[run_starts] - offsets[string_indices[run_starts]],
            "windows": np.diff(run_starts, append=len(string_indices)),
            "first_owner": min_doc_ids[intervals[run_starts]],
        }
    )


def _merge_spans(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into a sorted array of spans for each text."""
    span_window = Window.partitionBy("text_id").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = span_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        runs.withColumn("is_apart", F.col("start") > max_prev_end)
        .withColumn("span", F.count_if("is_apart").over(running_window))
        .groupBy("text_id", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return the bytes of each text that lie outside its ``removed`` spans."""

    def strip_spans(text: memoryview, spans: list[dict]) -> bytes:
        gap_starts = [0, *(span["end"] for span in spans)]
        gap_ends = [*(span["start"] for span in spans), len(text)]
        return b"".join([text[start:end] for start, end in zip(gap_starts, gap_ends)])

    remaining_texts = (
        strip_spans(memoryview(t.as_buffer()), spans.as_py())
        for t, spans in zip(texts, removed)
    )
    return pa.array(remaining_texts, pa.binary(), size=len(texts))
