"""Detect benchmark contamination with a Wu-Manber search for word windows (n-grams).

The corpus and the benchmark are both tokenized into words: runs of digits, ASCII letters and
non-ASCII characters, with ASCII letters lowercased. Spark builds the table of benchmark windows.
The corpus is then scanned once per size-bounded block of that table, without shuffling its text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_udf,
)
from tillwise.llm.corpus import require_positive, text_digest, unique_column_name
from tillwise.llm.wu_manber import PatternSet
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.storage import materialize, tidy

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = {*(string.digits + string.ascii_letters).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_MATCHES_SCHEMA = "n_words long, hit_words array<int>, items array<string>"


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct ``(window, item)`` rows, where each window is a space-padded word n-gram.

    An item shorter than ``window_words`` produces one window. An item with no words produces none.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.array_join(F.slice("words", F.col("first"), window_words), " ")
    return (
        benchmark.select(
            F.col("item_id").cast("string").alias("item"), words.alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("first", F.explode(window_starts))
        .select(F.concat(F.lit(" "), window, F.lit(" ")).alias("window"), "item")
        .distinct()
    )


@tidy
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the ``n_words``, ``hit_words`` and ``items`` columns.

    ``hit_words`` holds the zero-based positions of words covered by any matching window, and
    ``items`` holds those windows' ``item_id`` values as sorted strings. Each row is evaluated
    independently, and null text has no words. Items with the same ID count as one. An item with a
    null ID contributes to ``hit_words`` but not ``items``. An empty benchmark matches nothing.

    Windows are broadcast in blocks of about ``block_bytes``. Each block costs one corpus scan.
    """
    require_positive(window_words=window_words, block_bytes=block_bytes)
    windows_df = materialize(build_benchmark_windows(benchmark, window_words))
    total_bytes = windows_df.agg(
        F.sum(F.octet_length(F.concat_ws("", "window", "item")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("window", "item"), F.lit(num_blocks))

    def search_block(block: int) -> Column:
        return _search_windows(windows_df.filter(block_id == block))

    matches = search_block(0)
    input_columns = docs.columns
    array_columns = {name: matches[name] for name in ("hit_words", "items")}
    if num_blocks > 1:
        join_key = unique_column_name(docs, "digest")
        extra_hits_column = unique_column_name(docs, "more")
        hits_df = _merge_hits(
            [
                _materialize_hits(docs, search_block(block))
                for block in range(1, num_blocks)
            ]
        )
        docs = lookup_join(
            docs.withColumn(join_key, text_digest()),
            hits_df.toDF(join_key, extra_hits_column),
            [join_key],
        )
        array_columns = {
            name: F.sort_array(
                F.array_union(
                    column, F.coalesce(F.col(extra_hits_column)[name], column)
                )
            )
            for name, column in array_columns.items()
        }
    temp_columns = set(docs.columns) - set(input_columns)
    return docs.withColumns({"n_words": matches["n_words"], **array_columns}).drop(
        *temp_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return rows that match no benchmark window, without the ``find_contamination`` columns."""
    annotated_df = find_contamination(docs, benchmark, window_words)
    return annotated_df.filter(F.size("hit_words") == 0).drop(
        "n_words", "hit_words", "items"
    )


def _materialize_hits(docs: DataFrame, matches: Column) -> DataFrame:
    matches_df = docs.select(text_digest().alias("digest"), matches.alias("found"))
    # Filter inside a generator to prevent predicate pushdown, which would run the search twice.
    hits = F.filter(F.array("found"), lambda result: F.size(result["hit_words"]) > 0)
    return materialize(matches_df.select("digest", F.inline(hits)).distinct())


def _merge_hits(hit_dfs: Sequence[DataFrame]) -> DataFrame:
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("hit_words", "items")
    ]
    return union_by_name(*hit_dfs).groupBy("digest").agg(F.struct(*agg_exprs))


def _search_windows(windows_df: DataFrame) -> Column:
    """Broadcast one block of windows and return a column of its matches in ``text``."""
    block = (
        windows_df.groupBy("window")
        .agg(F.collect_list("item").alias("items"))
        .toArrow()
    )
    broadcast_block = windows_df.sparkSession.sparkContext.broadcast(block)
    matcher_cache = []

    def scan_texts(texts: list[bytes]) -> pa.Array:
        if not matcher_cache:
            patterns = PatternSet(*from_binary_array(broadcast_block.value["window"]))
            matcher_cache.extend(
                [patterns, broadcast_block.value["items"].combine_chunks()]
            )
        return _find_matches(texts, *matcher_cache)

    return text_udf(scan_texts, _MATCHES_SCHEMA)("text")


def _normalize_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts into one buffer of single-spaced words, with newlines delimiting the texts.

    Return the buffer and the newline offsets.
    """
    data = np.frombuffer(
        bytearray(b"   ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)),
        np.uint8,
    )
    data[lengths_to_offsets([len(text) + 3 for text in texts]) + 1] = ord("\n")
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    normalized = data[keep_mask]
    return normalized, np.flatnonzero(normalized == ord("\n"))


def _find_matches(
    texts: Sequence[bytes], patterns: PatternSet, items: pa.ListArray
) -> pa.Array:
    normalized, text_offsets = _normalize_texts(texts)
    positions, pattern_ids = patterns.find(normalized)

    # Locate each word by its leading space.
    word_starts = np.flatnonzero(
        (normalized[:-1] == ord(" ")) & (normalized[1:] > ord(" "))
    )
    first_word_indices = np.searchsorted(word_starts, text_offsets)
    span_starts = np.searchsorted(word_starts, positions)
    span_ends = np.maximum.accumulate(
        np.searchsorted(word_starts, positions + patterns.lengths[pattern_ids] - 1)
    )
    span_starts[1:] = np.maximum(span_starts[1:], span_ends[:-1])
    hit_words = concat_ranges(span_starts, span_ends - span_starts)
    hit_counts = np.diff(np.searchsorted(hit_words, first_word_indices))
    hit_words -= np.repeat(first_word_indices[:-1], hit_counts)

    matched_items: list[list[str]] = [[]] * len(texts)
    match_offsets = np.searchsorted(positions, text_offsets)
    for text_idx in np.flatnonzero(hit_counts):
        text_pattern_ids = np.unique(
            pattern_ids[match_offsets[text_idx] : match_offsets[text_idx + 1]]
        )
        matched_items[text_idx] = (
            items.take(text_pattern_ids).flatten().unique().sort().to_pylist()
        )
    columns = [
        np.diff(first_word_indices),
        to_list_array(hit_words.astype(np.int32), hit_counts),
        pa.array(matched_items, pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "items"])
