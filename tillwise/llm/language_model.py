"""Train an n-gram model on a full corpus and score documents with it.

The model is not pruned, so it grows with the corpus. It is stored as a directory of trie shards
(``ngram_trie.py``), each small enough for one task, and a header of bounded size. Both training and
scoring partition n-grams by their last word. To handle skew, a word too frequent for one shard is
further partitioned by the preceding word, as is a frequent pair, and so on. These are *hot paths*.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text.
Words are identified by 62-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    split_words,
    iter_text_chunks,
)
from tillwise.llm.blocks import BlockShuffle, Buckets, Records
from tillwise.llm.corpus import require_positive, with_row_key
from tillwise.llm.ngram_trie import (
    END_TOKEN_ID,
    STEPS_PER_DECADE,
    HotPaths,
    Lexicon,
    Trie,
    build_trie,
    mmap_parts,
    write_parts,
)
from tillwise.session import register_pickle_by_value
from tillwise.storage import resolve_arrow_path, glob_paths, materialize, tidy

ORDER = 3
SHARD_TOKENS = 1 << 20
LEXICON_SIZE = 1 << 19
MAX_HOT_PATHS_PER_LEVEL = 1 << 20

_HEADER_FILE = "header.arrow"
_CHUNK_BYTES = 4 << 20
_WORDS_PER_COUNT_BATCH = 1 << 22
_SAMPLE_HITS = 16
_DOCS_PER_BUCKET = 1 << 16
# Sum log counts as fixed-point integers so the result does not depend on summation order.
_LOG_FIXED_POINT_SCALE = 1 << 32
_TOTAL_FIELDS = ("row", "n_tokens", "n_known", "log_counts", "steps")


@dataclass(frozen=True)
class _ModelHandle:
    """A handle that tasks use to access a model's directory."""

    files: FileSystem
    folder: str

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.arrow"

    def save_header(
        self, name: str, lexicon: Lexicon, hot_paths: HotPaths, n_shards: int
    ) -> None:
        sizes = np.array(
            [lexicon.tokens, lexicon.distinct, n_shards, len(hot_paths.paths)]
        )
        arrays = [
            sizes,
            lexicon.hashes,
            lexicon.counts,
            hot_paths.paths,
            hot_paths.depths,
            hot_paths.counts,
        ]
        names = [
            "sizes",
            "hashes",
            "counts",
            "crown_paths",
            "crown_depths",
            "crown_counts",
        ]
        parts = {
            key: array.astype("<i8").tobytes() for key, array in zip(names, arrays)
        }
        write_parts(self.files, f"{self.folder}/{name}", parts)

    def header(self, name: str = _HEADER_FILE) -> tuple[Lexicon, HotPaths, int]:
        parts = mmap_parts(self.files, f"{self.folder}/{name}").values()
        sizes, hashes, counts, paths, depths, hot_counts = (
            np.frombuffer(p, "<i8") for p in parts
        )
        n_tokens, n_distinct, n_shards, order = sizes.tolist()
        hot_paths = HotPaths(paths.reshape(order, len(depths)), depths, hot_counts)
        return Lexicon(n_tokens, n_distinct, hashes, counts), hot_paths, n_shards


@tidy
def train_model(
    docs: DataFrame,
    path: str,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    common_words: int = LEXICON_SIZE,
) -> DataFrame:
    """Train a model on ``text``, write it to a new directory, and return ``shard, n_bytes``.

    A null text is treated as empty and contributes only an end token. Duplicate rows are all
    counted. Empty input produces a model with an empty vocabulary. The ``common_words`` most
    frequent words get compact ids; all others are keyed by hash, with no loss of accuracy. Executors
    access ``path`` through ``pyarrow.fs``. The header is committed last and marks a complete model.
    """
    require_positive(order=order, shard_tokens=shard_tokens, common_words=common_words)
    spark = docs.sparkSession
    texts = docs.select("text")
    if glob_paths(spark, f"{path}/*"):
        raise FileExistsError(f"{path} is not empty")
    register_pickle_by_value()
    lexicon, hot_paths = _count_words(
        texts, _sample_hot_paths(texts, order, shard_tokens), common_words
    )
    n_shards = max(
        math.ceil(lexicon.tokens / shard_tokens), spark.sparkContext.defaultParallelism
    )
    model = _ModelHandle(*resolve_arrow_path(spark, path))
    temp_header = f"{_HEADER_FILE}.draft"
    model.files.create_dir(model.folder)
    model.save_header(
        temp_header,
        lexicon,
        replace(hot_paths, paths=lexicon.ids(hot_paths.paths)),
        n_shards,
    )
    fields = _path_fields(order)
    lexicon_size = len(lexicon.hashes)
    shard_shuffle = BlockShuffle(("count", "rare_count", *fields), n_shards)
    # A shard needs the count of each n-gram's second-to-last word. If it is not in the lexicon,
    # shuffle by that word first and count the paths: there is one for each of its occurrences.
    rare_shuffle = BlockShuffle(fields, math.ceil(n_shards * _oov_rate(lexicon)))

    def emit_common_paths(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, Records]]:
        lexicon, hot_paths, _ = model.header(temp_header)
        for _, chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            paths = _paths(lexicon.ids(_hash_tokens(chunk)[0]), order)
            keys, hot_idx, _ = hot_paths.descend(paths)
            emit_mask = (paths[1:2] < lexicon_size).all(axis=0)
            emit_mask[hot_idx] = False
            keys, paths = keys[emit_mask], paths[:, emit_mask]
            yield keys % n_shards, to_records(paths, np.zeros(len(keys), np.uint8))

    def emit_rare_paths(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Records]]:
        lexicon, _, _ = model.header(temp_header)
        for _, chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            paths = _paths(lexicon.ids(_hash_tokens(chunk)[0]), order)
            paths = paths[:, paths[1] >= lexicon_size]
            yield paths[1] % rare_shuffle.buckets, dict(zip(fields, paths))

    def count_rare_words(buckets: Buckets) -> Iterator[pa.RecordBatch]:
        _, hot_paths, _ = model.header(temp_header)
        for _, records in buckets:
            paths = np.stack([records[name] for name in fields])
            _, word_idx, counts = np.unique(
                paths[1], return_inverse=True, return_counts=True
            )
            yield shard_shuffle.blocks(
                hot_paths.descend(paths)[0] % n_shards,
                to_records(paths, counts[word_idx]),
            )

    def to_records(paths: np.ndarray, rare_counts: np.ndarray) -> Records:
        ones = np.ones(len(rare_counts), np.uint8)
        return {"count": ones, "rare_count": rare_counts, **dict(zip(fields, paths))}

    def emit_placeholders(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, Records]]:
        yield batch["id"].to_numpy(), dict.fromkeys(
            shard_shuffle.fields, np.zeros(len(batch), int)
        )

    def write_shards(buckets: Buckets) -> Iterator[pa.RecordBatch]:
        for shard, records in buckets:
            paths = np.stack([records.pop(name) for name in fields])
            counts = records["count"], records["rare_count"]
            parts = build_trie(paths, *counts, *model.header(temp_header)[:2])
            write_parts(model.files, model.shard_path(shard), parts)
            yield pa.record_batch(
                {"shard": [shard], "n_bytes": [sum(map(len, parts.values()))]}
            )

    # Send a zero-count placeholder path to every shard so that empty shards are written too.
    blocks = shard_shuffle.send(texts, emit_common_paths).union(
        shard_shuffle.send(spark.range(n_shards), emit_placeholders)
    )
    if order > 1 and rare_shuffle.buckets:
        rare_blocks = rare_shuffle.receive(
            rare_shuffle.send(texts, emit_rare_paths),
            count_rare_words,
            shard_shuffle.schema,
        )
        blocks = blocks.union(rare_blocks)
    shard_sizes = materialize(
        shard_shuffle.receive(blocks, write_shards, "shard long, n_bytes long")
    )
    model.files.move(f"{model.folder}/{temp_header}", f"{model.folder}/{_HEADER_FILE}")
    return shard_sizes


def score_documents(docs: DataFrame, path: str) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``score`` is the log10 probability of the full text, including its end token. ``base_score`` is
    the same under the add-one unigram model, and ``n_known`` counts the tokens seen in training. A
    null text is treated as empty. Rows with null or duplicate ids are scored independently. Other
    columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    model = _ModelHandle(*resolve_arrow_path(spark, path))
    corpus_stats, hot_paths, n_shards = model.header()
    order = len(hot_paths.paths)
    fields = _path_fields(order)
    keyed_docs = with_row_key(docs.select("doc_id", "text"), "row")
    n_buckets = max(
        keyed_docs.count() // _DOCS_PER_BUCKET,
        2 * spark.sparkContext.defaultParallelism,
    )
    shard_shuffle = BlockShuffle(("row", *fields), n_shards)
    row_shuffle = BlockShuffle(_TOTAL_FIELDS, n_buckets)

    def emit_queries(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Records]]:
        lexicon, hot_paths, _ = model.header()
        for chunk_slice, chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            tokens, lengths = _hash_tokens(chunk)
            row_keys = np.repeat(batch["row"][chunk_slice].to_numpy(), lengths)
            paths = _paths(lexicon.ids(tokens), order)
            keys, hot_idx, _ = hot_paths.descend(paths)
            # Hot paths are replicated to every shard, so distribute their lookups by row key.
            keys[hot_idx] = mix64(row_keys[hot_idx])
            yield keys % n_shards, {"row": row_keys, **dict(zip(fields, paths))}

    def look_up_ngrams(query_buckets: Buckets) -> Iterator[pa.RecordBatch]:
        for shard, batches in groupby(query_buckets, itemgetter(0)):
            trie = Trie(
                mmap_parts(model.files, model.shard_path(shard)), model.header()[0]
            )
            for _, records in batches:
                counts, steps = trie.look_up(
                    np.stack([records[name] for name in fields])
                )
                log_counts = np.rint(
                    np.log10(counts + 1) * _LOG_FIXED_POINT_SCALE
                ).astype(np.int64)
                sums = _sum_runs(
                    [
                        records["row"],
                        np.ones_like(counts),
                        counts > 0,
                        log_counts,
                        -steps,
                    ]
                )
                yield row_shuffle.blocks(
                    mix64(sums[0]) % n_buckets, dict(zip(_TOTAL_FIELDS, sums))
                )

    queries = shard_shuffle.send(keyed_docs.select("row", "text"), emit_queries)
    partial_sums = shard_shuffle.receive(
        queries, look_up_ngrams, row_shuffle.schema, whole=False
    )
    schema = ", ".join(f"{name} long" for name in _TOTAL_FIELDS)
    sums = (
        row_shuffle.receive(partial_sums, _aggregate_totals, schema, whole=False)
        .groupBy("row")
        .sum(*_TOTAL_FIELDS[1:])
    )
    base_score = F.col("log_counts") / _LOG_FIXED_POINT_SCALE - F.col(
        "n_tokens"
    ) * math.log10(corpus_stats.unigram_total)
    return keyed_docs.join(sums.toDF(*_TOTAL_FIELDS), "row").select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(corpus_stats.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (corpus_stats.start_backoff(order) - F.col("steps") / STEPS_PER_DECADE).alias(
            "score"
        ),
    )


def _path_fields(order: int) -> tuple[str, ...]:
    return tuple(f"word{lag}" for lag in range(order))


def _oov_rate(lexicon: Lexicon) -> float:
    """Return the fraction of training tokens that are not in the lexicon."""
    return (lexicon.tokens - int(lexicon.counts.sum())) / max(lexicon.tokens, 1)


def _hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and each text's token count. Word hashes exceed any lexicon rank."""
    words = split_words(texts)
    hashes = (mix64(words.hashes) >> 2).view(np.int64) | 1 << 62
    return (
        np.insert(hashes, lengths_to_offsets(words.counts)[1:], END_TOKEN_ID),
        words.counts + 1,
    )


def _paths(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return one column per token with its reversed n-gram, never crossing a text boundary."""
    paths = np.full((order, len(tokens)), END_TOKEN_ID)
    paths[0] = tokens
    for lag in range(1, order):
        paths[lag, lag:] = tokens[:-lag]
        if lag > 1:
            paths[lag, paths[lag - 1] == END_TOKEN_ID] = END_TOKEN_ID
    return paths


def _sample_hot_paths(texts: DataFrame, order: int, shard_tokens: int) -> HotPaths:
    """Estimate from a sample which paths would fill an eighth of a shard. Counts are left at zero.

    Sampling only affects where n-grams are stored, not their counts or scores.
    """
    sample_interval = max(1, shard_tokens // 8 // _SAMPLE_HITS)
    text_interval = max(1, min(16, sample_interval // 64))

    def sample_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                tokens, _ = _hash_tokens(chunk)
                is_sampled = (
                    mix64(tokens + np.arange(len(tokens)))
                    % (sample_interval // text_interval)
                    == 0
                )
                paths = _paths(tokens, order)[:, is_sampled].T
                yield pa.record_batch(
                    {"path": to_list_array(paths.ravel(), [order] * len(paths))}
                )

    sample = texts.sample(1 / text_interval, seed=0).mapInArrow(
        sample_paths, "path array<long>"
    )
    prefixes = F.array(*(F.slice("path", 1, depth) for depth in range(1, order + 1)))
    prefix_counts = (
        sample.select(F.explode(prefixes).alias("path")).groupBy("path").count()
    )
    prefix_counts = materialize(prefix_counts.filter(F.col("count") >= _SAMPLE_HITS))
    min_count = prefix_counts.filter(F.size("path") == 1).select(
        F.sum("count") / MAX_HOT_PATHS_PER_LEVEL
    )
    padded = F.slice(
        F.concat("path", F.array_repeat(F.lit(END_TOKEN_ID).cast("long"), order)),
        1,
        order,
    )
    hot_table = (
        prefix_counts.filter(F.col("count") >= min_count.scalar())
        .select(padded, F.size("path"))
        .toArrow()
    )
    paths = (
        hot_table[0].combine_chunks().flatten().to_numpy().reshape(-1, order).T.copy()
    )
    return HotPaths(paths, hot_table[1].to_numpy(), np.zeros(len(hot_table), np.int64))


def _count_words(
    texts: DataFrame, hot_paths: HotPaths, common_words: int
) -> tuple[Lexicon, HotPaths]:
    """Compute exact counts for every word and every hot path."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count_tokens(buffer: list[np.ndarray]) -> pa.RecordBatch:
            counts = pa.chunked_array(buffer, pa.int64()).value_counts()
            return pa.record_batch(counts.flatten(), ["key", "count"])

        buffer, hot_counts = [], np.zeros_like(hot_paths.counts)
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                buffer.append(_hash_tokens(chunk)[0])
                hot_counts += hot_paths.descend(
                    _paths(buffer[-1], len(hot_paths.paths))
                )[2]
                if sum(map(len, buffer)) >= _WORDS_PER_COUNT_BATCH:
                    yield count_tokens(buffer)
                    buffer = []
        yield count_tokens(buffer)
        # Hot paths use negative keys, which cannot collide with word keys.
        yield pa.record_batch(
            {"key": ~np.flatnonzero(hot_counts), "count": hot_counts[hot_counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_partition, "key long, count long")
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = (
        counts.filter("key >= 0")
        .groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
    )
    frequency, n_words = map(np.array, histogram.sort_by([("count", "descending")]))
    count_cutoff = int(frequency[np.cumsum(n_words) > common_words].max(initial=0))
    is_retained = (F.col("count") > count_cutoff) | (F.col("key") <= END_TOKEN_ID)
    # Hot paths are replicated to every shard, so every shard needs the counts of their words.
    hot_words = texts.sparkSession.createDataFrame(
        pa.table({"key": np.union1d(hot_paths.paths, [END_TOKEN_ID])})
    )
    retained_counts = (
        counts.filter(is_retained)
        .union(counts.filter(~is_retained).join(hot_words, "key"))
        .toArrow()
    )
    keys, key_counts = map(
        np.array,
        retained_counts.sort_by([("count", "descending"), ("key", "ascending")]),
    )

    hot_counts = np.zeros_like(hot_paths.counts)
    hot_counts[~keys[keys < 0]] = key_counts[keys < 0]
    lexicon = Lexicon(
        tokens=int(frequency @ n_words),
        distinct=int(n_words.sum()),
        hashes=np.append(END_TOKEN_ID, keys[keys > END_TOKEN_ID]),
        counts=np.append(
            key_counts[keys == END_TOKEN_ID].sum(), key_counts[keys > END_TOKEN_ID]
        ),
    )
    return lexicon, replace(hot_paths, counts=hot_counts)


def _sum_runs(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Group by runs of equal keys in the first array and sum the others, one column per run."""
    starts = np.flatnonzero(run_start_mask(columns[0]))
    sums = [np.add.reduceat(column, starts, dtype=np.int64) for column in columns[1:]]
    return np.stack([columns[0][starts], *sums])


def _aggregate_totals(buckets: Buckets) -> Iterator[pa.RecordBatch]:
    for _, batches in groupby(buckets, itemgetter(0)):
        sums = np.empty((len(_TOTAL_FIELDS), 0), np.int64)
        for _, records in batches:
            sums = np.concatenate(
                [sums, [records[name] for name in _TOTAL_FIELDS]], axis=1
            )
            sums = _sum_runs(sums[:, np.argsort(sums[0], kind="stable")])
        yield pa.record_batch(dict(zip(_TOTAL_FIELDS, sums)))
