"""One shard of an n-gram model: a memory-mapped Elias-Fano trie (Pibiri and Venturini, 2017).

An n-gram is a *path* from its last word back through its context. Each level of the trie stores

- ``pointers``: the offset of each parent node's first child, a monotone sequence;
- ``words``: the children's word ids, made monotone by offsetting each node's range by the end of
  the previous range, so that a lookup is a successor search relative to the context's base;
- ``probability`` and ``backoff``: quantized log10 values.

Smoothing uses hierarchical Dirichlet priors (MacKay and Peto, 1995). With h the k words preceding
w, for k >= 1, and with weights that depend on the word immediately before w::

    P(w | context) = (P(w) + sum of weight[k] * count(h, w)) / (1 + sum of weight[k] * count(h))

P(w) is the add-one unigram. A node's ``probability`` is this numerator. Its ``backoff`` is the
reciprocal of the denominator for the next word. Both need only the counts along the node's own
path and the count of the word before w, so each shard is estimated independently, and the model
does not depend on the sharding.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from tillwise.llm.arrays import find_sorted, mix64, run_start_mask
from tillwise.llm.elias_fano import EliasFano, PackedInts

# The end-of-text token. It also pads the context before a text's first word.
END_TOKEN_ID = 0
STEPS_PER_DECADE = 64

_MONOTONE_PARTS = ("rare", "pointers", "words")


@dataclass(frozen=True)
class HotPaths:
    """Paths that are too frequent for a single shard and are replicated to every shard.

    ``paths`` has one column per path, padded with ``END_TOKEN_ID`` beyond the path's depth.
    """

    paths: np.ndarray
    depths: np.ndarray
    counts: np.ndarray

    def descend(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match ``paths`` against the hot paths, level by level.

        Return a hash of each path up to and including its first unmatched word, the indices of
        the fully matched paths, and the number of prefix matches for each hot path.
        """
        keys = np.zeros(paths.shape[1], np.uint64)
        matched = np.arange(paths.shape[1])
        hot_counts = np.zeros(len(self.depths), np.int64)
        for words, (hot_keys, hot_idx) in zip(paths, self._levels):
            keys[matched] = mix64(keys[matched] + words[matched].view(np.uint64))
            found, positions = find_sorted(hot_keys, keys[matched])
            matched = matched[found]
            hot_counts += np.bincount(hot_idx[positions], minlength=len(hot_counts))
        return keys, matched, hot_counts

    @property
    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = np.zeros(len(self.depths), np.uint64)
        for depth, words in enumerate(self.paths, 1):
            keys = mix64(keys + words.view(np.uint64))
            hot_idx = np.flatnonzero(self.depths == depth)
            hot_idx = hot_idx[np.argsort(keys[hot_idx])]
            yield keys[hot_idx], hot_idx


@dataclass(frozen=True)
class Lexicon:
    """Token totals for the training corpus, and the hashes and counts of its most frequent words.

    A common word's id is its rank, with ``END_TOKEN_ID`` first. Any other word's id is its hash.
    """

    tokens: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        encoded = pa.array(hashes.ravel()).dictionary_encode()
        ids = encoded.dictionary.to_numpy().copy()
        sorted_hashes, ranks = self._by_hash
        found, positions = find_sorted(sorted_hashes, ids)
        ids[found] = ranks[positions]
        return ids[encoded.indices.to_numpy()].reshape(hashes.shape)

    def start_backoff(self, order: int) -> float:
        """Return the log10 backoff of the start-of-text context."""
        weights = sum(
            context_weight(self.counts[END_TOKEN_ID], length)
            for length in range(1, order)
        )
        return -float(np.log10(1 + weights * self.counts[END_TOKEN_ID]))

    @property
    def unigram_total(self) -> int:
        """The add-one smoothing denominator, with one count reserved for unseen words."""
        return self.tokens + self.distinct + 1

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        ranks = np.argsort(self.hashes)
        return self.hashes[ranks], ranks


def context_weight(count: np.ndarray, context_length: int) -> np.ndarray:
    """Return the weight for a context of the given length whose last word occurs ``count`` times.

    The prior's strength grows with the word's count, as does its number of distinct successors.
    """
    bigram_weight = 1 / (40 + 6 * count**0.8)
    if context_length == 1:
        return bigram_weight
    return (
        (1 + bigram_weight * count)
        / (20 + 4 * count**0.6)
        * 2.0 ** (context_length - 2)
    )


def build_trie(
    paths: np.ndarray,
    counts: np.ndarray,
    rare_counts: np.ndarray,
    lexicon: Lexicon,
    hot_paths: HotPaths,
) -> dict[str, bytes]:
    """Build the serialized trie for one shard's ``paths`` and ``counts``, plus the hot paths.

    ``rare_counts`` holds the count of each path's second word if it is not in the lexicon, else 0.
    """
    paths = np.concatenate([hot_paths.paths, paths], axis=1)
    counts = np.concatenate([np.zeros_like(hot_paths.counts), counts])
    is_rare = paths >= len(lexicon.hashes)
    rare_hashes, rare_idx = np.unique(paths[is_rare], return_inverse=True)
    paths[is_rare] = len(lexicon.hashes) + rare_idx
    vocab_size = len(lexicon.hashes) + len(rare_hashes)
    parts = {"rare": EliasFano.encode(rare_hashes)}
    word_counts = np.append(lexicon.counts, np.zeros(len(rare_hashes)))
    rare_path_idx = np.flatnonzero(rare_counts)
    word_counts[paths[1:2, len(hot_paths.counts) + rare_path_idx]] = rare_counts[
        rare_path_idx
    ]

    node = np.zeros(paths.shape[1], np.int64)
    n_parents = 1
    for level, level_words in enumerate(paths):
        keys, node = np.unique(node * vocab_size + level_words, return_inverse=True)
        parent, word = np.divmod(keys, vocab_size)
        count = np.bincount(node, counts)
        hot_idx = np.flatnonzero(hot_paths.depths == level + 1)
        count[node[hot_idx]] = hot_paths.counts[hot_idx]
        if level == 0:
            parts["counts"] = PackedInts.encode(count.astype(np.int64))
            probability = (count + 1) / lexicon.unigram_total
            norm = np.ones(len(keys))
            last_word = prev_word = word
            word_counts[word] = np.maximum(word_counts[word], count)
        else:
            last_word = last_word[parent]
            prev_word = word if level == 1 else prev_word[parent]
            probability = (
                probability[parent]
                + context_weight(word_counts[prev_word], level) * count
            )
            norm = norm[parent]

        gaps = np.where(run_start_mask(parent), word + 1, np.diff(word, prepend=0))
        child_counts = np.bincount(parent + 1, minlength=n_parents + 1)
        parts[f"pointers{level}"] = EliasFano.encode(np.cumsum(child_counts))
        parts[f"words{level}"] = EliasFano.encode(
            np.cumsum(np.concatenate([[0], gaps]))
        )
        parts[f"probability{level}"] = _log_quantize(probability)
        if level + 1 < len(paths):
            norm = norm + context_weight(word_counts[last_word], level + 1) * count * (
                last_word != END_TOKEN_ID
            )
            parts[f"backoff{level}"] = _log_quantize(1 / norm)
        n_parents = len(keys)
    return parts


class Trie:
    """A reader that searches the buffers from ``build_trie`` in place."""

    def __init__(self, parts: Mapping[str, pa.Buffer], lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._parts = {
            name: (
                EliasFano(part)
                if name.startswith(_MONOTONE_PARTS)
                else PackedInts(part)
            )
            for name, part in parts.items()
        }

    def look_up(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's last-word count and its longest match's ``probability + backoff``."""
        parts, n_paths = self._parts, paths.shape[1]
        unseen_log_prob = round(
            -np.log10(self._lexicon.unigram_total) * STEPS_PER_DECADE
        )
        counts, backoff, probability = (
            np.full(n_paths, value) for value in (0, 0, unseen_log_prob)
        )
        matched = np.arange(n_paths)
        nodes = np.zeros(n_paths, np.int64)
        for level, level_words in enumerate(paths):
            pointers = parts[f"pointers{level}"]
            words = parts[f"words{level}"]
            base = words.take(pointers.take(nodes))
            targets = base + self._local_ids(level_words[matched]) + 1
            found, positions = words.find(targets, pointers.take(nodes + 1) + 1)
            matched, nodes = matched[found], positions - 1
            probability[matched] = parts[f"probability{level}"].take(nodes)
            if level == 0:
                counts[matched] = parts["counts"].take(nodes)
            if level + 1 < len(paths):
                backoff[matched] = parts[f"backoff{level}"].take(nodes)
        return counts, probability + backoff

    def _local_ids(self, ids: np.ndarray) -> np.ndarray:
        """Map to shard-local ids: common words, then rare words, then one id for unknown words."""
        lexicon_size = len(self._lexicon.hashes)
        rare_hashes = self._parts["rare"]
        rare_idx = np.flatnonzero(ids >= lexicon_size)
        found, positions = rare_hashes.find(ids[rare_idx], rare_hashes.count)
        local_ids = np.minimum(ids, lexicon_size + rare_hashes.count)
        local_ids[rare_idx[found]] = lexicon_size + positions
        return local_ids


def write_parts(filesystem: FileSystem, path: str, parts: Mapping[str, bytes]) -> None:
    """Write named buffers to one Arrow file. The write is atomic, so task retries are safe."""
    batch = pa.record_batch({name: [part] for name, part in parts.items()})
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def mmap_parts(filesystem: FileSystem, path: str) -> dict[str, pa.Buffer]:
    """Load buffers saved by ``write_parts``, memory-mapping local files and reading remote ones."""
    is_local = isinstance(filesystem, LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name][0].as_buffer() for name in batch.column_names}


def _log_quantize(values: np.ndarray) -> bytes:
    return PackedInts.encode(
        np.rint(np.log10(values) * STEPS_PER_DECADE).astype(np.int64)
    )
