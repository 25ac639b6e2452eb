"""Task-local helpers for the Jaccard join: shingling and group comparison with pruning."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import mix64, lengths_to_offsets, concat_ranges, split_words

_COLUMNS_PER_PRODUCT = 1 << 13


def compute_shingles(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and total word length of every shingle, and the per-text offsets.

    Duplicate shingles are included. A text with fewer than ``width`` words has one shingle, and a
    text without words has none.
    """
    words = split_words(texts)
    # Pad each text with empty words so that a short text still yields one full shingle.
    starts = lengths_to_offsets(words.counts + width - 1)
    word_positions = concat_ranges(starts[:-1], words.counts)
    hashes = np.zeros(starts[-1] + width, np.uint64)
    lengths = np.zeros(starts[-1] + width, int)
    hashes[word_positions], lengths[word_positions] = words.hashes, words.lengths
    shingle_hashes = hashes[: starts[-1]]
    shingle_lengths = lengths[: starts[-1]]
    for shift in range(1, width):
        shingle_hashes = mix64(shingle_hashes) + hashes[shift:][: starts[-1]]
        shingle_lengths = shingle_lengths + lengths[shift:][: starts[-1]]
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingle_starts = concat_ranges(starts[:-1], shingle_counts)
    return (
        mix64(shingle_hashes[shingle_starts]),
        shingle_lengths[shingle_starts],
        lengths_to_offsets(shingle_counts),
    )


class TokenGroup(NamedTuple):
    """A row of the token-group matrix: the sorted token ``union``, plus a bitmap per member."""

    nodes: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[int], texts: Sequence[bytes], width: int) -> TokenGroup:
        tokens, _, offsets = compute_shingles(texts, width)
        union, columns = np.unique(tokens, return_inverse=True)
        membership = np.zeros((len(nodes), len(union)), bool)
        membership[np.repeat(np.arange(len(nodes)), np.diff(offsets)), columns] = True
        return cls(
            np.array(nodes, np.int64),
            membership.sum(axis=1),
            union,
            np.packbits(membership, axis=1),
        )

    @classmethod
    def from_cells(cls, buffers: Sequence[bytes]) -> TokenGroup:
        nodes, sizes, union, bits = map(
            np.frombuffer, buffers, ("i8", "i8", "u8", "u1")
        )
        return cls(nodes, sizes, union, bits.reshape(len(nodes), -1))

    def to_cells(self) -> list[bytes]:
        return [array.tobytes() for array in self]

    def holding(self, columns: np.ndarray) -> np.ndarray:
        """Return the 0/1 member-by-token matrix for the given indices into ``union``."""
        return np.unpackbits(self.bits, axis=1)[:, columns]


def find_similar_pairs(
    group: TokenGroup, other: TokenGroup | None, threshold_percent: int
) -> np.ndarray:
    """Return ``node, other, intersection, union`` for pairs that meet the Jaccard threshold.

    Compares ``group`` with ``other``, or with itself if ``other`` is None. A member's overlap with
    the other group's token union is an upper bound on its overlap with any member of that group.
    Members whose bound is below ``threshold_percent`` of their own size are pruned, and exact
    intersections are computed only if candidates remain on both sides.
    """
    if other is None:
        # Within a group, the upper bound comes from the union of the other members' tokens.
        membership = np.unpackbits(group.bits, axis=1)
        left = right = membership[:, membership.sum(axis=0) > 1]
    else:
        _, left_columns, right_columns = np.intersect1d(
            group.union, other.union, True, return_indices=True
        )
        left = group.holding(left_columns)
        right = other.holding(right_columns)
    right_group = other or group
    left_candidates = np.flatnonzero(
        100 * left.sum(axis=1, dtype=int) >= threshold_percent * group.sizes
    )
    right_candidates = np.flatnonzero(
        100 * right.sum(axis=1, dtype=int) >= threshold_percent * right_group.sizes
    )
    if not len(left_candidates) or not len(right_candidates):
        return np.empty((4, 0), np.int64)

    intersection_sizes = np.zeros(
        (len(left_candidates), len(right_candidates)), np.int64
    )
    for start in range(0, left.shape[1], _COLUMNS_PER_PRODUCT):
        columns = slice(start, start + _COLUMNS_PER_PRODUCT)
        product = (
            left[left_candidates, columns].astype("f4")
            @ right[right_candidates, columns].astype("f4").T
        )
        intersection_sizes += product.astype(np.int64)
    union_sizes = (
        group.sizes[left_candidates, None]
        + right_group.sizes[right_candidates]
        - intersection_sizes
    )
    is_similar = 100 * intersection_sizes >= threshold_percent * union_sizes
    row, column = np.nonzero(is_similar if other else np.triu(is_similar, 1))
    endpoints = (
        group.nodes[left_candidates[row]],
        right_group.nodes[right_candidates[column]],
    )
    return np.stack(
        [*endpoints, intersection_sizes[row, column], union_sizes[row, column]]
    )
