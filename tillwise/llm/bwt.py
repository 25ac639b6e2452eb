"""Build Burrows-Wheeler transforms (BWTs) of short string sets and merge them without re-sorting.

Each string ends in a unique terminator that sorts before all bytes. A transform has one *row* per
suffix, in sorted order, and stores only the preceding byte. The first rows are therefore the
empty suffixes, in input string order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Two ranks and a position are packed into one 64-bit sort key.
_ROW_BITS = 21
MAX_ROWS = 1 << _ROW_BITS
_INITIAL_PREFIX_BYTES = 5
# Incremental refinement is cheaper once a full pass grows the block count by less than this factor.
_FAST_GROWTH = 1.1


class BurrowsWheelerTransform(NamedTuple):
    """A multi-string BWT.

    ``before`` holds each row's preceding byte. ``whole`` lists the rows whose suffix is an entire
    string and therefore has no preceding byte.
    """

    before: np.ndarray
    whole: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of the strings delimited by ``offsets`` using prefix doubling."""
    lengths = np.diff(offsets)
    text = np.insert(data, offsets[1:], 0)
    if len(text) > MAX_ROWS:
        raise ValueError(f"a shard has room for {MAX_ROWS} suffixes")
    prefix_lengths = np.minimum(
        -concat_ranges(-lengths, lengths + 1), _INITIAL_PREFIX_BYTES
    ).astype(np.uint64)
    prefixes = sliding_uint64_view(text)[:-1].byteswap() & ~(
        ~np.uint64(0) >> (prefix_lengths << 3)
    )
    keys = np.sort(
        prefixes | prefix_lengths << _ROW_BITS | np.arange(len(text), dtype=np.uint64)
    )
    order = (keys & MAX_ROWS - 1).view(np.int64)
    # Suffixes shorter than the initial prefix are fully sorted, with ties broken by string order.
    is_run_start = run_start_mask(keys >> _ROW_BITS) | (
        prefix_lengths[order] < _INITIAL_PREFIX_BYTES
    )
    positions = np.arange(len(text))
    suffixes = order.copy()
    depth = _INITIAL_PREFIX_BYTES
    rank = np.empty_like(order)
    while len(positions):
        order[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * is_run_start)
        tied = _non_singleton_indices(is_run_start)
        positions = positions[tied]
        suffixes = suffixes[tied]
        rank_pairs = rank[suffixes] << _ROW_BITS | rank[suffixes + depth]
        keys = np.sort(rank_pairs << _ROW_BITS | suffixes)
        suffixes = keys & MAX_ROWS - 1
        is_run_start = run_start_mask(keys >> _ROW_BITS)
        depth = 2 * depth
    return BurrowsWheelerTransform(
        text[order - 1], np.sort(rank[lengths_to_offsets(lengths + 1)[:-1]])
    )


class BwtMerge:
    """Merges BWT shards, ordering rows by their first ``depth`` bytes (Holt and McMillan, 2014).

    Rows are numbered consecutively across shards. ``interleave`` lists them in merged order, and
    ``common`` holds each row's longest common prefix (LCP) length with the previous row, capped
    at ``depth``.

    An interleave sorted on h bytes is extended to h + 1 by stable-sorting its rows on the
    preceding byte and applying each shard's LF mapping. Where a block of equal prefixes first
    splits, the LCP is h (Egidi and Manzini, 2017). Only a block that has just split can cause
    another to split, so a long repeat costs one step per byte.
    """

    def __init__(self, shards: Sequence[BurrowsWheelerTransform], depth: int) -> None:
        shard_offsets = lengths_to_offsets([len(shard.before) for shard in shards])
        self._back = np.concatenate(
            [_lf_mapping(*pair) for pair in zip(shards, shard_offsets)]
        )
        self._ends = concat_ranges(
            shard_offsets[:-1], np.array([len(shard.whole) for shard in shards])
        )
        self._depth = depth
        # Number the distinct bytes from 1, reserving 0 for rows with no preceding byte.
        bwt_bytes = np.concatenate([shard.before for shard in shards])
        symbol_ids = np.cumsum(np.bincount(bwt_bytes) > 0)
        self._symbols = symbol_ids.astype(np.min_scalar_type(symbol_ids[-1]))[
            bwt_bytes
        ] * (self._back >= 0)

        order = np.argsort(self._symbols, kind="stable")
        self.interleave = self._back[order]
        self.interleave[: len(self._ends)] = self._ends
        is_block_start = run_start_mask(self._symbols[order])
        is_block_start[: len(self._ends)] = True
        self.common = (~is_block_start).astype(np.int32)
        self._follow_splits(self._refine_all(is_block_start))

    def _refine_all(self, is_block_start: np.ndarray) -> int:
        """Run full refinement passes while many blocks split. Return the sorted prefix length."""
        prefix_length = 1
        num_strings = len(self._ends)
        prev_num_blocks = 0
        while (
            prefix_length < self._depth
            and (num_blocks := np.count_nonzero(is_block_start))
            > _FAST_GROWTH * prev_num_blocks
        ):
            order = np.argsort(self._symbols.take(self.interleave), kind="stable")[
                num_strings:
            ]
            self.interleave[num_strings:] = self._back.take(self.interleave.take(order))
            is_block_start[num_strings:] |= run_start_mask(
                np.cumsum(is_block_start, dtype=np.int32).take(order)
            )
            self.common += ~is_block_start
            prefix_length = prefix_length + 1
            prev_num_blocks = num_blocks
        self.common[~is_block_start] = self._depth
        return prefix_length

    def _follow_splits(self, start_depth: int) -> None:
        """Refine incrementally from newly split blocks. A block's ID is its start position."""
        all_indices = np.arange(len(self.interleave), dtype=np.int32)
        row_to_block = np.empty_like(all_indices)
        split_depth = np.zeros_like(all_indices)
        row_to_block[self.interleave] = np.maximum.accumulate(
            all_indices * (self.common < start_depth)
        )
        rows = self.interleave[_non_singleton_indices(self.common < start_depth - 1)]
        blocks = row_to_block[rows]
        for prefix_length in range(start_depth, self._depth):
            symbols = self._symbols.take(rows)
            order = np.argsort(symbols, kind="stable")[
                len(rows) - np.count_nonzero(symbols) :
            ]
            rows = self._back.take(rows.take(order))
            source_blocks = blocks.take(order)
            blocks = row_to_block.take(rows)
            is_old_start = run_start_mask(blocks)
            is_new_start = run_start_mask(source_blocks) & ~is_old_start
            if not is_new_start.any():
                break

            split_depth[blocks.take(np.flatnonzero(is_new_start))] = prefix_length
            split_idx = np.flatnonzero(split_depth.take(blocks) == prefix_length)
            rows = rows.take(split_idx)
            is_old_start = is_old_start.take(split_idx)
            is_new_start = is_new_start.take(split_idx)
            indices = all_indices[: len(rows)]
            positions = (
                blocks.take(split_idx)
                + indices
                - np.maximum.accumulate(indices * is_old_start)
            )
            self.common[positions.take(np.flatnonzero(is_new_start))] = prefix_length
            self.interleave[positions] = rows
            row_to_block[rows] = blocks = np.maximum.accumulate(
                positions * (is_old_start | is_new_start)
            )

    def intervals(self, lengths: np.ndarray) -> np.ndarray:
        """Return the interval ID of the suffix at each byte of the concatenated strings.

        Suffixes share an interval if and only if their first ``depth`` bytes match. They are
        located by following the LF mapping from each string's end, so no suffix array is stored.
        """
        row_to_interval = np.empty_like(self.interleave)
        row_to_interval[self.interleave] = np.cumsum(self.common < self._depth) - 1
        intervals = np.empty(lengths.sum(), np.int64)
        rows = self._back[self._ends]
        positions = np.cumsum(lengths) - 1
        while (is_active := rows >= 0).any():
            rows = rows[is_active]
            positions = positions[is_active]
            intervals[positions] = row_to_interval[rows]
            rows, positions = self._back[rows], positions - 1
        return intervals


def _lf_mapping(shard: BurrowsWheelerTransform, row_offset: int) -> np.ndarray:
    """Map each row to the row of the suffix one byte longer, or to -1 for an entire string."""
    rows = np.delete(np.arange(len(shard.before)), shard.whole)
    mapping = np.full(len(shard.before), -1)
    sorted_rows = rows[np.argsort(shard.before[rows], kind="stable")]
    mapping[sorted_rows] = row_offset + np.arange(len(shard.whole), len(shard.before))
    return mapping


def _non_singleton_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the indices of elements in runs longer than one."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return np.flatnonzero(~is_singleton)
