"""Wu-Manber (1994) multi-pattern byte search over a task's text buffer.

A window the length of the shortest pattern slides over the text. The block of bytes at its end is
looked up in a shift table to decide how far to advance. On a zero shift, the block's hash selects
a bucket of candidate patterns, which are verified against the text. The scan is vectorized: many
windows advance at once, each over its own lane (a contiguous segment of the buffer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillwise.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    mix64,
)

# Patterns are grouped by length so that a short one does not limit the shifts of all the others.
_WINDOW_LENGTHS = (1, 4, 8, 16, 32)
_LANE_BYTES = 512
_MAX_TABLE_BITS = 26


class PatternSet:
    """A searchable set of non-empty patterns, stored in ``data`` and delimited by ``offsets``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._octets = sliding_uint64_view(data)
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        group_ids = np.searchsorted(_WINDOW_LENGTHS, self.lengths, side="right")
        groups = [
            np.flatnonzero(group_ids == group_id) for group_id in np.unique(group_ids)
        ]
        self._tables = [
            _WuManberTables(self._octets, self._starts, self.lengths, ids)
            for ids in groups
        ]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern id of every match, ordered by position."""
        words = sliding_uint64_view(text)
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            for positions, pattern_ids in tables.candidates(words, len(text)):
                matches.append(self._confirm(words, len(text), positions, pattern_ids))
        positions, pattern_ids = np.concatenate(matches, axis=1)
        order = np.argsort(positions, kind="stable")
        return positions[order], pattern_ids[order]

    def _confirm(
        self,
        words: np.ndarray,
        size: int,
        positions: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates that match exactly, comparing one 64-bit word at a time."""
        lengths = self.lengths[pattern_ids]
        starts = self._starts[pattern_ids]
        is_match = positions + lengths <= size
        pending, offset = np.flatnonzero(is_match), 0
        while len(pending):
            remaining = lengths[pending] - offset
            diff = (
                words[positions[pending] + offset]
                ^ self._octets[starts[pending] + offset]
            )
            is_match[pending] = (diff & LOW_BYTE_MASKS[np.minimum(remaining, 8)]) == 0
            pending = pending[is_match[pending] & (remaining > 8)]
            offset = offset + 8
        return np.stack([positions[is_match], pattern_ids[is_match]])


class _WuManberTables:
    """The shift table and hash buckets for one group of similar-length patterns."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> None:
        starts = starts[pattern_ids]
        window_length = min(int(lengths[pattern_ids].min()), 2 * _WINDOW_LENGTHS[-1])
        self._block = min(8, (window_length + 1) // 2)
        self._last = window_length - self._block
        self._bits = min(
            _MAX_TABLE_BITS, (len(pattern_ids) * (self._last + 1)).bit_length() + 2
        )
        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        # Later blocks have smaller shifts, so writing them last keeps the minimum in each entry.
        for offset in range(self._last + 1):
            self._shifts[self._block_hashes(words, starts + offset)] = (
                self._last - offset
            )
        keys = self._bucket_keys(words, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order]

    def candidates(
        self, words: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield zero-shift window positions paired with each pattern in their buckets in turn."""
        positions = self._stops(words, size)
        keys = self._bucket_keys(words, positions)
        cursors, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        while (active := cursors < ends).any():
            positions = positions[active]
            cursors = cursors[active]
            ends = ends[active]
            yield positions, self._patterns[cursors]
            cursors = cursors + 1

    def _stops(self, words: np.ndarray, size: int) -> np.ndarray:
        limit = size - self._block + 1
        cursors = np.arange(self._last, limit, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, limit)
        hits = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(words, cursors)]
            hits.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < lane_ends
            cursors = cursors[active]
            lane_ends = lane_ends[active]
        return np.concatenate(hits) - self._last

    def _block_hashes(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        blocks = words[positions] & LOW_BYTE_MASKS[self._block]
        return ((blocks * GOLDEN_RATIO_64) >> (64 - self._bits)).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the hashes of each window's last and first blocks into a bucket key."""
        prefix_hashes = mix64(words[starts] & LOW_BYTE_MASKS[self._block]) >> 32
        return self._block_hashes(
            words, starts + self._last
        ) << 32 | prefix_hashes.view(np.int64)
