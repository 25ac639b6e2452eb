"""Compressed integer sequences with vectorized, in-place reads.

Each class serializes values to bytes with ``encode`` and can be constructed from any buffer
containing those bytes, such as a slice of a memory-mapped file.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_BYTES = 24
_MAX_WIDTH = 56


class PackedInts:
    """Frame-of-reference encoding: deltas from the minimum, packed at the smallest fixed width."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        self.count, self._least, self._width = np.frombuffer(buffer, "<i8", 3).tolist()
        size = (self.count * self._width + 7) // 8
        self._octets = np.ndarray(size + 1, "<i8", buffer, _HEADER_BYTES, strides=1)
        self.nbytes = _HEADER_BYTES + size + 8

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        min_value = int(values.min()) if len(values) else 0
        deltas = (values - min_value).astype("<i8")
        width = int(deltas.max(initial=0)).bit_length()
        delta_bytes = deltas.view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(delta_bytes, axis=1, count=width, bitorder="little")
        header = np.array([len(values), min_value, width], "<i8")
        return b"".join([header, np.packbits(bits, bitorder="little"), bytes(8)])

    def take(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        deltas = (self._octets[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            1 << self._width
        ) - 1
        return deltas + self._least


class EliasFano:
    """Elias-Fano encoding of n non-decreasing integers below u, in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits select a bucket, and a bit vector
    stores the bucket sizes in unary: a 1 per value and a 0 at the end of each bucket.
    """

    def __init__(self, buffer: bytes | memoryview) -> None:
        data = np.frombuffer(buffer, np.uint8)
        self._low_width = int(data[0])
        self._low = PackedInts(data[1:].data)
        self._unary = data[1 + self._low.nbytes :]
        self.count = self._low.count

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        max_value = int(values.max(initial=0))
        low_width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_WIDTH
        )
        unary = np.zeros(len(values) + (max_value >> low_width) + 1, bool)
        unary[(values >> low_width) + np.arange(len(values))] = True
        low_bits = PackedInts.encode(values & (1 << low_width) - 1)
        return b"".join([bytes([low_width]), low_bits, np.packbits(unary)])

    def take(self, indices: np.ndarray) -> np.ndarray:
        return self._highs[indices] << self._low_width | self._low.take(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``count`` if there is none."""
        starts = self._bucket_starts
        last_bucket = len(self._bucket_starts) - 1
        buckets = np.minimum(targets >> self._low_width, last_bucket)
        positions = starts[buckets]
        ends = starts[np.minimum(buckets + 1, last_bucket)]
        pending = np.flatnonzero(positions < ends)
        lower, upper = positions[pending], ends[pending]
        low_bits = targets[pending] & (1 << self._low_width) - 1
        while len(pending):
            middle = (lower + upper) >> 1
            is_below = self._low.take(middle) < low_bits
            lower = np.where(is_below, middle + 1, lower)
            upper = np.where(is_below, upper, middle)
            positions[pending] = lower
            active = np.flatnonzero(lower < upper)
            pending = pending[active]
            lower = lower[active]
            upper = upper[active]
            low_bits = low_bits[active]
        return positions

    def find(
        self, targets: np.ndarray, ends: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of targets found before ``ends``, and their sequence positions."""
        positions = self.successor(targets)
        in_bounds = np.flatnonzero(positions < ends)
        matched = in_bounds[self.take(positions[in_bounds]) == targets[in_bounds]]
        return matched, positions[matched]

    @cached_property
    def _highs(self) -> np.ndarray:
        return self._select(True)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.concatenate([[0], self._select(False)])

    def _select(self, bit: bool) -> np.ndarray:
        """Count the opposite bits preceding each occurrence of ``bit``.

        Callers cache the result, so one scan serves all lookups in a task.
        """
        positions = np.flatnonzero(np.unpackbits(self._unary).view(bool) == bit)
        return positions - np.arange(len(positions))
