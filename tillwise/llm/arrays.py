"""NumPy and Arrow helpers for processing batches of texts as a single buffer within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.session import register_pickle_by_value

CHUNK_BYTES = 2 << 20

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row_slice, texts)`` chunks of about ``chunk_bytes`` bytes.

    Texts are never split across chunks. Nulls are treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy() + 1, chunk_bytes
    ):
        yield row_slice, texts[row_slice].to_pylist()


def slice_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split a sequence into slices, each under ``target_weight`` excluding its last element."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(weights) - weights) // target_weight)
    ).tolist()
    return [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(weights)])]


def text_udf(
    chunk_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``chunk_fn``, which returns one value per text in a chunk."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    register_pickle_by_value()
    return F.arrow_udf(process_batch, return_type)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(
    data: np.ndarray | bytes | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted ``keys`` and return the match indices in ``targets`` and ``keys``."""
    positions = np.searchsorted(keys, targets)
    in_bounds = np.flatnonzero(positions < len(keys))
    matched = in_bounds[keys[positions[in_bounds]] == targets[in_bounds]]
    return matched, positions[matched]


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = b"".join([data, bytes(8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


class HashedWords(NamedTuple):
    """The 64-bit hash and byte length of each word, and the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def split_words(texts: Sequence[bytes]) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the words in order."""
    joined = b" ".join([b"", *texts, b""]).lower()
    data = np.frombuffer(joined, np.uint8)
    uint64_view = sliding_uint64_view(joined)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    if len(long_words := np.flatnonzero(lengths > 8)):
        chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        tail_chunks = (
            uint64_view[starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_chunks ^ mix64(offsets)), lengths_to_offsets(chunk_counts)[:-1]
        )
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return HashedWords(hashes, lengths, np.diff(np.searchsorted(starts, text_offsets)))
