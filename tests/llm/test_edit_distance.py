"""Test the fast edit distance threshold checks. All edits are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import generate_text
from tillwise.llm.fingerprints import _find_spanning_edges, is_within_edit_threshold


def test_edit_threshold_is_exact_for_long_texts():
    text = generate_text(0, 8000)[:30_000]
    edited = "".join("#" if pos % 10 == 9 else char for pos, char in enumerate(text))
    assert is_within_edit_threshold(text, edited, 0.1)
    assert not is_within_edit_threshold(text, "#" + edited[1:], 0.1)


def test_spanning_edges_skip_already_connected_pairs():
    texts = [
        generate_text(0, 50),
        generate_text(0, 50) + "a",
        generate_text(0, 50) + "b",
        generate_text(1, 50),
    ]
    pairs = [
        {"node": src, "other": dst, "text": texts[src], "other_text": texts[dst]}
        for src, dst in ((1, 0), (3, 0), (2, 1), (2, 0))
    ]
    (edges,) = _find_spanning_edges(0.1, iter([pa.RecordBatch.from_pylist(pairs)]))
    assert edges.to_pydict() == {"node": [1, 2], "other": [0, 1]}
