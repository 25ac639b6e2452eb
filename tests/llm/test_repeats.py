"""Test the BWT merge against sorted suffixes, and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    read_fixture_rows,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    table,
)
from tests.support import get_fixture_dir, rows
from tillwise.llm import bwt, queries, repeats
from tillwise.llm.arrays import lengths_to_offsets

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 1, 255]), max_size=25).map(bytes), min_size=1
)


def reference_remove_repeats(docs: list[tuple], window_size: int) -> list[tuple]:
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_key_by_window = {}
    for doc_key, text in sorted(encoded_docs, reverse=True):
        min_key_by_window.update(
            (text[i : i + window_size], doc_key)
            for i in range(len(text) - window_size + 1)
        )
    results = []
    for (doc_id, _), (doc_key, text) in zip(docs, encoded_docs):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if min_key_by_window[text[i : i + window_size]] < doc_key:
                removal_mask[i : i + window_size] = b"x" * window_size
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                deduplicated,
            )
        )
    return sort_rows(results)


@settings(deadline=None, max_examples=200)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 30))
def test_bwt_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        data = np.frombuffer(b"".join(strings), np.uint8)
        transforms.append(
            bwt.transform(data, lengths_to_offsets(list(map(len, strings))))
        )
        suffixes += sorted(text[i:] for text in strings for i in range(len(text) + 1))
    merge = bwt.BwtMerge(transforms, depth)
    merged = [suffixes[row][:depth] for row in merge.interleave]
    assert merged == sorted(suffix[:depth] for suffix in suffixes)
    assert merge.common[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(merged)
    ]

    strings = [text for shard in shards for text in shard]
    intervals = merge.intervals(np.array(list(map(len, strings))))
    windows = [text[i : i + depth] for text in strings for i in range(len(text))]
    pairs = {
        (window, interval)
        for window, interval in zip(windows, intervals)
        if len(window) == depth
    }
    assert len(pairs) == len(dict(pairs)) == len({interval for _, interval in pairs})


def test_removes_only_substrings_seen_in_lower_doc_ids_on_edge_cases(many_tasks):
    long_text = generate_text(5, 6000)
    passage = "".join(random.Random(1).choices("abcdefgh", k=50))
    docs = [
        *make_edge_case_docs(6000),
        (8, replace_random_words(long_text, 1, 40)),
        (9, f"<{passage}>"),
        (10, f"é{passage}é{passage[:49]}"),
        (11, passage[:25]),
        (12, passage[25:]),
        (13, passage * 2),
        (14, "ab" * 9000),
        (15, "ba" * 30),
        (0, long_text[8170:8230]),
    ]
    result_df = repeats.remove_repeats(table(many_tasks, docs), bucket_bytes=20_000)
    expected = [(*row, "theirs") for row in reference_remove_repeats(docs, 50)]
    assert rows(result_df, "doc_id", "removed", "kept", "first") == expected


@pytest.mark.parametrize("size", [1, 9, 17])
def test_splitting_skewed_anchor_preserves_all_windows(spark, size):
    rng = random.Random(size)
    docs = [
        (n, "".join(rng.choices(["a", "b", "the same line "], k=12)))
        for n in range(150)
    ]
    result_df = repeats.remove_repeats(table(spark, docs), size, bucket_bytes=300)
    assert rows(result_df, "doc_id", "removed", "kept") == reference_remove_repeats(
        docs, size
    )


def test_removes_frequent_passage_at_exact_boundaries(spark):
    rng = random.Random(3)
    passage = generate_text(3, 20)
    padding = ["".join(rng.choices("abc", k=45)) for _ in range(400)]
    docs = [(n, f"{padding[n]}{passage}{padding[-n]}") for n in range(200)]
    result_df = repeats.remove_repeats(table(spark, docs), bucket_bytes=400)
    assert rows(result_df, "doc_id", "removed", "kept") == reference_remove_repeats(
        docs, 50
    )


def test_remove_repeats_handles_empty_input(spark):
    assert repeats.remove_repeats(table(spark, [])).collect() == []


def test_repeated_passages_match_reference_on_fixture_documents(spark):
    expected = []
    for doc_id, spans, deduplicated in reference_remove_repeats(
        read_fixture_rows("documents", "doc_id", "text"), 50
    ):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduplicated) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert (
        rows(queries.repeated_passages(spark, get_fixture_dir("sf0.001"))) == expected
    )
