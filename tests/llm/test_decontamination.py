"""Test pattern search and contamination detection against brute-force reference matching."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    read_fixture_rows,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    table,
    tokenize_words,
)
from tests.support import get_fixture_dir, rows
from tillwise.llm import decontamination, queries
from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.wu_manber import PatternSet

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination(docs: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    results = []
    for doc_id, text in docs:
        words = tokenize_words(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(words) - size + 1):
                if matched_ids := items_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        results.append(
            (doc_id, len(words), sorted(hit_positions), sorted(map(str, item_ids)))
        )
    return sort_rows(results)


@settings(deadline=None)
@given(
    st.integers(0, 999), st.lists(st.tuples(st.integers(0, 1500), st.integers(1, 90)))
)
def test_pattern_search_finds_every_occurrence(seed, spans):
    source = (
        np.random.default_rng(seed).choice([0, 1, 1, 1, 255], 1600).astype(np.uint8)
    )
    text = source[:1400].tobytes()
    patterns = [source[pos:][:size].tobytes() for pos, size in spans]
    data = np.frombuffer(b"".join(patterns), np.uint8)
    matches = PatternSet(data, lengths_to_offsets(list(map(len, patterns)))).find(
        source[:1400]
    )
    assert sorted(zip(*matches)) == [
        (pos, n)
        for pos in range(1400)
        for n, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 2000])
def test_contamination_matches_reference_on_edge_cases(many_tasks, block_bytes):
    passage = generate_text(1, 40)
    benchmark = [
        (10, passage),
        (9, generate_text(1, 12)),
        (9, "ONE"),
        (None, "x\xa0y"),
        (3, None),
        (4, "--"),
    ]
    benchmark += [(5, "a b a"), (5, "a b a")]
    docs = [
        *make_edge_case_docs(),
        (20, f"start {',\n'.join(passage.split()[5:17])} end"),
        (21, " ".join(passage.split()[:9])),
        (22, "A-b_a b a; ab a, stone a b"),
        (23, "a"),
    ]
    result_df = decontamination.find_contamination(
        table(many_tasks, docs),
        table(many_tasks, benchmark, "item_id text"),
        10,
        block_bytes,
    )
    expected = reference_contamination(docs, benchmark)
    columns = ("doc_id", "n_words", "hit_words", "items", "digest")
    assert rows(result_df, *columns) == [(*row, "theirs") for row in expected]
    assert (22, 10, [0, 1, 2, 3, 4], ["5"]) in expected and (21, 9, [], []) in expected


def test_drop_contaminated_handles_empty_inputs(spark):
    docs = table(spark, make_edge_case_docs(10))
    benchmark = table(spark, [(1, "one")], "item_id text")
    assert (
        decontamination.drop_contaminated(docs, benchmark.limit(0)).count()
        == docs.count()
    )
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_benchmark_overlap_matches_reference_on_fixture_data(spark):
    expected = reference_contamination(
        read_fixture_rows("documents", "doc_id", "text", scale="sf0.01"),
        read_fixture_rows("benchmark", "item_id", "text", scale="sf0.01"),
    )
    assert any(hit_positions for _, _, hit_positions, _ in expected)
    assert rows(queries.benchmark_overlap(spark, get_fixture_dir("sf0.01"))) == [
        (
            doc_id,
            num_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, num_words, hit_positions, item_ids in expected
    ]
