"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    read_fixture_rows,
    sort_rows,
    min_component_ids,
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    table,
    tokenize_words,
)
from tests.support import get_fixture_dir, rows
from tillwise.llm import jaccard, queries
from tillwise.llm.jaccard import SimilarityConfig


def build_shingle_sets(docs: list[tuple], width: int) -> list[frozenset]:
    return [
        frozenset(
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        )
        - {()}
        for words in (tokenize_words(text) for _, text in docs)
    ]


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], percent: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]


def reference_components(docs: list[tuple], config: SimilarityConfig) -> list[tuple]:
    sets = build_shingle_sets(docs, config.shingle_words)
    min_ids = min_component_ids(docs, brute_force_similar_pairs(sets, config.percent))
    return sort_rows(
        (doc[0], len(shingles), min_id)
        for doc, shingles, min_id in zip(docs, sets, min_ids)
    )


def make_near_duplicate_docs() -> list[tuple]:
    """Build near-threshold duplicates, a sliding-window chain, and texts that share a passage."""
    base_text = generate_text(11, 120)
    words = generate_text(12, 200).split()
    texts = [replace_random_words(base_text, seed, seed % 7) for seed in range(150)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        f"{generate_text(13, 40)} {generate_text(seed, seed % 25)}"
        for seed in range(60)
    ]
    texts += ["One two", "one  TWO", "one two three", "two one"]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 90, group_tokens=1000)]
)
def test_components_match_brute_force_reference(spark, similarity):
    docs = make_edge_case_docs() + make_near_duplicate_docs()
    actual = rows(jaccard.jaccard_components(table(spark, docs), similarity))
    assert actual == reference_components(docs, similarity)


def test_join_returns_each_pair_once_with_inclusive_threshold(many_tasks):
    rng = random.Random(2)
    vocabulary = [f"w{index}" for index in range(12)]
    overlapping_texts = [
        " ".join(rng.sample(vocabulary, rng.randint(1, 12))) for _ in range(100)
    ]
    docs = [*enumerate(overlapping_texts), *make_near_duplicate_docs()[:60]]
    edges_df, members_df = jaccard.jaccard_join(
        table(many_tasks, docs), SimilarityConfig(1, 75, 100)
    )
    sets_by_doc = {
        doc[0]: shingles for doc, shingles in zip(docs, build_shingle_sets(docs, 1))
    }
    sets = {
        set_id: sets_by_doc[doc_id]
        for doc_id, set_id in rows(members_df, "doc_id", "set_id")
    }
    set_ids, distinct = zip(*sorted(sets.items()))
    assert len(distinct) == len(set(sets_by_doc.values()))
    expected = [
        (
            set_ids[a],
            set_ids[b],
            len(distinct[a] & distinct[b]),
            len(distinct[a] | distinct[b]),
        )
        for a, b in brute_force_similar_pairs(distinct, 75)
    ]
    assert any(4 * overlap == 3 * union_size for *_, overlap, union_size in expected)
    assert sorted((*sorted(edge[:2]), *edge[2:]) for edge in rows(edges_df)) == expected


def test_deduplication_keeps_one_complete_row_per_component(spark):
    docs = [
        *make_edge_case_docs(100),
        (8, replace_random_words(generate_text(5, 100), 1, 1)),
    ]
    actual = rows(
        jaccard.drop_near_duplicates(table(spark, docs)), "doc_id", "text", "row"
    )
    assert actual == sort_rows(
        (*doc, "theirs") for n, doc in enumerate(docs) if n not in (4, 5, 8, 14)
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard.jaccard_components(table(spark, [])).collect() == []


def test_components_match_reference_on_fixture_data(spark):
    expected = reference_components(
        read_fixture_rows("documents", "doc_id", "text"), SimilarityConfig(3, 90)
    )
    assert (
        rows(queries.near_duplicate_components(spark, get_fixture_dir("sf0.001")))
        == expected
    )
