"""Test the embedding against a reference walk, and clustering against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    sort_rows,
    min_component_ids,
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    table,
)
from tests.support import rows
from tillwise.llm.arrays import mix64
from tillwise.llm.fingerprints import (
    EditEmbedding,
    edit_distance_upper_bound,
    edit_duplicates,
    encode_symbols,
)

EMBEDDING = EditEmbedding()


def compute_fingerprints(
    texts: list[str | None], embedding: EditEmbedding = EMBEDDING
) -> np.ndarray:
    return embedding.embed([(text or "").encode() for text in texts])


def edit_distance(left: str, right: str) -> int:
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    row = offsets
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


@pytest.mark.parametrize("count", [3, 40])
def test_fingerprint_matches_reference_walk_over_full_text(count):
    texts = ["", "😀", *(generate_text(seed, seed * 3) for seed in range(count))]
    moves = EMBEDDING.moves()
    samplings = EMBEDDING.samplings()
    for text, actual in zip(texts, compute_fingerprints(texts)):
        symbols = encode_symbols(text.encode())
        walks = [[] for _ in range(EMBEDDING.walks)]
        for walk_index, emitted in enumerate(walks):
            position = 0
            while position < len(symbols):
                emitted.append(symbols[position])
                position += int(
                    moves[(len(emitted) - 1) % len(moves), walk_index, emitted[-1]]
                )
        expected = np.zeros(EMBEDDING.size, np.uint8)
        for step, slot in samplings:
            if step < len(emitted := walks[slot // EMBEDDING.slots]):
                expected[slot] = emitted[step] ^ int(mix64(np.array([step]))[0]) & 255
        assert actual.tolist() == expected.tolist()


def test_similarity_decreases_with_edit_count():
    texts = [generate_text(seed, 300) for seed in range(30)]
    variants = [
        [replace_random_words(text, n, edits) for n, text in enumerate(texts)]
        for edits in (0, 1, 5, 300)
    ]
    similarities = [
        (compute_fingerprints(texts) == compute_fingerprints(edited)).mean()
        for edited in variants
    ]
    assert similarities == sorted(similarities, reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.8 and similarities[-1] < 0.1


def test_fingerprint_weights_prefix_and_suffix_equally():
    prefix, suffix_a, suffix_b = (generate_text(seed, 4000) for seed in range(3))
    similarity = np.equal(
        *compute_fingerprints([prefix + suffix_a, prefix + suffix_b])
    ).mean()
    assert similarity == pytest.approx(0.53, abs=0.12)


def test_greedy_alignment_is_upper_bound_on_edit_distance():
    texts = [
        replace_random_words(generate_text(n % 2, 30), n, n % 5)[n % 3 * n :]
        for n in range(16)
    ]
    for left, right in combinations([*texts, "a" * 40, "a" * 55, "b"], 2):
        assert edit_distance_upper_bound(left, right) >= edit_distance(left, right)
    assert (
        edit_distance_upper_bound(
            generate_text(0, 5000), "x" * 200 + generate_text(0, 5000)
        )
        == 200
    )


def test_clusters_match_brute_force_edit_distance(spark):
    embedding = EditEmbedding(walks=2, slots=12)
    texts = [
        replace_random_words(generate_text(n % 3, 25), n, n % 4) for n in range(36)
    ]
    docs = list(enumerate(texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if edit_distance(texts[a], texts[b]) <= 0.08 * max(len(texts[a]), len(texts[b]))
    ]
    expected = min_component_ids(docs, edges)
    assert 3 < len(set(expected)) < 25
    assert rows(edit_duplicates(table(spark, docs), 0.08, embedding, 3)) == list(
        enumerate(expected)
    )


def test_detects_long_and_shifted_duplicates_up_to_threshold(spark):
    # The edits applied to these texts are synthetic.
    rng = random.Random(0)

    def add_typos(text: str) -> str:
        chars = list(text)
        for pos in rng.sample(range(len(text)), len(text) // 10):
            chars[pos] = rng.choice(["", "x", "x" + text[pos]])
        return "".join(chars)

    def add_prefix(text: str) -> str:
        return "x" * (len(text) // 10) + text

    texts = [generate_text(n, (10, 300, 1500)[n % 3]) for n in range(60)]
    duplicates = [(add_typos, add_prefix)[n % 2](text) for n, text in enumerate(texts)]
    cluster_ids = dict(
        rows(edit_duplicates(table(spark, list(enumerate(texts + duplicates)))))
    )
    assert [cluster_ids[n] for n in range(60)] == list(range(60))
    for case in range(6):
        assert np.mean([cluster_ids[60 + n] == n for n in range(case, 60, 6)]) >= 0.9


def test_clusters_edge_cases_and_near_duplicates(spark):
    edge_cases = make_edge_case_docs()
    originals = [generate_text(100 + n, 300) for n in range(40)]
    near_duplicates = [
        (100 + 2 * n + k, replace_random_words(t, n, 2 * k))
        for n, t in enumerate(originals)
        for k in (0, 1)
    ]
    actual = rows(edit_duplicates(table(spark, edge_cases + near_duplicates)))
    injected = [row for row in actual if row[0] in range(100, 200)]
    assert (
        np.mean([cluster_id == doc_id - 1 for doc_id, cluster_id in injected[1::2]])
        >= 0.9
    )
    pairs = combinations(enumerate(edge_cases), 2)
    edges = [
        (a, b) for (a, left), (b, right) in pairs if (left[1] or "") == (right[1] or "")
    ]
    expected = sort_rows(
        (doc[0], min_id)
        for doc, min_id in zip(edge_cases, min_component_ids(edge_cases, edges))
    )
    assert [row for row in actual if row not in injected] == expected


def test_empty_input_returns_no_clusters(spark):
    assert edit_duplicates(table(spark, [])).collect() == []
