"""Test Elias-Fano sequences against sorted arrays, and the sharded model against a reference."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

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
from tillwise.llm import language_model, queries
from tillwise.llm.elias_fano import EliasFano
from tillwise.llm.ngram_trie import STEPS_PER_DECADE, context_weight

END_TOKEN = "<the end>"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngram in self.grams_of(text):
                self.grams.update(ngram[start:] for start in range(order))
                self.contexts.update(ngram[start:-1] for start in range(order))
        self.words = Counter(
            {ngram[0]: n for ngram, n in self.grams.items() if len(ngram) == 1}
        )
        self.total = self.words.total() + len(self.words) + 1

    def grams_of(self, text: str | None) -> list[tuple]:
        tokens = [END_TOKEN] * (self.order - 1) + tokenize_words(text) + [END_TOKEN]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        numerator = (self.words[ngram[-1]] + 1) / self.total
        denominator = 1
        for length in range(1, len(ngram)):
            weight = context_weight(self.words[ngram[-2]], length)
            numerator += weight * self.grams[ngram[-length - 1 :]]
            denominator += weight * self.contexts[ngram[-length - 1 : -1]]
        return numerator / denominator

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams_of(text)
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            self.words.total(),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_scores_match_reference(
    actual: list[tuple], model: ReferenceModel, docs: list[tuple]
) -> None:
    expected = sort_rows((doc_id, *model.scores(text)) for doc_id, text in docs)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for (_, num_tokens, _, _, baseline, score), (*_, ref_baseline, ref_score) in zip(
        actual, expected
    ):
        assert baseline == pytest.approx(ref_baseline, rel=1e-9)
        assert score == pytest.approx(ref_score, abs=num_tokens / STEPS_PER_DECADE)


@settings(deadline=None)
@given(
    st.sampled_from([3, 1000, 2**63 - 1]).flatmap(
        lambda bound: st.lists(st.integers(0, bound))
    )
)
def test_elias_fano_take_and_successor_match_sorted_array(numbers):
    values = np.array(sorted(numbers), np.int64)
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.concatenate([values, values // 2, values | 1, [0, 2**63 - 1]])
    assert sequence.take(np.arange(len(values))).tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_size_is_near_theoretical_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 2 + 10 + 0.1


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(1, 200), "", "ka lo ka lo mi"], order=3)
    for context in (
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "ka"),
        ("ka", "lo"),
        ("new", "ka"),
        ("ka", "new"),
    ):
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "new"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("order", "common_words"), [(1, 1000), (3, 20), (4, 10**6)])
def test_scores_match_reference_on_edge_cases(spark, tmp_path, order, common_words):
    docs = [
        *make_edge_case_docs(3000),
        (8, "ka lo " * 700),
        (9, "KA LO never seen ka lo mi"),
    ]
    train_docs = docs[:6] + docs[8:-1]
    language_model.train_model(
        table(spark, train_docs), str(tmp_path), order, 256, common_words
    )
    actual = rows(language_model.score_documents(table(spark, docs), str(tmp_path)))
    assert_scores_match_reference(
        actual, ReferenceModel([text for _, text in train_docs], order), docs
    )


def test_scores_are_independent_of_common_words_setting(spark, tmp_path):
    docs = table(spark, [(seed, generate_text(seed % 7, 150)) for seed in range(30)])
    scores = []
    for common_words in (10**6, 2):
        path = f"{tmp_path}/{common_words}"
        language_model.train_model(
            docs, path, shard_tokens=256, common_words=common_words
        )
        scores.append(rows(language_model.score_documents(docs, path)))
    assert scores[0] == scores[1]


def test_frequent_phrase_does_not_skew_shards_or_change_scores(spark, tmp_path):
    texts = [" of the ".join(generate_text(seed, 50).split()) for seed in range(80)]
    docs = table(spark, list(enumerate(texts)))
    scores = []
    for shard_tokens in (10**9, 512):
        path = f"{tmp_path}/{shard_tokens}"
        sizes = rows(
            language_model.train_model(docs, path, shard_tokens=shard_tokens), "n_bytes"
        )
        scores.append(rows(language_model.score_documents(docs, path)))
    assert (
        scores[0] == scores[1]
        and len(sizes) > 20
        and sizes[-1][0] < 2 * np.median(sizes)
    )


def test_empty_model_has_no_vocabulary_and_is_not_overwritten(spark, tmp_path):
    empty_df, path = table(spark, []), str(tmp_path)
    language_model.train_model(empty_df, path)
    assert language_model.score_documents(empty_df, path).collect() == []
    scored_df = language_model.score_documents(table(spark, [(1, "a")]), path)
    assert rows(scored_df) == [(1, 2, 0, 0, 0, 0)]
    with pytest.raises(FileExistsError):
        language_model.train_model(empty_df, path)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, tmp_path):
    docs = read_fixture_rows("documents", "doc_id", "text")
    scored_df = queries.language_model_scores(
        spark, get_fixture_dir("sf0.001"), str(tmp_path)
    )
    actual = rows(scored_df)
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 7 != 2]
    model = ReferenceModel([text for _, text in train_docs], 3)
    held_out = set(docs) - set(train_docs)
    held_out_scores = [
        (doc_id, *scores) for doc_id, is_held_out, *scores in actual if is_held_out
    ]
    assert len(actual) == len(docs)
    assert_scores_match_reference(held_out_scores, model, list(held_out))
    assert sum(row[-1] for row in held_out_scores) > 0.95 * sum(
        row[-2] for row in held_out_scores
    )

    words = max((text for _, text in train_docs), key=len).split()
    variants = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = rows(
        language_model.score_documents(table(spark, variants), str(tmp_path))
    )
    assert original[-1] > shuffled[-1] and original[-2] == pytest.approx(shuffled[-2])
