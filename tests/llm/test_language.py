"""Test code lengths against a reference PPM coder, and predictions against held-out labels."""

from __future__ import annotations

import math
import pickle
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    read_fixture_rows,
    make_edge_case_docs,
    generate_text,
    table,
)
from tests.support import get_fixture_dir, rows
from tillwise.llm import language, queries
from tillwise.llm.corpus import DOCUMENT_COLUMNS

LABELLED_TEXTS = [
    ("aa", generate_text(7, 200)),
    ("aa", generate_text(8, 100)),
    ("zz", "the quick brown fox jumps over the lazy dog and then the fox sleeps"),
    (None, "no label"),
    ("empty", ""),
    ("null", None),
]


def reference_code_length(train_texts: list[str], text: bytes, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for train_text in train_texts:
        padded = b"\xff" * order + train_text.encode()
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                counts_by_context[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, b"\xff" * order + text
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = counts_by_context[padded[pos - depth : pos]]
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            if counts:
                bits -= math.log2(counts.get(padded[pos], len(counts)) / total)
            if padded[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(spark, order):
    profiles = language.train_language_profiles(
        table(spark, LABELLED_TEXTS, "lang text"), order
    )
    texts = [
        text.encode()
        for text in ("x", generate_text(9, 30), "the lazy fox 😀", "\0\0 kalo")
    ]
    expected = [
        [
            reference_code_length(
                [t for lang, t in LABELLED_TEXTS if lang == label], text, order
            )
            for text in texts
        ]
        for label in ("aa", "zz")
    ]
    trees = list(profiles.trees.values())
    np.testing.assert_allclose(language.code_lengths(texts, trees, order), expected)
    bits = language.code_lengths(
        [b"the", *(b"the" + bytes([b]) for b in range(256))], trees, order
    )
    np.testing.assert_allclose(np.exp2(bits[:, :1] - bits[:, 1:]).sum(axis=1), 1)


def test_predicts_language_of_held_out_documents(spark):
    actual = rows(queries.predicted_languages(spark, get_fixture_dir("sf0.01")))
    labels = dict(read_fixture_rows("documents", "doc_id", "lang", scale="sf0.01"))
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in actual
        if held_out
    ]
    assert (
        len(actual) == len(labels)
        and 200 < len(correct) < 300
        and np.mean(correct) > 0.95
    )
    assert all(0 <= score <= 1 for *_, score in actual)


def test_size_limited_model_classifies_every_edge_case_row(spark):
    train_df = table(spark, LABELLED_TEXTS, "lang text")
    profiles = language.train_language_profiles(
        train_df, training_bytes=1, max_grams=700
    )
    assert (
        sum(len(level[0]) for tree in profiles.trees.values() for level in tree) == 700
    )
    docs = [*make_edge_case_docs(), (8, "12 + 3 = 15")]
    actual = rows(
        language.identify_languages(table(spark, docs), profiles),
        "text",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(docs)
    for text, predicted, score in actual:
        has_letter = any(character.isalpha() for character in text or "")
        assert (predicted != "und") == (score > 0) == has_letter
        assert predicted == "aa" or len(text or "") < 100


def test_drops_gibberish_and_unknown_languages_even_if_labelled(spark):
    # The gibberish and the email address are synthetic.
    rng = random.Random(0)
    gibberish = [
        "".join(rng.choices(string.ascii_letters + " ", k=300)) for _ in range(2)
    ]
    unknown_lang_text = "the quick brown fox jumps over the lazy dog and then the fox sleeps by the river"
    valid_texts = [(generate_text(seed, 1 + 3 * seed), "aa") for seed in range(80)]
    valid_texts += [
        (f"{generate_text(80, 5)} kim@example.org", None),
        ("только один текст на этом языке", "ru"),
    ]
    texts = [
        *valid_texts,
        (gibberish[0], "aa"),
        (gibberish[1], None),
        (unknown_lang_text, None),
    ]
    docs = table(
        spark,
        [(n, *row, None, None) for n, row in enumerate(texts)],
        " ".join(DOCUMENT_COLUMNS),
    )
    filtered_df = corpus_pipeline.identify_language(spark, docs, "")
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(len(valid_texts))]


def test_training_uses_every_text_of_high_volume_language(spark):
    # 12 MB of training data in which each text ends with a unique letter.
    letters = [chr(0x400 + offset) for offset in range(60)]
    suffixes_df = table(spark, [("aa", letter) for letter in letters], "lang text")
    train_df = suffixes_df.withColumn(
        "text", F.concat(F.repeat(F.lit("kalo "), 40_000), "text")
    )
    bigrams, *_ = language.train_language_profiles(train_df).trees["aa"][1]
    assert {int.from_bytes(letter.encode()) for letter in letters} <= set(
        bigrams.tolist()
    )


def test_outlier_detection_does_not_use_sampling(spark, monkeypatch):
    monkeypatch.delattr(language, "_sample")
    train_df = table(
        spark, [("aa", generate_text(seed, 60)) for seed in range(60)], "lang text"
    )
    docs = train_df.union(table(spark, [("aa", LABELLED_TEXTS[2][1] * 3)], "lang text"))
    filtered_df = language.drop_language_outliers(
        docs.withColumn("lang_pred", F.col("lang")), train_df
    )
    assert rows(filtered_df, "text") == rows(train_df, "text")


def test_prediction_and_outlier_filter_share_one_python_eval_node(spark, capsys):
    # The gibberish is synthetic.
    gibberish = "".join(random.Random(0).choices(string.ascii_letters + " ", k=300))
    texts = [*(generate_text(seed, 60) for seed in range(60)), gibberish, "", None]
    labelled_rows = [(n, text, "aa", None, None) for n, text in enumerate(texts)]
    docs = table(spark, labelled_rows, " ".join(DOCUMENT_COLUMNS))
    filtered_df = corpus_pipeline.identify_language(spark, docs, "")
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert rows(filtered_df) == labelled_rows[:60]


def test_profiles_round_trip_without_pickling_trees(spark):
    profiles = language.train_language_profiles(
        table(spark, LABELLED_TEXTS, "lang text")
    )
    trees = dict(profiles.trees)
    serialized = pickle.dumps(profiles)
    assert len(serialized) < 2000
    np.testing.assert_equal(dict(pickle.loads(serialized).trees), trees)


def test_breaks_ties_alphabetically_and_predicts_undetermined_without_labels(spark):
    docs = table(spark, [(1, "abc")])
    tied_rows = [("b", "abc"), ("a", "abc")]
    for labelled_rows, expected in ((tied_rows, ("a", 0.5)), ([], ("und", 0))):
        profiles = language.train_language_profiles(
            table(spark, labelled_rows, "lang text")
        )
        assert rows(
            language.identify_languages(docs, profiles), "lang_pred", "score"
        ) == [expected]
    assert language.filter_by_confidence(table(spark, []), profiles).collect() == []
