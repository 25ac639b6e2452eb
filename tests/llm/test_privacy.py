"""Test PII spans against Python's ``re``, and disclosure risk against brute-force pair counts.

All names, addresses and numbers here are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

from tests.llm.corpora import read_fixture_rows, sort_rows, make_edge_case_docs, table
from tests.support import get_fixture_dir, rows
from tillwise.llm import privacy, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    if kind == "card":
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def reference_redact(text: str | None) -> str | None:
    parts, cursor = [], 0
    for start, end, kind in sorted(
        (start, end, kind) for kind, start, end in reference_pii_spans(text)
    ):
        parts = [*parts, text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def test_spans_and_redaction_match_reference_on_edge_case_and_random_texts(spark):
    fragments = [
        *"@.-+ (é😀a1",
        "b@c.de",
        "1.2.3.4",
        "0255.",
        "256",
        "4111 1111-1111 1111",
        "+1 555 01234",
    ]
    rng = random.Random(3)
    random_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    docs = [
        *make_edge_case_docs(),
        *enumerate([*random_texts, random_texts[0], "é x@y.zz," * 700], 10),
    ]
    sanitized_df = privacy.sanitize(table(spark, docs), min_texts=1000)
    actual = [
        (
            doc_id,
            text,
            sorted((span.kind, span.start, span.end) for span in spans),
            digest,
        )
        for doc_id, text, spans, digest in rows(
            sanitized_df, "doc_id", "text", "spans", "digest"
        )
    ]
    assert actual == sort_rows(
        (n, reference_redact(t), sorted(reference_pii_spans(t)), "theirs")
        for n, t in docs
    )


def test_sanitize_handles_long_alphanumeric_runs(spark):
    docs = [(1, "a" * 300_000 + " @"), (2, "1 " * 100_000), (3, "x@y" + ".z" * 50_000)]
    actual = rows(
        privacy.sanitize(table(spark, [*docs, (4, "7" * 300_000 + ".1")])),
        "doc_id",
        "text",
    )
    assert [len(text) for _, text in actual] == [
        300_002,
        200_000,
        len("[EMAIL]"),
        300_002,
    ]


def test_identifying_terms_are_generalised_or_removed_and_clean_texts_are_unchanged(
    spark,
):
    pii_texts = [
        "Zyxwv the harpist wrote: zyxwv@example.org",
        "ask the HARPIST Zyxwv at ZYXWV@example.org",
        "once only: solo@example.org",
        "once only: solo@example.org",
    ]
    clean_texts = [f"the harbour at pier{i}" for i in range(20)]
    actual = rows(
        privacy.sanitize(table(spark, list(enumerate(pii_texts + clean_texts)))),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == [
        "[REMOVED] the har* [REMOVED]: [EMAIL]",
        "[REMOVED] the har* [REMOVED] at [EMAIL]",
        *["[REMOVED] [REMOVED]: [EMAIL]"] * 2,
        *clean_texts,
    ]


def test_redacts_rare_terms_near_entity_unique_to_one_text(spark):
    filler = "the harbour " * 10
    cases = {
        "Zyxwv wrote: zyxwv@example.org": "[REMOVED] wrote: [EMAIL]",
        f"Qoph {filler}quince {filler}10.0.0.1 the harpist Qoph": (
            f"[REMOVED] {filler}quince {filler}[IP] the har* [REMOVED]"
        ),
        f"Vuk {filler}vuk@example.org": f"[REMOVED] {filler}[EMAIL]",
    }
    texts = [*cases, *cases, *(f"the harbour wrote to pier{i}" for i in range(20))]
    actual = rows(
        privacy.sanitize(table(spark, list(enumerate(texts)))), "doc_id", "text"
    )
    assert [text for _, text in actual] == [cases.get(text, text) for text in texts]


def test_flags_only_terms_that_reach_disclosure_threshold(many_tasks):
    rng = random.Random(5)
    vocabulary = [a + b for a, b in product("abcdefgh", repeat=2)]
    corpus = [
        (
            rng.sample(vocabulary, 5),
            [f"10.0.0.{n}" for n in rng.sample(range(9), i % 3)],
        )
        for i in range(90)
    ]
    doc_freq = Counter(item for words, entities in corpus for item in words + entities)
    pair_freq = Counter(
        pair for words, entities in corpus for pair in product(words, entities)
    )

    def discloses(word: str, entity: str) -> bool:
        lift = pair_freq[word, entity] * 90 / (doc_freq[word] * doc_freq[entity])
        return math.log(lift) >= 0.6 * math.log(90 / doc_freq[entity])

    texts = [" ; ".join(words + entities) for words, entities in corpus]
    expected = [
        [w for w in words if any(discloses(w, e) for e in entities)]
        for words, entities in corpus
    ]
    result_df = privacy.find_personal_data(
        table(many_tasks, list(enumerate(texts))), 0.6
    )
    assert any(expected) and expected == [
        [
            text[span.start : span.end]
            for span in spans
            if span.kind == privacy.TERM_KIND
        ]
        for _, text, spans in rows(result_df, "doc_id", "text", "spans")
    ]


def test_sanitize_handles_empty_input(spark):
    assert privacy.sanitize(table(spark, [])).collect() == []


def test_personal_data_spans_match_reference_on_fixture_documents(spark):
    texts = dict(read_fixture_rows("documents", "doc_id", "text", scale="sf0.01"))
    actual = rows(queries.personal_data_spans(spark, get_fixture_dir("sf0.01")))
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, serialized_spans in actual:
        spans = reference_pii_spans(texts[doc_id])
        expected_prefix = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(expected_prefix.encode()).hexdigest()
        assert serialized_spans.startswith(expected_prefix) and bool(
            serialized_spans
        ) == bool(expected_prefix)
