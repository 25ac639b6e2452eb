"""End-to-end tests for the five-stage corpus pipeline. The email address is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    table,
)
from tests.support import rows
from tillwise.llm.corpus import DOCUMENT_COLUMNS
from tillwise.storage import materialize

BENCHMARK_QUESTION = generate_text(50, 20)
INJECTED_DOCS = [
    (20, "1234 5678 !!!"),
    (21, generate_text(21, 200)),
    (22, replace_random_words(generate_text(21, 200), 1, 2)),
    (23, f"{generate_text(23, 50)} {BENCHMARK_QUESTION}"),
    (24, f"{generate_text(24, 50)} kim@example.org"),
]


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_dataset(docs: list[tuple]) -> str:
        labelled_rows = [
            (*doc, "aa" if index % 3 else None, None) for index, doc in enumerate(docs)
        ]
        docs_df = table(spark, labelled_rows, "doc_id text lang source")
        docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, [(1, BENCHMARK_QUESTION)], "item_id text").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_dataset


def test_each_stage_drops_or_masks_only_expected_rows(spark, folder_with):
    input_docs = make_edge_case_docs() + INJECTED_DOCS
    sf_dir, remaining = folder_with(input_docs), dict(enumerate(input_docs))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    dropped = {"language_id": (0, 1, 2, 10, 14), "near_duplicates": (4, 5, 8, 16)}
    dropped |= {"decontamination": (17,), "pii": ()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        remaining = {
            index: doc for index, doc in remaining.items() if index not in dropped[name]
        }
        if name == "pii":
            # The word before the email address is unique to this document, so it is masked too.
            remaining[18] = (
                24,
                f"{generate_text(24, 50).removesuffix('ostpelverdra')}ost* [EMAIL]",
            )
        assert docs.columns == list(DOCUMENT_COLUMNS)
        expected = sort_rows(
            (doc_id, text, len(text)) for doc_id, text in remaining.values()
        )
        assert rows(docs, "doc_id", "text", "n_chars") == expected, name
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(docs, "doc_id")


def test_empty_input_returns_empty_packing_plan(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with([])).collect() == []
