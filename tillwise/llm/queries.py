"""Queries that run the operators on a data directory and return easily comparable results.

Each query takes a directory with ``documents.parquet`` (``doc_id, text, lang, source, n_chars``)
and, where needed, ``benchmark.parquet`` (``item_id, text``) or ``pages.parquet``
(``page_id, url, html``). Large outputs, such as token ids, are reduced to counts and digests.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    decontamination,
    extraction,
    fingerprints,
    jaccard,
    language,
    language_model,
    packing,
    privacy,
    repeats,
    token_store,
)
from tillwise.llm.corpus import read_table, text_or_empty
from tillwise.llm.tokens import Vocabulary
from tillwise.session import register_pickle_by_value
from tillwise.storage import resolve_output_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2

_HELD_OUT_FOLD = 2


def is_held_out(num_folds: int) -> Column:
    """Check whether a document is in the held-out fold of a ``num_folds``-way split."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(_HELD_OUT_FOLD)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece with its position in a sequence and a checksum of its ids."""
    vocabulary = Vocabulary.load(PACKING_TOKENIZER, PACKING_END_ID, tokenizer_dir)
    pieces = packing.split_documents(docs, vocabulary)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on three quarters of the documents, and predict for all of them."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.train_language_profiles(docs.filter(~is_held_out(4)))
    predictions = language.identify_languages(docs, profiles)
    return predictions.select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def edit_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that are within a small edit distance of each other."""
    return fingerprints.edit_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to an ORC token store, then read it back and summarise each one."""

    def compute_checksums(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<u4")
        offsets = token_lists.offsets.to_numpy()
        return pa.array(
            [zlib.crc32(tokens) for tokens in np.split(ids, offsets)[1:-1]], pa.int64()
        )

    path = resolve_output_folder(spark, output_dir)
    vocabulary = Vocabulary.load(STORE_TOKENIZER, STORE_END_ID, tokenizer_dir)
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, vocabulary)
    register_pickle_by_value()
    return token_store.read_tokens(spark, path).select(
        "doc_id",
        "start",
        "n_tokens",
        F.arrow_udf(compute_checksums, "long")("ids").alias("ids_crc32"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.fit_block_classifier(pages)
    )
    num_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", num_chars.alias("n_chars"))


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on six sevenths of the documents, and score them all with it."""
    docs = read_table(spark, data_dir, "documents")
    path = resolve_output_folder(spark, output_dir)
    language_model.train_model(docs.filter(~is_held_out(7)), path)
    scores = language_model.score_documents(docs, path)
    return scores.select(
        "doc_id", is_held_out(7).alias("held_out"), *scores.columns[1:]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII and disclosing terms as ``kind:start:end`` spans."""

    def format_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            matching_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    annotated = privacy.find_personal_data(read_table(spark, data_dir, "documents"))
    pattern_spans = F.concat(*map(format_spans, privacy.PII_DETECTORS))
    return annotated.select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in privacy.PII_DETECTORS
        ),
        F.sha2(F.array_join(pattern_spans, ","), 256).alias("base_sha256"),
        F.array_join(
            F.concat(pattern_spans, format_spans(privacy.TERM_KIND)), ","
        ).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with three-word shingle Jaccard similarity >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.jaccard_components(
        docs, jaccard.SimilarityConfig(shingle_words=3, percent=90)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
