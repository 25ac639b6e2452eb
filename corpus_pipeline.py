"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Nulls, duplicate rows and empty tables are
handled as documented by each operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import decontamination, jaccard, language, privacy, queries
from tillwise.llm.corpus import DOCUMENT_COLUMNS, read_table
from tillwise.storage import materialize, workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no majority language, and per-language outliers.

    Language profiles are trained on the documents' own labels. If there are no labels to train
    on, every document that contains a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    profiles = language.train_language_profiles(docs)
    if not profiles.trees:
        return docs.filter(F.col("text").rlike(language.LETTER))
    identified_df = language.filter_by_confidence(docs, profiles)
    return language.drop_language_outliers(identified_df, docs).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each connected component.

    Documents are connected if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    config = jaccard.SimilarityConfig(shingle_words=5, percent=80)
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), config)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )


def sanitize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the words that could reveal it. No documents are dropped."""
    masked_df = privacy.sanitize(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", sanitize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace() as keep_only:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            keep_only(docs)
    return docs
