"""Store a tokenized corpus as ORC files sorted by ascending ``doc_id``.

ORC stores token ids with integer run-length encoding in stripes, which tasks read independently.
The row index holds min/max ``doc_id`` statistics and a Bloom filter for each row group of
``rows_per_index`` documents, so lookups skip files, stripes and row groups that cannot match::

    PATH/shards/part-*.orc    doc_id, shard, shard_start, n_tokens, ids
    PATH/index/part-*.orc     one row per shard: its token offset in the corpus, and its totals

The index is written last, so a store without one is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.corpus import require_positive
from tillwise.llm.tokens import Vocabulary, encode_documents
from tillwise.session import get_max_parallelism

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX = 1000
BLOOM_FALSE_POSITIVES = 0.01
MAX_SHARDS = 1 << 21

_SHARD_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
)
_INDEX_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
    rows_per_index: int = ROWS_PER_INDEX,
) -> None:
    """Tokenize every row and write a new token store. Fails if the store already exists.

    Null ``doc_id`` values sort first. Rows with duplicate ids are all kept, ordered by text hash.
    Null or empty text encodes to just the end token, and empty input produces an empty store.
    Other columns are ignored. ``shards`` defaults to the session's maximum parallelism and must
    not exceed ``MAX_SHARDS``.
    """
    spark = docs.sparkSession
    shards = shards or get_max_parallelism(spark)
    require_positive(
        shards=shards, stripe_bytes=stripe_bytes, rows_per_index=rows_per_index
    )
    if shards > MAX_SHARDS:
        raise ValueError(f"shards must be at most {MAX_SHARDS}")

    # Sort before tokenizing, because the text is smaller than its token ids.
    sorted_docs = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(shards, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    encoded_docs = encode_documents(sorted_docs, vocabulary).select(
        "doc_id",
        F.spark_partition_id().alias("shard"),
        F.col("ids_before").alias("shard_start"),
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
    )
    orc_options = {
        "orc.write.format": "0.12",
        "orc.encoding.strategy": "SPEED",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(rows_per_index, 1000),
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": BLOOM_FALSE_POSITIVES,
    }
    encoded_docs.write.options(**orc_options).orc(f"{path}/shards", compression="zstd")

    by_shard = _read_shards(spark, path).groupBy("shard")
    index = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    index.withColumn("start", start_offset).write.orc(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``doc_id`` range, totals and ``start`` offset of each non-empty shard."""
    return spark.read.schema(_INDEX_SCHEMA).orc(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``start`` is its global token offset.

    Requires no shuffle, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shard_offsets = read_index(spark, path).select("shard", "start")
    return (
        _read_shards(spark, path)
        .join(F.broadcast(shard_offsets), "shard")
        .select(
            "doc_id",
            (F.col("start") + F.col("shard_start")).alias("start"),
            "n_tokens",
            "ids",
        )
    )


def fetch_documents(
    spark: SparkSession, path: str, doc_ids: Iterable[int]
) -> DataFrame:
    """Return the ``read_tokens`` rows for ``doc_ids``, scanning only row groups that may match."""
    return read_tokens(spark, path).filter(F.col("doc_id").isin(list(doc_ids)))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
