"""Skew-tolerant joins and related helpers for combining DataFrames.

Every input grows with the retail chain, so none is assumed small enough to broadcast. Spark
broadcasts a side when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
shuffles it otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import get_max_parallelism
from tillwise.storage import materialize

ROWS_PER_TILE = 256
KEY_SAMPLE = 0.01

PIECE = "_piece"
PIECES_PER_TASK = 8
# Kept low because each operator that reuses the shuffle buffers its own copy of a task's rows.
GATHERED_ROWS_PER_TASK = 200_000

STREAM_BROADCAST_BYTES = 64 * 1024 * 1024
STREAM_SALTS = 32


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a derived ``lookup`` with one row per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join
    come directly from a shuffle. A table just aggregated by the join key would reuse its
    partitioning and pin the hot key to one task. Repartitioning it keeps the split possible.
    """
    if facts.isStreaming:
        return _stream_lookup_join(facts, lookup, keys, how)
    return facts.join(lookup.repartition(F.xxhash64(*keys)), list(keys), how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run an inner or left join that salts hot keys, regardless of the session's skew settings.

    AQE detects skew by compressed size, and a bestseller's line items compress so well that it is
    often missed. So unless ``lookup`` is small enough for Spark to broadcast, key frequencies are
    estimated from a sample. A hot key gets salts in proportion to its share of the rows, assigned
    by hashing the ``salt_by`` columns. There are at most twice as many hot keys as tasks.
    """
    if facts.isStreaming:
        return _stream_lookup_join(facts, lookup, keys, how)
    if fits_broadcast(lookup):
        return facts.join(lookup, list(keys), how)
    counts = materialize(
        facts.select(*keys).sample(KEY_SAMPLE, seed=0).groupBy(*keys).count()
    )
    row_fraction = F.col("count") / counts.select(F.sum("count")).scalar()
    num_salts = F.ceil(
        row_fraction * 2 * get_max_parallelism(facts.sparkSession)
    ).alias("_salt")
    hot_keys = F.broadcast(
        materialize(counts.select(*keys, num_salts).filter("_salt > 1"))
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    salted = facts.join(hot_keys, list(keys), "left").withColumn(
        "_salt", _salt(salt_by, num_salts)
    )
    replicated = _replicate_per_salt(
        lookup.join(hot_keys, list(keys), "left"), num_salts
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def repartition_skewed(
    rows: DataFrame, keys: Sequence[str], split_by: str, like: DataFrame
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` and ``PIECE``, so grouping by both needs no further shuffle.

    ``PIECE`` is a salt: constant for ordinary keys and hashed from ``split_by`` for hot keys. Key
    frequencies and the partition count are estimated from a sample of ``like``, which has the same
    keys but is cheaper to read. There are at most ``PIECES_PER_TASK`` times as many hot keys as
    partitions.
    """
    counts = materialize(
        like.select(*keys).sample(KEY_SAMPLE, seed=0).groupBy(*keys).count()
    )
    sample_size = counts.agg(F.sum("count")).first()[0] or 1
    min_partitions = math.ceil(sample_size / KEY_SAMPLE / GATHERED_ROWS_PER_TASK)
    num_partitions = max(min_partitions, get_max_parallelism(rows.sparkSession))
    num_salts = F.ceil(F.col("count") / sample_size * PIECES_PER_TASK * num_partitions)
    hot_keys = F.broadcast(
        counts.filter(num_salts > 1).select(*keys, num_salts.alias(PIECE))
    )
    salt = _salt([split_by], F.coalesce(PIECE, F.lit(1)))
    salted = rows.join(hot_keys, list(keys), "left").withColumn(PIECE, salt)
    return salted.repartition(num_partitions, *keys, PIECE)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is derived from input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for Spark to broadcast automatically in a join."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def _stream_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a stream-static join, measuring ``lookup`` here because stateful streams have no AQE.

    A small lookup is broadcast. Otherwise the facts are salted and the lookup replicated per salt.
    """
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= STREAM_BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(keys), how)
    num_salts = F.lit(STREAM_SALTS)
    joined = _add_salt(facts, num_salts).join(
        _replicate_per_salt(lookup, num_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, spreading large keys across tasks.

    AQE detects skew from a task's input size, so it misses row explosion in the output. Each key's
    left rows are salted into tiles of about ``ROWS_PER_TILE`` rows, and its right rows are
    replicated to each of those tiles.
    """
    num_partitions = get_max_parallelism(left.sparkSession)
    tile_keys = [*keys, "_salt"]
    tile_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_TILE).alias("_salt")
    )
    salted = _add_salt(lookup_join(left, tile_counts, keys, "inner"), F.col("_salt"))
    replicated = _replicate_per_salt(
        lookup_join(right, tile_counts, keys, "inner"), F.col("_salt")
    )
    joined = salted.repartition(num_partitions, *tile_keys).join(
        replicated.repartition(num_partitions, *tile_keys), tile_keys
    )
    return joined.drop("_salt")


def _salt(columns: Sequence[str], num_salts: Column) -> Column:
    """Derive a salt from a hash rather than at random, so task retries are deterministic."""
    return F.pmod(F.xxhash64(*columns), num_salts)


def _add_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    return rows.withColumn("_salt", _salt(rows.columns, num_salts))


def _replicate_per_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    return rows.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
