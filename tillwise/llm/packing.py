"""Best-fit packing of documents into training sequences, planned from a histogram of lengths.

Best-fit-decreasing only needs the number of pieces of each length, not the pieces themselves
(Krell et al., 2021; Ding et al., 2024). Spark computes the histogram, the driver builds a plan from
it, and each piece is assigned a slot by its rank among pieces of the same length.
The plan's size depends only on the sequence length, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import require_positive
from tillwise.llm.tokens import ID_BYTES, Vocabulary, encode_documents
from tillwise.operators.ordering import running_totals
from tillwise.session import get_max_parallelism
from tillwise.storage import materialize

SEQUENCE_TOKENS = 2048


class SlotRange(NamedTuple):
    """Slots for pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences each receive ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents into ``doc_id, piece, start, length, ids`` rows, with ids as 32-bit binary.

    Only documents longer than ``capacity`` are split, with the remainder in the first piece. A null
    or empty text yields one piece holding the end token. Rows with null or duplicate ids are kept.
    """
    require_positive(capacity=capacity)
    n_tokens = F.octet_length("ids").cast("long") / ID_BYTES
    piece = F.col("piece")
    last_piece = (F.ceil(n_tokens / capacity) - 1).cast("int")
    end = n_tokens.cast("long") - (last_piece - piece).cast("long") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    first_byte = start * ID_BYTES + 1
    byte_count = (end - start) * ID_BYTES
    return (
        encode_documents(docs, vocabulary, as_bytes=True)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", first_byte.cast("int"), byte_count.cast("int")).alias(
                "ids"
            ),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Run best-fit-decreasing on a histogram, with the same result as placing pieces one by one.

    Sequences with the same layout form one run ``(free space, first sequence, run size)``, which is
    filled in a single step. Each length splits at most two runs, so there are fewer than
    ``3 * capacity`` runs, each with at most ``sqrt(2 * capacity)`` distinct lengths.
    """
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, first_seq, run_size = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free_space // length, count - n_placed)
            n_seqs = min(run_size, (count - n_placed) // per_seq)
            yield SlotRange(
                length,
                n_placed,
                n_placed + n_seqs * per_seq,
                per_seq,
                first_seq,
                capacity - free_space,
            )
            n_placed += n_seqs * per_seq
            insort(runs, (free_space - per_seq * length, first_seq, n_seqs))
            if n_seqs < run_size:
                insort(runs, (free_space, first_seq + n_seqs, run_size - n_seqs))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` based on each row's ``length``.

    Every row gets its own slot, including exact duplicates. Rows of equal length are ranked by a
    content hash. Sequence ids and offsets are contiguous from 0. Empty input produces empty output.
    Raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    row = F.struct("*")
    hashed_pieces = materialize(
        pieces.select(
            length.alias("length"), F.xxhash64(row).alias("draw"), row.alias("row")
        )
    )
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(hashed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = pa.Table.from_pylist(
        [slots._asdict() for slots in plan_slots(histogram, capacity)],
        pa.schema(dict.fromkeys(SlotRange._fields, pa.int64())),
    )

    # Rank in one hash bucket per task to avoid skew on common lengths, especially ``capacity``.
    bucket = F.pmod("draw", F.lit(get_max_parallelism(spark)))
    ranked = running_totals(
        hashed_pieces, ["length"], ["draw", "row"], {"rank": F.lit(1)}, bucket
    )
    rank = F.col("rank") - 1
    slot_idx = rank - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_idx, F.col("per_sequence")
    )
    return (
        ranked.join(F.broadcast(spark.createDataFrame(plan)), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(
            "row.*",
            sequence_id.alias("sequence_id"),
            (F.col("first_offset") + slot_idx % F.col("per_sequence") * length).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``.

    A trainer needs the ordered lengths to mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
