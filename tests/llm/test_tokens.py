"""Test encoding, packing and the token store against whole-text output from ``tokenizers``."""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.corpora import (
    read_fixture_rows,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    table,
)
from tests.support import get_fixture_dir, rows, spark_settings
from tillwise.llm import packing, queries, token_store
from tillwise.llm.tokens import Encoder, Vocabulary

BYTES = queries.PACKING_TOKENIZER
WORDS = queries.STORE_TOKENIZER
EDGE_CASE_STRINGS = [
    *"  \n\t\raBs'téÉßÿ.,!1Σİ中😀́\xa0\x85 \x1c\x7f",
    "<|endoftext|>",
    "word",
]


@cache
def encoders(name: str) -> tuple[Tokenizer, Encoder]:
    definition = Vocabulary.load(name, 0).definition
    return Tokenizer.from_str(definition), Encoder(definition)


def reference_token_ids(text: str | None, name: str) -> list[int]:
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        ids = [*reference_token_ids(text, BYTES), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    serialize_token_ids(ids[start:end]),
                )
            )
    return sort_rows(pieces)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def validate_and_get_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = encoders(name)[1].encode([text.encode() for text in texts])
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(Vocabulary.load(BYTES, 0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "one,two.\nthree"
    modified_definition = json.dumps(definition)
    ids, _ = Encoder(modified_definition).encode([text.encode()])
    assert ids.tolist() == Tokenizer.from_str(modified_definition).encode(text).ids


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_packing_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            slot.first_sequence + n // slot.per_sequence,
            slot.first_offset + n % slot.per_sequence * slot.length,
            slot.length,
        )
        for slot in packing.plan_slots(Counter(lengths), 24)
        for n in range(slot.end_rank - slot.first_rank)
    ]
    assert validate_and_get_loads(placements) == best_fit_loads(lengths, 24)


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(list(packing.plan_slots(histogram, 2048))) < 20_000


def test_packs_edge_case_documents_without_losing_tokens(many_tasks):
    docs = make_edge_case_docs()
    vocabulary = Vocabulary.load(BYTES, 0)
    packed_df = packing.pack_pieces(
        packing.split_documents(table(many_tasks, docs), vocabulary, 100), 100
    )
    expected = reference_pieces(docs, 100)
    actual = rows(packed_df)
    assert [row[:5] for row in actual] == expected
    loads = validate_and_get_loads([(*row[5:], row[3]) for row in actual])
    assert loads == best_fit_loads([piece[3] for piece in expected], 100)
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    assert all(
        sequences[sequence_id].startswith(ids, 4 * offset)
        for *_, ids, sequence_id, offset in actual
    )


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(3, "a", "b", "c")] * 2, "length int, row string, rank string, offset string"
    )
    assert rows(packing.pack_pieces(pieces_df, 6)) == [
        (3, "a", "b", 0, 0),
        (3, "a", "b", 0, 3),
    ]
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces_df, 2)


def test_packed_pieces_match_reference_on_fixture_documents(spark):
    actual = rows(queries.packed_pieces(spark, get_fixture_dir("sf0.001")))
    expected = reference_pieces(read_fixture_rows("documents", "doc_id", "text"), 2048)
    assert [row[:5] for row in actual] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    assert max(validate_and_get_loads([(*row[5:], row[3]) for row in actual])) <= 2048


def test_packing_and_token_store_handle_empty_input(spark, tmp_path):
    empty_df = table(spark, [])
    vocabulary = Vocabulary.load(BYTES, 0)
    assert (
        packing.pack_pieces(packing.split_documents(empty_df, vocabulary)).collect()
        == []
    )
    token_store.write_tokens(empty_df, str(tmp_path), vocabulary)
    assert token_store.read_tokens(spark, str(tmp_path)).collect() == []


def test_token_store_round_trips_edge_case_documents_in_order(spark, tmp_path):
    docs = make_edge_case_docs()
    token_store.write_tokens(
        table(spark, docs), str(tmp_path), Vocabulary.load(WORDS, 2), shards=3
    )
    actual = rows(
        token_store.read_tokens(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    starts, doc_ids, ids = zip(*actual)
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (key, [*reference_token_ids(t, WORDS), 2]) for key, t in docs
    )
    assert list(starts) == list(accumulate(map(len, ids[:-1]), initial=0))
    assert list(doc_ids) == [None] * 3 + sorted(doc_ids[3:])


def test_stored_tokens_match_reference_on_fixture_documents(spark):
    expected, start = [], 0
    for doc_id, text in sorted(read_fixture_rows("documents", "doc_id", "text")):
        ids = [*reference_token_ids(text, WORDS), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids))))
        start += len(ids)
    assert rows(queries.stored_tokens(spark, get_fixture_dir("sf0.001"))) == expected


def test_orc_stripes_are_read_in_parallel_and_pruned_by_indexes(spark, tmp_path):
    docs = [(2 * i, generate_text(i, 20)) for i in range(12_000)]
    path = str(tmp_path)
    token_store.write_tokens(
        table(spark, docs), path, Vocabulary.load(WORDS, 2), 1, 1 << 16
    )
    (shard,) = tmp_path.glob("shards/*.orc")
    orc_file = orc.ORCFile(shard)
    assert orc_file.nstripes > 2 and (
        orc_file.file_version,
        orc_file.row_index_stride,
    ) == ("0.12", 1000)

    def count_returned_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        fetched_df = token_store.fetch_documents(spark, path, [doc_id])
        scan = fetched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(fetched_df.collect()), scan.metrics().apply("numOutputRows").value()

    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        num_returned, num_scanned = count_returned_and_scanned_rows(5000)
        assert num_returned == 1 and 0 < num_scanned <= 1000
        # This id is within a row group's min/max range, so only the Bloom filter can rule it out.
        assert count_returned_and_scanned_rows(5001) == (0, 0)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partition_ids_df = token_store.read_tokens(spark, path).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > 2
