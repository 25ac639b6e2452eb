"""Test that single-hop and multi-hop shuffles route records to their buckets unchanged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import rows
from tillwise.llm.blocks import BlockShuffle


@pytest.mark.parametrize(("fan_out", "whole"), [(1024, True), (3, True), (3, False)])
def test_shuffle_routes_every_record_to_its_bucket(spark, fan_out, whole):
    def assign_buckets(batch):
        ids = batch["id"].to_numpy()
        yield ids % 20, {"number": ids, "wide": ids * -(2**50) + 2**24 - 1}
        yield ids[:0], {"number": ids[:0], "wide": ids[:0]}

    def to_batches(buckets):
        for bucket, records in buckets:
            count = len(records["number"])
            yield pa.record_batch(
                {**records, "bucket": np.full(count, bucket), "of": [count] * count}
            )

    shuffle = BlockShuffle(("number", "wide"), 20, fan_out)
    blocks = shuffle.send(spark.range(1000, numPartitions=3), assign_buckets)
    actual = rows(
        shuffle.receive(
            blocks, to_batches, "number long, wide long, bucket long, of long", whole
        )
    )
    assert [row[:3] for row in actual] == [
        (n, n * -(2**50) + 2**24 - 1, n % 20) for n in range(1000)
    ]
    assert not whole or {row[3] for row in actual} == {50}
