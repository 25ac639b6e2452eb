"""Block-based shuffle for small per-token records, avoiding the cost of one Spark row per token.

Each task sorts its records into numbered buckets and emits one row per bucket, called a *block*.
A block stores each field as a compressed array, and Spark shuffles these blocks. With a very
large bucket count, a block would hold only one or two records, so the shuffle then runs in
multiple stages, each splitting the records at most ``FAN_OUT`` ways.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillwise.llm.arrays import run_start_mask
from tillwise.llm.corpus import task_count
from tillwise.session import register_pickle_by_value

FAN_OUT = 1024
RECORDS_PER_BATCH = 1 << 19

# Values at or above this are stored separately so that a few outliers do not widen every value.
_OUTLIER_SENTINEL = (1 << 24) - 1

type Records = Mapping[str, np.ndarray]
type Buckets = Iterator[tuple[int, Records]]


@dataclass(frozen=True)
class BlockShuffle:
    """Shuffles records with 64-bit integer ``fields`` into ``buckets`` buckets."""

    fields: tuple[str, ...]
    buckets: int
    fan_out: int = FAN_OUT

    def send(
        self,
        df: DataFrame,
        map_fn: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, Records]]],
    ) -> DataFrame:
        """Apply ``map_fn`` to each batch and pack its ``(bucket_ids, records)`` into blocks."""

        def map_to_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bucket_ids, records in map_fn(batch):
                    yield self.blocks(bucket_ids, records)

        register_pickle_by_value()
        return df.mapInArrow(map_to_blocks, self.schema)

    @property
    def schema(self) -> str:
        column_defs = ", ".join(f"`{name}` binary" for name in ("bucket", *self.fields))
        return f"route long, records long, {column_defs}"

    def blocks(
        self, bucket_ids: np.ndarray, records: Records, stage: int = 0
    ) -> pa.RecordBatch:
        """Pack records into rows matching ``schema``, with one block per route."""
        bucket_ids = bucket_ids.astype(np.int64)
        routes = bucket_ids // self._strides()[stage]
        order = np.argsort((routes % self.fan_out).astype(np.uint16), kind="stable")
        routes = routes[order]
        starts = np.flatnonzero(run_start_mask(routes))
        compressor = zstandard.ZstdCompressor(level=1)
        columns = {
            "route": routes[starts],
            "records": np.diff(starts, append=len(routes)),
        }
        for name, values in {
            "bucket": bucket_ids,
            **{f: records[f] for f in self.fields},
        }.items():
            parts = np.split(values[order].astype(np.uint64), starts)[1:]
            columns[name] = pa.array(
                [_pack(part, compressor) for part in parts], pa.binary()
            )
        return pa.record_batch(columns)

    def receive(
        self,
        blocks_df: DataFrame,
        reduce_fn: Callable[[Buckets], Iterator[pa.RecordBatch]],
        schema: str,
        whole: bool = True,
    ) -> DataFrame:
        """Shuffle the blocks and call ``reduce_fn`` on an iterator over each partition's buckets.

        If ``whole`` is true, each bucket is loaded in full, so the sender must avoid skew.
        Otherwise, buckets are read in bounded batches and large ones are split across tasks.
        """
        for stage in range(1, len(self._strides())):
            blocks_df = _rebalance_by_route(blocks_df).mapInArrow(
                partial(self._relay, stage), self.schema
            )
        if whole:
            num_partitions = task_count(blocks_df.sparkSession, self.buckets)
            partition_id = (blocks_df["route"] % num_partitions).cast("int")
            blocks_df = blocks_df.repartitionById(
                num_partitions, partition_id
            ).sortWithinPartitions("route")
            return blocks_df.mapInArrow(
                lambda batches: reduce_fn(_unpack_by_route(batches, self.fields, None)),
                schema,
            )
        return _rebalance_by_route(blocks_df).mapInArrow(
            lambda batches: reduce_fn(
                _unpack_by_route(batches, self.fields, RECORDS_PER_BATCH)
            ),
            schema,
        )

    def _strides(self) -> list[int]:
        """Return the number of buckets per route at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(
        self, stage: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, records in _unpack_by_route(
            batches, ("bucket", *self.fields), RECORDS_PER_BATCH
        ):
            yield self.blocks(records["bucket"], records, stage)


def _rebalance_by_route(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.hint("rebalance", "route").sortWithinPartitions("route")


def _unpack_by_route(
    batches: Iterator[pa.RecordBatch], fields: Sequence[str], limit: int | None
) -> Buckets:
    """Unpack sorted blocks one route at a time, in batches of about ``limit`` records if set."""

    def unpack_blocks(blocks: list[dict]) -> tuple[int, Records]:
        return blocks[0]["route"], {
            name: np.concatenate(
                [_unpack(block.pop(name), block["records"]) for block in blocks]
            )
            for name in fields
        }

    buffer, count = [], 0
    for batch in batches:
        for index in range(batch.num_rows):
            (block,) = batch.slice(index, 1).to_pylist()
            if buffer and (
                block["route"] != buffer[0]["route"] or (limit and count >= limit)
            ):
                yield unpack_blocks(buffer)
                buffer, count = [], 0
            buffer.append(block)
            count += block["records"]
    if buffer:
        yield unpack_blocks(buffer)


def _pack(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress integers by byte plane, so that each plane is entropy-coded separately."""
    stream, parts = compressor.compressobj(), []
    for numbers, width in (
        (np.minimum(values, _OUTLIER_SENTINEL), 3),
        (values[values >= _OUTLIER_SENTINEL], 8),
    ):
        for plane in (
            numbers.view(np.uint8).reshape(-1, 8).T[: width if len(numbers) else 0]
        ):
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _unpack(payload: bytes, count: int) -> np.ndarray:
    def decode_planes(planes: np.ndarray) -> np.ndarray:
        value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            value_bytes[:, byte_index] = plane
        return value_bytes.view(np.int64).ravel()

    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(payload), np.uint8
    )
    values = decode_planes(data[: 3 * count].reshape(3, count))
    if len(data) > 3 * count:
        values[values == _OUTLIER_SENTINEL] = decode_planes(
            data[3 * count :].reshape(8, -1)
        )
    return values
