"""Aggregate counts by key, sending them through Spark's shuffle in compressed blocks.

Most n-grams in a corpus occur only once, so shuffling one row per n-gram would move several times the corpus size.
Instead, each task pre-aggregates its counts and sends each destination one row that packs many n-grams at a few
bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dockscore.llm.arrays import (
    argsort_with_run_bounds,
    combine_hashes,
    mix64,
    group_indices_by_value,
    run_sums,
    stable_argsort,
)

BLOCK_DDL = "target int, block binary"
_BLOCK_SCHEMA = pa.schema({"target": pa.int32(), "block": pa.binary()})
_MAX_BUFFERED_VALUES = 4_000_000

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class CountShuffle:
    """Shuffles counts to ``shards`` tasks. A table has one column per entry: ``width`` ids followed by the counts.

    Each task sends to at most ``fan_out`` destinations to keep blocks large. With more shards than that, entries are
    shuffled in several hops, each of which narrows the range of target shards and re-aggregates the counts.
    """

    width: int
    shards: int
    fan_out: int = 1024

    def locate(self, ids: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and the shard of each entry.

        Entries are partitioned by their second-to-last id. This co-locates entries that share a prefix or suffix, so
        their output is pre-aggregated before the next shuffle. An odd id marks a hot key that is too frequent for
        one shard, so its entries are partitioned by their own hash key instead.
        """
        keys = combine_hashes(ids)
        partition_keys = (
            np.where(ids[-2] & 1, keys, ids[-2].view(np.uint64))
            if len(ids) > 1
            else keys
        )
        return keys, (mix64(partition_keys) >> 32) * self.shards >> 32

    def send(
        self, tables: Iterable[np.ndarray], hop: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate tables and :meth:`dispatch` the partial sums. Must run inside a Spark task."""
        return self.dispatch(
            map(self._add_up, _batch_tables(tables, _MAX_BUFFERED_VALUES)), hop
        )

    def dispatch(
        self, tables: Iterable[np.ndarray], hop: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Encode tables as :data:`BLOCK_DDL` rows inside a Spark task. Retries send each entry to the same target."""
        stride = self._strides()[hop]
        partition_id = TaskContext.get().partitionId()
        # Make each table contiguous up front, or NumPy would copy it once per destination.
        for table in map(np.ascontiguousarray, tables):
            _, shards = self.locate(table[: self.width])
            order = stable_argsort(table[_delta_encoded_row(self.width)])
            blocks = []
            for shard_group, indices in group_indices_by_value(shards[order] // stride):
                first_shard = shard_group * stride
                target = first_shard + partition_id % min(
                    stride, self.shards - first_shard
                )
                blocks.append(
                    {
                        "target": target,
                        "block": _compress_table(
                            table.take(order[indices], axis=1), self.width
                        ),
                    }
                )
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)

    def receive(
        self,
        blocks_df: DataFrame,
        finalize: Callable[[int, np.ndarray], Batches],
        num_counts: int,
    ) -> DataFrame:
        """Shuffle the blocks and call ``finalize`` on each shard's totals, sorted by key, to produce output blocks."""
        for hop in range(1, len(self._strides())):
            blocks_df = blocks_df.repartitionById(self.shards, "target").mapInArrow(
                partial(self._relay, hop), BLOCK_DDL
            )

        def reduce_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
            for shard, rows in groupby(_rows(batches), lambda row: row[0]):
                totals = np.zeros((self.width + num_counts, 0), np.int64)
                for tables in _batch_tables(
                    (
                        _decompress_table(block, self.width)
                        for _, block in rows
                        if block
                    ),
                    2 * _MAX_BUFFERED_VALUES,
                ):
                    tables.append(totals)
                    totals = self._add_up(tables)
                yield from finalize(shard, totals)

        all_shards_df = blocks_df.sparkSession.range(self.shards).select(
            col("id").cast("int"), lit(b"")
        )
        return (
            blocks_df.union(all_shards_df)
            .repartitionById(self.shards, "target")
            .mapInArrow(reduce_shards, BLOCK_DDL)
        )

    def _relay(self, hop: int, batches: Batches) -> Iterator[pa.RecordBatch]:
        return self.send(
            (_decompress_table(block, self.width) for _, block in _rows(batches)), hop
        )

    def _strides(self) -> list[int]:
        """Return the number of adjacent shards grouped into one destination at each hop."""
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _add_up(self, tables: list[np.ndarray]) -> np.ndarray:
        """Sum counts by key and return the entries in key order. Clears ``tables`` to free memory."""
        table = np.hstack(tables)
        tables.clear()
        order, bounds = argsort_with_run_bounds(combine_hashes(table[: self.width]))
        totals = np.empty((len(table), len(bounds) - 1), np.int64)
        table[: self.width].take(
            order[bounds[:-1]], axis=1, out=totals[: self.width], mode="clip"
        )
        for i in range(self.width, len(table)):
            totals[i] = run_sums(table[i].take(order), bounds)
        return totals


def _rows(batches: Batches) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        yield from zip(
            batch["target"].to_pylist(), batch["block"].to_pylist(), strict=True
        )


def _batch_tables(
    tables: Iterable[np.ndarray], flush_threshold: int
) -> Iterator[list[np.ndarray]]:
    buffer, size = [], 0
    for table in tables:
        buffer.append(table)
        size += table.size
        if size >= flush_threshold:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _delta_encoded_row(num_ids: int) -> int:
    """Return the index of the id row that a block is sorted by, and which is therefore delta-encoded."""
    return max(num_ids - 2, 0)


def _compress_table(table: np.ndarray, num_ids: int) -> bytes:
    """Compress each byte plane separately, since small values leave most planes zero."""
    table[_delta_encoded_row(num_ids), 1:] = np.diff(table[_delta_encoded_row(num_ids)])
    widths = [
        max(1, (int(max_value).bit_length() + 7) // 8)
        for max_value in table.view(np.uint64).max(axis=1)
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * table.shape[1]
    )
    parts = [bytes([len(widths), *widths])]
    for values, width in zip(table, widths, strict=True):
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def _decompress_table(block: bytes, num_ids: int) -> np.ndarray:
    widths = block[1 : block[0] + 1]
    body = block[block[0] + 1 :]
    planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(
        sum(widths), -1
    )
    table = np.zeros((len(widths), planes.shape[1]), np.int64)
    for values, row_planes in zip(
        table, np.split(planes, np.cumsum(list(widths))[:-1]), strict=True
    ):
        for position, plane in enumerate(row_planes):
            values.view(np.uint8)[position::8] = plane
    table[_delta_encoded_row(num_ids)] = np.cumsum(table[_delta_encoded_row(num_ids)])
    return table
