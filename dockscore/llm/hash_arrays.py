"""Sorted hash arrays, written by tasks as one file per shard and memory-mapped for lookups."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dockscore.llm.arrays import distinct, combine_hashes, group_indices_by_value
from dockscore.llm.tasks import new_file

_KEYS_PER_BUCKET = 16
_MAX_OPEN_SHARDS = 4096


class Shard(NamedTuple):
    """Sorted keys, each with a small vector of counts.

    A key's high bits select its bucket, which begins at ``starts[bucket]``, and ``tails`` stores the bits that follow.
    Few distinct count vectors occur, so they are dictionary-encoded: ``codes`` holds each key's column in ``counts``.
    """

    starts: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        if not len(self.tails):
            return np.full(len(keys), -1)
        buckets, tails = _split(keys, len(self.starts) - 1, self.tails.dtype)
        idx = self.starts[buckets].astype(np.int64)
        end = self.starts[buckets + 1]
        for power in reversed(range(int((end - idx).max(initial=0)).bit_length())):
            probe = idx + (1 << power)
            idx = np.where(
                (probe < end) & (self.tails.take(probe, mode="clip") <= tails),
                probe,
                idx,
            )
        return np.where(
            (idx < end) & (self.tails.take(idx, mode="clip") == tails), idx, -1
        )


@dataclass(frozen=True)
class HashArrays:
    """A sharded lookup table stored as ``<folder>/<shard>.arrow``, with ``height`` counts per 64-bit key."""

    folder: str
    height: int
    _open: dict[int, Shard] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def write(
        self,
        shard_id: int,
        keys: np.ndarray,
        counts: np.ndarray,
        tail: type[np.unsignedinteger],
    ) -> None:
        """Store sorted keys and a column of ``counts`` for each; a retried task stores the same again.

        With 64-bit tails a search is exact. With 32-bit ones, a key takes about six bytes in all, and an absent
        key is mistaken for a present one in less than 4 of a billion searches, at any size.
        """
        num_buckets = 2 << (len(keys) // (2 * _KEYS_PER_BUCKET)).bit_length()
        buckets, tails = _split(keys, num_buckets, np.dtype(tail))
        unique_idx, codes = distinct(combine_hashes(counts))
        starts = np.searchsorted(buckets, np.arange(num_buckets + 1)).astype(np.uint32)
        arrays = Shard(
            starts, tails, _narrowed(codes), _narrowed(counts[:, unique_idx].ravel())
        )
        batch = pa.record_batch(
            [pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays],
            Shard._fields,
        )
        with new_file(self.folder, f"{shard_id}.arrow") as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)

    def shard(self, shard_id: int) -> Shard:
        """Memory-map a shard, so only the pages accessed are read. ``folder`` must be a local path."""
        if shard_id not in self._open:
            if len(self._open) >= _MAX_OPEN_SHARDS:
                self._open.popitem()
            with pa.memory_map(f"{self.folder}/{shard_id}.arrow") as source:
                arrays = Shard(
                    *[
                        column.values.to_numpy()
                        for column in pa.ipc.open_file(source).get_batch(0).columns
                    ]
                )
            self._open[shard_id] = arrays._replace(
                counts=arrays.counts.reshape(self.height, -1)
            )
        return self._open[shard_id]

    def find(self, keys: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        """Look up each key in its shard and return one column of counts per key, with zeros for missing keys."""
        unique_idx, inverse_idx = distinct(keys)
        # Keep each key's counts contiguous while copying them, which costs one cache miss instead of several.
        keys = keys[unique_idx]
        counts = np.zeros((len(unique_idx), self.height), np.int64)
        for shard_id, key_idx in group_indices_by_value(shard_ids[unique_idx]):
            shard = self.shard(shard_id)
            positions = shard.positions(keys[key_idx])
            matched_idx = np.flatnonzero(positions >= 0)
            counts[key_idx[matched_idx]] = shard.counts.take(
                shard.codes[positions[matched_idx]], axis=1
            ).T
        return counts.take(inverse_idx, axis=0).T


def _narrowed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _split(
    keys: np.ndarray, num_buckets: int, tail: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bucket_bits = num_buckets.bit_length() - 1
    return (keys >> (64 - bucket_bits)).astype(np.int64), (
        keys << bucket_bits >> (64 - 8 * tail.itemsize)
    ).astype(tail)
