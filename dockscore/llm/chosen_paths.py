"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A set's tokens are the
(position, value) pairs of its MinHash sketch. Each run starts with all sets in one bucket and splits buckets by
sampling ``1 / threshold`` positions on average. Sets that share a sampled token form a child bucket. Two sets at the
threshold therefore collide in one child in expectation, while less similar sets are quickly separated. Small buckets
are compared by brute force.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import comb, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    getbit,
    lit,
    sort_array,
    xxhash64,
)

from dockscore.llm.arrays import (
    combine_hashes,
    label_components,
    mix64,
    explode_lengths,
)
from dockscore.llm.frames import hint_shuffle_hash
from dockscore.llm.shingles import SKETCH_SIZE, sketch_matrix
from dockscore.llm.tasks import map_groups
from dockscore.operators.joins import union_by_name
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import ScratchSpace
from dockscore.sources.workers import ship_library

_LEVELS_PER_SHUFFLE = 4
_TYPICAL_DEPTH = 2 * _LEVELS_PER_SHUFFLE
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})


@dataclass(frozen=True)
class ChosenPaths:
    """Similarity search that links a pair at ``threshold`` with probability ``recall``, higher if more similar."""

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.3 <= self.threshold <= 1
            and 0 < self.recall <= 0.999
            and self.bucket_limit > 0
        ):
            raise ValueError(
                "expected a threshold from 0.3 to 1, a recall up to 0.999 and a positive bucket_limit"
            )

    @property
    def cutoff(self) -> int:
        """Minimum matching sketch positions for a candidate: four standard deviations below the mean at threshold."""
        expected = SKETCH_SIZE * self.threshold
        return int(expected - 4 * sqrt(expected * (1 - self.threshold))) - 1

    def recall_of(self, depths: Iterable[int]) -> float:
        """Return the recall at the threshold for runs of these depths, assuming a pair must collide at full depth."""
        match_counts = np.arange(self.cutoff, SKETCH_SIZE + 1)
        binomial_coeffs = np.array([comb(SKETCH_SIZE, k) for k in match_counts], float)
        pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_SIZE - match_counts)
        )
        min_samples, extra_sample_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.ones(len(match_counts))
        for depth in depths:
            run_miss_prob = 0.0
            for _ in range(depth):
                path_miss_prob = 1 - match_counts / SKETCH_SIZE * (1 - run_miss_prob)
                run_miss_prob = path_miss_prob**min_samples * (
                    1 - extra_sample_prob + extra_sample_prob * path_miss_prob
                )
            miss_prob *= run_miss_prob
        return float(pmf @ (1 - miss_prob))

    def candidate_links(self, sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return links (``node``, ``other``) connecting every candidate pair, given rows of ``node`` and ``sketch``.

        Runs are batched to share shuffles, and are added until their actual depths achieve the target recall.
        A bucket of n sets yields fewer than n links.
        """
        depths: list[int] = []
        buckets, links = [], []
        while self.recall_of(depths) < self.recall:
            num_runs, estimated_depth = 1, max(depths, default=_TYPICAL_DEPTH)
            while self.recall_of(depths + num_runs * [estimated_depth]) < self.recall:
                num_runs += 1
            roots = array(
                *[
                    xxhash64(lit(self.seed), lit(len(depths) + run))
                    for run in range(num_runs)
                ]
            )
            pending = sketches.select("node", "sketch", roots.alias("paths"))
            depth = 0
            while pending is not None:
                small_buckets, similar_links, pending = self._split(
                    pending, sketches, scratch
                )
                buckets.append(small_buckets)
                links.append(similar_links)
                depth += _LEVELS_PER_SHUFFLE
            depths += num_runs * [depth]
        distinct = (
            union_by_name(*buckets)
            .distinct()
            .select(xxhash64("nodes").alias("bucket"), explode("nodes"))
        )
        members = hint_shuffle_hash(distinct.toDF("bucket", "node")).join(
            sketches, "node"
        )
        return union_by_name(
            map_groups(members, ["bucket"], self._brute_force, _LINK_SCHEMA), *links
        )

    def _split(
        self, sets: DataFrame, sketches: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Split a few levels deeper. Return small buckets, links in large similar buckets, and pending sets or None.

        Splitting would never shrink a large bucket with high average similarity, so all its sets become candidates.
        """
        ship_library(sets.sparkSession)
        temp_scratch = ScratchSpace(sets.sparkSession)
        members = temp_scratch.keep(
            sets.mapInArrow(self._extend_paths, "path long, node long")
        )
        sizes = (
            members.groupBy("path")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        collisions = scratch.keep(
            salted_lookup(
                members, temp_scratch.keep(sizes), ["path"], "size", col("node")
            )
        )
        temp_scratch.release()
        is_small = col("size") <= self.bucket_limit
        small = (
            collisions.filter(is_small)
            .groupBy("path")
            .agg(sort_array(collect_list("node")).alias("nodes"))
        )

        large = collisions.filter(~is_small).drop("size")
        stats = scratch.keep(
            self._profiles(hint_shuffle_hash(large).join(sketches, "node"))
        )
        with_stats = salted_lookup(large, stats, ["path"], "size", col("node"))
        to_split = (
            with_stats.filter(~col("alike"))
            .groupBy("node")
            .agg(collect_list("path").alias("paths"))
        )
        pending = (
            None
            if stats.filter(~col("alike")).isEmpty()
            else hint_shuffle_hash(to_split).join(sketches, "node")
        )
        return (
            small.select("nodes"),
            with_stats.filter("alike").select("node", "other"),
            pending,
        )

    def _profiles(self, members: DataFrame) -> DataFrame:
        """Flag buckets with high average similarity as ``alike``, using one bit from each of 64 sketch positions.

        If a fraction p of the sets have a bit set, (2p - 1) squared is their chance-corrected pairwise agreement.
        """
        bits = members.select(
            "path", "node", arrow_udf(_pack_low_bits, "long")("sketch").alias("bits")
        )
        bit_counts = array(*[F.sum(getbit("bits", lit(bit))) for bit in range(64)])
        buckets = (
            bits.groupBy("path")
            .agg(F.count("*"), F.min("node"), bit_counts)
            .toDF("path", "size", "other", "set")
        )
        agreement = aggregate(
            "set", lit(0.0), lambda acc, count: acc + (2 * count / col("size") - 1) ** 2
        )
        return buckets.select(
            "path",
            "size",
            "other",
            (agreement / 64 >= self.cutoff / SKETCH_SIZE).alias("alike"),
        )

    def _extend_paths(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        min_samples, extra_sample_prob = divmod(1 / self.threshold, 1)
        for batch in batches:
            tokens = sketch_matrix(batch["sketch"].to_pylist())
            row_indices = batch["paths"].value_parent_indices().to_numpy()
            paths = batch["paths"].flatten().to_numpy()
            for _ in range(_LEVELS_PER_SHUFFLE):
                parent, sample = explode_lengths(
                    int(min_samples) + (mix64(paths) / 2.0**64 < extra_sample_prob)
                )
                row_indices = row_indices[parent]
                sample_hashes = combine_hashes([paths[parent], sample])
                paths = combine_hashes(
                    [sample_hashes, tokens[row_indices, sample_hashes % SKETCH_SIZE]]
                )
            yield pa.record_batch(
                {
                    "path": paths.view(np.int64),
                    "node": batch["node"].to_numpy()[row_indices],
                }
            )

    def _brute_force(
        self, bucket: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(bucket["node"])
        nodes = bucket["node"][order]
        tokens = sketch_matrix(bucket["sketch"][order])
        match_counts = (tokens[:, None] == tokens).sum(axis=2, dtype=np.uint8)
        component_ids = nodes[
            label_components(len(nodes), *np.nonzero(match_counts >= self.cutoff))
        ]
        return nodes[nodes != component_ids], component_ids[nodes != component_ids]


def _pack_low_bits(sketches: pa.Array) -> pa.Array:
    return pa.array(
        np.packbits(sketch_matrix(sketches.to_pylist())[:, :64] & 1).view(np.int64)
    )
