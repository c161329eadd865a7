"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) with early abandoning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from dockscore.llm.arrays import (
    lengths_to_offsets,
    group_indices_by_value,
    explode_lengths,
)
from dockscore.llm.dimension_scan import (
    TopKNeighbours,
    find_candidate_pairs,
    normalize_rows,
)
from dockscore.llm.frames import bounded_sample, deduplicate_by_key
from dockscore.llm.tasks import map_groups
from dockscore.operators.joins import union_by_name
from dockscore.sources.files import JsonRecordStore
from dockscore.sources.scratch import ScratchSpace, create_scratch_folder
from dockscore.sources.workers import ship_library

_KMEANS_ITERATIONS = 10
_SAMPLE_PER_LIST = 16
_MAX_SAMPLE_VALUES = 1 << 24
_BLOCK_ROWS = 256
_ROWS_PER_BATCH = 1024
_ROUTED_QUERY_SCHEMA = "id long, vector array<double>, shard long, lists array<long>"
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "list"], pa.int64())
    | dict.fromkeys(["ids", "columns", "originals"], pa.large_binary())
)


class IndexLayout(NamedTuple):
    """Index metadata: centroids, the rotation matrix and each inverted list's offset in the vectors ordered by list."""

    centroids: np.ndarray
    rotation: np.ndarray
    starts: np.ndarray
    shard_rows: int

    @property
    def shards(self) -> int:
        return max(1, ceil(self.starts[-1] / self.shard_rows))

    def probe_order(self, vectors: pa.ListArray) -> np.ndarray:
        """Return all list ids for each vector, ordered from nearest to farthest centroid."""
        return np.argsort(
            -normalize_rows(as_matrix(vectors, len(self.rotation))) @ self.centroids.T,
            axis=1,
            kind="stable",
        )


class VectorBlock(NamedTuple):
    """A block of one inverted list, storing rotated unit vectors as ``columns`` and the ``originals`` as rows."""

    list: int
    ids: np.ndarray
    columns: np.ndarray
    originals: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index that stores each valid vector in the inverted list of its nearest centroid.

    Lists are split into blocks, which are packed into shards. A vector is valid if its key is non-null and its
    components are finite, non-null and not all zero. Rows with the same key are deduplicated deterministically.
    Shorter vectors are zero-padded for comparison.
    """

    blocks: DataFrame
    layout: Broadcast[IndexLayout]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        folder: str | None = None,
        *,
        sample_size: int = 50_000,
        shard_bytes: int = 32 << 20,
        seed: int = 0,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> VectorIndex:
        """Build an index of ``df`` in ``folder``, by default a scratch folder kept until the application exits.

        About sqrt(n) centroids are fitted on a uniform sample of at most ``sample_size`` vectors and 16 million
        components. Shards are evenly sized regardless of skew in the lists, so a large list spans several shards.
        """
        spark = df.sparkSession
        scratch = ScratchSpace(df.sparkSession)
        ship_library(spark)
        vectors_df = scratch.keep(select_valid_vectors(df, key, vector))
        num_vectors, width = vectors_df.agg(
            count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()
        sample = bounded_sample(
            vectors_df, "id", min(sample_size, _MAX_SAMPLE_VALUES // width), seed
        ).toArrow()
        points = normalize_rows(as_matrix(sample["vector"].combine_chunks(), width))
        centroids = _fit_centroids(
            points, max(1, min(isqrt(num_vectors), len(points) // _SAMPLE_PER_LIST))
        )
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(width, width))
        ).Q
        broadcast_model = spark.sparkContext.broadcast((centroids, rotation))

        @arrow_udf("long")
        def find_nearest_list(batch: pa.Array) -> pa.Array:
            return pa.array(
                _nearest_centroids(
                    normalize_rows(as_matrix(batch, width)), broadcast_model.value[0]
                )
            )

        assigned_df = scratch.keep(
            vectors_df.withColumn("list", find_nearest_list("vector"))
        )
        list_sizes = dict(assigned_df.groupBy("list").count().collect())
        list_offsets = lengths_to_offsets(
            [list_sizes.get(list_id, 0) for list_id in range(len(centroids))]
        )
        shard_rows = max(
            1,
            min(
                shard_bytes // (12 * width),
                ceil(num_vectors / spark.sparkContext.defaultParallelism),
            ),
        )

        start, stop = (lit(list_offsets)[col("list").cast("int") + i] for i in (0, 1))
        list_position = pmod(xxhash64("id"), stop - start)
        sharded_df = assigned_df.withColumns(
            {
                "shard": floor((start + list_position) / shard_rows),
                "block": floor(list_position / _BLOCK_ROWS),
            }
        )
        folder = folder or create_scratch_folder(spark)
        blocks_df = map_groups(
            sharded_df,
            ["shard", "list", "block"],
            lambda group: _pack_block(group, broadcast_model.value[1]),
            _BLOCK_SCHEMA,
        )
        blocks_df.write.parquet(f"{folder}/blocks")
        layout = IndexLayout(
            centroids.tolist(), rotation.tolist(), list_offsets.tolist(), shard_rows
        )
        JsonRecordStore(spark, folder).create("layout.json", layout._asdict())
        scratch.release()
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        ship_library(spark)
        centroids, rotation, starts, shard_rows = IndexLayout(
            **JsonRecordStore(spark, folder).read("layout.json")
        )
        layout = IndexLayout(
            np.reshape(centroids, (-1, len(rotation))),
            np.array(rotation),
            np.array(starts),
            shard_rows,
        )
        return cls(
            spark.read.parquet(f"{folder}/blocks"), spark.sparkContext.broadcast(layout)
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        probes: int,
        *,
        block_width: int = 16,
        caution: float = 2.1,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return the top ``k`` matches per valid query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Each query scans its ``probes`` nearest lists, or more if they hold too few vectors, and never matches its
        own id. Scores are exact cosine similarities, computed in double precision on the original vectors, with ties
        broken by the smaller id. Queries are shuffled to the shards that hold their lists, so there is no limit on
        the number of queries. A higher ``caution`` prunes fewer candidates.
        """
        if k < 1 or probes < 0:
            raise ValueError("k must be positive, and probes not negative")
        routed_df = select_valid_vectors(queries_df, key, vector).mapInArrow(
            partial(_route_queries, self.layout, k, probes), _ROUTED_QUERY_SCHEMA
        )
        partitioned_df = union_by_name(self.blocks, routed_df).repartitionById(
            self.layout.value.shards, col("shard").cast("int")
        )
        blocks_first_df = partitioned_df.sortWithinPartitions("id", "list", "ids")
        return rank_top_k(
            blocks_first_df.mapInArrow(
                partial(_scan_shard, self.layout, k, block_width, caution),
                _SEARCH_RESULT_SCHEMA,
            ),
            k,
        )


def select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", lambda x: F.abs(x) < float("inf")) & exists(
        "vector", lambda x: x != 0
    )
    return deduplicate_by_key(vectors_df.filter(is_valid), "id", xxhash64("vector"))


def rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Rank the candidates from all tasks and keep the top ``k`` for each query."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), candidates_df.columns[1])
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), *candidates_df.columns[1:]
    ).filter(col("rank") <= k)


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"a query has {lengths.max()} dimensions, but the index has {width}"
        )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def read_blocks(batch: pa.RecordBatch) -> Iterator[VectorBlock]:
    for row in batch.filter(batch["ids"].is_valid()).to_pylist():
        ids = np.frombuffer(row["ids"], np.int64)
        columns = np.frombuffer(row["columns"], np.float32).reshape(-1, len(ids))
        yield VectorBlock(
            row["list"],
            ids,
            columns,
            np.frombuffer(row["originals"]).reshape(len(ids), -1),
        )


def _fit_centroids(points: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first points, which are already in random order."""
    centroids = points[:num_lists]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        centroids = normalize_rows(sums)
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.zeros(len(points), np.int64)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        nearest[start : start + _ROWS_PER_BATCH] = (
            points[start : start + _ROWS_PER_BATCH] @ centroids.T
        ).argmax(axis=1)
    return nearest


def _pack_block(group: dict[str, np.ndarray], rotation: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(group["id"])
    originals = as_matrix(pa.array(group["vector"][order]), len(rotation))
    columns = (normalize_rows(originals) @ rotation).T.astype(np.float32)
    packed = [
        np.array([values.tobytes()], object)
        for values in (group["id"][order], columns, originals)
    ]
    return [group["shard"][:1], group["list"][:1], *packed]


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _route_queries(
    shared: Broadcast[IndexLayout],
    k: int,
    probes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, with the lists to probe in that shard, nearest first."""
    layout = shared.value
    list_sizes = np.diff(layout.starts)
    first_shards = layout.starts[:-1] // layout.shard_rows
    shard_counts = np.where(
        list_sizes > 0,
        (layout.starts[1:] - 1) // layout.shard_rows - first_shards + 1,
        0,
    )
    for batch in _split_batches(batches) if len(list_sizes) else []:
        query_indices, shards, lists = [], [], []
        for query_index, order in enumerate(layout.probe_order(batch["vector"])):
            probed_lists = order[
                : max(probes, np.searchsorted(np.cumsum(list_sizes[order]), k + 1) + 1)
            ]
            probe_indices, shard_offsets = explode_lengths(shard_counts[probed_lists])
            for shard, indices in group_indices_by_value(
                first_shards[probed_lists[probe_indices]] + shard_offsets
            ):
                query_indices.append(query_index)
                shards.append(shard)
                lists.append(probed_lists[probe_indices[indices]])
        yield batch.take(query_indices).append_column(
            "shard", pa.array(shards)
        ).append_column("lists", pa.array(lists))


def _scan_shard(
    shared: Broadcast[IndexLayout],
    k: int,
    block_width: int,
    caution: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load a shard's blocks into memory and stream its queries against them.

    Each query scans its nearest list first to tighten its pruning threshold.
    """
    layout, blocks = shared.value, []
    for batch in _split_batches(batches):
        blocks += read_blocks(batch)
        queries = batch.filter(batch["id"].is_valid())
        vectors = as_matrix(queries["vector"], len(layout.rotation))
        rotated = (normalize_rows(vectors) @ layout.rotation).astype(np.float32)
        top_k = TopKNeighbours(queries["id"].to_numpy(), vectors, k)
        scan_passes = np.zeros((len(layout.centroids), len(queries)), np.int8)
        query_indices, probe_ranks = explode_lengths(
            queries["lists"].value_lengths().to_numpy()
        )
        scan_passes[queries["lists"].flatten().to_numpy(), query_indices] = np.where(
            probe_ranks == 0, 1, 2
        )
        for scan_pass, block in product((1, 2), blocks):
            if len(
                active_queries := np.flatnonzero(scan_passes[block.list] == scan_pass)
            ):
                pairs = find_candidate_pairs(
                    rotated[active_queries],
                    block.columns,
                    top_k.limits(active_queries),
                    block_width,
                    caution,
                )
                top_k.offer(
                    active_queries[pairs[0]], pairs[1], block.ids, block.originals
                )
        yield pa.record_batch(top_k.found())
