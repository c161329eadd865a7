"""Approximate nearest neighbour search, tuned to a target recall against brute-force ground truth."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from dockscore.llm.dimension_scan import normalize_rows
from dockscore.llm.frames import bounded_sample
from dockscore.llm.vector_index import (
    VectorIndex,
    as_matrix,
    rank_top_k,
    read_blocks,
    select_valid_vectors,
)
from dockscore.sources.scratch import materialize


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    test_queries: int = 500,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Run :meth:`VectorIndex.search` for all queries, adding the tuned ``probes`` count and ``measured_recall``.

    Ground truth is computed by brute force for a uniform sample of at most ``test_queries`` queries. The search then
    probes enough inverted lists to cover a ``recall`` fraction of their true neighbours. ``measured_recall`` is the
    recall achieved on the sample, including losses from early abandonment. A tie with a true neighbour is a hit.
    """
    valid_queries = materialize(select_valid_vectors(queries, key, vector))
    sample = materialize(bounded_sample(valid_queries, "id", test_queries, seed))
    sample_table = sample.toArrow().sort_by("id")
    ids = sample_table["id"].to_numpy()
    vectors = sample_table["vector"].combine_chunks()
    candidates = index.blocks.mapInArrow(
        partial(_brute_force, ids, vectors, k), "query_id long, list long, score double"
    )
    ground_truth = rank_top_k(candidates, k).toArrow()
    query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
    list_ids = ground_truth["list"].to_numpy()
    required_probes = (
        np.argsort(index.layout.value.probe_order(vectors), axis=1)[query_idx, list_ids]
        + 1
        if len(ground_truth)
        else [1]
    )
    probes = int(np.quantile(required_probes, recall, method="higher"))

    results = materialize(
        index.search(valid_queries, k, probes, key="id", vector="vector")
    )
    sample_results = results.join(
        broadcast(sample), col("query_id") == col("id"), "left_semi"
    ).toArrow()
    min_scores = np.full(len(ids), np.inf)
    np.minimum.at(min_scores, query_idx, ground_truth["score"].to_numpy())
    hits = (
        sample_results["score"].to_numpy()
        >= min_scores[np.searchsorted(ids, sample_results["query_id"].to_numpy())]
        - 1e-12
    )
    measured_recall = (
        float(hits.sum() / len(ground_truth)) if len(ground_truth) else 1.0
    )
    return results.withColumns(
        {"probes": lit(probes), "measured_recall": lit(measured_recall)}
    )


def _brute_force(
    ids: np.ndarray, vectors: pa.ListArray, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cosine similarities and list ids of each query's ``k`` nearest neighbours within a partition."""
    top_scores = np.full((len(ids), k), -np.inf)
    list_ids = np.zeros((len(ids), k), np.int64)
    for batch in batches:
        for block in read_blocks(batch):
            scores = (
                normalize_rows(as_matrix(vectors, len(block.columns)))
                @ normalize_rows(block.originals).T
            )
            merged_scores = np.hstack(
                [top_scores, np.where(ids[:, None] == block.ids, -np.inf, scores)]
            )
            top_idx = np.argpartition(-merged_scores, k - 1, axis=1)[:, :k]
            top_scores = np.take_along_axis(merged_scores, top_idx, axis=1)
            list_ids = np.where(
                top_idx < k,
                np.take_along_axis(list_ids, np.minimum(top_idx, k - 1), axis=1),
                block.list,
            )
    query_idx, slot = np.nonzero(np.isfinite(top_scores))
    yield pa.record_batch(
        {
            "query_id": ids[query_idx],
            "list": list_ids[query_idx, slot],
            "score": top_scores[query_idx, slot],
        }
    )
