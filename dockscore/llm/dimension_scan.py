"""Scan vectors in blocks of dimensions, pruning distant candidates early.

The pruning test is from Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations" (2023). After a random rotation, the first d of D dimensions account for about
d/D of any squared distance, and rarely exceed that by more than a factor of (1 + epsilon / sqrt(d))^2.
"""

from __future__ import annotations

import numpy as np

_ROUNDING_TOLERANCE = 1e-5
_VALUES_PER_BATCH = 1 << 20
_DENSITY_THRESHOLD = 1 / 32


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    thresholds: np.ndarray,
    block_width: int,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-candidate pairs whose squared distance may be within the query's threshold.

    ``queries`` has one rotated vector per row and ``candidates`` has one per column, so each block of dimensions is
    contiguous across candidates. While many pairs remain, a matrix multiplication is the cheapest way to accumulate
    a block's distances; after that, distances are computed only for the remaining pairs.
    """
    num_dims, num_candidates = candidates.shape
    query_idx, candidate_idx = np.indices(
        (len(queries), num_candidates), np.int32
    ).reshape(2, -1)
    partial_distances = np.zeros(len(query_idx), np.float32)
    for start in range(0, num_dims, block_width):
        stop = min(start + block_width, num_dims)
        query_block = queries[:, start:stop]
        block = candidates[start:stop]
        if len(query_idx) > _DENSITY_THRESHOLD * len(queries) * num_candidates:
            partial_distances += (
                (query_block**2).sum(axis=1)[:, None]
                + (block**2).sum(axis=0)
                - 2 * query_block @ block
            )[query_idx, candidate_idx]
        else:
            partial_distances += (
                (query_block[query_idx] - block.T[candidate_idx]) ** 2
            ).sum(axis=1)
        max_fraction = min(1.0, stop / num_dims * (1 + epsilon / np.sqrt(stop)) ** 2)
        remaining = np.flatnonzero(
            partial_distances
            <= (thresholds * max_fraction + _ROUNDING_TOLERANCE)[query_idx]
        )
        query_idx = query_idx[remaining]
        candidate_idx = candidate_idx[remaining]
        partial_distances = partial_distances[remaining]
    return query_idx, candidate_idx


class TopKNeighbours:
    """The running top ``k`` candidates per query, ranked by descending exact cosine similarity, then ascending ID."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._query_ids = ids
        self._queries = _rescale_rows(vectors)
        self._scores = np.full((len(ids), k), -np.inf)
        self._ids = np.zeros((len(ids), k), np.int64)

    def limits(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the maximum squared distance between unit vectors for a candidate to enter each query's top ``k``."""
        return 2 - 2 * self._scores[query_idx, -1]

    def offer(
        self,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score query-candidate pairs and update the top ``k``, skipping self-matches by ID."""
        vectors, batch_size = (
            _rescale_rows(vectors),
            _VALUES_PER_BATCH // vectors.shape[1] + 1,
        )
        valid_pairs = np.flatnonzero(self._query_ids[query_idx] != ids[candidate_idx])
        for start in range(0, len(valid_pairs), batch_size):
            query_batch = query_idx[valid_pairs[start : start + batch_size]]
            candidate_batch = candidate_idx[valid_pairs[start : start + batch_size]]
            left = self._queries[query_batch]
            right = vectors[candidate_batch]
            norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
                (right * right).sum(axis=1)
            )
            self._keep_best(
                query_batch,
                ids[candidate_batch],
                (left * right).sum(axis=1) / norm_products,
            )

    def found(self) -> dict[str, np.ndarray]:
        query_idx, ranks = np.nonzero(np.isfinite(self._scores))
        ids = self._ids[query_idx, ranks]
        scores = self._scores[query_idx, ranks]
        return {"query_id": self._query_ids[query_idx], "vec_id": ids, "score": scores}

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_idx = np.unique(query_idx)
        k = self._ids.shape[1]
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, k)])
        ids = np.concatenate([ids, self._ids[updated_idx].ravel()])
        scores = np.concatenate([scores, self._scores[updated_idx].ravel()])
        order = np.lexsort([ids, -scores, query_idx])
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self._ids[updated_idx], self._scores[updated_idx] = ids[top_k], scores[top_k]


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to prevent overflow when squaring, without changing cosine similarities."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
