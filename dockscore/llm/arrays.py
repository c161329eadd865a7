"""NumPy helpers for hashes and flattened ragged arrays (many short sequences concatenated)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

_CACHE_CHUNK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    return combine_hashes([values])


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash equal-length arrays element-wise into a single array. The result depends on the order of the arrays."""
    columns = iter(columns)
    hashes = _mix64_in_place(next(columns).astype(np.uint64))
    for column in columns:
        hashes ^= (
            column.view(np.uint64)
            if column.dtype == np.int64
            else column.astype(np.uint64, copy=False)
        )
        _mix64_in_place(hashes)
    return hashes


def _mix64_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function in place, in chunks that fit in the CPU cache."""
    for start in range(0, len(values), _CACHE_CHUNK_SIZE):
        chunk = values[start : start + _CACHE_CHUNK_SIZE]
        chunk += np.uint64(0x9E3779B97F4A7C15)
        chunk ^= chunk >> 30
        chunk *= np.uint64(0xBF58476D1CE4E5B9)
        chunk ^= chunk >> 27
        chunk *= np.uint64(0x94D049BB133111EB)
        chunk ^= chunk >> 31
    return values


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence index and its position within that sequence."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each run. This is faster than ``reduceat`` for many short runs."""
    return np.diff(np.cumsum(values, dtype=np.int64).take(bounds[1:] - 1), prepend=0)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable sort indices of non-negative values, several times faster than NumPy's stable ``argsort``."""
    return _sort_with_indices(values)[0]


def argsort_with_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the :func:`stable_argsort` indices and the :func:`run_bounds` of the sorted values."""
    order, sorted_values = _sort_with_indices(values)
    return order, run_bounds(sorted_values)


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys that pack each value's high bits above its index, then fix the few values left out of order, if any."""
    values, index_bits = values.astype(np.uint64, copy=False), len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 64)
    packed = values >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & (2**index_bits - 1)).view(np.int64)
    sorted_values = values.take(order) if dropped_bits else packed >> index_bits
    if (sorted_values[1:] >= sorted_values[:-1]).all():
        return order, sorted_values
    fixup_order = np.argsort(sorted_values, kind="stable")
    return order[fixup_order], sorted_values[fixup_order]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, sorted by value, and the inverse indices, as in ``np.unique``."""
    order, bounds = argsort_with_run_bounds(values)
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return order[bounds[:-1]], inverse


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices, in sorted order. Values must be small non-negative integers."""
    order, bounds = argsort_with_run_bounds(values)
    for start, stop in pairwise(bounds):
        yield int(values[order[start]]), order[start:stop]


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given edges (``left``, ``right``)."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
