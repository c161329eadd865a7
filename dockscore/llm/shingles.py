"""Compute word shingle sets and MinHash sketches for texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from dockscore.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    mix64,
    run_bounds,
    explode_lengths,
)
from dockscore.llm.words import TokenizedTexts

SKETCH_SIZE = 128
SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "shingles": pa.int64(), "sketch": pa.binary()}
)


def shingle_sets(texts: list[bytes], width: int) -> pa.Array:
    """Return each text's sorted, distinct 64-bit shingle hashes, serialized as bytes."""
    shingles, offsets = _hash_shingles(texts, width)
    sorted_hashes = (np.sort(shingles[start:stop]) for start, stop in pairwise(offsets))
    return pa.array(
        [hashes[run_bounds(hashes)[:-1]].tobytes() for hashes in sorted_hashes],
        pa.binary(),
    )


def sketch_texts(texts: list[bytes], width: int, seed: int) -> pa.Array:
    """Return each text's digest for exact deduplication, shingle count and MinHash sketch (16 bits per hash).

    The fraction of positions at which two sketches match approximates the Jaccard similarity of their shingle sets.
    """
    shingles, offsets = _hash_shingles(texts, width)
    shingle_counts = np.diff(offsets)
    hashes = mix64(shingles + np.uint64(seed)).astype(np.uint32)
    starts = offsets[:-1][shingle_counts > 0]
    sketches = np.zeros((len(texts), SKETCH_SIZE), np.uint16)
    for i, multiplier in enumerate(mix64(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1):
        sketches[shingle_counts > 0, i] = np.minimum.reduceat(
            hashes * multiplier, starts
        )
    digests = [
        xxh3_128_digest(shingles[start:stop].tobytes())
        for start, stop in pairwise(offsets)
    ]
    return pa.StructArray.from_arrays(
        [digests, shingle_counts, [sketch.tobytes() for sketch in sketches]],
        fields=SKETCH_TYPE,
    )


def sketch_matrix(sketches: list[bytes] | np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, SKETCH_SIZE)


def _hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and per-text offsets. A non-empty text under ``width`` words has one shingle."""
    words = TokenizedTexts(texts)
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_indices, positions = explode_lengths(shingle_counts)
    starts = words.bounds[text_indices] + positions
    word_counts = words.counts[text_indices]
    hashes = np.concatenate([words.hashes(), np.zeros(width, np.uint64)])
    return combine_hashes(
        hashes[starts + i] * (i < word_counts) for i in range(width)
    ), lengths_to_offsets(shingle_counts)
