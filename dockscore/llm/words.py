"""Vectorized word tokenization of UTF-8 texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from dockscore.llm.arrays import lengths_to_offsets, combine_hashes, explode_lengths

# Lookup tables marking which bytes are word characters. Non-ASCII bytes always are.
NON_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts tokenized into words, with ASCII letters lowercased.

    ``data`` holds the concatenated texts, each surrounded by newlines. Word ``i`` is ``data[starts[i]:ends[i]]``.
    Text ``t`` starts at ``text_starts[t]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NON_BLANK):
        joined = b"\n".join([b"", *texts, b"\n" * 8]).lower()
        is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes, by summing 8-byte chunk hashes."""
        ends = (
            np.minimum(self.ends, self.starts + stem_bytes) if stem_bytes else self.ends
        )
        chunk_counts = (ends - self.starts + 7) // 8
        word_indices, chunk_indices = explode_lengths(chunk_counts)
        chunk_starts = self.starts[word_indices] + 8 * chunk_indices
        remaining_bytes = ends[word_indices] - chunk_starts
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = (
            uint64_windows[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return np.add.reduceat(
            combine_hashes([values, remaining_bytes]),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def character_spans(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word index ranges to zero-based start and end character offsets within each text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.array(
            [
                self.text_starts[self.text_of(start_indices)],
                self.starts[start_indices],
                self.ends[stop_indices - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start
