"""An Aho-Corasick automaton over word ids, stored in flat arrays using 13 bytes per state."""

from __future__ import annotations

import numpy as np

from dockscore.llm.arrays import distinct, stable_argsort


class AhoCorasickAutomaton:
    """Matches the patterns ``words[start : start + length]``. Word ids start at 1; 0 never occurs in a pattern.

    State 0 is the root. Edge ``n`` encodes the parent and word of state ``n + 1``. States are numbered by depth,
    parent and word, which keeps the edges sorted. ``finals`` holds the final state of each pattern.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._base = int(words.max(initial=0)) + 1
        self._depth = int(lengths.max(initial=0))
        edges = np.zeros(lengths.sum(), np.int64)
        failure_links = np.zeros(lengths.sum() + 1, np.uint32)
        self._edges = edges[:0]
        self._fallbacks = failure_links[:1]
        self.finals = np.zeros(len(starts), np.int64)
        self._last_of_depth = [0]
        for depth in range(self._depth):
            is_active = lengths > depth
            offset = self._last_of_depth[-1]
            edge_keys = (
                self.finals[is_active] * self._base + words[starts[is_active] + depth]
            )
            first_indices, inverse = distinct(edge_keys)
            last_state = offset + len(first_indices)
            edges[offset:last_state], self.finals[is_active] = (
                edge_keys[first_indices],
                offset + 1 + inverse,
            )
            self._edges = edges[:last_state]
            self._fallbacks = failure_links[: last_state + 1]
            if depth:
                parents, labels = np.divmod(edges[offset:last_state], self._base)
                failure_links[offset + 1 : last_state + 1] = self._step(
                    failure_links[parents], labels
                )
            self._last_of_depth.append(last_state)
        self._is_final = np.zeros(self._last_of_depth[-1] + 1, bool)
        self._is_final[self.finals] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last word's position, the length and the final state of every match, sorted by position."""
        states = self._states(words)
        positions = np.arange(len(states))
        match_chunks = [np.zeros((2, 0), np.int64)]
        while len(positions):
            is_final = self._is_final[states]
            match_chunks.append(np.array([positions[is_final], states[is_final]]))
            states = self._fallbacks[states]
            positions = positions[states > 0]
            states = states[states > 0]
        matches = np.hstack(match_chunks)
        positions, states = matches[:, stable_argsort(matches[0])]
        return positions, np.searchsorted(self._last_of_depth, states), states

    def _states(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state depends only on the last few words, so the scan is vectorized across overlapping windows.
        """
        if not self._depth:
            return np.zeros(len(words), np.int64)
        overlap, stride = self._depth - 1, 8 * self._depth
        padded = np.pad(words, (overlap, stride))
        windows = np.lib.stride_tricks.sliding_window_view(padded, overlap + stride)[
            ::stride
        ]
        states = [np.zeros(len(windows), np.int64)]
        for column in windows.T:
            states.append(self._step(states[-1], column))
        return np.stack(states[1 + overlap :], axis=1).ravel()[: len(words)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links to the longest suffix with a matching edge."""
        next_states = np.zeros(len(states), np.int64)
        pending = np.flatnonzero(words)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * self._base + words[pending]
            first_indices, inverse = distinct(edge_keys)
            edge_indices = np.searchsorted(self._edges, edge_keys[first_indices])[
                inverse
            ]
            has_edge = self._edges.take(edge_indices, mode="clip") == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge] + 1
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self._fallbacks[states[needs_fallback]]
        return next_states
