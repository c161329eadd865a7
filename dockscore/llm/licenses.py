"""Detect license texts and notices in documents using the Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from dockscore.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    run_bounds,
    stable_argsort,
)
from dockscore.llm.frames import pack_rows, unpack_rows
from dockscore.llm.license_templates import LicenseTemplate, build_default_templates
from dockscore.llm.tasks import make_text_udf
from dockscore.llm.words import ALPHANUMERIC, TokenizedTexts

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
# Templates with at least this many bigrams span paragraphs and still match passages that include an extra notice.
_LONG_TEMPLATE_BIGRAMS = 100
# Spelling variants mapped to their canonical form.
_CANONICAL_SPELLINGS = {
    b"acknowledgement": b"acknowledgment",
    b"authorised": b"authorized",
    b"https": b"http",
    b"licence": b"license",
    b"licenced": b"licensed",
    b"organisation": b"organization",
    b"sublicence": b"sublicense",
}
# UTF-8 byte patterns for Latin-1 symbols (e.g. the no-break space) and typographic quotes, dashes and symbols.
_LATIN_SIGNS = re.compile(rb"\xc2[\x80-\xbf]")
_TYPOGRAPHIC_SIGNS = re.compile(rb"\xe2[\x80-\xbf]{2}")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    min_dice: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add a ``license_matches`` column, sorted best first, and the ``license`` and ``dice`` of the best match.

    A license rarely fills a whole document, so each sentence, line and paragraph is also scored, as is each run of
    lines made up mostly of template bigrams. Case, punctuation, line breaks and British spellings are normalized.
    Full license texts are detected even without delimiters, and their matches exclude the surrounding text.
    Each match has the ``license`` of the most similar template, a ``dice`` score of at least ``min_dice``, and
    ``start`` and ``end`` character offsets. If passages overlap, the one sharing more bigrams with its template is
    kept. Ties go to the first identifier in code point order for templates, and to the earliest position for matches.

    Null texts and texts with no match get an empty list, and null for ``license`` and ``dice``.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    index = _TemplateIndex(
        build_default_templates() if templates is None else templates, min_dice
    )
    scanned = pack_rows(
        docs,
        matches=make_text_udf(docs.sparkSession, index.scan, _MATCHES_TYPE)(col(text)),
    )
    best_match = get("matches", 0)
    return unpack_rows(
        scanned,
        license=best_match["license"],
        dice=best_match["dice"],
        license_matches=col("matches"),
    )


class _TemplateIndex:
    """A bigram-by-template incidence matrix, with templates sorted by distinct bigram count."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        self._min_dice = min_dice
        sorted_templates = sorted(
            templates, key=lambda template: len(_bigram_set(template.text))
        )
        bigram_sets = [_bigram_set(template.text) for template in sorted_templates]
        self._licenses = [template.license for template in sorted_templates]
        self._names = [
            set(_bigram_set(template.name).tolist()) for template in sorted_templates
        ]
        self._sizes = np.array([len(bigrams) for bigrams in bigram_sets], np.int64)
        self._bigrams = np.unique(
            np.concatenate([np.zeros(1, np.uint64), *bigram_sets])
        )
        self._holds = np.zeros((len(self._bigrams), len(bigram_sets)), bool)
        for template_idx, bigrams in enumerate(bigram_sets):
            self._holds[np.searchsorted(self._bigrams, bigrams), template_idx] = True
        self._first_long = int(np.searchsorted(self._sizes, _LONG_TEMPLATE_BIGRAMS))
        self._in_short = self._holds[:, : self._first_long].any(axis=1)
        bigram_sequences = (
            _tokenize_with_bigrams([template.text.encode()])[1]
            for template in sorted_templates
        )
        self._sequences = [
            np.searchsorted(self._bigrams, bigrams) for bigrams in bigram_sequences
        ]

    def scan(self, texts: list[bytes]) -> pa.Array:
        words, bigrams = _tokenize_with_bigrams(texts)
        prev_pos, bigram_ids = self._look_up(bigrams)
        segmentations = _iter_passage_boundaries(
            words, [self._in_short[bigram_ids], bigram_ids > 0]
        )
        passages = {
            passage
            for bounds in segmentations
            for passage in self._promising(bounds, prev_pos, bigram_ids > 0)
        }

        def match_passage(start: int, stop: int) -> tuple[int, float, int] | None:
            return self._closest(
                bigram_ids[start + np.flatnonzero(prev_pos[start : stop - 1] < start)]
            )

        candidates = []
        covered = np.zeros(len(bigram_ids), bool)
        for start, stop in set(self._long_passages(words, prev_pos, bigram_ids)):
            if match := match_passage(start, stop):
                candidates.append((*match, start, stop))
                covered[start:stop] = True
        for start, stop in passages:
            # Skip wider passages around an already matched long license, as they would suppress adjacent matches.
            if (match := match_passage(start, stop)) and (
                match[2] < self._first_long or not covered[start:stop].any()
            ):
                candidates.append((*match, start, stop))
        return _select_non_overlapping_matches(
            words,
            [
                (overlap, dice, self._licenses[i], *span)
                for overlap, dice, i, *span in candidates
            ],
        )

    def _look_up(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's previous position (-1 if none) and its row index in the matrix (0 if unknown)."""
        order = stable_argsort(bigrams)
        sorted_bigrams = bigrams[order]
        prev_pos = np.full(len(order), -1)
        bigram_ids = np.zeros(len(order), np.int64)
        prev_pos[order[1:]] = np.where(
            sorted_bigrams[1:] == sorted_bigrams[:-1], order[:-1], -1
        )
        vocab_idx = np.searchsorted(self._bigrams, sorted_bigrams, "right") - 1
        bigram_ids[order] = np.where(
            self._bigrams[vocab_idx] == sorted_bigrams, vocab_idx, 0
        )
        return prev_pos, bigram_ids

    def _size_bounds(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range of templates that could reach ``min_dice`` against a set of ``size`` bigrams."""
        ratio = self._min_dice / (2 - self._min_dice) - 1e-9
        return np.searchsorted(self._sizes, size * ratio), np.searchsorted(
            self._sizes, size / ratio, "right"
        )

    def _promising(
        self, bounds: np.ndarray, prev_pos: np.ndarray, in_vocab: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the segments that pass the size filter and would match a template of their in-vocabulary bigrams."""
        is_first = prev_pos < np.repeat(bounds[:-1], np.diff(bounds))
        is_first[bounds[1:] - 1] = False
        size, overlap = (
            np.add.reduceat(mask, bounds[:-1], dtype=np.int32)
            for mask in (is_first, is_first & in_vocab)
        )
        low, high = self._size_bounds(size)
        is_candidate = (low < high) & (
            2 * overlap / np.maximum(size + overlap, 1) >= self._min_dice
        )
        return zip(
            bounds[:-1][is_candidate].tolist(),
            bounds[1:][is_candidate].tolist(),
            strict=True,
        )

    def _long_passages(
        self, words: TokenizedTexts, prev_pos: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield windows of about a long template's length that share enough bigrams with it to reach ``min_dice``."""
        min_overlap = (
            self._sizes[self._first_long :]
            * self._min_dice
            / (2 - self._min_dice)
            * (1 - 1e-9)
        )
        is_first_hit = (bigram_ids > 0) & (
            prev_pos < np.repeat(words.bounds[:-1], words.counts)
        )
        for text_idx in np.flatnonzero(
            np.diff(lengths_to_offsets(is_first_hit)[words.bounds])
            >= min_overlap.min(initial=np.inf)
        ):
            start, end = words.bounds[text_idx : text_idx + 2].tolist()
            text_overlap = self._holds[
                bigram_ids[start:end][is_first_hit[start:end]], self._first_long :
            ].sum(axis=0)
            for long_idx in np.flatnonzero(text_overlap >= min_overlap):
                template_idx = self._first_long + long_idx
                length = len(self._sequences[template_idx])
                local_prev = prev_pos[start:end] - start
                overlap = _count_window_overlap(
                    bigram_ids[start:end],
                    local_prev,
                    self._sequences[template_idx][:-1],
                )
                # Count the template's prefix twice so a window straddling two copies is not mistaken for one copy.
                scores = overlap + _count_window_overlap(
                    bigram_ids[start:end],
                    local_prev,
                    self._sequences[template_idx][: length // 4],
                )
                offsets = np.flatnonzero(overlap >= min_overlap[long_idx])
                for offset in offsets[
                    np.argsort(-scores[offsets], kind="stable")
                ].tolist():
                    if overlap[offset]:
                        # Extend the window past the template's length to allow for inserted words.
                        window_end = min(start + offset + length + length // 10, end)
                        passage = self._trimmed(
                            start + offset,
                            window_end,
                            template_idx,
                            prev_pos,
                            bigram_ids,
                        )
                        overlap[max(offset - length // 2, 0) : passage[1] - start] = 0
                        yield passage

    def _trimmed(
        self,
        start: int,
        stop: int,
        template_idx: int,
        prev_pos: np.ndarray,
        bigram_ids: np.ndarray,
    ) -> tuple[int, int]:
        """Trim trailing, then leading, words that lower the passage's Dice coefficient."""

        def find_best_length(is_first: np.ndarray, in_template: np.ndarray) -> int:
            best_length = (
                np.argmax(
                    np.cumsum(is_first & in_template)
                    / (np.cumsum(is_first) + self._sizes[template_idx])
                )
                + 1
            )
            # A license may start or end with repeated bigrams, which do not change the coefficient, so keep them.
            return int(
                best_length + np.argmin(np.append(in_template[best_length:], False))
            )

        local_prev, in_template = (
            prev_pos[start : stop - 1] - start,
            self._holds[bigram_ids[start : stop - 1], template_idx],
        )
        length = find_best_length(local_prev < 0, in_template)
        local_prev, in_template, stop = (
            local_prev[:length],
            in_template[:length],
            start + length + 1,
        )
        is_last = np.ones(length, bool)
        is_last[local_prev[local_prev >= 0]] = False
        return stop - 1 - find_best_length(is_last[::-1], in_template[::-1]), stop

    def _closest(self, bigram_ids: np.ndarray) -> tuple[int, float, int] | None:
        """Return the best template's shared bigram count, Dice coefficient and index, or None if none matches."""
        low, high = self._size_bounds(len(bigram_ids))
        overlap = self._holds[bigram_ids, low:high].sum(axis=0)
        dice = 2 * overlap / (len(bigram_ids) + self._sizes[low:high])
        passage_bigrams = set(self._bigrams[bigram_ids].tolist())
        candidates = [
            i
            for i in np.flatnonzero(dice >= self._min_dice)
            if self._names[low + i] <= passage_bigrams
        ]
        best = min(
            candidates, key=lambda i: (-dice[i], self._licenses[low + i]), default=None
        )
        return (
            None
            if best is None
            else (int(overlap[best]), float(dice[best]), int(low + best))
        )


def _tokenize_with_bigrams(texts: list[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the normalized words and the hash of the bigram starting at each word (0 for a text's last word)."""
    words = TokenizedTexts(
        [_TYPOGRAPHIC_SIGNS.sub(b" ", _LATIN_SIGNS.sub(b" ", text)) for text in texts],
        ALPHANUMERIC,
    )
    hashes = words.hashes()
    for variant, canonical in (
        TokenizedTexts([b" ".join(pair) for pair in _CANONICAL_SPELLINGS.items()])
        .hashes()
        .reshape(-1, 2)
    ):
        hashes[hashes == variant] = canonical
    bigrams = combine_hashes([hashes, np.roll(hashes, -1)])
    bigrams[words.bounds[1:][words.counts > 0] - 1] = 0
    return words, bigrams


def _bigram_set(text: str) -> np.ndarray:
    return np.unique(_tokenize_with_bigrams([text.encode()])[1][:-1])


def _count_window_overlap(
    bigram_ids: np.ndarray, prev_pos: np.ndarray, pattern: np.ndarray
) -> np.ndarray:
    """Count the distinct bigrams that ``pattern`` shares with an equal-length window starting at each word."""
    positions = np.flatnonzero(np.isin(bigram_ids, pattern))
    size = len(bigram_ids)
    starts = np.maximum(
        np.maximum(prev_pos[positions], positions - len(pattern)) + 1, 0
    )
    return np.cumsum(
        np.bincount(starts, minlength=size + 1)
        - np.bincount(positions + 1, minlength=size + 1)
    )[:-1]


def _iter_passage_boundaries(
    words: TokenizedTexts, vocab_masks: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the word offsets that delimit texts, paragraphs, lines, sentences and runs of license-like lines.

    Each of ``vocab_masks`` flags the bigrams of a set of templates. Long templates contain so many common English
    bigrams that using only their vocabulary would merge a file header with the surrounding lines.
    """
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    line_ids = _count_preceding_marks(words, words.data == ord("\n"))
    line_bounds = run_bounds(line_ids)
    yield run_bounds(text_ids)
    yield run_bounds(text_ids, np.cumsum(np.diff(line_ids, prepend=0) > 1))
    yield line_bounds
    yield run_bounds(
        line_ids
        + _count_preceding_marks(
            words, (words.data[:-1] == ord(".")) & (words.data[1:] == ord(" "))
        )
    )
    for in_vocab in vocab_masks:
        is_license_like = 2 * np.diff(
            lengths_to_offsets(in_vocab | np.roll(in_vocab, 1))[line_bounds]
        ) >= np.diff(line_bounds)
        yield run_bounds(text_ids, np.repeat(is_license_like, np.diff(line_bounds)))


def _count_preceding_marks(
    words: TokenizedTexts, is_delimiter: np.ndarray
) -> np.ndarray:
    next_word_idx = np.searchsorted(words.starts, np.flatnonzero(is_delimiter))
    return np.cumsum(np.bincount(next_word_idx, minlength=len(words.starts) + 1))[:-1]


def _select_non_overlapping_matches(
    words: TokenizedTexts, candidates: list[tuple[int, float, str, int, int]]
) -> pa.Array:
    """Greedily select non-overlapping matches for each text, preferring those with the most shared bigrams."""
    covered = np.zeros(len(words.starts), bool)
    selected = []
    for _, dice, spdx, start, stop in sorted(
        candidates, key=lambda m: (-m[0], -m[1], m[3:])
    ):
        if not covered[start:stop].any():
            covered[start:stop] = True
            selected.append((-dice, start, stop, spdx))
    selected.sort()
    starts, stops = (
        np.array([match[1:3] for match in selected], np.int64).reshape(-1, 2).T
    )
    matches: list[list[tuple]] = [[] for _ in words.counts]
    for match, text_idx, *span in zip(
        selected,
        words.text_of(starts),
        *words.character_spans(starts, stops),
        strict=True,
    ):
        matches[text_idx].append((match[3], -match[0], *span))
    return pa.array(matches, _MATCHES_TYPE)
