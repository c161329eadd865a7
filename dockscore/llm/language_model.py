"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. All training n-grams are
stored, with no pruning or count quantization. One set of sorted hash arrays holds the vocabulary, and one set per
order holds up to five counts for each n-gram. The first is its frequency or, below the highest order, its number of
distinct preceding words. The other four describe it as a context: the sum of its continuations' counts, and the
number of continuations with a count of 1, 2, and 3 or more.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from math import ceil
from posixpath import basename
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from dockscore.llm.arrays import (
    lengths_to_offsets,
    argsort_with_run_bounds,
    combine_hashes,
    run_sums,
    stable_argsort,
)
from dockscore.llm.frames import with_struct_fields
from dockscore.llm.hash_arrays import HashArrays
from dockscore.llm.tallies import BLOCK_DDL, Batches, CountShuffle
from dockscore.llm.tasks import new_file, make_text_udf, batch_texts
from dockscore.llm.words import TokenizedTexts
from dockscore.sources.files import JsonRecordStore, get_file_system, to_hadoop_path
from dockscore.sources.scratch import create_scratch_folder
from dockscore.sources.workers import qualify_path, ship_library

# Spark config key for the maximum size of a model copied to every executor when it is not in a mounted folder.
COPY_LIMIT_OPTION = "spark.dockscore.maxModelCopyBytes"
_DEFAULT_COPY_LIMIT = 50 << 30
# The start token has an odd ID, like every frequent word. Out-of-vocabulary words have ID 0.
_START_TOKEN_ID = 1
_COUNTS_PER_NGRAM = 5
_ENTRIES_PER_TABLE = 300_000
# Discounts for counts of 1, 2 and 3 or more, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_SCORES_TYPE = pa.struct(
    dict.fromkeys(["n_tokens", "n_known"], pa.int64())
    | dict.fromkeys(["base_score", "score", "perplexity"], pa.float64())
)


@dataclass(frozen=True)
class LanguageModel:
    """A model's array path and summary statistics. ``tokens`` is the token count and ``words`` the vocabulary size."""

    arrays: str
    shards: int
    tokens: int
    words: int
    empty_context: list[int]
    discounts: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        return cls(**JsonRecordStore(spark, folder).read("model.json"))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add each text's log10 probability ``score`` and its ``perplexity``, without a shuffle.

        ``n_tokens`` and ``n_known`` are the total and in-vocabulary token counts. ``base_score`` is the unigram
        log10 probability, with add-0.5 smoothing over the vocabulary and a single unknown token.
        Null and empty texts consist of just the end token.
        """
        counts = _NgramCounts(self.arrays, self.shards, len(self.discounts))
        counts.bring_to_workers(docs.sparkSession, range(counts.order + 1))
        score_udf = make_text_udf(
            docs.sparkSession,
            partial(self._scores, counts),
            _SCORES_TYPE,
            chunk_bytes=3 << 20,
        )
        return with_struct_fields(docs, score_udf(col(text)))

    def _scores(self, counts: _NgramCounts, texts: list[bytes]) -> pa.Array:
        sequence, positions, frequencies, lengths = counts.encode(texts)
        probability = np.full(len(sequence), 1 / (self.words + 1))
        context = self.empty_context
        for order, discounts in enumerate(self.discounts, 1):
            ngram_stats = counts.find(
                order, [np.roll(sequence, lag) for lag in reversed(range(order))]
            )
            count, (total, *continuations) = ngram_stats[0], context
            discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
            backoff_mass = sum(
                discount * num_types
                for discount, num_types in zip(discounts, continuations, strict=True)
            )
            probability = np.where(
                total > 0,
                (discounted_count + backoff_mass * probability) / np.maximum(total, 1),
                probability,
            )
            context = [np.roll(row, 1) for row in ngram_stats[1:]]
        unigram_probability = (frequencies + 0.5) / (
            self.tokens + 0.5 * (self.words + 1)
        )
        num_known, base_score, score = (
            np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for values in (
                np.sign(frequencies),
                np.log10(unigram_probability),
                np.log10(probability[positions]),
            )
        )
        return pa.StructArray.from_arrays(
            [lengths, num_known, base_score, score, 10 ** (-score / lengths)],
            fields=_SCORES_TYPE,
        )


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    shard_bytes: int = 8 << 20,
    fan_out: int = 1024,
    text: str = "text",
) -> LanguageModel:
    """Train a model on all texts and save it under ``folder``, by default an application-scoped scratch folder.

    Words are counted first to assign compact token IDs. The highest-order n-grams are counted next, and each lower
    order is derived from the one above. There is one shard per ``shard_bytes`` of text, and building a shard takes
    roughly 20 times that in task memory. To avoid skew from common words or passages, each task pre-aggregates its
    n-grams before the shuffle, and n-grams around a frequent word are distributed across all shards.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("order must be at least 1 and fan_out at least 2")
    spark = docs.sparkSession
    ship_library(spark)
    folder = qualify_path(spark, folder or create_scratch_folder(spark))
    texts_df = docs.select(col(text).cast("string").cast("binary").alias("text"))
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    counts = _NgramCounts(f"{folder}/arrays-{uuid4().hex}", num_shards, order, fan_out)

    word_blocks_df = texts_df.mapInArrow(counts.send_words, BLOCK_DDL)
    counts.tally(1).receive(
        word_blocks_df, partial(counts.store_words, shard_bytes // 64), 1
    ).collect()
    counts.bring_to_workers(spark, [0])
    ngram_blocks_df = texts_df.mapInArrow(counts.send_grams, BLOCK_DDL)
    for width in range(order, 0, -1):
        ngram_blocks_df = counts.tally(width).receive(
            ngram_blocks_df, partial(counts.store_grams, width), counts.height(width)
        )
    ngram_blocks_df.collect()

    vocab_stats, *ngram_stats = counts.spectra(spark)
    empty_context = [
        ngram_stats[0].total,
        ngram_stats[0].n1,
        ngram_stats[0].n2,
        ngram_stats[0].distinct - ngram_stats[0].n1 - ngram_stats[0].n2,
    ]
    model = LanguageModel(
        counts.folder,
        num_shards,
        vocab_stats.total,
        vocab_stats.distinct,
        empty_context,
        [*map(_estimate_discounts, ngram_stats)],
    )
    JsonRecordStore(spark, folder).create("model.json", asdict(model))
    return model


class _CountOfCounts(NamedTuple):
    """Summary of a set of counts: their sum, the number that are positive, and the number equal to 1, 2, 3 and 4."""

    total: int
    distinct: int
    n1: int
    n2: int
    n3: int
    n4: int


def _estimate_discounts(spectrum: _CountOfCounts) -> list[float]:
    n1, n2, n3, n4 = spectrum[2:]
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    estimates = [
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _NgramCounts:
    """Builds and queries a model's count arrays from Spark tasks. Level 0 is the vocabulary; level n holds n-grams."""

    folder: str
    shards: int
    order: int
    fan_out: int = 1024

    def tally(self, width: int) -> CountShuffle:
        return CountShuffle(width, self.shards, self.fan_out)

    def height(self, level: int) -> int:
        """Return the number of values stored per key at ``level``.

        Words store a count and a token ID. Highest-order n-grams are never contexts, so they store only a count.
        """
        return {0: 2, self.order: 1}.get(level, _COUNTS_PER_NGRAM)

    def bring_to_workers(self, spark: SparkSession, levels: Iterable[int]) -> None:
        """Copy the arrays to the executors unless they are in a mounted folder, as memory mapping needs local paths."""
        if self.folder.startswith("file:"):
            return
        model_bytes = (
            get_file_system(spark, self.folder)
            .getContentSummary(to_hadoop_path(spark, self.folder))
            .getLength()
        )
        if model_bytes > int(
            spark.conf.get(COPY_LIMIT_OPTION, str(_DEFAULT_COPY_LIMIT))
        ):
            raise ValueError(
                f"the model is beyond {COPY_LIMIT_OPTION}; keep it in a folder that the executors mount"
            )
        for level in levels:
            spark.sparkContext.addFile(self._path(level), recursive=True)

    @cached_property
    def _mapped(self) -> list[HashArrays]:
        def resolve_local_path(path: str) -> str:
            return (
                path.removeprefix("file:")
                if path.startswith("file:")
                else SparkFiles.get(basename(path))
            )

        return [
            HashArrays(resolve_local_path(self._path(level)), self.height(level))
            for level in range(self.order + 1)
        ]

    def find(self, level: int, ids: list[np.ndarray]) -> np.ndarray:
        return self._mapped[level].find(*self.tally(len(ids)).locate(ids))

    def encode(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode the texts as one sequence of token IDs, left-padding each with start tokens to fill its first context.

        Also returns each token's position in the sequence and training frequency, and each text's token count.
        """
        hashes, lengths = _hash_tokens(texts)
        frequencies, token_ids = self.find(0, [hashes])
        positions = np.arange(len(hashes)) + (self.order - 1) * np.repeat(
            np.arange(1, len(texts) + 1), lengths
        )
        sequence = np.full(positions[-1] + 1, _START_TOKEN_ID)
        sequence[positions] = token_ids
        return sequence, positions, frequencies, lengths

    def send_words(self, batches: Batches) -> Batches:
        hash_batches = (
            _hash_tokens(texts)[0]
            for batch in batches
            for texts in batch_texts(batch["text"])
        )
        return self.tally(1).send(
            np.array(np.unique(hashes.view(np.int64), return_counts=True))
            for hashes in hash_batches
        )

    def send_grams(self, batches: Batches) -> Batches:
        def extract_ngrams(texts: list[bytes]) -> np.ndarray:
            sequence, positions, _, _ = self.encode(texts)
            return np.array(
                [
                    *(sequence[positions - lag] for lag in reversed(range(self.order))),
                    np.ones_like(positions),
                ]
            )

        return self.tally(self.order).send(
            extract_ngrams(texts)
            for batch in batches
            for texts in batch_texts(batch["text"])
        )

    def store_words(
        self, frequency_threshold: int, shard_id: int, totals: np.ndarray
    ) -> Batches:
        """Assign token IDs and write a vocabulary shard.

        More frequent words get smaller IDs, which pack more compactly. Words above ``frequency_threshold`` get odd IDs.
        """
        frequencies = totals[1]
        ranks = np.argsort(np.argsort(-frequencies, kind="stable"))
        token_ids = 2 * (ranks * self.shards + shard_id + 1) + (
            frequencies > frequency_threshold
        )
        self._store(
            0, shard_id, totals[:1], np.array([frequencies, token_ids]), np.uint64
        )
        return []

    def store_grams(self, width: int, shard_id: int, totals: np.ndarray) -> Batches:
        self._store(width, shard_id, totals[:width], totals[width:], np.uint32)
        return (
            self.tally(width - 1).dispatch(_derive_lower_order_counts(totals, width))
            if width > 1
            else []
        )

    def spectra(self, spark: SparkSession) -> list[_CountOfCounts]:
        schema = ", ".join(
            f"`{name}` long" for name in ("level", *_CountOfCounts._fields)
        )
        totals_df = (
            spark.read.json(f"{self.folder}/spectra", schema)
            .groupBy("level")
            .sum(*_CountOfCounts._fields)
        )
        return [_CountOfCounts(*row[1:]) for row in sorted(totals_df.collect())]

    def _path(self, level: int) -> str:
        """Return the path for ``level``. The basename must be unique because SparkFiles identifies copies by it."""
        return f"{self.folder}/{basename(self.folder)}-{level}"

    def _store(
        self, level: int, shard_id: int, ids: np.ndarray, counts: np.ndarray, tail: type
    ) -> None:
        HashArrays(self._path(level), len(counts)).write(
            shard_id, combine_hashes(ids), counts, tail
        )
        freqs = counts[0]
        spectrum = _CountOfCounts(
            *(
                int(values.sum())
                for values in (
                    freqs,
                    freqs > 0,
                    freqs == 1,
                    freqs == 2,
                    freqs == 3,
                    freqs == 4,
                )
            )
        )
        with new_file(f"{self.folder}/spectra", f"{level}-{shard_id}.json") as sink:
            sink.write(json.dumps({"level": level, **spectrum._asdict()}).encode())


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token (0 for end tokens) and each text's token count."""
    words = TokenizedTexts(texts)
    return np.insert(words.hashes(), words.bounds[1:], 0), words.counts + 1


def _derive_lower_order_counts(totals: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the partial counts that observed n-grams contribute to their (n-1)-gram prefixes (contexts) and suffixes.

    N-grams are sorted by their second-to-last word, so those sharing a prefix or suffix are aggregated together.
    """
    observed_idx = np.flatnonzero(totals[width])
    observed_idx = observed_idx[stable_argsort(totals[width - 2, observed_idx])]
    for start in range(0, len(observed_idx), _ENTRIES_PER_TABLE):
        chunk = totals[: width + 1].take(
            observed_idx[start : start + _ENTRIES_PER_TABLE], axis=1
        )
        prefixes_and_suffixes = np.hstack([chunk[: width - 1], chunk[1:width]])
        order, runs = argsort_with_run_bounds(combine_hashes(prefixes_and_suffixes))
        count = np.concatenate([chunk[width], np.zeros_like(chunk[width])]).take(order)
        sums = [
            run_sums(increments, runs)
            for increments in (count == 0, count, count == 1, count == 2, count > 2)
        ]
        yield np.vstack([prefixes_and_suffixes.take(order[runs[:-1]], axis=1), *sums])
