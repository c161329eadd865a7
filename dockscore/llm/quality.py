"""Score text quality with an ordinal regression model trained on rated examples."""

from __future__ import annotations

import string
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, lit, size, xxhash64

from dockscore.llm.arrays import mix64, run_bounds
from dockscore.llm.frames import (
    bounded_sample,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
)
from dockscore.llm.ordinal import SparseMatrix, fit_ordinal
from dockscore.llm.tasks import make_text_udf
from dockscore.llm.words import ALPHANUMERIC, TokenizedTexts
from dockscore.sources.files import JsonRecordStore
from dockscore.sources.scratch import ScratchSpace

_NUM_FEATURES = 1 << 20
_STEM_BYTES = 5
# The relative frequency at which a word feature saturates, and the scale factor for word shape frequencies.
_SATURATION_FREQUENCY = 0.01
_SHAPE_WEIGHT = 16
_SPARSE_VECTOR_TYPE = pa.list_(
    pa.struct({"feature": pa.int32(), "value": pa.float32()})
)
# Word shapes map uppercase letters to "u", other letters to "l" and digits to "d". Punctuation is unchanged.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"u" * 26 + b"d" * 10 + b"l" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with a linear score over hashed features and increasing thresholds between adjacent grades."""

    grades: list[float]
    thresholds: list[float]
    features: list[int]
    weights: list[float]

    def save(self, spark: SparkSession, folder: str) -> None:
        JsonRecordStore(spark, folder).create("quality.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        return cls(**JsonRecordStore(spark, folder).read("quality.json"))

    def grade(
        self,
        docs: DataFrame,
        min_grade: float,
        min_probability: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (the probability of ``min_grade`` or better) and a ``keep`` flag.

        Null texts and texts with no words have no features and score 0. If the model was trained without ratings,
        both predictions are null and every row is kept.
        """
        scored = pack_rows(
            docs,
            score=make_text_udf(docs.sparkSession, self._scores, pa.float64())(
                col(text)
            ),
        )
        expected_grade = tail_prob = lit(None).cast("double")
        if self.grades:
            tail_probs = [
                lit(1.0),
                *[
                    1 / (1 + exp(threshold - col("score")))
                    for threshold in self.thresholds
                ],
            ]
            grade_steps = zip(pairwise([0.0, *self.grades]), tail_probs, strict=True)
            expected_grade = sum(
                (grade - prev_grade) * prob for (prev_grade, grade), prob in grade_steps
            )
            tail_prob = [*tail_probs, lit(0.0)][
                sum(grade < min_grade for grade in self.grades)
            ]
        keep = coalesce(tail_prob >= min_probability, lit(True))
        return unpack_rows(
            scored, expected_grade=expected_grade, tail_probability=tail_prob, keep=keep
        )

    def select(
        self,
        docs: DataFrame,
        min_grade: float,
        min_probability: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`grade` flags with ``keep``."""
        return unpack_rows(
            self.grade(
                pack_rows(docs, text=col(text)), min_grade, min_probability
            ).filter("keep")
        )

    def _scores(self, texts: list[bytes]) -> pa.Array:
        weights = np.zeros(_NUM_FEATURES)
        weights[self.features] = self.weights
        return pa.array(extract_text_features(texts).times(weights, len(texts)))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade: Column,
    *,
    max_examples: int = 20_000,
    max_entries: int = 6_000_000,
    penalty: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a model on the documents that have a numeric ``grade`` in ``ratings``. Higher grades are better.

    Training uses a uniform sample of whole documents, capped at ``max_examples`` documents and ``max_entries`` total
    feature entries. Rows with a null key or grade are ignored. A document with multiple ratings gets the lowest one,
    and texts with the same key are deduplicated deterministically.
    """
    valid_ratings = ratings.select(
        col(key).alias("key"), grade.cast("double").alias("grade")
    ).dropna()
    sample = bounded_sample(
        valid_ratings.groupBy("key").agg(F.min("grade").alias("grade")),
        "key",
        max_examples,
        seed,
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text")).join(
        broadcast(sample), "key"
    )
    entries = make_text_udf(docs.sparkSession, _vectorize_texts, _SPARSE_VECTOR_TYPE)(
        col("text")
    )
    vectorized = texts.select(
        "key", "grade", xxhash64("key", "text").alias("draw"), entries.alias("entries")
    )
    scratch = ScratchSpace(docs.sparkSession)
    examples = _collect_training_sample(
        scratch.keep(deduplicate_by_key(vectorized, "key", col("draw"))), max_entries
    )
    scratch.release()

    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    vectors = examples["entries"].combine_chunks()
    rows = np.repeat(np.arange(len(vectors), dtype=np.int32), vectors.value_lengths())
    matrix = SparseMatrix(
        rows, *[field.to_numpy() for field in vectors.flatten().flatten()]
    )
    weights, thresholds = fit_ordinal(matrix, labels, _NUM_FEATURES, penalty)
    active_features = np.flatnonzero(weights)
    return QualityModel(
        grades.tolist(),
        thresholds.tolist(),
        active_features.tolist(),
        weights[active_features].tolist(),
    )


def extract_text_features(texts: list[bytes]) -> SparseMatrix:
    """Extract hashed word, stem, word shape and repetition features.

    Words and the stems of longer words are weighted by the square root of their relative frequency, saturating at 1%.
    This lets a few informative words influence the score, while the many incidental rare words in a long text do
    not dominate it. Word shapes and consecutive repeated words are weighted linearly by relative frequency.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    hashes = words.hashes()
    has_stem = words.ends - words.starts > _STEM_BYTES
    term_rows, term_features, term_counts = _count_features(
        np.concatenate([text_ids, text_ids[has_stem]]),
        np.concatenate([hashes, words.hashes(_STEM_BYTES)[has_stem]]),
    )
    term_values = np.sqrt(
        np.minimum(term_counts / words.counts[term_rows] / _SATURATION_FREQUENCY, 1)
    )

    shapes = TokenizedTexts([_encode_shape(text) for text in texts])
    repeat_rows = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    shape_rows, shape_features, shape_counts = _count_features(
        np.concatenate([np.repeat(np.arange(len(texts)), shapes.counts), repeat_rows]),
        mix64(np.concatenate([shapes.hashes(), np.zeros(len(repeat_rows), np.uint64)])),
    )
    shape_freqs = shape_counts / np.maximum(shapes.counts, words.counts)[shape_rows]
    values = np.concatenate(
        [term_values, _SHAPE_WEIGHT * shape_freqs], dtype=np.float32
    )
    return SparseMatrix(
        np.concatenate([term_rows, shape_rows]),
        np.concatenate([term_features, shape_features]),
        values,
    )


def _encode_shape(text: bytes) -> bytes:
    char_classes = np.frombuffer(text.translate(_CHAR_CLASS_TABLE), np.uint8)
    return (
        char_classes[:1].tobytes()
        + char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()
    )


def _count_features(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs and their counts."""
    flat_idx = np.sort(rows * _NUM_FEATURES + (hashes % _NUM_FEATURES).astype(np.int64))
    bounds = run_bounds(flat_idx)
    return *np.divmod(flat_idx[bounds[:-1]], _NUM_FEATURES), np.diff(bounds)


def _vectorize_texts(texts: list[bytes]) -> pa.Array:
    rows, features, values = extract_text_features(texts)
    order = np.argsort(rows, kind="stable")
    entries = pa.StructArray.from_arrays(
        [features[order].astype(np.int32), values[order]],
        fields=_SPARSE_VECTOR_TYPE.value_type,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[order], np.arange(len(texts) + 1)).astype(np.int32),
        entries,
    )


def _collect_training_sample(examples: DataFrame, max_entries: int) -> pa.Table:
    sizes = (
        examples.select("draw", size("entries").alias("size")).toArrow().sort_by("draw")
    )
    excess_draws = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_entries
    ]
    return (
        (
            examples.filter(col("draw") < int(excess_draws[0]))
            if len(excess_draws)
            else examples
        )
        .orderBy("draw")
        .toArrow()
    )
