from collections import Counter, defaultdict
from dataclasses import replace
from math import log10
from random import Random

import numpy as np
import pytest

from dockscore.llm.hash_arrays import HashArrays
from dockscore.llm.language_model import (
    COPY_LIMIT_OPTION,
    LanguageModel,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_clashes,
    collect_sorted,
    generate_words,
    tokens,
)

RANDOM = Random(6)
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *["the same again"] * 3,
    *(" ".join(generate_words(RANDOM, 80, 3000)) for _ in range(150)),
]
EVALUATION_TEXTS = [
    *TRAINING_TEXTS[:20],
    "never seen words",
    *(" ".join(generate_words(RANDOM, 80, 3000)).upper() for _ in range(20)),
]


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    padded = ["start"] * (order - 1) + tokens(text) + ["end"]
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, counts: Counter):
        self.followers = defaultdict(Counter)
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        n = Counter(counts.values())
        self.discounts = [
            0,
            *(
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ),
        ]
        self.lower = (
            None
            if () in self.followers
            else ReferenceModel(Counter(ngram[1:] for ngram in counts))
        )

    def probability(self, ngram: tuple) -> float:
        followers = self.followers.get(ngram[:-1])
        lower_order_prob = (
            self.lower.probability(ngram[1:])
            if self.lower
            else 1 / (len(followers) + 1)
        )
        if not followers:
            return lower_order_prob
        count = followers[ngram[-1]]
        discount_mass = sum(self.discounts[min(n, 3)] for n in followers.values())
        return (
            count - self.discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / followers.total()


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> LanguageModel:
    model_dir = str(tmp_path_factory.mktemp("model"))
    train_language_model(make_documents(spark, TRAINING_TEXTS), model_dir)
    return LanguageModel.load(spark, model_dir)


@pytest.mark.parametrize(
    ("order", "options"), [(1, {}), (3, {}), (2, {"shard_bytes": 40_000, "fan_out": 3})]
)
def test_scores_match_reference_model(spark, order, options):
    trained = train_language_model(
        make_documents(spark, TRAINING_TEXTS), order=order, **options
    )
    reference = ReferenceModel(
        Counter(
            ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text, order)
        )
    )
    unigram_counts = Counter(
        ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text, 1)
    )
    assert (trained.tokens, trained.words) == (
        unigram_counts.total(),
        len(unigram_counts),
    )
    for text, row in zip(
        EVALUATION_TEXTS,
        collect_sorted(trained.score(make_documents(spark, EVALUATION_TEXTS))),
        strict=True,
    ):
        counts = [unigram_counts[ngram] for ngram in extract_ngrams(text, 1)]
        base_score = sum(
            log10((count + 0.5) / (trained.tokens + 0.5 * (len(unigram_counts) + 1)))
            for count in counts
        )
        score = sum(
            n * log10(reference.probability(ngram))
            for ngram, n in Counter(extract_ngrams(text, order)).items()
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            np.count_nonzero(counts),
        ) and keeps_clashes(row)
        expected = pytest.approx(
            (base_score, score, 10 ** (-score / len(counts))), rel=1e-9
        )
        assert (row["base_score"], row["score"], row["perplexity"]) == expected


def test_learns_word_order(spark):
    rng = Random(7)
    phrases = [generate_words(rng, 6) for _ in range(40)]
    texts = [
        " ".join(word for phrase in rng.choices(phrases, k=10) for word in phrase)
        for _ in range(120)
    ]
    held_out = collect_sorted(
        train_language_model(make_documents(spark, texts[:100])).score(
            make_documents(spark, texts[100:])
        )
    )
    assert all(row["score"] > 0.5 * row["base_score"] for row in held_out)


def test_unmounted_model_is_copied_up_to_size_limit(spark, model, set_options):
    unmounted_model = replace(model, arrays=model.arrays.removeprefix("file:"))
    docs = make_documents(spark, EVALUATION_TEXTS)
    assert collect_sorted(unmounted_model.score(docs)) == collect_sorted(
        model.score(docs)
    )
    set_options({COPY_LIMIT_OPTION: "100"})
    with pytest.raises(ValueError, match="mount"):
        unmounted_model.score(docs)


def test_empty_tables(spark, model):
    assert model.score(make_documents(spark, [])).collect() == []
    (row,) = collect_sorted(
        train_language_model(make_documents(spark, [])).score(
            make_documents(spark, ["a b"])
        )
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )


@pytest.mark.parametrize("tail", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 30_000])
def test_hash_array_lookup_returns_stored_value_or_zero(tmp_path, tail, size):
    keys = np.random.default_rng(8).integers(0, 2**64, size + 100, np.uint64)
    stored_keys = np.sort(keys[:size])
    arrays = HashArrays(str(tmp_path), height=1)
    for shard in range(3):
        shard_keys = stored_keys[stored_keys % 3 == shard]
        arrays.write(
            shard, shard_keys, np.array([shard_keys % 1000 + 1], np.int64), tail
        )
    assert arrays.find(keys, keys % 3).tolist() == [
        [*(keys[:size] % 1000 + 1), *[0] * 100]
    ]
