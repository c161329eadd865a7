from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from dockscore.llm.ordinal import SparseMatrix, fit_ordinal
from dockscore.llm.quality import QualityModel, fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_clashes,
    collect_sorted,
    generate_words,
    table,
)

RATING_SCHEMA = "doc_id long, stars int"


def generate_rated_text(rng: Random, stars: int) -> str:
    """Generate synthetic text: all caps for 1 star, ending in toxic words for 3 stars, and clean otherwise."""
    words = generate_words(rng, rng.randrange(30, 400))
    if stars == 1:
        return "!! ".join(words).upper()
    return " ".join(
        words + rng.sample(["dolt", "oaf", "twit", "lout"], 2 if stars == 3 else 0)
    )


def test_ordinal_fit_recovers_true_parameters():
    rng = np.random.default_rng(12)
    features = rng.random((20_000, 4)) < 0.4
    weights = np.array([2, -1, 0.5, 0])
    thresholds = np.array([-1, 0.5, 2])
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        SparseMatrix(*np.nonzero(features), np.ones(features.sum())),
        ranks,
        4,
        penalty=1,
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


def test_predicts_held_out_grades(spark, tmp_path):
    rng = Random(13)
    stars = rng.choices([1, 3, 5, 5], k=700)
    docs = make_documents(spark, [generate_rated_text(rng, rating) for rating in stars])
    fit_quality_model(
        docs, table(spark, RATING_SCHEMA, enumerate(stars[:400])), col("stars")
    ).save(spark, str(tmp_path))
    model = QualityModel.load(spark, str(tmp_path))
    assert model.grades == [1, 3, 5] and model.thresholds == sorted(model.thresholds)
    held_out = list(
        zip(stars, collect_sorted(model.grade(docs, min_grade=4)), strict=True)
    )[400:]
    assert (
        np.mean([abs(row["expected_grade"] - label) for label, row in held_out]) < 0.15
    )
    assert np.mean([row["keep"] == (label == 5) for label, row in held_out]) >= 0.99
    selected_df = model.select(docs, min_grade=3)
    assert selected_df.columns == docs.columns and selected_df.count() == pytest.approx(
        sum(rating >= 3 for rating in stars), abs=3
    )


def test_single_toxic_word_does_not_flag_long_text(spark):
    rng = Random(16)

    def generate_text(stars: int) -> str:
        length = rng.randrange(1500, 3000)
        return " ".join(
            generate_words(rng, length) + ["dolt"] * (1 if stars == 5 else length // 50)
        )

    stars = rng.choices([3, 5], k=120)
    docs = make_documents(spark, map(generate_text, stars))
    model = fit_quality_model(
        docs, table(spark, RATING_SCHEMA, enumerate(stars[:60])), col("stars")
    )
    assert [row["keep"] for row in collect_sorted(model.grade(docs, min_grade=5))] == [
        rating == 5 for rating in stars
    ]


def test_learns_toxic_words_from_one_example_each(spark):
    # All synthetic texts share the same clean words; each toxic text adds a unique placeholder insult.
    rng = Random(18)
    clean_text = " ".join(f"w{i}" for i in range(30))
    toxic_words = [f"x{i}" for i in range(20)]
    docs = make_documents(
        spark,
        [
            f"{clean_text} {word}"
            for word in [*toxic_words, *rng.choices(clean_text.split()[:-1], k=80)]
        ],
    )
    model = fit_quality_model(
        docs, table(spark, RATING_SCHEMA, enumerate([3] * 20 + [5] * 80)), col("stars")
    )
    unseen_docs = make_documents(
        spark, [f"{word} {clean_text}" for word in [*toxic_words, "w7"]]
    )
    assert [
        row["keep"] for row in collect_sorted(model.grade(unseen_docs, min_grade=5))
    ] == [False] * 20 + [True]


def test_training_sample_respects_size_limits(spark):
    docs = make_documents(spark, ["a b"] * 60)
    ratings = table(spark, RATING_SCHEMA, [(n, n) for n in range(60)])
    assert (
        len(fit_quality_model(docs, ratings, col("stars"), max_examples=7).grades) == 7
    )
    assert (
        len(fit_quality_model(docs, ratings, col("stars"), max_entries=15).grades) == 5
    )


@pytest.mark.parametrize(
    ("ratings", "grades"),
    [
        ([], []),
        ([(0, 5), (1, None), (None, 1), (99, 2)], [5]),
        ([(0, 1), (0, 2), (1, 5), (6, 5), (6, 5)], [1, 5]),
    ],
)
def test_edge_case_rows(spark, ratings, grades):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(
        docs.union(docs), table(spark, RATING_SCHEMA, ratings), col("stars")
    )
    graded = collect_sorted(
        model.grade(docs.union(docs), min_grade=5, min_probability=0.3)
    )
    assert model.grades == grades and graded[::2] == graded[1::2]
    assert all(
        row["keep"]
        and keeps_clashes(row)
        and (row["expected_grade"] is None) == (not grades)
        for row in graded
    )
