import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from dockscore.llm.dimension_scan import find_candidate_pairs, normalize_rows
from dockscore.llm.neighbours import find_nearest_neighbours
from dockscore.llm.vector_index import VectorIndex
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RANDOM = np.random.default_rng(11)
VECTOR_DATASETS = {
    "structureless": RANDOM.normal(size=(3000, 40)),
    "clustered": RANDOM.normal(size=(30, 40))[RANDOM.integers(30, size=3000)]
    + 0.3 * RANDOM.normal(size=(3000, 40)),
}


@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
def test_recall_against_brute_force_generalizes_to_unsampled_queries(spark, cloud):
    vectors = VECTOR_DATASETS[cloud]
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    actual = find_nearest_neighbours(
        VectorIndex.build(df), df.filter("vec_id % 5 = 0"), 5, test_queries=100
    ).collect()
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T - 3 * np.eye(
        len(vectors)
    )
    true_neighbours = np.argsort(-cosines, axis=1)[:, :5]
    assert sorted(row[:2] for row in actual) == [
        (query_id, rank) for query_id in range(0, 3000, 5) for rank in range(1, 6)
    ]
    assert (
        max(abs(row.score - cosines[row.query_id, row.vec_id]) for row in actual)
        < 1e-14
    )
    recall = np.mean([row.vec_id in true_neighbours[row.query_id] for row in actual])
    assert recall >= 0.92 and actual[0].measured_recall == pytest.approx(
        recall, abs=0.04
    )
    assert cloud == "structureless" or actual[0].probes <= 5


def test_early_pruning_drops_distant_candidates_and_keeps_near_ones():
    unit_vectors = normalize_rows(VECTOR_DATASETS["clustered"]).astype(np.float32)
    queries = unit_vectors[:50]
    limits = np.full(50, 0.15)
    expected = set(
        zip(*np.nonzero(2 - 2 * queries @ unit_vectors.T <= 0.15), strict=True)
    )
    candidates = set(
        zip(
            *find_candidate_pairs(queries, unit_vectors.T.copy(), limits, 8, 2.1),
            strict=True
        )
    )
    assert (
        len(candidates & expected) >= 0.99 * len(expected)
        and len(candidates - expected) < 5
    )
    # This vector is within the limit, but all of its distance comes from the first block of dimensions.
    adversarial = queries[:1] + np.float32([0.13] * 8 + [0] * 32)
    assert [
        len(find_candidate_pairs(queries[:1], adversarial.T, limits, 8, margin)[0])
        for margin in (2.1, 99)
    ] == [0, 1]


def test_duplicate_vectors_are_spread_across_shards_and_ties_break_by_lowest_id(
    spark, tmp_path
):
    vectors = [
        [1.0] * 40 if i % 2 else row
        for i, row in enumerate(VECTOR_DATASETS["structureless"].tolist())
    ]
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors))
    VectorIndex.build(df, str(tmp_path), shard_bytes=200 * 12 * 40)
    index = VectorIndex.load(spark, str(tmp_path))
    shard_sizes = [
        row[1]
        for row in index.blocks.groupBy("shard").agg(F.sum(length("ids") / 8)).collect()
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 260
    actual = sorted(
        index.search(df.filter("vec_id IN (3, 2999)"), 3, probes=1).collect()
    )
    assert [row.vec_id for row in actual] == [1, 5, 7, 1, 3, 5]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1e300, 1e300]),
        (11, [1e-300, 0.0]),
        (11, [1e-300, 0.0]),
        (12, [-2.0]),
    ]
    df = with_conflicting_columns(
        table(
            spark,
            VECTOR_SCHEMA,
            [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])],
        )
    )
    actual = sorted(find_nearest_neighbours(VectorIndex.build(df), df, 5).collect())
    assert [row[:3] for row in actual] == [
        (10, 1, 11),
        (10, 2, 12),
        (11, 1, 10),
        (11, 2, 12),
        (12, 1, 10),
        (12, 2, 11),
    ]
    assert [row.score for row in actual[2:4]] == pytest.approx([0.5**0.5, -1])
    empty_index = VectorIndex.build(df.filter("vec_id < 10"))
    assert find_nearest_neighbours(empty_index, df, 5).collect() == []
