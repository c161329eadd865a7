from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from dockscore.llm.mixing import mix_sources, plan_mix, word_count
from tests.compare import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_clashes,
    collect_sorted,
    table,
    tokens,
    with_conflicting_columns,
)

DOC_SIZE_SCHEMA = "doc_id long, source string, words long"
RANDOM = Random(9)
SOURCE_DOC_COUNTS = {
    "": 40,
    "B": 3,
    "a": 900,
    "b": 12,
    "void": 0,
    "é": 60,
    "￿": 30,
    "😀": 200,
    None: 25,
}
ROWS = [
    (doc_id, source, RANDOM.randrange(1, 200))
    for doc_id, source in enumerate(
        source for source, count in SOURCE_DOC_COUNTS.items() for _ in range(count)
    )
] + [(-1, "void", 0), (-2, "void", None)]


def cap_and_redistribute(sizes: dict, weights: dict, budget: int) -> dict:
    """Compute targets by water-filling: cap each source at three epochs and repeatedly redistribute the excess."""
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(budget)
    while excess and (
        uncapped := [
            name
            for name in sizes
            if targets[name] < 3 * sizes[name] and weights.get(name)
        ]
    ):
        for source in uncapped:
            targets[source] += (
                excess * weights[source] / sum(weights[name] for name in uncapped)
            )
        excess = sum(max(targets[name] - 3 * sizes[name], 0) for name in sizes)
        targets = {name: min(targets[name], 3 * sizes[name]) for name in sizes}
    return targets


@pytest.mark.parametrize(
    ("weights", "budget"),
    [((5, 2, 1), None), ({"a": 1, "B": 9, None: 2}, 30_000), ({"b": 1}, 10**9)],
)
def test_plan_meets_water_filling_targets(spark, many_tasks, weights, budget):
    planned_df = plan_mix(
        with_conflicting_columns(table(spark, DOC_SIZE_SCHEMA, ROWS)),
        col("words"),
        weights,
        budget=budget,
    )
    rows_by_source = defaultdict(list)
    for row in collect_sorted(planned_df):
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(words or 0 for _, name, words in ROWS if name == source)
        for source in SOURCE_DOC_COUNTS
    }
    source_weights = (
        weights
        if isinstance(weights, dict)
        else dict(zip(SOURCE_DOC_COUNTS, cycle(weights)))
    )
    for source, target in cap_and_redistribute(
        sizes, source_weights, budget or sum(sizes.values())
    ).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(float(target)))
            for row in rows
        )
        assert (
            abs(sum(row["copies"] * (row["words"] or 0) for row in rows) - target)
            <= 100
        )
        copies = [row["copies"] for row in rows]
        assert max(copies) <= min(min(copies) + 1, 3) and all(map(keeps_clashes, rows))


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def count_mixed_rows(num_partitions: int, seed: int) -> Counter:
        df = table(
            spark, DOC_SIZE_SCHEMA, [*ROWS, ROWS[50], (None, "a", 5)], num_partitions
        )
        mixed_df = mix_sources(df, col("words"), (5, 2, 1), seed=seed)
        assert mixed_df.columns == df.columns
        return Counter(mixed_df.collect())

    baseline = count_mixed_rows(1, seed=0)
    assert baseline == count_mixed_rows(5, seed=0) != count_mixed_rows(1, seed=1)
    assert baseline[ROWS[50]] % 2 == 0 and max(baseline.values()) == 3


def test_word_count_handles_edge_cases_without_python_udf(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"source": lit(None), "words": word_count(col("text"))}
    )
    planned_df = plan_mix(docs, col("words"), [1])
    assert [(row["words"], row["copies"]) for row in collect_sorted(planned_df)] == [
        (len(tokens(text)), 1) for text in EDGE_CASE_TEXTS
    ]
    assert "Python" not in get_final_plan(planned_df)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(table(spark, DOC_SIZE_SCHEMA, []), col("words"), [1, -1])
