from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from dockscore.llm.chosen_paths import ChosenPaths
from dockscore.llm.similarity_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_clashes,
    collect_sorted,
    generate_words,
    table,
    tokens,
    with_conflicting_columns,
)


def brute_force_similarity_join(texts: list[str | None]) -> list[tuple[int, int, int]]:
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in map(tokens, texts)
    ]
    adjacency = defaultdict(set)
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            adjacency[left].add(right)
            adjacency[right].add(left)
    cluster_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += adjacency[node]
    return [
        (doc_id, cluster_ids[doc_id], len(adjacency[doc_id]))
        for doc_id in range(len(texts))
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> str:
    positions = rng.sample(range(len(words)), num_edits)
    return " ".join(
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    )


def test_clusters_and_link_counts_match_brute_force(spark, many_tasks):
    rng = Random(3)
    duplicated_words = generate_words(rng, 150)
    shared_prefix = generate_words(rng, 60)
    long_passage = generate_words(rng, 700)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one TWO three",
        "One  two\nthree",
        *[" ".join(duplicated_words)] * 40,
        *[
            apply_random_edits(rng, duplicated_words, rng.randrange(1, 4))
            for _ in range(120)
        ],
        *[" ".join(shared_prefix + generate_words(rng, 25)) for _ in range(200)],
        *[" ".join(long_passage[start : start + 200]) for start in range(0, 500, 10)],
        *[" ".join(generate_words(rng, 50)) for _ in range(50)],
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), ChosenPaths(bucket_limit=24), block_size=30
    )
    assert sorted(clusters_df.collect()) == brute_force_similarity_join(texts)


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    texts = []
    for pair_id in range(1200):
        words = [f"p{pair_id}w{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[: 84 if pair_id < 1000 else 83])]
    link_counts = [
        row["n_links"]
        for row in collect_sorted(cluster_near_duplicates(make_documents(spark, texts)))
    ]
    assert sum(link_counts[:2000]) >= 0.99 * 2000 and not any(link_counts[2000:])


def test_deeper_searches_need_more_runs():
    search = ChosenPaths()
    assert (
        0
        == search.recall_of([])
        < search.recall_of([12] * 10)
        < search.recall_of([4] * 10)
        < 1
    )
    assert ChosenPaths(threshold=1).recall_of([20]) == 1
    assert ChosenPaths(threshold=0.3).recall_of([4] * 500) > 0.999
    with pytest.raises(ValueError):
        ChosenPaths(recall=1)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = Random(4)
    words = generate_words(rng, 200)
    other_text = " ".join(generate_words(rng, 200))
    rows = [
        (7, " ".join(words)),
        (-2, apply_random_edits(rng, words, 1)),
        (-2, apply_random_edits(rng, words, 1)),
        (None, other_text),
    ]
    rows += [(3, other_text), (3, other_text), (4, None), (5, None)]
    deduplicated = collect_sorted(
        drop_near_duplicates(
            with_conflicting_columns(table(spark, "doc_id long, text string", rows))
        )
    )
    assert Counter(row["doc_id"] for row in deduplicated) == {
        -2: 1,
        3: 1,
        4: 1,
        5: 1,
    } and all(map(keeps_clashes, deduplicated))
