import re
from random import Random

import pytest

from dockscore.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_clashes,
    collect_sorted,
    generate_words,
    table,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def tokenize(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def brute_force_matches(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[str]]:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = min(window, len(item_words := tokenize(item_text)))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return hit_positions, sorted(matched_ids)


@pytest.mark.parametrize("max_automaton_bytes", [10_000, 120])
def test_find_contamination_matches_brute_force(spark, max_automaton_bytes):
    rng = Random(14)

    def generate_text(length: int) -> str:
        words = ["a", "A", "ba", "é", "É"]
        separators = [" ", ", ", "\n"]
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(length)
        )

    items = [(item_id, generate_text(rng.randrange(3, 9))) for item_id in range(12)]
    items += [items[0], (20, items[1][1]), (None, "x"), (21, None), (22, "?!")]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randrange(40)) for _ in range(200))]
    docs = make_documents(spark, texts)
    benchmark = table(spark, ITEM_SCHEMA, items)
    result = collect_sorted(
        find_contamination(
            docs, benchmark, window=4, max_automaton_bytes=max_automaton_bytes
        )
    )
    for text, row in zip(texts, result, strict=True):
        (hit_positions, item_ids), word_matches = brute_force_matches(
            text, items, 4
        ), list(WORD_PATTERN.finditer(text or ""))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(word_matches),
            len(hit_positions),
            item_ids,
        )
        starts, ends = (
            sorted(pos for pos in hit_positions if pos + step not in hit_positions)
            for step in (-1, 1)
        )
        expected_spans = [
            (start, end + 1, word_matches[start].start(), word_matches[end].end())
            for start, end in zip(starts, ends, strict=True)
        ]
        assert [
            tuple(span.values()) for span in row["spans"]
        ] == expected_spans and keeps_clashes(row)


def test_questions_and_answers_are_matched_separately(spark):
    benchmark = table(
        spark,
        "item_id string, question string, answer string",
        [("q", "what is it", "a red fox")],
    )
    docs = make_documents(
        spark,
        [
            "So: WHAT is it?",
            "is it a",
            "a red foxglove",
            "a red",
            "fox",
            "a-red-fox",
            None,
        ],
    )
    clean_docs = drop_contaminated(
        docs.union(docs), benchmark, window=3, item_texts=["question", "answer"]
    )
    assert clean_docs.columns == docs.columns and [
        row["doc_id"] for row in collect_sorted(clean_docs)
    ] == sorted([1, 2, 3, 4, 6] * 2)


def test_large_benchmark_uses_single_scan_without_materializing(spark, tmp_path):
    rng = Random(17)
    items = [generate_words(rng, 100) for _ in range(5000)]
    benchmark = table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    contaminated_rows = [
        (item_id, " ".join(["so", *items[item_id][30:55], "on"]))
        for item_id in range(0, 5000, 100)
    ]
    table(spark, "doc_id long, text string", contaminated_rows).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result = find_contamination(docs, benchmark)
    assert [(row["n_hit"], row["item_ids"]) for row in collect_sorted(result)] == [
        (25, [str(item_id)]) for item_id, _ in contaminated_rows
    ]
    assert sorted(result.inputFiles()) == sorted(docs.inputFiles())


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), table(spark, ITEM_SCHEMA, [])
    ).count() == len(EDGE_CASE_TEXTS)
