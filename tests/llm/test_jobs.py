"""End-to-end tests for the LLM jobs and the corpus pipeline."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dockscore.llm import jobs
from dockscore.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    keeps_clashes,
    collect_sorted,
    generate_words,
    table,
    with_conflicting_columns,
)

JOBS = [*jobs.JOBS.values(), corpus_pipeline.run]


@pytest.mark.parametrize("job", [jobs.archived_pages, jobs.benchmark_overlap])
def test_result_matches_reference_sql(spark, sample, job):
    assert_matches_sql(job(spark, sample), job.__name__, sample)


def test_empty_tables_produce_no_rows(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS))


def test_classifier_drops_low_quality_and_keeps_clean_held_out_documents(spark, sample):
    docs, labels = (
        jobs.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    graded = jobs.train_quality_classifier(docs, labels.filter("doc_id % 3 > 0")).grade(
        docs, jobs.CLEAN
    )
    held_out = (
        graded.join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .select("quality", "toxic", "keep")
        .collect()
    )
    low_quality_predictions = [keep for quality, _, keep in held_out if not quality]
    clean_predictions = [
        keep for quality, toxic, keep in held_out if quality and not toxic
    ]
    assert sum(low_quality_predictions) <= 0.1 * len(low_quality_predictions) and sum(
        clean_predictions
    ) >= 0.97 * len(clean_predictions)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(15)
    clean_texts = [" ".join(generate_words(rng, 120)) for _ in range(150)]
    question = " ".join(f"w{word_id}" for word_id in range(9000, 9012))
    low_quality_texts = ["### ".join(generate_words(rng, 120)) for _ in range(40)]
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1] + " w1",
        f"{clean_texts[2][:200]} {question}",
        *low_quality_texts,
        *EDGE_CASE_TEXTS,
    ]
    labelled_ids = [*range(100), *range(153, 183)]
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(doc_id < 100) for doc_id in labelled_ids],
        "toxic": [0] * len(labelled_ids),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[9], (None, clean_texts[3], "a")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )

    input_columns = docs.columns
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.filter("doc_id < 193").collect())
        )
    graded, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert graded == Counter([*range(153), 9])
    assert deduplicated == Counter([*range(150), 152]) and decontaminated == Counter(
        range(150)
    )
    assert mixed == sharded and max(mixed.values()) > 1
    output_rows = collect_sorted(docs)
    assert len({(row["shard"], row["slot"]) for row in output_rows}) == len(
        output_rows
    ) and all(map(keeps_clashes, output_rows))
