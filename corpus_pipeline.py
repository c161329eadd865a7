"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the directory with the ``labels`` and ``benchmark`` tables.
Extra document columns pass through unchanged regardless of name; only ``shard`` and ``slot`` are overwritten by the
final stage. Null text is treated as empty, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockscore.llm.decontamination import drop_contaminated
from dockscore.llm.jobs import (
    CLEAN,
    MAX_EPOCHS,
    SHARDS,
    SOURCE_WEIGHTS,
    train_quality_classifier,
    read_table,
)
from dockscore.llm.mixing import mix_sources, word_count
from dockscore.llm.sharding import assign_shards
from dockscore.llm.similarity_join import drop_near_duplicates
from dockscore.sources.scratch import ScratchSpace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than junk or toxic. Keep all documents if none is labelled."""
    return train_quality_classifier(docs, read_table(spark, sf_dir, "labels")).select(
        docs, min_grade=CLEAN
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per cluster of exact and near duplicates. Drop rows with a null id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Repeated documents keep their id."""
    return mix_sources(
        docs, word_count(col("text")), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a unique ``slot`` within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage for the next stage."""
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(keep_last=1)
    return docs
