"""Jobs that run each operator on a folder of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from dockscore.llm.boilerplate import drop_boilerplate, extract_host
from dockscore.llm.decontamination import find_contamination
from dockscore.llm.html_text import with_page_text
from dockscore.llm.language_model import train_language_model
from dockscore.llm.licenses import scan_licenses
from dockscore.llm.mixing import plan_mix, word_count
from dockscore.llm.neighbours import find_nearest_neighbours
from dockscore.llm.page_archive import read_archive_inventory, archive_pages
from dockscore.llm.quality import QualityModel, fit_quality_model
from dockscore.llm.sharding import assign_shards, rendezvous_shard
from dockscore.llm.similarity_join import cluster_near_duplicates
from dockscore.llm.vector_index import VectorIndex
from dockscore.sources.scratch import materialize, create_scratch_folder
from dockscore.sources.tables import table_path

JUNK, TOXIC, CLEAN = range(3)
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and their match locations."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "license", "dice", "license_matches"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to web archives, then read the archives back and return their inventory."""
    archive_folder = output or create_scratch_folder(spark)
    archive_pages(read_table(spark, folder, "pages"), archive_folder)
    return read_archive_inventory(spark, archive_folder)


def document_perplexities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model trained on about 80% of them, flagging the rest as ``held_out``."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = train_language_model(docs.filter(~col("held_out")), output)
    scored_df = model.score(docs).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted source mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    plan_df = plan_mix(sizes_df, col("size"), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text and remove boilerplate lines repeated across pages of the same host."""
    pages = with_page_text(read_table(spark, folder, "pages")).withColumn(
        "host", extract_host(col("url"))
    )
    return drop_boilerplate(pages, col("host")).select(
        "page_id", "host", "n_lines", "n_dropped", "text"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose ID is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        VectorIndex.build(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shard manifest. ``grown_shard`` is each document's assignment if one more shard were added."""
    content = coalesce(col("text"), lit("")).cast("binary")
    manifest_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(materialize(manifest_df), SHARDS).withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), SHARDS + 1)
    )


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier with three grades: junk, well-formed but toxic, and clean. Labels with no grade are ignored."""
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    return fit_quality_model(
        docs,
        labels,
        when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade),
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and probability of being clean; ``keep`` marks probabilities >= 0.5."""
    docs = read_table(spark, folder, "documents")
    graded_df = train_quality_classifier(
        docs, read_table(spark, folder, "labels")
    ).grade(docs, min_grade=CLEAN)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "keep")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams and summarize the matched items."""
    matches_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


JOBS = {
    job.__name__: job
    for job in (
        document_licenses,
        near_duplicate_classes,
        archived_pages,
        document_perplexities,
        source_mix,
        pages_without_boilerplate,
        embedding_neighbours,
        document_shards,
        document_grades,
        benchmark_overlap,
    )
}
