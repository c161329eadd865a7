"""Cluster and deduplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64, zeroifnull

from dockscore.llm.chosen_paths import ChosenPaths
from dockscore.llm.exact_links import find_exact_links
from dockscore.llm.frames import (
    hint_shuffle_hash,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
)
from dockscore.llm.shingles import SKETCH_TYPE, sketch_texts
from dockscore.llm.tasks import make_text_udf
from dockscore.operators.graph import with_connected_component
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import ScratchSpace, materialize


def cluster_near_duplicates(
    docs_df: DataFrame,
    search: ChosenPaths = ChosenPaths(),
    *,
    width: int = 5,
    block_size: int = 512,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its integer ``key``, its cluster's ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least the search
    threshold. Texts are split on ASCII whitespace, with A-Z lowercased; a text with fewer than ``width`` words is a
    single shingle. A cluster is a connected component of the link graph, identified by its smallest key. ``n_links``
    is the number of documents a document is linked to, including its exact duplicates.

    Exact duplicates are collapsed before the search. The Chosen Path search builds candidate groups from the
    remaining documents, and :func:`find_exact_links` verifies each group, so there are no false positives and the
    list of pairs is never materialized.

    Null texts and texts without words have no links. Rows with a null key are dropped. Rows with the same key are
    treated as one document, whose text is chosen deterministically.
    """
    scratch = ScratchSpace(docs_df.sparkSession)
    texts_df = docs_df.select(
        col(key).cast("long").alias("node"), col(text).alias("text")
    )
    sketch_udf = make_text_udf(
        docs_df.sparkSession,
        partial(sketch_texts, width=width, seed=search.seed),
        SKETCH_TYPE,
    )
    sketches_df = texts_df.select(
        "node", xxhash64("text").alias("draw"), sketch_udf(col("text")).alias("it")
    )
    sketches_df = scratch.keep(
        deduplicate_by_key(sketches_df, "node", col("draw")).select("node", "it.*")
    )
    unique_docs_df = scratch.keep(
        sketches_df.filter(col("shingles") > 0)
        .groupBy("digest", "shingles")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
    )
    unique_sketches_df = scratch.keep(
        sketches_df.join(hint_shuffle_hash(unique_docs_df), "node", "left_semi").select(
            "node", "sketch"
        )
    )

    candidates_df = search.candidate_links(unique_sketches_df, scratch)
    grouped_df = scratch.keep(
        with_connected_component(
            unique_docs_df.drop("digest"), "node", candidates_df, "group"
        )
    )
    verified_df = find_exact_links(
        grouped_df, texts_df, search.threshold, width, block_size, scratch
    )

    link_counts_df = unique_docs_df.join(
        verified_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    clusters_df = with_connected_component(
        link_counts_df, "node", verified_df, "class_id"
    ).select("digest", "class_id", "copies", "links")
    members_df = salted_lookup(
        sketches_df,
        scratch.keep(clusters_df),
        ["digest"],
        "copies",
        col("node"),
        "left",
    )
    result_df = materialize(
        members_df.select(
            col("node").alias(key),
            coalesce("class_id", "node").alias("class_id"),
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        )
    )
    scratch.release()
    return result_df


def drop_near_duplicates(
    docs_df: DataFrame,
    search: ChosenPaths = ChosenPaths(),
    *,
    key: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Keep the row with the smallest key in each cluster found by :func:`cluster_near_duplicates`."""
    packed_df = pack_rows(docs_df, doc_id=col(key).cast("long"), text=col(text))
    duplicates_df = cluster_near_duplicates(packed_df, search, **options).filter(
        col("doc_id") != col("class_id")
    )
    unique_by_key_df = deduplicate_by_key(
        packed_df.drop("text"), "doc_id", xxhash64(col("row")[text])
    )
    return unpack_rows(unique_by_key_df.join(duplicates_df, "doc_id", "left_anti"))
