"""Count and link similar shingle sets within candidate groups exactly, without materializing every pair."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dockscore.llm.arrays import (
    label_components,
    run_bounds,
    stable_argsort,
    explode_lengths,
)
from dockscore.llm.frames import hint_shuffle_hash, deduplicate_by_key
from dockscore.llm.shingles import shingle_sets
from dockscore.llm.tasks import map_groups, make_text_udf
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import ScratchSpace

_SHINGLES_PER_BLOCK = 500_000
_COLUMNS_PER_PRODUCT = 4096
_CENTRE_SCHEMA = pa.schema(
    {"group": pa.int64(), "size": pa.int64(), "centre": pa.binary()}
)
_LINK_COUNT_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "links": pa.int64()}
)


def find_exact_links(
    nodes_df: DataFrame,
    texts_df: DataFrame,
    threshold: float,
    width: int,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges from ``node`` to ``other``. Summing ``links`` per node gives its number of linked documents.

    ``nodes_df`` holds each node's ``group``, ``copies`` and number of ``shingles``. The ``inner`` sets of a large group
    are close enough to its centre to be provably similar to each other, so those pairs are counted without comparison.
    All other pairs are compared in tiles: pairs of blocks of about ``block_size`` sets, which can run on any task.
    """
    temp_scratch = ScratchSpace(texts_df.sparkSession)
    sets_df = _build_flagged_shingle_sets(
        nodes_df, texts_df, threshold, width, block_size, temp_scratch
    )
    is_inner = col("inner")
    outer_blocks = col("outer_blocks")
    inner_blocks = col("inner_blocks")
    group_stats_df = sets_df.groupBy("group").agg(
        count("*").alias("size"),
        _count_blocks(~is_inner, block_size).alias("outer_blocks"),
        _count_blocks(is_inner, block_size).alias("inner_blocks"),
        F.sum(when(is_inner, col("copies"))).alias("inner_copies"),
        F.min(when(is_inner, col("node"))).alias("other"),
    )
    enriched_df = salted_lookup(
        sets_df, temp_scratch.keep(group_stats_df), ["group"], "size", col("node")
    )
    inner_links_df = enriched_df.filter(is_inner).select(
        "node", "other", col("inner_copies") - col("copies")
    )

    node_hash = xxhash64("node")
    block_id = when(is_inner, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    num_tiles = when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks)
    replicated_df = enriched_df.filter(num_tiles > 0).select(
        "*", explode(sequence(lit(0), num_tiles - 1)).alias("rival")
    )
    low = least(block_id, "rival").alias("low")
    high = greatest(block_id, "rival").alias("high")
    tiles_df = replicated_df.select(
        "group", low, high, block_id.alias("block"), "node", "copies", "set"
    )
    tile_links_df = map_groups(
        tiles_df,
        ["group", "low", "high"],
        partial(_find_tile_links, threshold=threshold),
        _LINK_COUNT_SCHEMA,
    )
    links_df = scratch.keep(tile_links_df.union(inner_links_df))
    temp_scratch.release()
    return links_df


def _count_blocks(condition: Column, block_size: int) -> Column:
    """Return an aggregate for the number of blocks needed by rows matching ``condition``, by row or shingle count."""
    row_count = count_if(condition)
    shingle_count = F.sum(when(condition, col("shingles")))
    return ceil(
        greatest(
            row_count / block_size,
            least(shingle_count / _SHINGLES_PER_BLOCK, row_count),
        )
    )


def _build_flagged_shingle_sets(
    nodes_df: DataFrame,
    texts_df: DataFrame,
    threshold: float,
    width: int,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each node's shingle ``set`` and ``inner`` flag, excluding singleton groups."""

    @arrow_udf("boolean")
    def is_inner(sets: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(sets, centres, strict=True)
        return pa.array(
            [
                centre.is_valid
                and _is_inner(shingles.as_py(), centre.as_py(), threshold)
                for shingles, centre in pairs
            ],
            "bool",
        )

    sizes_df = nodes_df.groupBy("group").agg(
        count("*").alias("size"), _count_blocks(lit(True), block_size).alias("blocks")
    )
    members_df = salted_lookup(
        nodes_df,
        scratch.keep(sizes_df.filter(col("size") > 1)),
        ["group"],
        "size",
        col("node"),
    )
    shingle_udf = make_text_udf(
        texts_df.sparkSession, partial(shingle_sets, width=width), pa.binary()
    )
    member_texts_df = deduplicate_by_key(
        texts_df.join(hint_shuffle_hash(scratch.keep(members_df)), "node"),
        "node",
        xxhash64("text"),
    )
    sets_df = scratch.keep(
        member_texts_df.withColumn("set", shingle_udf(col("text"))).drop("text")
    )

    sample_df = sets_df.filter(
        (col("blocks") > 1) & (pmod(xxhash64("node"), "blocks") == 0)
    )
    centres_df = scratch.keep(
        map_groups(sample_df, ["group"], _compute_centre, _CENTRE_SCHEMA)
    )
    joined_df = salted_lookup(
        sets_df.drop("size", "blocks"),
        centres_df,
        ["group"],
        "size",
        col("node"),
        "left",
    )
    flagged_df = scratch.keep(
        joined_df.withColumn("inner", is_inner("set", "centre")).drop("size", "centre")
    )
    scratch.release(keep_last=1)
    return flagged_df


def _compute_centre(
    block: dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Use the block's majority shingles as the centre. The choice affects the number of comparisons, not the links."""
    shingles, frequencies = np.unique(
        np.frombuffer(b"".join(block["set"]), np.uint64), return_counts=True
    )
    centre = shingles[2 * frequencies > len(block["set"])].tobytes()
    return block["group"][:1], block["size"][:1], np.array([centre], object)


def _is_inner(shingle_set: bytes, centre: bytes, threshold: float) -> bool:
    """Check whether a set is close enough to the centre to guarantee similarity to every other inner set.

    Two sets missing a and a' of the centre's n shingles, with b and b' extra shingles, have a Jaccard similarity of at
    least (n - a - a') / (n + b + b'). This meets threshold t if a + t * b < (1 - t) * n / 2 holds for both sets.
    """
    shingles = np.frombuffer(shingle_set, np.uint64)
    centre_shingles = np.frombuffer(centre, np.uint64)
    overlap = len(np.intersect1d(shingles, centre_shingles, assume_unique=True))
    return (
        len(centre_shingles) - overlap + threshold * (len(shingles) - overlap)
        < (1 - threshold) * len(centre_shingles) / 2 - 1e-6
    )


def _find_tile_links(
    tile: dict[str, np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each linked node in the tile, the lowest node ID in its connected component, and its linked document count."""
    order = np.argsort(tile["node"])
    tile = {name: values[order] for name, values in tile.items()}
    nodes, copies = tile["node"], tile["copies"]
    sizes = np.array([len(shingles) // 8 for shingles in tile["set"]])
    left = np.flatnonzero(tile["block"] == tile["low"])
    right = np.flatnonzero(tile["block"] == tile["high"])
    overlaps = _count_common_shingles(
        np.frombuffer(b"".join(tile["set"]), np.uint64), sizes, left, right
    )
    is_similar = overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if tile["low"][0] == tile["high"][0] else is_similar
    )
    left, right = left[rows], right[columns]
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    has_links = link_counts > 0
    return (
        nodes[has_links],
        nodes[label_components(len(nodes), left, right)[has_links]],
        link_counts[has_links].astype(np.int64),
    )


def _count_common_shingles(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying membership matrices of the shingles found in multiple sets."""
    order = stable_argsort(shingles)
    frequencies = np.diff(run_bounds(shingles[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    columns, _ = explode_lengths(frequencies[frequencies > 1])
    overlaps = np.zeros((len(left), len(right)))
    for first_column in range(
        0, np.count_nonzero(frequencies > 1), _COLUMNS_PER_PRODUCT
    ):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_PER_PRODUCT]
        )
        membership = np.zeros(
            (len(sizes), columns[stop - 1] - first_column + 1), np.float32
        )
        membership[rows[start:stop], columns[start:stop] - first_column] = 1
        overlaps += membership[left] @ membership[right].T
    return overlaps
