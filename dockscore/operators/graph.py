"""Connected components for grouping transitively linked suppliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from dockscore.operators.joins import join_lookup
from dockscore.sources.scratch import ScratchSpace, materialize


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Connect each ``node`` to its group's smallest member, ``other``, using n edges instead of n squared."""
    hubs = members.groupBy(*group_cols).agg(F.min(member_col).alias("other"))
    return join_lookup(members, hubs, group_cols).select(
        col(member_col).alias("node"), "other"
    )


def with_connected_component(
    nodes: DataFrame, node_col: str, input_edges: DataFrame, component_col: str
) -> DataFrame:
    """Add ``component_col``, the smallest id reachable from each node via the edges (``node``, ``other``).

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and long paths shrink geometrically.
    """
    scratch = ScratchSpace(nodes.sparkSession)
    edges = scratch.keep(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
        scratch.release(keep_last=1)
    labelled = nodes.join(edges.toDF(node_col, component_col), node_col, "left")
    return labelled.withColumn(component_col, coalesce(component_col, node_col))


def cluster_suppliers_by_shared_items(purchases: DataFrame) -> DataFrame:
    """Cluster suppliers connected by shared items, using the smallest supplier id as the cluster id."""
    edges = materialize(
        build_star_edges(
            purchases.select("item_id", "supl_id").distinct(), ["item_id"], "supl_id"
        )
    )
    # Count each item once, via the self-loop on its smallest supplier id.
    suppliers = edges.groupBy(col("node").alias("supl_id")).agg(
        count_if(col("node") == col("other")).alias("items")
    )
    members = with_connected_component(suppliers, "supl_id", edges, "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_suppliers"), F.sum("items").alias("cluster_items")
    )
    return join_lookup(members.drop("items"), cluster_sizes, ["cluster_id"])


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from the larger id to the smaller, and deduplicate."""
    non_loop_edges = edges.filter(col("node") != col("other"))
    return non_loop_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    ).distinct()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("node").agg(F.min("other")).toDF(endpoint_col, "lowest")
    )
    return join_lookup(edges, min_neighbours, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    target = coalesce("lowest", "other").alias("other")
    return _with_min_neighbour(edges, "other").select("node", target).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return (
        _with_min_neighbour(edges, "node")
        .select(source.alias("node"), col("lowest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("other", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
