"""Supplier entity resolution: find the supplier ids that refer to the same firm.

A matching name is not sufficient, since unrelated firms share names. Ids are matched when they

- differ only in case and whitespace (``retyped_id``),
- differ by a suffix such as ``-OLD`` and have the same name (``id_suffix_and_name``),
- differ by such a suffix, one has no name, and they supply mostly the same items (``id_suffix_and_items``), or
- have the same name and supply mostly the same items (``name_and_items``).

Firms are the connected components of these links, so ids that are already connected need not be compared. That keeps
the work near linear however many ids share a name or an item, and the result does not depend on the order of the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    least,
    lit,
    struct,
    trim,
    when,
)

from dockscore.functions.text import normalize_id, id_stem, name_key
from dockscore.operators.graph import build_star_edges, with_connected_component
from dockscore.operators.joins import join_lookup, semi_join, union_by_name, anti_join
from dockscore.operators.ordering import (
    get_max_row_per_key,
    running_sum,
    with_running_aggregates,
)
from dockscore.operators.selection import REVISION_KEY, is_receipt
from dockscore.operators.skew import join_sparse_lookup
from dockscore.settings import Settings
from dockscore.sources.scratch import materialize

# Ids with the same name must share at least this many items, and at least half of the smaller item set.
MIN_SHARED_ITEMS = 3


def match_suppliers(
    headers: DataFrame, lines: DataFrame, log: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per raw supplier id, with its firm's most used id and name and the match evidence."""
    receipts = log.filter(is_receipt(settings)).select(
        col("xvar_supl_id").alias("supl_id"), "item_id"
    )
    mentions = materialize(
        union_by_name(
            headers.select(
                "supl_id", trim("supl_name").alias("name"), lit(1).alias("orders")
            ),
            headers.join(lines, REVISION_KEY).select("supl_id", "item_id"),
            receipts.withColumn("receipts", lit(1)),
        )
        .filter(trim("supl_id") != "")
        .groupBy(
            "supl_id",
            normalize_id(col("supl_id")).alias("key"),
            "name",
            normalize_id(col("item_id")).alias("item"),
        )
        .agg(count("orders").alias("orders"), count("receipts").alias("receipts"))
    )
    id_usage = mentions.groupBy("supl_id", "key").agg(
        F.sum("orders").alias("orders"), F.sum("receipts").alias("receipts")
    )
    supplier_items = (
        mentions.filter(col("item").isNotNull()).select("key", "item").distinct()
    )
    profiles = materialize(_profiles(mentions))
    links = materialize(_build_match_links(profiles, supplier_items))

    endpoints = links.select(explode(array("node", "other")).alias("key"), "evidence")
    evidence = endpoints.groupBy("key").agg(
        concat_ws(",", array_sort(collect_set("evidence"))).alias("evidence")
    )
    components = with_connected_component(profiles, "key", links, "firm").join(
        evidence, "key", "left"
    )
    members = materialize(
        join_lookup(
            id_usage, components.select("key", "firm", "name", "evidence"), ["key"]
        )
    )
    usage_order = [
        (-col("orders")).alias("orders"),
        (-col("receipts")).alias("receipts"),
        col("supl_id"),
    ]
    firms = members.groupBy("firm").agg(
        F.min(struct(*usage_order))["supl_id"].alias("firm_id"),
        F.min(when(col("name").isNotNull(), struct(*usage_order, "name")))[
            "name"
        ].alias("firm_name"),
        count("*").alias("firm_ids"),
    )
    return join_lookup(members, firms, ["firm"]).select(
        "supl_id", "firm_id", "firm_name", "firm_ids", "evidence", "orders", "receipts"
    )


def _profiles(mentions: DataFrame) -> DataFrame:
    """Summarize each normalized id: whether it has multiple spellings, its item count, stem and most frequent name."""
    name_counts = (
        mentions.filter(name_key(col("name")) != "")
        .groupBy("key", "name")
        .agg(F.sum("orders").alias("orders"))
    )
    top_names = get_max_row_per_key(name_counts, ["key"], ["orders", "name"]).drop(
        "orders"
    )
    counts = mentions.groupBy("key").agg(
        (F.min("supl_id") < F.max("supl_id")).alias("is_retyped"),
        count_distinct("item").alias("items"),
    )
    return counts.join(top_names, "key", "left").withColumns(
        {"stem": id_stem(col("key")), "name_key": name_key(col("name"))}
    )


def _build_match_links(profiles: DataFrame, supplier_items: DataFrame) -> DataFrame:
    named_profiles = profiles.filter(col("name").isNotNull())
    key = col("key")
    unnamed_variants = profiles.filter(col("name").isNull() & (col("stem") != key))
    shared_with_stem = semi_join(
        join_lookup(supplier_items, unnamed_variants, ["key"]),
        supplier_items.toDF("stem", "item"),
    )
    links_by_evidence = {
        "retyped_id": profiles.filter("is_retyped").select(
            key.alias("node"), key.alias("other")
        ),
        "id_suffix_and_name": build_star_edges(
            named_profiles, ["stem", "name_key"], "key"
        ).filter(_is_not_self_loop()),
        "id_suffix_and_items": _filter_by_item_overlap(
            shared_with_stem.select("key", "stem").toDF("node", "other"), profiles, 1
        ),
        "name_and_items": _build_same_name_links(named_profiles, supplier_items),
    }
    return union_by_name(
        *[
            links.withColumn("evidence", lit(evidence))
            for evidence, links in links_by_evidence.items()
        ]
    )


def _build_same_name_links(
    named_profiles: DataFrame, supplier_items: DataFrame
) -> DataFrame:
    """Build enough links to connect every pair of same-name ids with sufficient item overlap.

    Ids are blocked by name and item, and each is first compared with the id in its block that has the most items.
    Only ids that fail that match are compared with the rest of the block, and only where the item is in the rarer
    half of the smaller item set (prefix filtering, flagged by ``telling``).
    """
    blocking_keys = ["name_key", "item"]
    eligible = named_profiles.filter(col("items") >= MIN_SHARED_ITEMS).select(
        "key", "name_key", "items"
    )
    shared_names = (
        eligible.groupBy("name_key").count().filter(col("count") > 1).select("name_key")
    )
    candidate_items = materialize(
        join_lookup(supplier_items, semi_join(eligible, shared_names), ["key"])
    )
    blocks = candidate_items.groupBy(*blocking_keys).agg(
        count("*").alias("ids"), F.max(struct("items", "key")).alias("widest")
    )
    members = materialize(
        join_lookup(candidate_items, blocks, blocking_keys).withColumnRenamed(
            "key", "node"
        )
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        pairs = (
            candidates.select("node", "other").filter(_is_not_self_loop()).distinct()
        )
        id_items = candidate_items.select("key", "item")
        shared_items = semi_join(
            join_lookup(pairs, id_items.toDF("node", "item"), ["node"]),
            id_items.toDF("other", "item"),
        )
        return _filter_by_item_overlap(shared_items, eligible, MIN_SHARED_ITEMS)

    # Prefix filter: a match shares at least half of the smaller item set, so at least one item in its rarer half.
    ranked_by_rarity = with_running_aggregates(
        members, ["node"], ["ids", "item"], rarer=running_sum(lit(1))
    )
    in_prefix = col("rarer") * 2 <= col("items")
    members = materialize(
        ranked_by_rarity.withColumns({"telling": in_prefix, "other": col("widest.key")})
    )
    links_to_largest = materialize(verify_candidates(members))
    unmatched = anti_join(members, links_to_largest)

    def generate_candidates(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        others = larger.select(
            *blocking_keys,
            col("node").alias("other"),
            col("items").alias("other_items"),
        )
        return join_lookup(
            smaller.filter("telling").drop("other"), others, blocking_keys
        ).filter("items <= other_items")

    return union_by_name(
        links_to_largest,
        verify_candidates(
            union_by_name(
                generate_candidates(unmatched, members),
                generate_candidates(members, unmatched),
            )
        ),
    )


def _is_not_self_loop() -> Column:
    return col("node") != col("other")


def _filter_by_item_overlap(
    shared_items: DataFrame, profiles: DataFrame, min_shared: int
) -> DataFrame:
    """Return the id pairs with sufficient item overlap, given one row per pair and shared item."""
    overlaps = (
        shared_items.filter(_is_not_self_loop())
        .groupBy("node", "other")
        .count()
        .filter(col("count") >= min_shared)
    )
    for endpoint in ("node", "other"):
        overlaps = join_lookup(
            overlaps,
            profiles.select("key", "items").toDF(endpoint, f"{endpoint}_items"),
            [endpoint],
        )
    return overlaps.filter(
        col("count") * 2 >= least("node_items", "other_items")
    ).select("node", "other")


def canonicalize_supplier_ids(
    df: DataFrame, column: str, matches: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each supplier id in ``column`` with its firm's id; ``spread_by`` is used to split skewed ids."""
    aliases = matches.filter(col("supl_id") != col("firm_id")).select(
        col("supl_id").alias(column), "firm_id"
    )
    joined = join_sparse_lookup(df, aliases, column, col(spread_by))
    return joined.withColumn(column, coalesce("firm_id", column)).drop("firm_id")
