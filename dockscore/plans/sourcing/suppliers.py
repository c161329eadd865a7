"""Supplier entity resolution and market clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockscore.operators.graph import cluster_suppliers_by_shared_items
from dockscore.operators.identity import match_suppliers, canonicalize_supplier_ids
from dockscore.plans.pricing.prices import load_purchases
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import materialize
from dockscore.sources.tables import Source, open_tables


def sourcing_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster suppliers into markets by shared items. Relative scores are comparable only within a market."""
    return cluster_suppliers_by_shared_items(load_purchases(spark, source, settings))


def supplier_identity_matching(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match supplier IDs that refer to the same firm, using ID variants, manually entered names and shared items."""
    tables = open_tables(spark, source, settings)
    return match_suppliers(tables.headers, tables.lines, tables.log, settings)


def scorecard_by_firm(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the full scorecard with canonical supplier IDs, so a firm is not split or compared against itself."""
    tables = open_tables(spark, source, settings)
    matches = materialize(
        match_suppliers(tables.headers, tables.lines, tables.log, settings).filter(
            "firm_ids > 1"
        )
    )
    canonical_tables = tables.replace(
        po_headers=canonicalize_supplier_ids(
            tables.headers, "supl_id", matches, spread_by="poh_id"
        ),
        inventory_log=canonicalize_supplier_ids(
            tables.log, "xvar_supl_id", matches, spread_by="entry_id"
        ),
    )
    return Scoring(canonical_tables, settings).card
