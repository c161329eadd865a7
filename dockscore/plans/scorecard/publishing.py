"""Scheduled jobs that publish scorecards. Each can be safely interrupted at any point and restarted."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, url_encode
from pyspark.sql.types import DecimalType, StructType

from dockscore.functions.numbers import zero_if_null
from dockscore.operators import audits, lead_time, scorecard
from dockscore.operators.joins import union_by_name
from dockscore.operators.price import price_scores
from dockscore.operators.quality import quality_scores
from dockscore.operators.selection import (
    ITEM_SUPPLIER_KEY,
    filter_by_items,
    with_family,
)
from dockscore.operators.windows import RUN, ScoreWindow
from dockscore.plans.scoring import Scoring, ScoringSeries
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import materialize, resolve_output_folder
from dockscore.sources.stored import StoredTable
from dockscore.sources.tables import (
    SNAPSHOT_TABLES,
    Source,
    fingerprint_tables,
    open_tables,
)

# DDL schemas of the batch run's output tables. Control totals sum the last column of each table.
RUN_TABLES = {
    "latest_item_prices": "supl_id string, item_id string, poh_id string, ord_date date, price decimal(12,3)",
    "price_report": "item_id string, supl_id string, price_score decimal(12,3)",
    "po_receipt_track": (
        "poh_id string, ord_date date, supl_id string, item_id string, total_ordered bigint, total_received bigint, "
        "avg_price decimal(20,6), received_date date, received_qty bigint"
    ),
    "lead_time_report": "supl_id string, item_id string, lead_time_score decimal(12,3)",
    "supplier_pass_rates": (
        "item_id string, supl_id string, inspected_qty decimal(38,5), passed_qty decimal(38,5), pass_rate decimal(10,5)"
    ),
    "quality_report": "item_id string, supl_id string, pass_rate_score decimal(10,5)",
    "scorecard_full": (
        "item_id string, supl_id string, price_score decimal(12,3), lead_time_score decimal(12,3), "
        "pass_rate_score decimal(10,5), total_score decimal(18,7)"
    ),
    "scorecard_price_lead": (
        "item_id string, supl_id string, price_score decimal(12,3), lead_time_score decimal(12,3), "
        "total_score decimal(16,6)"
    ),
}


class UnreasonableScores(ValueError):
    """Raised when the score audit reports a finding listed in ``fail_on``."""


def scorecard_batch_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    fail_on: tuple[str, ...] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Write the six intermediate tables and both scorecards, and return their control totals.

    Each table is built from its persisted upstream tables and records the run's settings and a fingerprint of the
    input files. Restarting the same run skips completed tables; a different run overwrites them all.
    Source tables opened by the caller have no fingerprint and are treated as unchanged only if ``run_id`` matches.

    Division by zero or an undefined rate produces a null score. To fail the run instead, list the corresponding
    ``unreasonable_scores`` findings in ``fail_on``.
    """
    scoring = Scoring(
        open_tables(spark, source, settings).require(*SNAPSHOT_TABLES), settings
    )
    if fail_on:
        _raise_on_findings(scoring, fail_on)
    folder = resolve_output_folder(spark, output)
    input_fingerprint = (
        fingerprint_tables(spark, source, SNAPSHOT_TABLES)
        if isinstance(source, str)
        else run_id or uuid4().hex
    )
    run_metadata = settings.describe() | {"inputs": input_fingerprint, "run_id": run_id}
    output_tables: dict[str, DataFrame] = {}

    def write_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        schema = StructType.fromDDL(RUN_TABLES[name])
        output_tables[name] = StoredTable(spark, f"{folder}/{name}").ensure(
            lambda: build().to(schema), run_metadata
        )
        return output_tables[name]

    latest_prices = write_table("latest_item_prices", lambda: scoring.latest_prices)
    price_df = write_table(
        "price_report",
        lambda: scorecard.select_price_component(price_scores(latest_prices)),
    )
    tracked_receipts = write_table(
        "po_receipt_track",
        lambda: lead_time.join_receipts_to_totals(
            scoring.order_totals, scoring.receipts
        ),
    )
    lead_time_df = write_table(
        "lead_time_report",
        lambda: _build_lead_time_component(tracked_receipts, scoring),
    )
    pass_rates = write_table(
        "supplier_pass_rates",
        lambda: Scoring(scoring.tables, settings.for_all_families).pass_rates,
    )
    quality_df = write_table(
        "quality_report",
        lambda: scorecard.select_quality_component(
            quality_scores(filter_by_items(pass_rates, scoring.items))
        ),
    )
    write_table(
        "scorecard_full",
        lambda: scorecard.build_full_scorecard(price_df, lead_time_df, quality_df),
    )
    write_table(
        "scorecard_price_lead",
        lambda: scorecard.price_lead_card(price_df, lead_time_df),
    )
    return union_by_name(
        *[_compute_control_totals(name, table) for name, table in output_tables.items()]
    )


def _raise_on_findings(scoring: Scoring, fail_on: tuple[str, ...]) -> None:
    if unknown := set(fail_on) - set(audits.FINDINGS):
        raise ValueError(
            f"unknown findings {sorted(unknown)}; there are {', '.join(audits.FINDINGS)}"
        )
    findings = audits.audit_scores(
        scoring.price_scores, scoring.lead_scores, scoring.quality_scores
    )
    if (
        counts := findings.filter(col("finding").isin(*fail_on))
        .groupBy("finding")
        .count()
        .collect()
    ):
        raise UnreasonableScores(
            ", ".join(
                f"{finding}: {pair_count} pairs"
                for finding, pair_count in sorted(counts)
            )
        )


def _build_lead_time_component(
    tracked_receipts: DataFrame, scoring: Scoring
) -> DataFrame:
    order_metrics = lead_time.order_tallies(
        lead_time.aggregate_tracked_deliveries(tracked_receipts),
        scoring.settings.lead_standard_days,
    )
    return scorecard.select_lead_time_component(
        filter_by_items(
            lead_time.lead_scores(lead_time.exclude_returned(order_metrics)),
            scoring.items,
        )
    )


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    control_col = col(df.columns[-1])
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        count_if(control_col.isNull()).alias("null_count"),
        zero_if_null(F.sum(control_col.cast(DecimalType(38, 7)))).alias("control_sum"),
    )


def scorecard_refresh_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    days_before: int = 7,
) -> DataFrame:
    """Merge the new scorecard into the stored one and return the merge action for each item-supplier pair.

    If no scorecard is stored, the table is initialized as of ``days_before`` days ago. Changes are logged before
    they are applied. The refresh is idempotent: rerunning it changes nothing and returns the same change log.
    """
    tables = open_tables(spark, source, settings).require(*SNAPSHOT_TABLES)
    folder = resolve_output_folder(spark, output)
    target_table = StoredTable(spark, f"{folder}/current_scorecard")
    change_log = StoredTable(spark, f"{folder}/last_refresh")
    if target_table.exists:
        new_card = Scoring(tables, settings).card
    else:
        previous_settings = settings.days_earlier(days_before)
        windows = [
            ScoreWindow.as_known(previous_settings),
            ScoreWindow.recent(settings),
        ]
        cards = materialize(ScoringSeries(tables, settings, windows).card)
        old_card, new_card = (
            cards.filter(col(RUN) == run).drop(RUN) for run in range(len(windows))
        )
        target_table.replace(old_card, previous_settings.describe())
    comparison = materialize(scorecard.compare_cards(target_table.read(), new_card))
    changes = comparison.filter(col("merge_action") != "unchanged")
    if change_log.note != settings.describe() or not changes.isEmpty():
        change_log.replace(comparison, settings.describe())
        upserts = changes.filter(col("merge_action") != "delete").select(
            *ITEM_SUPPLIER_KEY, "new.*"
        )
        target_table.upsert(
            upserts, changes.select(*ITEM_SUPPLIER_KEY), settings.describe()
        )
    return change_log.read().select(
        *ITEM_SUPPLIER_KEY,
        "merge_action",
        col("old.total_score").alias("old_total"),
        col("new.total_score").alias("new_total"),
    )


def scorecard_all_families(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Score all product families in one run and overwrite the published scorecards, partitioned by family."""
    scoring = Scoring.open(spark, source, settings.for_all_families)
    cards = with_family(scoring.card, scoring.items).select(
        "family", *scoring.card.columns
    )
    # Family names are free text, so partition by a URL-encoded copy.
    output_df = cards.withColumn("family_folder", url_encode("family")).hint(
        "rebalance", "family_folder"
    )
    return (
        _get_family_table(spark, resolve_output_folder(spark, output))
        .replace(output_df, settings.describe())
        .drop("family_folder")
    )


def read_family_scorecards(
    spark: SparkSession, output: str, family: str | None
) -> DataFrame:
    """Read the published scorecards for one family, using partition pruning to skip the others."""
    partition_filter = col("family_folder").eqNullSafe(
        url_encode(lit(family).cast("string"))
    )
    return (
        _get_family_table(spark, output)
        .read()
        .filter(partition_filter)
        .drop("family_folder")
    )


def _get_family_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/family_scorecards", partition_by="family_folder"
    )
