"""Scorecard history: monthly backfills, restatements and score change attribution."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    explode,
    get,
    lit,
    shiftright,
    when,
)
from pyspark.sql.types import DecimalType

from dockscore.functions.dates import shift_month
from dockscore.operators.explanation import explain_changes
from dockscore.operators.ordering import lag_one_month
from dockscore.operators.scorecard import SCORECARD_VALUE_COLUMNS
from dockscore.operators.selection import ITEM_SUPPLIER_KEY, filter_by_items
from dockscore.operators.windows import RUN, ScoreWindow
from dockscore.plans.scoring import ScoringSeries, build_window_scorecards
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import materialize, resolve_output_folder
from dockscore.sources.stored import StoredTable
from dockscore.sources.tables import SNAPSHOT_TABLES, ErpTables, Source, open_tables


def get_month_starts(settings: Settings, months: int) -> list[date]:
    """Return the first day of each of the last ``months`` months, including the as-of month."""
    return [shift_month(settings.as_of_day, offset) for offset in range(1 - months, 1)]


def build_monthly_scorecards(
    tables: ErpTables, settings: Settings, month_starts: Sequence[date]
) -> DataFrame:
    """Build a scorecard for the lookback window ending before each of ``month_starts``, identified by ``as_of``."""
    cards = build_window_scorecards(
        tables, settings, [ScoreWindow.ending(day, settings) for day in month_starts]
    )
    return cards.select(
        get(lit(list(month_starts)), RUN).alias("as_of"),
        *ITEM_SUPPLIER_KEY,
        *SCORECARD_VALUE_COLUMNS,
    )


def scorecard_monthly_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    months: int = 10,
    rerun: tuple[date, ...] = (),
    months_per_pass: int = 6,
) -> DataFrame:
    """Backfill month-start scorecards and return the history with month-over-month changes in total score.

    Only missing months and those listed in ``rerun`` are scored. Each batch of ``months_per_pass`` months shares
    one read of the source tables and is committed independently.
    """
    if any(day.day != 1 for day in rerun):
        raise ValueError("rerun takes the first days of months")
    tables = open_tables(spark, source, settings).require(*SNAPSHOT_TABLES)
    history = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output)}/scorecard_history",
        partition_by="as_of",
    )
    scoring_config = settings.describe() | {"as_of": None}
    if history.exists and history.note["settings"] != scoring_config:
        raise ValueError(
            "the stored history was scored under other settings; name another output folder"
        )

    completed_months = set(map(date.fromisoformat, history.note.get("months", [])))
    pending_months = sorted(
        set(get_month_starts(settings, months)) - completed_months | set(rerun)
    )
    for batch in batched(pending_months, months_per_pass):
        stale_partitions = (
            spark.range(1).select(explode(lit(list(batch))).alias("as_of"))
            if completed_months & set(batch)
            else None
        )
        completed_months.update(batch)
        metadata = {
            "settings": scoring_config,
            "months": sorted(map(date.isoformat, completed_months)),
        }
        history.upsert(
            build_monthly_scorecards(tables, settings, batch).hint(
                "rebalance", "as_of"
            ),
            stale_partitions,
            metadata,
        )

    change = col("total_score") - lag_one_month(
        "total_score", ITEM_SUPPLIER_KEY, "as_of"
    )
    return history.read().withColumn("total_change", change.cast(DecimalType(19, 7)))


def score_restatements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, months: int = 10
) -> DataFrame:
    """Report how backdated log entries changed the month-start scorecards after publication.

    Items are scored independently, so only those with late-arriving entries are rescored.
    """
    tables = open_tables(spark, source, settings)
    month_starts = get_month_starts(settings, months)
    restated_windows = [ScoreWindow.ending(day, settings) for day in month_starts]
    published_windows = [
        replace(
            window, posted_before=datetime.combine(window.dated_before, time.min, UTC)
        )
        for window in restated_windows
    ]
    late_entry_filters = [
        restated.holds_entry() & (col("posted_at") >= published.posted_before)
        for restated, published in zip(restated_windows, published_windows)
    ]
    affected_item_ids = (
        tables.log.filter(reduce(or_, late_entry_filters)).select("item_id").distinct()
    )
    items = materialize(filter_by_items(tables.items, affected_item_ids))
    interleaved_windows = [
        window
        for window_pair in zip(published_windows, restated_windows)
        for window in window_pair
    ]
    cards = build_window_scorecards(
        tables.replace(item_master=items), settings, interleaved_windows
    )

    was_published = col(RUN) % 2 == 0
    total = col("total_score")
    comparison = cards.groupBy(
        get(lit(month_starts), shiftright(RUN, 1)).alias("as_of"), *ITEM_SUPPLIER_KEY
    ).agg(
        when(bool_and(was_published), "removed")
        .when(bool_or(was_published), "changed")
        .otherwise("added")
        .alias("restatement"),
        F.max(when(was_published, total)).alias("published_total"),
        F.max(when(~was_published, total)).alias("restated_total"),
    )
    same_total = col("published_total").eqNullSafe(col("restated_total"))
    return comparison.filter((col("restatement") != "changed") | ~same_total)


def score_change_explanation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    days_before: int = 7,
) -> DataFrame:
    """Break down each item-supplier pair's score change by cause, relative to the run ``days_before`` days ago."""
    previous_settings = settings.days_earlier(days_before)
    windows = [
        ScoreWindow.as_known(previous_settings),
        ScoreWindow.recent(previous_settings),
        ScoreWindow.recent(settings),
    ]
    scoring = ScoringSeries(open_tables(spark, source, settings), settings, windows)
    return explain_changes(
        scoring.latest_prices,
        scoring.deliveries,
        scoring.pass_rates,
        settings.lead_standard_days,
    )
