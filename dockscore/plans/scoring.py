"""Scoring pipeline from source tables to scorecards, exposing each intermediate stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockscore.operators import lead_time, price, quality, scorecard, selection
from dockscore.operators.joins import bloom_prefilter, union_by_name
from dockscore.operators.windows import (
    MAX_RUNS,
    RUN,
    RUNS,
    ScoreWindow,
    explode_runs,
    with_run_mask,
)
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.schemas import NON_REPORT_COLUMNS
from dockscore.sources.scratch import ScratchSpace
from dockscore.sources.stored import unsorted_writes
from dockscore.sources.tables import ErpTables, Source, open_tables


class Scoring:
    """Scoring pipeline for the configured lookback window, with each stage exposed as a lazy DataFrame."""

    # Extra grouping keys used before (_source_keys) and after (_by) the order-receipt and lot-move joins.
    _source_keys: Sequence[str] = ()
    _by: Sequence[str] = ()

    def __init__(self, tables: ErpTables, settings: Settings = DEFAULTS):
        self.tables = tables
        self.settings = settings

    @staticmethod
    def open(
        spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ) -> Scoring:
        return Scoring(open_tables(spark, source, settings), settings)

    def read_once(self) -> Scoring:
        """Materialize the inventory log and order lines to scratch tables for later stages, scanning each once.

        Without this, a scorecard scans the log three times and joins the lines to their headers twice. Only the
        rows and columns needed for scoring are kept, with receipts and moves in separate partitions.
        """
        scoring = self._narrowed or self
        spark = self.items.sparkSession
        scratch = ScratchSpace(spark)
        with unsorted_writes(spark, partitions=2):
            scoring.log = scratch.keep(
                self.scored_entries.drop(*NON_REPORT_COLUMNS["inventory_log"]),
                ["tran_type"],
            )
        scoring.order_lines = scratch.keep(
            scoring.order_lines.drop("po_status", *NON_REPORT_COLUMNS["po_headers"])
        )
        return self

    @cached_property
    def headers(self) -> DataFrame:
        return self.tables.headers.filter(
            ScoreWindow.recent(self.settings).holds_order()
        )

    @cached_property
    def log(self) -> DataFrame:
        return self.tables.log.filter(ScoreWindow.recent(self.settings).holds_entry())

    @cached_property
    def items(self) -> DataFrame:
        return selection.filter_eligible_items(self.tables.items, self.settings)

    @cached_property
    def scored_entries(self) -> DataFrame:
        """Receipts and moves used for scoring. Includes ineligible items if there are too many IDs to broadcast."""
        settings = self.settings
        is_move = selection.is_inspection_move(settings) | selection.is_pass_move(
            settings
        )
        is_scorable = selection.is_receipt(settings) | (
            is_move & selection.has_lot_key(settings)
        )
        return (self._narrowed or self).log.filter(is_scorable)

    @cached_property
    def order_lines(self) -> DataFrame:
        lines = bloom_prefilter(self.tables.lines, self.headers, selection.REVISION_KEY)
        return selection.order_lines(self.headers, lines, self.settings)

    @cached_property
    def latest_prices(self) -> DataFrame:
        return self._for_items(lambda scoring: price.latest_prices(scoring.order_lines))

    @cached_property
    def price_scores(self) -> DataFrame:
        return price.price_scores(self.latest_prices, self._by)

    @cached_property
    def order_totals(self) -> DataFrame:
        return lead_time.order_totals(self.order_lines, self._source_keys)

    @cached_property
    def receipts(self) -> DataFrame:
        return lead_time.select_whole_unit_receipts(
            self.log, self.settings, self._source_keys
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        return lead_time.build_daily_deliveries(self.order_totals, self.receipts)

    @cached_property
    def order_tallies(self) -> DataFrame:
        return lead_time.order_tallies(
            self.deliveries, self.settings.lead_standard_days, self._by
        )

    @cached_property
    def order_scores(self) -> DataFrame:
        return lead_time.exclude_returned(self.order_tallies)

    @cached_property
    def lead_scores(self) -> DataFrame:
        return self._for_items(
            lambda scoring: lead_time.lead_scores(scoring.order_scores, self._by)
        )

    @cached_property
    def lot_receipts(self) -> DataFrame:
        return quality.lot_receipts(self.log, self.settings, self._source_keys)

    @cached_property
    def lot_moves(self) -> DataFrame:
        return quality.lot_moves(self.log, self.settings, self._source_keys)

    @cached_property
    def lots(self) -> DataFrame:
        return quality.get_inspected_lots(self.lot_receipts, self.lot_moves)

    @cached_property
    def pass_rates(self) -> DataFrame:
        return self._for_items(
            lambda scoring: quality.pass_rates(scoring.lots, self._by)
        )

    @cached_property
    def quality_scores(self) -> DataFrame:
        return quality.quality_scores(self.pass_rates, self._by)

    @cached_property
    def price_lead_card(self) -> DataFrame:
        return scorecard.price_lead_card(*self._price_and_lead(), self._by)

    @cached_property
    def card(self) -> DataFrame:
        quality_component = scorecard.select_quality_component(
            self.quality_scores, self._by
        )
        return scorecard.build_full_scorecard(
            *self._price_and_lead(), quality_component, self._by
        )

    def _price_and_lead(self) -> tuple[DataFrame, DataFrame]:
        return scorecard.select_price_component(
            self.price_scores, self._by
        ), scorecard.select_lead_time_component(self.lead_scores, self._by)

    def _for_items(self, build_stage: Callable[[Scoring], DataFrame]) -> DataFrame:
        """Build a stage filtered to eligible items.

        Items are scored independently, so the filter can be applied at any point. It is pushed down to the scans
        if the IDs can be broadcast, and otherwise applied last to minimize the rows shuffled by item.
        """
        return (
            build_stage(self._narrowed)
            if self._narrowed
            else selection.filter_by_items(build_stage(self), self.items)
        )

    @cached_property
    def _narrowed(self) -> Scoring | None:
        item_ids = selection.try_broadcast_item_ids(self.items)
        if item_ids is None:
            return None
        return self._on(
            self.tables.transform(
                lambda df: selection.filter_by_items(df, item_ids),
                "po_lines",
                "inventory_log",
            )
        )

    def _on(self, tables: ErpTables) -> Scoring:
        return Scoring(tables, self.settings)


class ScoringSeries(Scoring):
    """Scoring pipeline for multiple windows in one pass. Scores and scorecards hold the window index in ``run``.

    To avoid duplicating source rows across overlapping windows, each row is tagged with a bitmask of its runs.
    The mask is exploded only after the large shuffles, just before aggregating by item and supplier.
    """

    _source_keys = (RUNS,)
    _by = (RUN,)

    def __init__(
        self, tables: ErpTables, settings: Settings, windows: Sequence[ScoreWindow]
    ):
        super().__init__(tables, settings)
        self._windows = windows

    @cached_property
    def headers(self) -> DataFrame:
        return with_run_mask(
            self.tables.headers, [window.holds_order() for window in self._windows]
        )

    @cached_property
    def log(self) -> DataFrame:
        return with_run_mask(
            self.tables.log, [window.holds_entry() for window in self._windows]
        )

    @cached_property
    def latest_prices(self) -> DataFrame:
        def get_latest_prices_by_run(scoring: Scoring) -> DataFrame:
            latest_lines_by_mask = price.get_latest_lines(
                scoring.order_lines, self._source_keys
            )
            return price.latest_prices(
                explode_runs(latest_lines_by_mask, RUNS), self._by
            )

        return self._for_items(get_latest_prices_by_run)

    @cached_property
    def deliveries(self) -> DataFrame:
        totals = self.order_totals.withColumnRenamed(RUNS, "order_runs")
        deliveries = lead_time.build_daily_deliveries(
            totals, self.receipts, self._source_keys
        )
        return explode_runs(deliveries, RUNS, "order_runs")

    @cached_property
    def lots(self) -> DataFrame:
        return explode_runs(
            quality.get_inspected_lots_by_run(self.lot_receipts, self.lot_moves), RUNS
        )

    def _on(self, tables: ErpTables) -> Scoring:
        return ScoringSeries(tables, self.settings, self._windows)


def build_window_scorecards(
    tables: ErpTables, settings: Settings, windows: Sequence[ScoreWindow]
) -> DataFrame:
    """Build a scorecard per window, identified by ``run``, in batches of up to ``MAX_RUNS`` to fit the bitmask."""

    def score_batch(offset: int) -> DataFrame:
        series = ScoringSeries(tables, settings, windows[offset : offset + MAX_RUNS])
        return series.card.withColumn(RUN, col(RUN) + offset)

    return union_by_name(*map(score_batch, range(0, len(windows), MAX_RUNS)))
