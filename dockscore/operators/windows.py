"""Date windows that select the orders and log entries included in a scorecard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    col,
    explode,
    length,
    sequence,
    when,
)

from dockscore.functions.dates import format_business_date
from dockscore.settings import Settings

RUN, RUNS = "run", "runs"
MAX_RUNS = 63


@dataclass(frozen=True)
class ScoreWindow:
    """A date range starting at ``first_day`` (inclusive). The upper bounds are optional and exclusive."""

    first_day: date
    ordered_before: date | None = None
    dated_before: date | None = None
    posted_before: datetime | None = None

    @classmethod
    def recent(cls, settings: Settings) -> ScoreWindow:
        """Return the lookback window of a live run. It has no upper bound, so future-dated rows are included."""
        return cls(settings.first_day)

    @classmethod
    def as_known(cls, settings: Settings) -> ScoreWindow:
        """Return the point-in-time window of a past live run: orders placed and entries posted before its as-of time."""
        return cls(
            settings.first_day,
            ordered_before=settings.as_of_day,
            posted_before=settings.as_of,
        )

    @classmethod
    def ending(cls, end_date: date, settings: Settings) -> ScoreWindow:
        """Return the lookback window up to ``end_date`` (exclusive), based on business dates only."""
        return cls(
            end_date - timedelta(days=settings.lookback_days),
            ordered_before=end_date,
            dated_before=end_date,
        )

    def holds_order(self) -> Column:
        return self._holds("ord_date", self.ordered_before)

    def holds_entry(self) -> Column:
        in_date_range = self._holds("tran_date", self.dated_before)
        return (
            in_date_range & (col("posted_at") < self.posted_before)
            if self.posted_before
            else in_date_range
        )

    def _holds(self, date_col: str, end_date: date | None) -> Column:
        """Compare dates as strings to allow predicate pushdown. Invalid dates are dropped downstream when parsed."""
        on_or_after_start = col(date_col) >= format_business_date(self.first_day)
        return (
            on_or_after_start & (col(date_col) < format_business_date(end_date))
            if end_date
            else on_or_after_start
        )


def with_run_mask(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Filter to rows matching any condition and add a ``runs`` bitmask with bit n set if condition n matches."""
    if len(conditions) > MAX_RUNS:
        raise ValueError(f"at most {MAX_RUNS} windows can be scored in one pass")
    run_mask = sum(
        when(condition, 1 << run_index).otherwise(0).cast("long")
        for run_index, condition in enumerate(conditions)
    )
    return df.filter(reduce(or_, conditions)).withColumn(RUNS, run_mask)


def explode_runs(df: DataFrame, *mask_cols: str) -> DataFrame:
    """Explode each row into one row per bit set in all ``mask_cols``, with the bit index in ``run``."""
    run_mask = reduce(lambda a, b: a.bitwiseAND(b), map(col, mask_cols))
    lowest_bit = bit_count(run_mask.bitwiseXOR(run_mask - 1)) - 1
    highest_bit = length(F.bin(run_mask)) - 1
    exploded = df.withColumn(
        RUN, explode(when(run_mask != 0, sequence(lowest_bit, highest_bit)))
    )
    return exploded.filter(bit_get(run_mask, RUN) == 1).drop(*mask_cols)
