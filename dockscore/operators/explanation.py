"""Attribute the change in each item-supplier pair's total score between two runs to its causes.

The old run is transformed into the new one step by step, and each step's change is attributed to its cause, so
the contributions sum to the total change. The steps, in order, add the pair's new orders, receipts and lots, add
its new returns, drop its rows that aged out of the window, and update its competitors' values. A pair's own
value feeds into the item's standard; that effect is attributed to the pair's own step, so a sole supplier never
has a competitor contribution.

The inputs have a ``run`` column: OLD, GROWN (the old window extended to include all newer data) or NEW.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    element_at,
    greatest,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from dockscore.functions.numbers import midpoint
from dockscore.functions.scores import (
    THREE_SCORE_TOTAL_TYPE,
    mean_score,
    price_score,
    stored_lead_score,
    stored_quality_score,
)
from dockscore.operators.joins import join_lookup
from dockscore.operators.lead_time import SCORED_ORDER_KEYS, order_tallies
from dockscore.operators.quantiles import median_positions, compute_order_statistics
from dockscore.operators.selection import ITEM_SUPPLIER_KEY
from dockscore.operators.standards import compute_item_standards
from dockscore.operators.windows import RUN
from dockscore.sources.scratch import materialize

OLD, GROWN, NEW = range(3)

# The causes of change for each score, in step order.
CAUSES = {
    "price": ("own_price", "rival_prices"),
    "lead": ("new_receipts", "returns", "orders_aged_out"),
    "quality": ("new_lots", "lots_aged_out", "rival_pass_rates"),
}


def explain_changes(
    prices: DataFrame, deliveries: DataFrame, pass_rates: DataFrame, standard_days: int
) -> DataFrame:
    """Return each cause's contribution to ``total_change`` and the ``main_cause`` per pair on either scorecard."""
    paths = {
        "price": _build_relative_score_path(prices, "price", price_score, [NEW]),
        "lead": _build_lead_score_path(deliveries, standard_days),
        "quality": _build_relative_score_path(
            pass_rates, "pass_rate", stored_quality_score, [GROWN, NEW]
        ),
    }
    price, lead, quality = (
        path.select(*ITEM_SUPPLIER_KEY, struct("path", "runs").alias(name))
        for name, path in paths.items()
    )
    pairs = (
        price.join(lead, ITEM_SUPPLIER_KEY)
        .join(quality, ITEM_SUPPLIER_KEY)
        .filter(_is_on_scorecard(OLD) | _is_on_scorecard(NEW))
    )

    totals = {"old_total": _total_score(OLD), "new_total": _total_score(NEW)}
    change = col("new_total") - col("old_total")
    contributions = {
        cause: when(change.isNotNull(), (after - before).cast("double") / len(CAUSES))
        for score, causes in CAUSES.items()
        for cause, (before, after) in zip(
            causes, pairwise(_scores_by_step(score)), strict=True
        )
    }
    status = (
        when(~_is_on_scorecard(OLD), "entered")
        .when(~_is_on_scorecard(NEW), "left")
        .when(col("old_total").eqNullSafe(col("new_total")), "unchanged")
        .otherwise("changed")
    )
    explained = pairs.withColumns(totals).withColumns(
        {"status": status, "total_change": change, **contributions}
    )
    main_cause = _main_cause(list(contributions)).alias("main_cause")
    return explained.select(
        *ITEM_SUPPLIER_KEY,
        "status",
        *totals,
        "total_change",
        *contributions,
        main_cause,
    )


def _value_in_run(run: int, value: Column | str) -> Column:
    """Return an aggregate expression that selects ``value`` from the group's single row for ``run``."""
    return F.max(when(col(RUN) == run, col(value) if isinstance(value, str) else value))


def _has_score(score: str, run: int) -> Column:
    return col(f"{score}.runs")[run]


def _is_on_scorecard(run: int) -> Column:
    return (
        _has_score("price", run) & _has_score("lead", run) & _has_score("quality", run)
    )


def _total_score(run: int) -> Column:
    """Return the old or new total score: the mean of the first or last scores in the paths, respectively."""
    endpoints = [
        element_at(f"{score}.path", 1 if run == OLD else -1) for score in CAUSES
    ]
    return when(_is_on_scorecard(run), mean_score(endpoints, THREE_SCORE_TOTAL_TYPE))


def _scores_by_step(score: str) -> list[Column]:
    """Return the score before and after each step. Nulls are forward-filled, deferring the change to the next step."""
    path = [col(f"{score}.path")[step] for step in range(len(CAUSES[score]) + 1)]
    return [coalesce(*reversed(path[: step + 1])) for step in range(len(path))]


def _main_cause(causes: list[str]) -> Column:
    """Return the cause with the largest absolute contribution, or the reason a pair entered or left the scorecard."""
    largest = greatest(
        *[
            struct(F.abs(cause).alias("size"), lit(cause).alias("cause"))
            for cause in causes
        ]
    )
    entry_cause = when(~_has_score("price", OLD), "own_price").when(
        ~_has_score("lead", OLD), "new_receipts"
    )
    exit_cause = when(~_has_score("lead", GROWN), "returns").when(
        ~_has_score("lead", NEW), "orders_aged_out"
    )
    status = col("status")
    return (
        when(status == "entered", entry_cause.otherwise("new_lots"))
        .when(status == "left", exit_cause.otherwise("lots_aged_out"))
        .when(largest["size"] > 0, largest["cause"])
        .when(status == "changed", "undefined_score")
    )


def _build_lead_score_path(deliveries: DataFrame, standard_days: int) -> DataFrame:
    """Return each pair's lead-time score at every step (``path``) and whether each run has a score (``runs``)."""
    gross_deliveries = deliveries.withColumn(
        "received_qty", col("received_qty") + col("returned_qty")
    )
    runs = (OLD, GROWN, NEW)
    orders = (
        order_tallies(gross_deliveries, standard_days, [RUN])
        .groupBy(*SCORED_ORDER_KEYS)
        .agg(
            array(*[_value_in_run(run, "order_score") for run in runs]).alias("score"),
            array(*[_value_in_run(run, col("return_rows") == 0) for run in runs]).alias(
                "counts"
            ),
        )
    )
    score = col("score")
    is_eligible = col("counts")
    step_scores = [
        when(is_eligible[OLD], score[OLD]),
        when(coalesce(is_eligible[OLD], lit(True)), score[GROWN]),
        when(is_eligible[GROWN], score[GROWN]),
        when(is_eligible[NEW], score[NEW]),
    ]
    return orders.groupBy(*ITEM_SUPPLIER_KEY).agg(
        array(
            *[stored_lead_score(avg(step_score)) for step_score in step_scores]
        ).alias("path"),
        array(*[count_if(is_eligible[run]) > 0 for run in runs]).alias("runs"),
    )


def _build_relative_score_path(
    pairs: DataFrame,
    value_col: str,
    score_fn: Callable[[Column, Column], Column],
    own_step_runs: list[int],
) -> DataFrame:
    """Return each pair's ``path`` and ``runs`` for a score that is relative to the item's standard."""
    values = materialize(pairs.select(RUN, *ITEM_SUPPLIER_KEY, value_col))
    base_positions = {
        "first": col("nulls") + 1,
        **median_positions(),
        "last": col("size"),
    }
    positions = {
        f"{name}_{offset + 1}": position + offset
        for name, position in base_positions.items()
        for offset in (-1, 0, 1)
    }
    old_stats = compute_order_statistics(
        values.filter(col(RUN) == OLD), ["item_id"], value_col, positions
    )
    new_standards = compute_item_standards(
        values.filter(col(RUN) == NEW), value_col
    ).select("item_id", "standard_sum")
    pair_values = values.groupBy(*ITEM_SUPPLIER_KEY).agg(
        array(*[_value_in_run(run, value_col) for run in (OLD, GROWN, NEW)]).alias(
            "own"
        ),
        array(*[bool_or(col(RUN) == run) for run in (OLD, GROWN, NEW)]).alias("runs"),
    )
    own_values = col("own")
    step_values = [own_values[run] for run in (OLD, *own_step_runs)]
    step_standard_sums = [
        _standard_sum_with_replaced_value(own_values[OLD], step_value)
        for step_value in step_values
    ]
    path = zip_with(
        array(*step_values, own_values[NEW]),
        array(*step_standard_sums, "standard_sum"),
        score_fn,
    )
    joined = join_lookup(
        join_lookup(pair_values, old_stats, ["item_id"], "left"),
        new_standards,
        ["item_id"],
        "left",
    )
    return joined.select(*ITEM_SUPPLIER_KEY, path.alias("path"), "runs")


def _standard_sum_with_replaced_value(old: Column, new: Column) -> Column:
    """Recompute an item's old standard sum with one supplier's value changed from ``old`` to ``new``.

    Changing one value moves each order statistic at most as far as its neighbour in that direction.
    """

    def adjust_statistic(name: str) -> Column:
        lower, current, upper = (col(f"{name}_{index}") for index in range(3))
        increased = when(
            (new > old) & (current >= old), least(greatest(new, current), upper)
        )
        return increased.when(
            (new < old) & (current <= old), greatest(least(new, current), lower)
        ).otherwise(current)

    return (
        adjust_statistic("first")
        + adjust_statistic("last")
        + midpoint(adjust_statistic("lower_middle"), adjust_statistic("upper_middle"))
    )
