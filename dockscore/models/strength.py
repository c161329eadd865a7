"""Fit Bradley-Terry supplier strengths from pairwise comparisons (contests) within each item.

Every two suppliers of an item form a contest, but the contests are never enumerated. Wins are derived from ranks.
Expected wins are a smooth function of log strength, so an item's suppliers are mapped onto a fixed log-strength
grid by cubic interpolation, and only grid points are compared. The approximation error is about 1e-5 wins per
contest. Both sides are treated symmetrically, so the expected wins of a contest still sum to exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    col,
    collect_list,
    count,
    exp,
    floor,
    greatest,
    lit,
    log,
    struct,
)
from pyspark.sql.types import DecimalType

from dockscore.functions.numbers import logistic, zero_if_null
from dockscore.models.fixed_point import solve
from dockscore.operators.joins import join_lookup
from dockscore.operators.ordering import with_rank_counts
from dockscore.operators.selection import ITEM_SUPPLIER_KEY
from dockscore.sources.scratch import materialize

_GRID_STEP = 0.25
_LOG_TOLERANCE = 0.005
# Correction for self-comparison, which contributes half a win and a slope just above _OWN_SLOPE.
_OWN_WINS, _OWN_SLOPE = 0.5, 0.2499
_MIN_SLOPE = 0.01

# The four grid points around a position, with their Lagrange weights; t is the fractional offset from the point below.
_CUBIC_WEIGHTS = """stack(4,
    below - 1, -t * (t - 1) * (t - 2) / 6,
    below,     (t + 1) * (t - 1) * (t - 2) / 2,
    below + 1, -(t + 1) * t * (t - 2) / 2,
    below + 2, (t + 1) * t * (t - 1) / 6
) AS (point, weight)"""


def fit_strength_ratings(scorecards: DataFrame, prior_contests: int) -> DataFrame:
    """Return each supplier's contest count, wins and strength; a tie counts as half a win.

    As a prior, every supplier also wins half of ``prior_contests`` against an opponent of strength 1. This fixes
    the scale and keeps the strength of an unbeaten supplier finite.
    """
    supplier_counts = scorecards.groupBy("item_id").agg(count("*").alias("suppliers"))
    item_results = materialize(
        join_lookup(
            with_rank_counts(scorecards, ["item_id"], "total_score"),
            supplier_counts,
            ["item_id"],
        ).select(
            *ITEM_SUPPLIER_KEY,
            (col("suppliers") - 1).alias("contests"),
            (2 * (col("suppliers") - col("higher")) - col("tied") - 1).alias(
                "half_wins"
            ),
        )
    )
    supplier_results = item_results.groupBy("supl_id").agg(
        F.sum("contests").alias("contests"),
        (F.sum("half_wins").cast(DecimalType(20)) / 2)
        .cast(DecimalType(20, 1))
        .alias("wins"),
    )
    contested_pairs = item_results.filter(col("contests") > 0).select(
        *ITEM_SUPPLIER_KEY
    )

    prior_win_prob = logistic(col("value"))
    prior_slope = greatest(
        prior_contests * prior_win_prob * (1 - prior_win_prob), lit(_MIN_SLOPE)
    )
    gradient = (
        col("wins") - zero_if_null("expected") + prior_contests * (0.5 - prior_win_prob)
    )
    newton_step = {
        "change": asinh(gradient / (greatest("slope", lit(0.0)) + prior_slope)),
        "error": F.abs(gradient) / prior_slope,
        "magnitude": lit(1.0),
    }

    def compute_update(ratings: DataFrame) -> DataFrame:
        contributions = _estimate_expected_wins_on_grid(
            join_lookup(
                contested_pairs, ratings.select("supl_id", "value"), ["supl_id"]
            )
        )
        totals = contributions.groupBy("supl_id").agg(
            F.sum("expected").alias("expected"), F.sum("slope").alias("slope")
        )
        return ratings.join(totals, "supl_id", "left").withColumns(newton_step)

    smoothed_wins = col("wins") + prior_contests / 2
    smoothed_losses = col("contests") - col("wins") + prior_contests / 2
    solution = solve(
        supplier_results.withColumn("value", log(smoothed_wins / smoothed_losses)),
        compute_update,
        lambda _: _LOG_TOLERANCE,
    )
    return solution.select(*supplier_results.columns, exp("value").alias("strength"))


def _with_expected_wins(grid_points: DataFrame) -> DataFrame:
    """Add ``expected`` wins and their ``slope`` at each point's log strength ``value``; assumes few points per item."""

    def add_opponent(acc: Column, opponent: Column) -> Column:
        win_prob = logistic(col("value") - opponent["value"])
        return array(
            acc[0] + opponent["mass"] * win_prob,
            acc[1] + opponent["mass"] * win_prob * (1 - win_prob),
        )

    return (
        grid_points.withColumn(
            "field",
            collect_list(struct("value", "mass")).over(Window.partitionBy("item_id")),
        )
        .withColumn(
            "totals", aggregate("field", lit([-_OWN_WINS, -_OWN_SLOPE]), add_opponent)
        )
        .select(
            *grid_points.columns,
            col("totals")[0].alias("expected"),
            col("totals")[1].alias("slope"),
        )
    )


def _estimate_expected_wins_on_grid(pair_ratings: DataFrame) -> DataFrame:
    """Return the weighted contributions to each supplier's ``expected`` wins and ``slope``, one per interpolation point."""
    position = col("value") / _GRID_STEP
    grid_positions = pair_ratings.withColumns(
        {"below": floor(position), "t": position - floor(position)}
    )
    grid_weights = grid_positions.selectExpr(*ITEM_SUPPLIER_KEY, _CUBIC_WEIGHTS)
    grid_points = grid_weights.groupBy("item_id", "point").agg(
        F.sum("weight").alias("mass")
    )
    grid_estimates = _with_expected_wins(
        grid_points.withColumn("value", col("point") * _GRID_STEP)
    )
    weighted_cols = [
        (col("weight") * col(name)).alias(name) for name in ("expected", "slope")
    ]
    return join_lookup(grid_weights, grid_estimates, ["item_id", "point"]).select(
        "supl_id", *weighted_cols
    )
