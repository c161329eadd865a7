"""Allocate each item's demand to its suppliers to maximize the total score, subject to supplier capacity.

This is a transportation problem, solved using only per-item and per-supplier aggregates. Each supplier has a dual
price (``toll``) that rises while requests exceed its capacity, and each item requests a reallocation towards the
suppliers with the highest net score (score minus toll). Suppliers accept increases only up to their spare capacity,
so every intermediate plan is feasible. By duality, any set of tolls gives an upper bound on the optimal total, and
the solver stops once the duality gap is within tolerance.

Item-supplier pairs stay cached and partitioned by item, and each task emits one row per supplier per iteration. Pairs
are shuffled on every iteration only if the supplier table is too large to broadcast or an item is too large for a task.
"""

from __future__ import annotations

import logging
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    octet_length,
    try_divide,
)

from dockscore.functions.numbers import QUANTITY_TOTAL_TYPE, clamp, zero_if_null
from dockscore.functions.scores import THREE_SCORE_TOTAL_TYPE, clamp_score
from dockscore.models.fixed_point import MAX_ITERATIONS, ConvergenceError
from dockscore.operators.joins import join_lookup
from dockscore.operators.selection import ITEM_SUPPLIER_KEY
from dockscore.operators.skew import get_group_limit
from dockscore.sources.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)

# Softmax temperature: an advantage of this many points multiplies a supplier's share of an item by e per iteration.
_TILT_POINTS = 0.5
# Smoothing term, as a fraction of past quantity, that lets a supplier recover from a zero allocation.
_FOOTHOLD = 1e-4
# Tolls are updated by a damped Newton step, clipped to this many points.
_DAMPING, _LONGEST_MOVE = 0.8, 1.0
# Tolls aim to reserve a fraction of each capacity, because suppliers at full capacity cannot swap items.
# The reserve decays whenever it accounts for much of the remaining duality gap.
_START_RESERVE = 0.04
_RESERVE_SHRINK = 0.6
_RESERVE_SHARE_OF_GAP = 0.5
# Periodic checkpoints truncate the lineage, limiting planning time and recomputation after executor loss.
_STEPS_PER_CHECKPOINT = 6
# The tighter upper bound costs an extra pass over the pairs per iteration, so it only starts at this iteration.
_SHORT_SEARCH_STEPS = 24
_PAIRS_PER_TASK = 200_000
_MAX_SUPPLIER_BROADCAST_BYTES = 32 * 2**20
_SUPPLIER_ROW_BYTES = 40


def build_award_offers(scorecards: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the ``score`` and ordered quantity (``past_qty``) of each scored pair that has recent order lines."""
    past_quantities = order_lines.groupBy(*ITEM_SUPPLIER_KEY).agg(
        F.sum("ordered").cast(QUANTITY_TOTAL_TYPE).alias("past_qty")
    )
    return scorecards.select(
        *ITEM_SUPPLIER_KEY,
        clamp_score("total_score").cast(THREE_SCORE_TOTAL_TYPE).alias("score"),
    ).join(past_quantities, ITEM_SUPPLIER_KEY)


def allocate_awards(
    offers: DataFrame, capacity_factor: float, max_gap: float
) -> DataFrame:
    """Allocate demand across ``offers`` and add the result as ``awarded_qty``.

    Expects one row per item and supplier, with a ``score`` from 0 to 10 and a positive ``past_qty``. An item's demand
    is its total past quantity, and a supplier's capacity is ``capacity_factor`` times its total past quantity. The
    plan's relative optimality gap is at most ``max_gap``.
    """
    if capacity_factor <= 1:
        raise ValueError("capacity_factor must exceed 1")
    scratch = ScratchSpace(offers.sparkSession)
    past_qty = col("past_qty").cast("double")
    zero = lit(0.0)
    initial_columns = {
        "awarded": past_qty,
        "wanted": past_qty,
        "accepted": zero,
        "toll": zero,
        "capacity": lit(float("inf")),
    }
    plan = scratch.keep(offers.withColumns(initial_columns))
    num_partitions = _choose_item_partition_count(plan)
    reserve = min(_START_RESERVE, (1 - 1 / capacity_factor) / 2)
    upper_bound = float("inf")
    objective_aggs = [
        zero_if_null(F.sum(col("awarded") * col("score"))),
        zero_if_null(F.sum(col("past") * col("best_net"))),
        zero_if_null(F.sum(col("past") * col("toll"))) * capacity_factor,
    ]
    cached_plans, checkpointed = [], True
    try:
        for iteration in range(1, MAX_ITERATIONS + 1):
            if num_partitions and checkpointed:
                plan = plan.repartition(num_partitions, "item_id")
            plan = _update_item_allocations(
                plan.withColumn("past", past_qty), in_place=bool(num_partitions)
            ).persist()
            cached_plans.append(plan)
            total_score, best_net_total, toll_total = plan.agg(*objective_aggs).first()
            if len(cached_plans) > 1:
                cached_plans.pop(0).unpersist()
            upper_bound = min(upper_bound, best_net_total + toll_total)
            if iteration >= _SHORT_SEARCH_STEPS:
                upper_bound = min(
                    upper_bound, _capacity_constrained_upper_bound(plan) + toll_total
                )
            log.info(
                "iteration %d: total %g, at most %g possible",
                iteration,
                total_score,
                upper_bound,
            )
            if total_score >= (1 - max_gap) * upper_bound:
                return materialize(
                    plan.select(*offers.columns, col("awarded").alias("awarded_qty"))
                )
            suppliers = scratch.keep(
                _update_supplier_tolls(plan, capacity_factor, reserve)
            )
            pairs = plan.select(*offers.columns, "awarded", "wanted")
            plan = join_lookup(
                pairs,
                broadcast(suppliers) if num_partitions else suppliers,
                ["supl_id"],
            )
            if (
                checkpointed := not num_partitions
                or iteration % _STEPS_PER_CHECKPOINT == 0
            ):
                plan = scratch.keep(plan)
                scratch.release(keep_last=1)
            if reserve * toll_total > _RESERVE_SHARE_OF_GAP * (
                best_net_total + toll_total - total_score
            ):
                reserve *= _RESERVE_SHRINK
    finally:
        for cached_plan in cached_plans:
            cached_plan.unpersist()
        scratch.release()
    raise ConvergenceError(
        f"the plan reaches {total_score} of at most {upper_bound} after {MAX_ITERATIONS} iterations"
    )


def _choose_item_partition_count(plan: DataFrame) -> int | None:
    """Return the number of item partitions, or None if an item is too large or suppliers cannot be broadcast."""
    spark = plan.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return None
    pair_count, max_pairs_per_item = (
        plan.groupBy("item_id")
        .count()
        .agg(zero_if_null(F.sum("count")), zero_if_null(F.max("count")))
        .first()
    )
    row_bytes = octet_length(col("supl_id").cast("string")) + _SUPPLIER_ROW_BYTES
    broadcast_bytes = (
        plan.select("supl_id").distinct().agg(zero_if_null(F.sum(row_bytes))).first()[0]
    )
    within_limits = (
        max_pairs_per_item <= get_group_limit(spark)
        and broadcast_bytes <= _MAX_SUPPLIER_BROADCAST_BYTES
    )
    return max(2, ceil(pair_count / _PAIRS_PER_TASK)) if within_limits else None


def _update_item_allocations(plan: DataFrame, in_place: bool) -> DataFrame:
    """Apply accepted increases, deduct them from each item's over-allocated suppliers and compute the next requests."""
    awarded = col("awarded")
    requested = col("wanted")
    net_score = col("score") - col("toll")
    increase = col("accepted") * greatest(requested - awarded, lit(0.0))
    surplus = greatest(awarded - requested, lit(0.0))
    weight = exp(net_score / _TILT_POINTS)
    smoothing = _FOOTHOLD * col("past")
    item_aggs = {
        "gains": F.sum(increase),
        "spares": F.sum(surplus),
        "tilted": F.sum((awarded + increase + smoothing) * weight),
        "tilted_spares": F.sum(surplus * weight),
        "demand": F.sum("past"),
        "best_net": F.max(net_score),
        "awarded_net": F.sum(awarded * net_score),
    }
    if in_place:
        with_item_stats = plan.withColumns(
            {
                name: expr.over(Window.partitionBy("item_id"))
                for name, expr in item_aggs.items()
            }
        )
    else:
        item_stats = plan.groupBy("item_id").agg(
            *[expr.alias(name) for name, expr in item_aggs.items()]
        )
        with_item_stats = join_lookup(plan, item_stats, ["item_id"])
    released_fraction = least(zero_if_null(try_divide("gains", "spares")), lit(1.0))
    new_awarded = awarded + increase - surplus * released_fraction
    share = (
        (new_awarded + smoothing)
        * weight
        / (col("tilted") - released_fraction * col("tilted_spares"))
    )
    updated_plan = with_item_stats.withColumns(
        {"awarded": new_awarded, "share": share, "wanted": share * col("demand")}
    )
    mean_net = try_divide("awarded_net", "demand").alias("mean_net")
    return updated_plan.select(
        *plan.drop("accepted").columns, "share", "best_net", mean_net
    )


def _capacity_constrained_upper_bound(plan: DataFrame) -> float:
    """Return an upper bound on the total net score that accounts for supplier capacity.

    The basic bound assigns an item's entire demand to its best supplier regardless of capacity. It only becomes tight
    once all tolls of a large item have converged, which takes longer the more suppliers it has. However, an item's
    total cannot exceed its demand times any baseline score (here ``mean_net``), plus each supplier's full
    capacity times its margin over that baseline.
    """
    demand = F.sum("past")
    margin = greatest(col("score") - col("toll") - col("mean_net"), lit(0.0))
    capacity_bound = demand * F.max("mean_net") + F.sum(col("capacity") * margin)
    item_bounds = plan.groupBy("item_id").agg(
        least(demand * F.max("best_net"), capacity_bound).alias("most")
    )
    return item_bounds.agg(zero_if_null(F.sum("most"))).first()[0]


def _update_supplier_tolls(
    plan: DataFrame, capacity_factor: float, reserve: float
) -> DataFrame:
    """Return each supplier's accepted fraction of requested increases, updated toll and capacity."""
    awarded = col("awarded")
    requested = col("wanted")
    capacity = F.sum("past") * capacity_factor
    acceptance_ratio = try_divide(
        capacity - F.sum(awarded), F.sum(greatest(requested - awarded, lit(0.0)))
    )
    sensitivity = (
        greatest(F.sum(requested * (1 - col("share"))), capacity * 1e-12) / _TILT_POINTS
    )
    toll_step = clamp(
        _DAMPING * (F.sum(requested) - capacity * (1 - reserve)) / sensitivity,
        -_LONGEST_MOVE,
        _LONGEST_MOVE,
    )
    return plan.groupBy("supl_id").agg(
        clamp(zero_if_null(acceptance_ratio), 0, 1).alias("accepted"),
        greatest(F.max("toll") + toll_step, lit(0.0)).alias("toll"),
        capacity.alias("capacity"),
    )
