"""Separate supplier effects from item effects on lead time using ridge regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dockscore.models.fixed_point import solve
from dockscore.operators.joins import join_lookup
from dockscore.operators.selection import ITEM_SUPPLIER_KEY
from dockscore.sources.scratch import materialize

_RELATIVE_TOLERANCE = 3e-4
_MIN_TOLERANCE_DAYS = 1e-7


def compute_adjusted_lead_times(deliveries: DataFrame, penalty: float) -> DataFrame:
    """Return each supplier's mean ``lead_days``, both raw and adjusted to an average item mix.

    The effects minimise the squared error of mean + supplier effect + item effect, with L2 regularisation
    weighted by ``penalty``. Given the supplier effects, each item effect is a shrunken mean, and vice versa. The
    two are updated alternately on data aggregated to one row per supplier and item.
    """
    row_count = col("rows")
    total_days = col("days")
    supplier_effect = col("value")
    pair_totals = materialize(
        deliveries.groupBy(*ITEM_SUPPLIER_KEY).agg(
            count("*").alias("rows"), F.sum("lead_days").alias("days")
        )
    )
    global_mean = (
        pair_totals.agg(F.sum(total_days) / F.sum(row_count)).first()[0] or 0.0
    )
    suppliers = pair_totals.groupBy("supl_id").agg(
        F.sum(row_count).alias("order_items"),
        (F.sum(total_days) / F.sum(row_count)).alias("mean_lead_days"),
    )

    item_aggs = [
        (
            F.sum(total_days - row_count * (global_mean + supplier_effect))
            / (F.sum(row_count) + penalty)
        ).alias("item_effect"),
        (penalty / (F.sum(row_count) + penalty)).alias("item_damping"),
    ]
    supplier_aggs = [
        F.sum(total_days - row_count * (global_mean + col("item_effect"))).alias(
            "unexplained"
        ),
        (penalty + F.sum(row_count * col("item_damping"))).alias("damping"),
    ]
    gradient = col("unexplained") - supplier_effect * (col("order_items") + penalty)
    update_cols = {
        "change": gradient / (col("order_items") + penalty),
        "error": F.abs(gradient) / col("damping"),
        "magnitude": F.abs(global_mean + supplier_effect),
    }

    def compute_update(estimates: DataFrame) -> DataFrame:
        item_effects = (
            join_lookup(
                pair_totals, estimates.select("supl_id", supplier_effect), ["supl_id"]
            )
            .groupBy("item_id")
            .agg(*item_aggs)
        )
        supplier_residuals = (
            join_lookup(pair_totals, item_effects, ["item_id"])
            .groupBy("supl_id")
            .agg(*supplier_aggs)
        )
        return estimates.join(supplier_residuals, "supl_id").withColumns(update_cols)

    initial_estimates = suppliers.withColumn("value", lit(0.0))
    solution = solve(
        initial_estimates,
        compute_update,
        lambda min_magnitude: max(
            _RELATIVE_TOLERANCE * min_magnitude, _MIN_TOLERANCE_DAYS
        ),
    )
    return solution.select(
        *suppliers.columns, (global_mean + supplier_effect).alias("adjusted_lead_days")
    )
