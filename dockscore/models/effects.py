"""Additive models with an intercept (``level``), a supplier effect and an item effect.

Effects are DataFrames, so the model scales with the number of suppliers and items and is never collected to the driver.
Effects with fewer observations are shrunk more towards zero, and unseen IDs have no effect. IDs are normalized so that
inconsistently formatted ones still match. Fitting is deterministic, with no randomness or order-dependent sums.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, log1p
from pyspark.sql.types import DecimalType

from dockscore.functions.numbers import logistic, zero_if_null
from dockscore.functions.text import fold
from dockscore.operators.joins import join_lookup, union_by_name
from dockscore.operators.quantiles import compute_lead_day_percentiles
from dockscore.sources.scratch import materialize
from dockscore.sources.stored import StoredTable

FACTORS = ("supl_id", "item_id")

# Prior strength, in pseudo-observations, for shrinking each supplier and item effect towards zero.
_PRIOR_DELIVERIES = 2
_PRIOR_LOTS = 20


@dataclass(frozen=True)
class EffectsModel:
    """Additive model in which ``effects`` maps each factor to a DataFrame of ``id`` and ``effect``."""

    level: float
    effects: dict[str, DataFrame]

    def save(self, spark: SparkSession, path: str) -> None:
        tables = [
            table.withColumn("factor", lit(factor))
            for factor, table in self.effects.items()
        ]
        StoredTable(spark, path).replace(union_by_name(*tables), {"level": self.level})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        table = StoredTable(spark, path)
        effects = {
            factor: table.read().filter(col("factor") == factor).drop("factor")
            for factor in FACTORS
        }
        return cls(table.note["level"], effects)

    def with_factor(self, factor: str, effects: DataFrame) -> EffectsModel:
        return EffectsModel(
            self.level,
            {
                **self.effects,
                factor: materialize(effects.filter(col("id").isNotNull())),
            },
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column equal to the intercept plus the row's effects."""
        predictions = df.withColumn("prediction", lit(self.level))
        for factor, effects in self.effects.items():
            with_effect = join_lookup(
                predictions.withColumn("id", fold(col(factor))), effects, ["id"], "left"
            )
            predictions = with_effect.withColumn(
                "prediction", col("prediction") + zero_if_null("effect")
            ).drop("id", "effect")
        return predictions


def _factor_id(factor: str) -> Column:
    return fold(col(factor)).alias("id")


def fit_lead_days(deliveries: DataFrame, fallback_days: int) -> EffectsModel:
    """Fit ``lead_days`` under absolute error loss, using the global median and then each factor's median residual."""
    counts = materialize(
        deliveries.groupBy(*FACTORS, "lead_days").agg(count("*").alias("rows"))
    )
    row_count = F.sum("rows").alias("rows")
    median = (
        compute_lead_day_percentiles(
            counts.groupBy("lead_days").agg(row_count), [], "rows", [50]
        )
        .first()
        .p50_days
    )
    model = EffectsModel(float(fallback_days if median is None else median), {})
    for factor in FACTORS:
        residual = F.round(col("lead_days") - col("prediction")).alias("lead_days")
        histogram = (
            model.predict(counts).groupBy(_factor_id(factor), residual).agg(row_count)
        )
        effect = col("p50_days") * col("rows") / (col("rows") + _PRIOR_DELIVERIES)
        medians = compute_lead_day_percentiles(
            histogram, ["id"], "rows", [50], row_count
        )
        model = model.with_factor(factor, medians.select("id", effect.alias("effect")))
    return model


def fit_failure_odds(lots: DataFrame) -> EffectsModel:
    """Fit the log odds of ``faulty``. Each effect is the log odds ratio of the smoothed to the expected fault rate."""
    counts = materialize(
        lots.groupBy(*FACTORS).agg(
            count("*").alias("lots"), count_if("faulty").alias("faults")
        )
    )
    lot_count, fault_count = counts.agg(
        zero_if_null(F.sum("lots")), zero_if_null(F.sum("faults"))
    ).first()
    model = EffectsModel(
        math.log((fault_count + 0.5) / (lot_count - fault_count + 0.5)), {}
    )
    for factor in FACTORS:
        expected_faults = F.sum(
            (col("lots") * logistic(col("prediction"))).cast(DecimalType(38, 20))
        )
        expected_rate = expected_faults.cast("double") / F.sum("lots")
        smoothed_rate = (F.sum("faults") + _PRIOR_LOTS * expected_rate) / (
            F.sum("lots") + _PRIOR_LOTS
        )
        effect = _log_odds(smoothed_rate) - _log_odds(expected_rate)
        model = model.with_factor(
            factor,
            model.predict(counts)
            .groupBy(_factor_id(factor))
            .agg(effect.alias("effect")),
        )
    return model


def _log_odds(rate: Column) -> Column:
    return log(rate) - log1p(-rate)
