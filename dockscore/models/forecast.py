"""Forecast the change in an item-supplier pair's total score from monthly scorecards using ridge regression.

Price scores tend to persist, while lead-time and quality scores revert to the pair's own mean. The model
learns these reversion rates from each score's latest value and its running mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, month, year

from dockscore.functions.scores import PAR_SCORE, THREE_SCORE_TOTAL_TYPE, clamp_score
from dockscore.operators.scorecard import SCORE_COLUMNS
from dockscore.operators.selection import ITEM_SUPPLIER_KEY

FEATURES = ["last_total", *SCORE_COLUMNS, *[f"mean_{score}" for score in SCORE_COLUMNS]]
_PENALTY = 0.02


def build_examples(scorecards: DataFrame, horizon_months: int) -> DataFrame:
    """Return point-in-time features, ``last_total`` and the ``actual_total`` at the horizon per pair and month."""
    month_window = Window.partitionBy(*ITEM_SUPPLIER_KEY).orderBy(
        year("as_of") * 12 + month("as_of")
    )
    total = clamp_score("total_score").cast(THREE_SCORE_TOTAL_TYPE)
    return scorecards.filter(col("total_score").isNotNull()).select(
        "as_of",
        *ITEM_SUPPLIER_KEY,
        *[clamp_score(score).cast("double").alias(score) for score in SCORE_COLUMNS],
        *[
            avg(clamp_score(score))
            .over(month_window)
            .cast("double")
            .alias(f"mean_{score}")
            for score in SCORE_COLUMNS
        ],
        total.alias("last_total"),
        F.max(total)
        .over(month_window.rangeBetween(horizon_months, horizon_months))
        .alias("actual_total"),
    )


def fit(training_examples: DataFrame) -> PipelineModel:
    """Fit a model that predicts the change from ``last_total`` to ``actual_total``.

    A synthetic example that stays at par is always added, so without any history the model predicts no change.
    """
    change = (col("actual_total") - col("last_total")).cast("double").alias("change")
    baseline_example = training_examples.sparkSession.range(1).select(
        *[lit(float(PAR_SCORE))] * len(FEATURES), lit(0.0)
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(labelCol="change", regParam=_PENALTY, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(
        training_examples.select(*FEATURES, change).union(baseline_example)
    )


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``forecast_total``, clamped to the score range and rounded to the decimal scale of a total score."""
    forecast = F.round(
        clamp_score(col("last_total") + col("prediction")), THREE_SCORE_TOTAL_TYPE.scale
    )
    return model.transform(examples).select(
        *examples.columns, forecast.alias("forecast_total")
    )
