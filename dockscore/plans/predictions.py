"""Prediction jobs that train on historical data and evaluate on the held-out lookback window.

Each job saves its model under ``<output>/<job>/model``, reloads it to generate predictions, and
writes its holdout metrics to the table ``<output>/<job>/evaluation``.
"""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, greatest, lit

from dockscore.functions.dates import format_business_date, shift_month
from dockscore.functions.numbers import logistic
from dockscore.models import forecast
from dockscore.models.effects import EffectsModel, fit_failure_odds, fit_lead_days
from dockscore.models.evaluation import (
    compute_mean_absolute_errors,
    evaluate_risk_predictions,
)
from dockscore.operators.lots import is_faulty, get_lots_with_outcome, build_lot_history
from dockscore.operators.selection import LOT_KEY, ORDER_ITEM_KEY, ITEM_SUPPLIER_KEY
from dockscore.plans.delivery.fulfilment import load_deliveries
from dockscore.plans.inspection.outcomes import load_lots
from dockscore.plans.scorecard.history import get_month_starts, build_monthly_scorecards
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import materialize, resolve_output_folder
from dockscore.sources.stored import StoredTable
from dockscore.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# Longer lead times are treated as date entry errors and excluded from the holdout error.
MAX_PLAUSIBLE_LEAD_DAYS = 120


def lead_time_prediction(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Predict each recently ordered item's lead time in days, training on deliveries before the lookback window."""
    folder = f"{resolve_output_folder(spark, output)}/lead_time_prediction"
    deliveries = load_deliveries(spark, source, settings, history)
    deliveries = materialize(
        deliveries.select(
            *ORDER_ITEM_KEY, "supl_id", "ord_date", "first_date", "lead_days"
        )
    )
    training_data = deliveries.filter(
        (col("first_date") < settings.first_day) & (col("lead_days") >= 0)
    )
    fit_lead_days(training_data, settings.lead_standard_days).save(
        spark, f"{folder}/model"
    )

    model = EffectsModel.load(spark, f"{folder}/model")
    predictions = model.predict(
        deliveries.filter(col("ord_date") >= settings.first_day)
    ).select(
        *ORDER_ITEM_KEY,
        "supl_id",
        col("lead_days").alias("actual_days"),
        greatest("prediction", lit(0.0)).alias("predicted_days"),
    )
    predictions = StoredTable(spark, f"{folder}/predictions").replace(
        predictions, settings.describe()
    )
    holdout_data = predictions.filter(
        col("actual_days").between(0, MAX_PLAUSIBLE_LEAD_DAYS)
    )
    prediction_cols = {
        "model_error": col("predicted_days"),
        "median_error": lit(model.level),
    }
    _report_metrics(
        folder,
        compute_mean_absolute_errors(holdout_data, "actual_days", **prediction_cols),
    )
    return predictions


def lot_failure_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Predict the risk of rejects in each recently received lot, training on outcomes before the lookback window."""
    folder = f"{resolve_output_folder(spark, output)}/lot_failure_risk"
    training_log = open_tables(spark, source, settings).log.filter(
        col("tran_date") < format_business_date(settings.first_day)
    )
    fit_failure_odds(
        get_lots_with_outcome(build_lot_history(training_log, settings))
    ).save(spark, f"{folder}/model")

    lots = load_lots(spark, source, settings, history)
    recent_lots = lots.filter(
        col("supl_id").isNotNull() & (col("received_date") >= settings.first_day)
    )
    predictions = (
        EffectsModel.load(spark, f"{folder}/model")
        .predict(recent_lots)
        .select(
            *LOT_KEY,
            "supl_id",
            is_faulty().alias("faulty"),
            logistic(col("prediction")).alias("risk"),
        )
    )
    predictions = StoredTable(spark, f"{folder}/predictions").replace(
        predictions, settings.describe()
    )
    _report_metrics(folder, evaluate_risk_predictions(predictions))
    return predictions


def next_quarter_score_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    months: int = 10,
    horizon_months: int = 3,
    held_out_months: int = 3,
) -> DataFrame:
    """Forecast each item-supplier pair's total score ``horizon_months`` ahead from its monthly scorecards.

    The forecast origin is ``held_out_months`` ago, so it can be backtested against the latest scorecard.
    Pass 0 to forecast from the latest scorecard. The evaluation table reports ``training_rows``; if there were
    none, the forecast falls back to no change.
    """
    folder = f"{resolve_output_folder(spark, output)}/next_quarter_score_forecast"
    forecast_origin = shift_month(settings.as_of_day, -held_out_months)
    scorecards = build_monthly_scorecards(
        open_tables(spark, source, settings),
        settings,
        get_month_starts(settings, months),
    )
    examples = materialize(
        forecast.build_examples(scorecards, horizon_months).filter(
            col("as_of") <= forecast_origin
        )
    )
    has_label_at_origin = (
        col("as_of") <= shift_month(forecast_origin, -horizon_months)
    ) & col("actual_total").isNotNull()
    model_path = f"{folder}/model/{uuid4().hex}"
    training_data = examples.filter(has_label_at_origin)
    forecast.fit(training_data).save(model_path)

    forecasts = forecast.predict(
        PipelineModel.load(model_path), examples.filter(col("as_of") == forecast_origin)
    )
    forecasts = StoredTable(spark, f"{folder}/predictions").replace(
        forecasts.select(
            *ITEM_SUPPLIER_KEY, "last_total", "actual_total", "forecast_total"
        ),
        settings.describe() | {"model": model_path},
    )
    prediction_cols = {
        "model_error": col("forecast_total"),
        "no_change_error": col("last_total"),
        "mean_error": lit(forecasts.agg(avg("last_total")).first()[0]),
    }
    errors = compute_mean_absolute_errors(forecasts, "actual_total", **prediction_cols)
    _report_metrics(
        folder,
        errors.withColumn("training_rows", lit(training_data.count()).cast("long")),
    )
    return forecasts


def _report_metrics(folder: str, metrics: DataFrame) -> None:
    stored_metrics = StoredTable(metrics.sparkSession, f"{folder}/evaluation").replace(
        metrics
    )
    log.info("%s: %s", folder, stored_metrics.first().asDict())
