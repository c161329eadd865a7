"""Tests that the predictions are accurate on holdout data and free of leakage from the holdout period."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from dockscore import ErpTables, StoredTable
from dockscore.models import forecast
from dockscore.plans.predictions import (
    lead_time_prediction,
    lot_failure_risk,
    next_quarter_score_forecast,
)
from tests.compare import records, run_sql

CUTOFF_DATE = date(2024, 1, 2)


def run(spark, job, source, output_dir):
    rows = records(job(spark, source, output=str(output_dir)))
    return (
        rows,
        StoredTable(spark, f"{output_dir}/{job.__name__}/evaluation").read().first(),
    )


def index_by_keys(rows, first_key, second_key, value_column):
    return {(row[first_key], row[second_key]): row[value_column] for row in rows}


def column_to_array(rows, column):
    return np.array([row[column] for row in rows], float)


def test_lead_time_prediction(spark, sample, tmp_path):
    rows, metrics = run(spark, lead_time_prediction, sample, tmp_path)
    history = records(run_sql("order_fulfilment", sample))
    recent_orders = [row for row in history if row["ord_date"] >= CUTOFF_DATE]
    assert index_by_keys(rows, "poh_id", "item_id", "actual_days") == index_by_keys(
        recent_orders, "poh_id", "item_id", "lead_days"
    )

    train_lead_days = [
        row["lead_days"]
        for row in history
        if row["first_date"] and row["ord_date"] <= row["first_date"] < CUTOFF_DATE
    ]
    holdout = [row for row in rows if row["actual_days"] in range(121)]
    actual = column_to_array(holdout, "actual_days")
    model_mae, baseline_mae = (
        abs(actual - predicted).mean()
        for predicted in (
            column_to_array(holdout, "predicted_days"),
            np.median(train_lead_days),
        )
    )
    assert model_mae <= 0.6 * baseline_mae
    assert (metrics.model_error, metrics.median_error) == pytest.approx(
        (model_mae, baseline_mae)
    )

    tables = ErpTables.from_folder(spark, sample)
    tables_at_order_time = tables.replace(
        inventory_log=tables.log.filter("tran_date < '20240102'").repartition(3),
        po_lines=tables.lines.withColumn("received", col("ordered")).replace(
            2, 1, "d_status"
        ),
        po_headers=tables.headers.replace(2, 1, "po_status"),
    )
    rerun_rows = records(lead_time_prediction(spark, tables_at_order_time))
    assert index_by_keys(
        rerun_rows, "poh_id", "item_id", "predicted_days"
    ) == index_by_keys(rows, "poh_id", "item_id", "predicted_days")


def test_lot_failure_risk(spark, sample, tmp_path):
    rows, metrics = run(spark, lot_failure_risk, sample, tmp_path)
    label_by_outcome = {"passed": False, "mixed": True, "failed": True}
    assert index_by_keys(rows, "item_id", "lot_label", "faulty") == {
        (lot["item_id"], lot["lot_label"]): label_by_outcome.get(lot["outcome"])
        for lot in records(run_sql("lot_outcomes", sample))
        if lot["supl_id"] is not None and lot["received_date"] >= CUTOFF_DATE
    }

    faulty_risks, passed_risks = (
        column_to_array([row for row in rows if row["faulty"] is label], "risk")
        for label in (True, False)
    )
    auc = (1 + np.sign(faulty_risks[:, None] - passed_risks).mean()) / 2
    assert auc >= 0.7
    assert np.concatenate([faulty_risks, passed_risks]).mean() == pytest.approx(
        len(faulty_risks) / (len(faulty_risks) + len(passed_risks)), abs=0.03
    )
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)

    tables = ErpTables.from_folder(spark, sample)
    log_at_receipt_df = tables.log.filter(
        "tran_date < '20240102' OR tran_type = 12 AND qty > 0"
    ).repartition(3)
    rerun_rows = records(
        lot_failure_risk(spark, tables.replace(inventory_log=log_at_receipt_df))
    )
    assert index_by_keys(rerun_rows, "item_id", "lot_label", "risk") == index_by_keys(
        rows, "item_id", "lot_label", "risk"
    )


def test_score_forecast(spark, sample, tmp_path):
    rows, metrics = run(spark, next_quarter_score_forecast, sample, tmp_path)
    scorecards = [
        row
        for row in records(run_sql("scorecard_monthly_backfill", sample))
        if row["total_score"] is not None
    ]
    clamped_scorecards = [
        row | {"total_score": min(max(row["total_score"], 0), 10)} for row in scorecards
    ]
    last_totals, actual_totals = (
        index_by_keys(
            [row for row in clamped_scorecards if row["as_of"] == as_of],
            "item_id",
            "supl_id",
            "total_score",
        )
        for as_of in (date(2024, 1, 1), date(2024, 4, 1))
    )
    assert index_by_keys(rows, "item_id", "supl_id", "last_total") == last_totals
    assert index_by_keys(rows, "item_id", "supl_id", "actual_total") == {
        pair: actual_totals.get(pair) for pair in last_totals
    }

    holdout = [row for row in rows if row["actual_total"] is not None]
    predictions = (
        column_to_array(holdout, "forecast_total"),
        column_to_array(holdout, "last_total"),
        column_to_array(rows, "last_total").mean(),
    )
    errors = [
        abs(column_to_array(holdout, "actual_total") - predicted).mean()
        for predicted in predictions
    ]
    assert errors[0] < min(errors[1:])
    assert [
        metrics.model_error,
        metrics.no_change_error,
        metrics.mean_error,
    ] == pytest.approx(errors)

    tables = ErpTables.from_folder(spark, sample)
    tables_at_forecast_time = tables.replace(
        inventory_log=tables.log.filter("tran_date < '20240101'"),
        po_headers=tables.headers.filter("ord_date < '20240101'"),
    )
    rerun_rows = records(next_quarter_score_forecast(spark, tables_at_forecast_time))
    assert index_by_keys(
        rerun_rows, "item_id", "supl_id", "forecast_total"
    ) == index_by_keys(rows, "item_id", "supl_id", "forecast_total")


@pytest.mark.parametrize(("size", "expected"), [(10, 7), (0, 9)])
def test_forecast_handles_small_and_empty_training_sets(spark, size, expected):
    last_total = 1 + col("id") % 9
    features = dict.fromkeys(forecast.FEATURES, last_total.cast("double")) | {
        "last_total": last_total
    }
    mean_reverting_df = spark.range(10).withColumns(
        features | {"actual_total": (last_total + 5) / 2}
    )
    predictions_df = forecast.predict(
        forecast.fit(mean_reverting_df.limit(size)),
        mean_reverting_df.filter("last_total = 9"),
    )
    assert predictions_df.first().forecast_total == pytest.approx(expected, abs=0.02)


def test_predictions_stay_in_range_on_adversarial_tables(results, hostile):
    upper_bounds = {
        "lead_time_prediction": ("predicted_days", 1e6),
        "lot_failure_risk": ("risk", 1),
        "next_quarter_score_forecast": ("forecast_total", 10),
    }
    results.compute((job, hostile) for job in upper_bounds)
    for job, (column, upper_bound) in upper_bounds.items():
        predicted = results(job, hostile)[column].to_pylist()
        assert predicted and all(0 <= value <= upper_bound for value in predicted)
