"""Evaluation metrics for predictions on held-out data, returned as single-row DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from dockscore.functions.numbers import zero_if_null

# Risks are rounded to this many decimals for ranking, which bounds the number of rows in the global sort.
_RISK_DECIMALS = 4


def compute_mean_absolute_errors(
    df: DataFrame, label_column: str, **predictions: Column
) -> DataFrame:
    """Compute the mean absolute error of each prediction over rows where ``label_column`` is not null."""
    errors = [
        avg(F.abs(col(label_column) - prediction)).cast("double").alias(name)
        for name, prediction in predictions.items()
    ]
    return df.agg(count(label_column).alias("held_out_rows"), *errors)


def evaluate_risk_predictions(df: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration metrics for ``risk`` against the ``faulty`` label."""
    faulty = col("faulty").cast("int")
    risk = col("risk")
    risk_bins = (
        df.filter(faulty.isNotNull())
        .groupBy(F.round(risk, _RISK_DECIMALS).alias("level"))
        .agg(
            F.sum(faulty).alias("bad"),
            F.sum(1 - faulty).alias("good"),
            F.sum(risk).alias("risks"),
            F.sum((risk - faulty) ** 2).alias("squared_errors"),
        )
    )
    negatives_below = F.sum("good").over(Window.orderBy("level")) - col("good") / 2
    positives = F.sum("bad").cast("double")
    negatives = F.sum("good").cast("double")
    return risk_bins.withColumn("outranked", negatives_below).agg(
        zero_if_null(positives + negatives).cast("long").alias("held_out_rows"),
        try_divide(F.sum(col("bad") * col("outranked")), positives * negatives).alias(
            "area_under_roc"
        ),
        (F.sum("risks") / (positives + negatives)).alias("mean_risk"),
        (positives / (positives + negatives)).alias("faulty_share"),
        (F.sum("squared_errors") / (positives + negatives)).alias("brier_score"),
    )
