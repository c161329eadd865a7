"""Test the scorecard bootstrap against distributions that can be computed by hand."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    std,
)

from dockscore.functions.scores import THREE_SCORE_TOTAL_TYPE, mean_score
from dockscore.models.bootstrap import (
    summarize_bootstrap,
    resample,
    compute_bootstrap_totals,
)
from dockscore.operators import lead_time, quality, scorecard
from dockscore.operators.selection import ITEM_SUPPLIER_KEY
from dockscore.sources.scratch import materialize
from tests.compare import assert_same_rows, records, run_sql
from tests.ledger import LedgerBuilder
from tests.traffic import traffic


def test_quantiles_and_win_probabilities(results, tmp_path):
    ledger = LedgerBuilder()
    # After resampling, LUCKY's lead-time score is 4, 7 or 10 with probability 1/4, 1/2 and 1/4; STEADY's is always 7.
    ledger.scored("A", "LUCKY", lead=18)
    ledger.order("A", "LUCKY", arrivals=[(30, 100)])
    ledger.scored("A", "STEADY", lead=24)
    # The null supplier's resampled pass rate of 0.2, 0.5 or 0.8 gives SOLE's 0.5 a quality score of 6.15385, 5 or 3.84615.
    ledger.scored("B", "SOLE", passed=50)
    for passed in (20, 80):
        ledger.lot("B", None, passed=passed)
    actual = {
        row["supl_id"]: (
            float(row["low_total"]),
            float(row["high_total"]),
            row["best_chance"],
        )
        for row in records(results("score_confidence", ledger.write(tmp_path)))
    }
    assert actual == {
        "LUCKY": (4.6666667, 6.6666667, pytest.approx(0.5, abs=0.06)),
        "STEADY": (5.6666667, 5.6666667, pytest.approx(0.5, abs=0.06)),
        "SOLE": (6.28205, 7.0512833, 1),
    }


def test_scored_pairs_have_intervals_and_win_probabilities_sum_to_one_per_item(
    spark, results, hostile
):
    confidence_df = spark.createDataFrame(results("score_confidence", hostile))
    scorecard_df = spark.createDataFrame(run_sql("scorecard_full", hostile)).dropna(
        subset="total_score"
    )
    assert_same_rows(
        confidence_df.select(confidence_df.columns[:3]),
        scorecard_df.select(confidence_df.columns[:3]),
    )
    assert (
        confidence_df.filter("low_total <= high_total").count() == scorecard_df.count()
    )
    assert all(
        row[1] == pytest.approx(1)
        for row in confidence_df.groupBy("item_id").sum("best_chance").collect()
    )


def test_chunked_resampling_of_large_group_has_expected_distribution(spark, many_tasks):
    def compute_replicate_means(num_partitions: int):
        df = spark.range(0, 6000, 1, num_partitions).withColumns(
            {"item_id": lit("A"), "supl_id": lit("S")}
        )
        resampled_df = resample(
            df.withColumn("value", col("id")), "id", ["value"], replays=300, seed=1
        )
        return resampled_df.groupBy("replay").agg(
            avg("value").alias("mean"), count("*").alias("draws")
        )

    mean, stddev, min_draws, max_draws = (
        compute_replicate_means(1)
        .agg(avg("mean"), std("mean"), F.min("draws"), F.max("draws"))
        .first()
    )
    assert (min_draws, max_draws) == (6000, 6000) and mean == pytest.approx(
        2999.5, abs=5
    )
    assert stddev == pytest.approx((6000 / 12) ** 0.5, rel=0.15)
    assert_same_rows(compute_replicate_means(1), compute_replicate_means(5))


def make_synthetic_scorecard(spark, quantities):
    """Build scorecard, order and lot DataFrames. Null suppliers have orders and lots but no scorecard row."""
    rng = Random(5)
    pairs = [
        (f"I{item}", supplier)
        for item in range(40)
        for supplier in ["A", None, "B", "C", "D"][: 1 + item % 5]
    ]
    scorecard_rows = [
        (*pair, Decimal(rng.choice([0, 5, 5, 7])), Decimal("4.1234567"))
        for pair in pairs
        if pair[1]
    ]
    keys = [(*pair, str(i)) for pair in pairs for i in range(rng.randint(1, 4))]
    orders = [
        (*key, rng.choice([None, 0.0, 10.0, 10.0, 7.0005, 10 / 3, -2.5, 1.5e9]))
        for key in keys
    ]
    lots = [(*key, rng.randint(1, 3), *rng.choices(quantities, k=2)) for key in keys]
    tables = [
        (scorecard_rows, "price_score decimal(12,3), total_score decimal(18,7)"),
        (orders, "poh_id string, order_score double"),
        (
            lots,
            "lot_label string, receipt_rows long, inspected_qty decimal(28,5), passed_qty decimal(28,5)",
        ),
    ]
    return [
        spark.createDataFrame(rows, f"item_id string, supl_id string, {columns}")
        for rows, columns in tables
    ]


def test_does_not_shuffle_or_write_one_row_per_pair_and_replicate(spark):
    scorecard_df, orders, lots = make_synthetic_scorecard(
        spark, [Decimal(80), Decimal(100)]
    )
    with traffic(spark) as metrics:
        num_pairs = len(
            summarize_bootstrap(
                compute_bootstrap_totals(scorecard_df, orders, lots, 500, 0), 500
            ).collect()
        )
    assert (
        num_pairs == scorecard_df.count()
        and 0 < metrics["shuffled"] + metrics["written"] < 100 * num_pairs
    )


def test_array_based_bootstrap_matches_scoring_resampled_rows(spark, set_options):
    quantities = [
        None,
        *map(
            Decimal,
            ["0", "-30", "0.00001", "64", "99.5", "100", "100", "100", "3e7", "9e12"],
        ),
    ]
    (scorecard_df, orders, lots), group_keys = make_synthetic_scorecard(
        spark, quantities
    ), ["replay"]
    lead_time_df = lead_time.lead_scores(
        resample(orders, "poh_id", ["order_score"], 45, 3), group_keys
    )
    pass_rates_df = quality.pass_rates(
        resample(lots, "lot_label", ["receipt_rows", *quality.MOVE_SUM_COLUMNS], 45, 3),
        group_keys,
    )
    quality_df = scorecard.select_quality_component(
        quality.quality_scores(materialize(pass_rates_df), group_keys), group_keys
    )
    total = coalesce(
        mean_score([*map(col, scorecard.SCORE_COLUMNS)], THREE_SCORE_TOTAL_TYPE),
        "total_score",
    )
    scored_df = (
        scorecard.select_lead_time_component(lead_time_df, group_keys)
        .join(quality_df, [*group_keys, *ITEM_SUPPLIER_KEY])
        .join(scorecard_df, ITEM_SUPPLIER_KEY)
        .withColumn("total", total)
    )
    item_window = Window.partitionBy("replay", "item_id")
    ranked_df = materialize(scored_df).withColumn(
        "best", (col("total") == F.max("total").over(item_window)).cast("int")
    )
    win_shares_df = ranked_df.withColumn(
        "won", col("best") / F.sum("best").over(item_window)
    )
    sorted_totals = sort_array(collect_list("total"))
    expected = (
        win_shares_df.groupBy(*ITEM_SUPPLIER_KEY, "total_score")
        .agg(sorted_totals[2], sorted_totals[42], avg("won"))
        .toArrow()
    )
    for max_group_rows in ("50000", "12"):
        set_options({"spark.dockscore.maxGroupRows": max_group_rows})
        assert_same_rows(
            summarize_bootstrap(
                compute_bootstrap_totals(scorecard_df, orders, lots, 45, 3), 45
            ),
            expected,
        )
