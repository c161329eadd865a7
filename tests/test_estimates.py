"""Compare approximate aggregations and samples with exact results."""

from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.sql.functions import rand

from dockscore.operators.lots import sample_lots_for_audit
from dockscore.operators.price_history import compute_long_run_standards
from tests.compare import assert_same_rows, records, run_sql


@pytest.fixture(params=["sample", "hostile"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_receiving_activity_is_within_five_percent(results, folder):
    exact = {
        row.pop("as_of"): row
        for row in records(run_sql("exact_receiving_activity", folder))
    }
    estimated = {
        row.pop("as_of"): row
        for row in records(results("approx_receiving_activity", folder))
    }
    assert estimated == {
        day: pytest.approx(counts, rel=0.05) for day, counts in exact.items()
    }


def test_long_run_median_is_observed_price_within_rank_tolerance(results, folder):
    prices_by_item = defaultdict(list)
    for purchase in records(run_sql("purchases", folder)):
        prices_by_item[purchase["item_id"]].append(purchase["price"])
    standards = records(results("approx_price_standards", folder))
    assert sorted(row["item_id"] for row in standards) == sorted(prices_by_item)
    for row in standards:
        prices, median = prices_by_item[row["item_id"]], row["median_price"]
        assert (row["line_count"], row["min_price"], row["max_price"]) == (
            len(prices),
            min(prices),
            max(prices),
        )
        assert median in prices
        assert (
            mean(price < median for price in prices) <= 0.51
            and mean(price <= median for price in prices) >= 0.49
        )
        assert row["standard_price"] == pytest.approx(
            float(min(prices) + max(prices) + median) / 3
        )


def test_long_run_median_preserves_precision_for_large_prices(spark):
    prices = [
        Decimal("99999999999999.999999") - step * Decimal("0.000001")
        for step in range(3)
    ]
    purchases = spark.createDataFrame(
        [("A", price) for price in prices], "item_id string, price decimal(20,6)"
    )
    assert compute_long_run_standards(purchases).first().median_price == prices[1]


def test_audit_sample_draws_uniformly_from_passed_lots_per_supplier(results, folder):
    def lot_key(lot):
        return lot["received_date"], lot["item_id"], lot["lot_label"]

    passed = defaultdict(list)
    for lot in sorted(records(run_sql("lot_outcomes", folder)), key=lot_key):
        if lot["outcome"] == "passed" and lot["supl_id"] is not None:
            passed[lot["supl_id"]].append(lot_key(lot))
    sampled = records(results("lot_audit_sample", folder))
    assert len(set(map(lot_key, sampled))) == len(sampled)
    assert Counter(lot["supl_id"] for lot in sampled) == {
        supl_id: min(5, len(lots)) for supl_id, lots in passed.items()
    }
    positions = []
    for lot in sampled:
        lot_count = len(passed[lot["supl_id"]])
        assert (lot["supplier_lots"], lot["weight"]) == (
            lot_count,
            lot_count / min(5, lot_count),
        )
        positions.append((passed[lot["supl_id"]].index(lot_key(lot)) + 0.5) / lot_count)
    assert mean(positions) == pytest.approx(0.5, abs=1.2 / len(sampled) ** 0.5)


def test_audit_sample_depends_on_the_seed_but_not_on_row_order(spark, hostile):
    lots = spark.createDataFrame(run_sql("lot_outcomes", hostile))
    assert_same_rows(
        sample_lots_for_audit(lots, 5, seed=1),
        sample_lots_for_audit(lots.orderBy(rand(1)).repartition(3), 5, seed=1),
    )
    assert (
        not sample_lots_for_audit(lots, 5, seed=1)
        .exceptAll(sample_lots_for_audit(lots, 5, seed=2))
        .isEmpty()
    )
