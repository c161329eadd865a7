"""Tests for attributing score changes to their causes."""

from datetime import UTC, datetime
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from dockscore.operators.explanation import CAUSES, GROWN, NEW, OLD, explain_changes
from dockscore.plans.scorecard.history import score_change_explanation
from tests.builders import (
    make_pass_move,
    make_header,
    make_inspection_move,
    make_item,
    make_line,
    make_receipt,
    write_tables,
)
from tests.by_hand import price_score, expected_quality_score
from tests.compare import assert_same_rows, records, run_sql

ALL_CAUSES = [cause for causes in CAUSES.values() for cause in causes]
THIS_WEEK = {"posted_at": datetime(2024, 3, 28, tzinfo=UTC)}


@pytest.mark.parametrize("tables", ["sample", "hostile"])
def test_cause_contributions_sum_to_total_score_change(request, results, tables):
    folder = request.getfixturevalue(tables)
    explained = results("score_change_explanation", folder)
    columns = ["item_id", "supl_id", "old_total", "new_total"]
    assert_same_rows(
        explained.select(columns),
        run_sql("scorecard_refresh_merge", folder).select(columns),
    )
    for row in records(explained):
        if row["total_change"] is not None:
            assert sum(row[cause] for cause in ALL_CAUSES) == pytest.approx(
                float(row["total_change"]), abs=2e-7
            )
        assert row["main_cause"] or row["status"] == "unchanged"


def test_attributes_each_change_to_correct_cause(spark, tmp_path):
    headers, lines, log = [], [], []

    def add_order(item_id, supplier, order_date="20240201", price=10):
        poh_id = f"PMS{len(headers)}"
        headers.append(make_header(poh_id, supplier, order_date))
        lines.append(make_line(poh_id, item_id, 10, price))
        return poh_id

    def add_lot(item_id, supplier, poh_id, day="20240219", passed_qty=9, **overrides):
        label = f"RCV{len(log)}"
        log.append(make_receipt(day, item_id, 10, label, supplier, poh_id, **overrides))
        log.extend(
            [
                make_inspection_move(day, item_id, 10, label, **overrides),
                make_pass_move(day, item_id, passed_qty, label, **overrides),
            ]
        )
        return poh_id

    items = [
        "repriced",
        "late",
        "returned",
        "aged",
        "rejected",
        "old lot",
        "dropped",
        "steady",
    ]
    baseline_orders = {
        pair: add_lot(*pair, add_order(*pair))
        for pair in product(items, ("own", "rival"))
    }
    add_order("repriced", "own", "20240327", price=12)
    add_lot("late", "own", add_order("late", "own"), "20240327", **THIS_WEEK)
    late_order = add_lot("returned", "own", add_order("returned", "own"), "20240229")
    log.append(
        make_receipt("20240327", "returned", -1, None, "own", late_order, **THIS_WEEK)
    )
    add_lot("aged", "own", add_order("aged", "own", "20231228"))
    add_lot("rejected", "own", None, "20240327", passed_qty=1, **THIS_WEEK)
    add_lot("old lot", "own", None, "20231228", passed_qty=1)
    log.append(
        make_receipt(
            "20240327",
            "dropped",
            -1,
            None,
            "own",
            baseline_orders["dropped", "own"],
            **THIS_WEEK,
        )
    )
    add_lot("steady", "new", add_order("steady", "new"), "20240327", **THIS_WEEK)

    item_master = [make_item(item_id) for item_id in items]
    source = write_tables(
        tmp_path,
        item_master=item_master,
        po_headers=headers,
        po_lines=lines,
        inventory_log=log,
    )
    actual = {
        (row["item_id"], row["supl_id"]): (
            row["status"],
            row["main_cause"],
            sum(bool(row[c]) for c in ALL_CAUSES),
        )
        for row in records(score_change_explanation(spark, source))
        if row["status"] != "unchanged"
    }
    assert actual == {
        ("repriced", "own"): ("changed", "own_price", 1),
        ("repriced", "rival"): ("changed", "rival_prices", 1),
        ("late", "own"): ("changed", "new_receipts", 1),
        ("returned", "own"): ("changed", "returns", 1),
        ("aged", "own"): ("changed", "orders_aged_out", 1),
        ("rejected", "own"): ("changed", "new_lots", 1),
        ("rejected", "rival"): ("changed", "rival_pass_rates", 1),
        ("old lot", "own"): ("changed", "lots_aged_out", 1),
        ("old lot", "rival"): ("changed", "rival_pass_rates", 1),
        ("dropped", "own"): ("left", "returns", 0),
        ("steady", "new"): ("entered", "new_receipts", 0),
    }


def test_own_contribution_matches_rescoring_with_competitors_held_constant(spark):
    rng = Random(6)
    choices = [None, *[Decimal(tenths) / 10 for tenths in range(5, 11)] * 3]
    items = [
        [rng.choices(choices, k=2) for _ in range(rng.randint(1, 7))]
        for _ in range(150)
    ]
    rows = [
        (run, item_id, supplier, values[run != OLD])
        for item_id, suppliers in enumerate(items)
        for supplier, values in enumerate(suppliers)
        for run in (OLD, GROWN, NEW)
    ]
    key_schema = "run int, item_id int, supl_id int"
    prices = spark.createDataFrame(rows, f"{key_schema}, price decimal(12,3)")
    rates = spark.createDataFrame(rows, f"{key_schema}, pass_rate decimal(10,5)")
    on_time_exprs = "1 poh_id, 1 receipts, 18 lead_days, 1 received_qty, 1 total_ordered, 0 returned_qty, 0 return_rows"
    explained = explain_changes(
        prices, prices.selectExpr("*", *on_time_exprs.split(", ")), rates, 18
    )

    comparable_rows = explained.filter("total_change IS NOT NULL").collect()
    assert len(comparable_rows) > 400
    for row in comparable_rows:
        before = [old for old, _ in items[row.item_id]]
        old, new = items[row.item_id][row.supl_id]
        after = [*before[: row.supl_id], new, *before[row.supl_id + 1 :]]
        assert row.own_price == pytest.approx(
            float(price_score(new, after) - price_score(old, before)) / 3
        )
        assert row.new_lots == pytest.approx(
            float(
                expected_quality_score(new, after) - expected_quality_score(old, before)
            )
            / 3
        )
