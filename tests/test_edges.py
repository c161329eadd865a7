"""Edge case tests for each job, with manually calculated expected results.

Each case is named after its job. It populates a ledger and returns the columns to compare and the expected rows.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    make_pass_move,
    make_header,
    make_inspection_move,
    make_line,
    make_receipt,
)
from tests.compare import records
from tests.ledger import LedgerBuilder, utc_datetime, day

CASES = {}


def case(build):
    CASES[build.__name__] = build
    return build


@case
def recent_order_lines(ledger):
    for day_offset in (-31, -30, 1500):
        ledger.order(on=day_offset)
    ledger.order(d_type=1)
    ledger.order("B")
    ledger.descriptions["B"] = "APPLE "
    return "ord_date", [(date(2024, 1, 2),), (day(1500),)]


@case
def item_standards(ledger):
    for item_id, prices in {
        "A": (None, 1, 9),
        "B": (None, 4),
        "C": (None, None, 4),
        "D": (1, 2, 4, 11),
    }.items():
        for i, price in enumerate(prices):
            ledger.order(item_id, f"S{i}" if i else None, price=price)
    rows = [("A", 3, 1, 11 / 3), ("B", 2, 4, 4), ("C", 3, None, None), ("D", 4, 3, 5)]
    return "item_id suppliers median_value standard_value", rows


@case
def po_item_totals(ledger):
    poh_id = ledger.order(ordered=1.6, price=1)
    ledger.headers.append(make_header(poh_id, "S", "20240201", poh_rev="1"))
    ledger.lines += [
        make_line(poh_id, "A", 1.6, 2.000001, poh_rev="1"),
        make_line(poh_id, "A", None, None, pod_id=2),
    ]
    return "total_ordered total_received avg_price", [(3, None, 1.500001)]


@case
def po_receipt_track(ledger):
    ledger.order(ordered=9.9, arrivals=[(1, 1.9), (2, -0.5), (3, None), (-31, 7)])
    ledger.log.append(ledger.log[0])
    ledger.order()
    return "total_ordered received_date received_qty", [(9, day(1), 1)] * 2 + [
        (9, day(2), 0),
        (9, day(3), None),
    ]


@case
def receipt_lead_scores(ledger):
    points = {-1: 5, 8: 5, 9: 5.5, 18: 10, 19: 9.5, 37: 0.5, 38: 0, 39: 0}
    ledger.order(arrivals=[(lead_days, 50) for lead_days in points])
    ledger.order(arrivals=[(18, 100), (19, -1)])
    return "lead_days receipt_score", [
        (lead_days, full_score / 2) for lead_days, full_score in points.items()
    ]


@case
def order_lead_scores(ledger):
    ledger.order(arrivals=[(10, 60), (30, 40)])
    ledger.order(supl_id=None, arrivals=[(18, 120), (18, -0.5)])
    ledger.order(ordered=0, arrivals=[(38, 1)])
    ledger.order(ordered=0, arrivals=[(39, 1)])
    ledger.order(arrivals=[(18, 100), (19, -1)])
    return "poh_id receipts order_score", [
        ("PMS01", 2, 5.2),
        ("PMS02", 2, 12),
        ("PMS03", 1, None),
        ("PMS04", 1, 0),
    ]


@case
def returned_order_items(ledger):
    ledger.order(arrivals=[(1, 10), (2, -0.9), (5, -1), (4, -2.5)])
    ledger.order(supl_id=None, arrivals=[(3, -4)])
    ledger.order(arrivals=[(1, -0.5)])
    columns = "supl_id return_rows first_return_date returned_qty delivered_qty"
    return columns, [("S", 2, day(4), 3, 10), (None, 1, day(3), 4, 0)]


@case
def lead_standard_sweep(ledger):
    ledger.order(arrivals=[(16, 100)])
    scores = {10: 4, 14: 9, 18: 9, 21: 10 - 5 / 3, 30: 10 - 14 / 3, 45: 5}
    return "standard_days lead_time_score is_best", [
        (days, score, days == 14) for days, score in scores.items()
    ]


@case
def lead_time_by_item_standard(ledger):
    for item_id, past_lead_times in {
        "A": (20, 29, 30, 31, 50),
        "B": (29, 30, 30, 31),
    }.items():
        for lead_days in past_lead_times:
            ledger.order(item_id, on=-200, arrivals=[(lead_days, 100)])
        ledger.order(item_id, arrivals=[(33, 100)])
    return "item_id standard_days lead_time_score flat_score", [
        ("A", 30, 9, 2.5),
        ("B", 18, 2.5, 2.5),
    ]


@case
def lot_move_totals(ledger):
    ledger.log += [
        make_inspection_move("20240201", "A", 10, "RCV1|x"),
        make_inspection_move("20240201", "A", -3, "RCV1"),
    ]
    ledger.log += [
        make_pass_move("20240201", "A", 4, "RCV1|x"),
        make_pass_move("20240101", "A", 9, "RCV1"),
    ]
    return "lot_label inspection_moves inspected_qty passed_qty", [
        ("RCV1", 2, 7, None),
        ("RCV1|x", 0, None, 4),
    ]


@case
def inspected_lots(ledger):
    ledger.lot(passed=80, label="RCV1")
    ledger.log += [ledger.log[0], make_receipt("20240201", "A", 5, "RCV1", None, None)]
    ledger.lot(rejected=100)
    ledger.lot(passed=100, label="RCV2|x")
    return "supl_id receipt_rows inspected_qty passed_qty", [
        ("S", 2, 100, 80),
        (None, 1, 100, 80),
    ]


@case
def unscored_receipts(ledger):
    ledger.order(arrivals=[(1, 99)])
    ledger.order(on=-31, arrivals=[(1, 6), (0, 99)])
    ledger.order(d_status=3, arrivals=[(1, 7)])
    ledger.headers += [
        make_header("SLV1", "S", "20240201"),
        make_header("PMS9", "S", "20240201", po_status=3),
    ]
    receipts = [
        (1, "20240230", None),
        (2, "20240102", None),
        (3, "20240201", "pms01"),
        (4, "20240201", "SLV1"),
    ]
    ledger.log += [
        make_receipt(receipt_date, "A", qty, None, "S", poh_id)
        for qty, receipt_date, poh_id in receipts
    ]
    ledger.log += [make_receipt("20240201", "A", 5, None, "S", "PMS9")] * 2
    reasons = "bad_date no_order_id unknown_order other_order_kind order_status order_date no_line"
    return "qty reason", list(enumerate(reasons.split(), 1))


@case
def scorecard_case_blind(ledger):
    ledger.order("a", "s ", arrivals=[(18, 100)])
    ledger.lot("A ", "S", passed=100, label="rcv1")
    ledger.order("B", " S", arrivals=[(18, 100)])
    ledger.lot("B", "S", passed=100)
    ledger.descriptions["A"] = "case Apple"
    return "item_id supl_id total_score", [("A", "S", 6.6666667)]


@case
def score_restatements(ledger):
    for item_id, posted_at in {
        "A": utc_datetime(2024, 2, 29, 23, 59, 59),
        "B": utc_datetime(2024, 3, 1),
    }.items():
        ledger.scored(item_id)
        ledger.log[-1]["posted_at"] = posted_at
    for item_id, qty in {"C": 30, "D": -1}.items():
        ledger.scored(item_id)
        poh_id = ledger.headers[-1]["poh_id"]
        ledger.log.append(
            make_receipt(
                "20240219",
                item_id,
                qty,
                None,
                "S",
                poh_id,
                posted_at=utc_datetime(2024, 3, 5),
            )
        )
    rows = [
        ("B", "added", None, 6.6666667),
        ("C", "changed", 6.6666667, 7.6666667),
        ("D", "removed", 6.6666667, None),
    ]
    return "as_of item_id restatement published_total restated_total", [
        (date(2024, 3, 1), *row) for row in rows
    ]


@case
def sourcing_savings(ledger):
    for supl_id, price, lead_days in [
        ("LATE", 1, 29),
        ("T2", 2, 18),
        ("T1", 2, 28),
        ("DEAR", 2.5, 18),
    ]:
        ledger.scored(supl_id=supl_id, price=price, lead=lead_days)
    ledger.order(supl_id=None, price=9)
    return "supl_id best_supl_id best_price saving", [("DEAR", "T1", 2, 50)]


@case
def score_correlations(ledger):
    """The price scores are 6, 5 and 4, the lead-time scores are 10, 9 and 2, and all quality scores are 5."""
    for supl_id, price, lead_days in [("S", 9, 18), ("T", 10, 20), ("U", 11, 34)]:
        ledger.scored(supl_id=supl_id, price=price, lead=lead_days)
    rows = [
        ("price_lead", 3, 8 / 76**0.5, 1),
        ("price_quality", 3, None, None),
        ("lead_quality", 3, None, None),
    ]
    return "score_pair pairs pearson spearman", rows * 2


@case
def on_time_in_full(ledger):
    ledger.order(arrivals=[(18, 100), (19, -5)])
    ledger.order(arrivals=[(18, 99), (19, 1)])
    ledger.order(on=41, arrivals=[(-1, 100)])
    ledger.order(on=42)
    ledger.order(on=-40)
    rows = [
        (date(2023, 12, 1), 1, 0, None),
        (date(2024, 2, 1), 2, 0.5, None),
        (date(2024, 3, 1), 1, 1, 0.5),
    ]
    return "order_month order_count otif_rate previous_rate", rows


@case
def item_lead_time_percentiles(ledger):
    for arrival in [(-1, 999), (0, 50), (18, 40), (19, 4), (30, 6)]:
        ledger.order(arrivals=[arrival])
    return "order_items p50_days p90_days p95_days mean_days within_standard", [
        (4, 0, 18, 30, 9.76, 0.9)
    ]


@case
def approx_lead_time_quantiles(ledger):
    for lead_days in (-2, 3, 40):
        ledger.order(supl_id=None, arrivals=[(lead_days, 1)])
    groups = [("supplier", None), ("month", "202402"), ("all", None)]
    return "scope group_key order_items p50_days p90_days", [
        (*group, 3, 3, 40) for group in groups
    ]


@case
def delivery_survival_curve(ledger):
    """The last two orders are still open at the snapshot, so they are right-censored at ten and nine days."""
    for lead_days in (-1, 5, 10, 20):
        ledger.order(arrivals=[(lead_days, 1)])
    ledger.order(on=49, arrivals=[(11, 1)])
    ledger.order(on=50)
    return "lead_days at_risk still_waiting", [
        (5, 5, 4 / 5),
        (10, 3, 8 / 15),
        (20, 1, 0),
    ]


@case
def receipt_reconciliation(ledger):
    ledger.order(received=4, arrivals=[(1, 5), (2, -1)])
    ledger.log.append(ledger.log[0])
    ledger.order(received=4, arrivals=[(1, 4.00001)])
    ledger.order(received=3)
    ledger.order(received=0)
    ledger.order(d_type=1, arrivals=[(1, 2)])
    return "finding difference", [
        ("quantity_differs", -0.00001),
        ("not_logged", 3),
        ("not_ordered", -2),
    ]


@case
def frequent_receipt_sources(ledger):
    for supl_id, qty, row_count in [
        ("S", 1, 2996),
        ("T", 1, 3),
        ("U", 1, 1),
        ("U", 0, 50),
        (None, 1, 50),
    ]:
        ledger.log += [make_receipt("TBD", "A", qty, None, supl_id, None)] * row_count
    return "supl_id receipts total_receipts", [("S", 2996, 3000), ("T", 3, 3000)]


@case
def strict_pass_rates(ledger):
    ledger.lot(passed=100, rejected=-5)
    ledger.lot(on=-30, size=50, rejected=50)
    ledger.lot(on=-31, rejected=100)
    ledger.lot()
    ledger.lot(supl_id="T", rejected=1)
    return "supl_id lots failed_lots strict_rate overstatement", [
        ("S", 2, 1, 0.66667, 0.33333),
        ("T", 1, 1, 0, None),
    ]


@case
def rolling_pass_rates(ledger):
    ledger.lot(on=-200, passed=30)
    ledger.lot(on=-111, passed=-7, rejected=10)
    ledger.lot(supl_id=None, passed=1)
    single_lot_rows = [(day(n), 1, 1) for n in range(-199, -110)] + [
        (day(n), 1, 0) for n in range(-109, -20)
    ]
    return "as_of lots pass_rate", [*single_lot_rows, (day(-110), 2, 0.75)]


@case
def inspection_backlog_daily(ledger):
    ledger.log += [
        make_pass_move("20240301", "A", 12, None),
        *[make_inspection_move("20240227", "A", 10, None)] * 2,
    ]
    ledger.log.append(make_inspection_move("20240227", "A", 3, None, loc_id="IQC"))
    return "qty_in qty_out backlog_qty days_held", [(13, 3, 10, 3), (0, 12, -2, None)]


@case
def inspection_turnaround(ledger):
    """Three lots arrive in the last hour of a Sunday, and one at midnight."""
    arrival = utc_datetime(2024, 2, 4, 23)
    lots = [
        (arrival, arrival, utc_datetime(2024, 2, 5, 1)),
        (arrival, utc_datetime(2024, 2, 5, 2), utc_datetime(2024, 2, 5, 11)),
    ]
    lots += [
        (received_at, utc_datetime(2024, 2, 4, 22), utc_datetime(2024, 2, 6))
        for received_at in (arrival, utc_datetime(2024, 2, 5))
    ]
    for i, (received_at, entered_at, passed_at) in enumerate(lots):
        ledger.log += [
            make_receipt(None, "A", 1, f"RCV{i}", "S", None, posted_at=received_at),
            make_inspection_move(None, "A", 1, f"RCV{i}|x", posted_at=entered_at),
            make_pass_move(None, "A", 1, f"RCV{i}|y", posted_at=passed_at),
        ]
    columns = "week_start arrived_lots judged_lots median_hours_to_enter median_hours_to_verdict p90_hours_to_verdict"
    return columns, [
        (date(2024, 1, 29), 3, 2, 1.5, 7, 11),
        (date(2024, 2, 5), 1, 0, None, None, None),
    ]


@case
def price_history_intervals(ledger):
    for day_offset, price in [(0, 9), (0, 1), (1, 1), (2, 1.000001), (3, 1), (4, 0)]:
        ledger.order(on=day_offset, price=price)
    rows = [
        (day(0), day(2), 1, None, 2),
        (day(2), day(3), 1.000001, 1, 1),
        (day(3), None, 1, 1.000001, 1),
    ]
    return "valid_from valid_to price previous_price order_days", rows


@case
def rejected_goods_cost(ledger):
    ledger.order(on=1, price=2)
    ledger.order(on=3, price=3)
    for day_offset, rejected_qty in [(0, 50), (1, 10), (2, -4), (3, 5)]:
        ledger.lot(on=day_offset, rejected=rejected_qty)
    return "lots unpriced_lots received_value rejected_value rejected_share", [
        (4, 1, 700, 35, 0.05)
    ]


@case
def price_outlier_lines(ledger):
    prices_by_item = {
        "FIVE_DEVIATIONS": (8, 8, 10, 10, 12, 20, 20.000001),
        "HALF_THE_MEDIAN": (4.999999, 10, 10, 10, 15),
        "TOO_FEW": (10, 10, 10, 999),
    }
    for item_id, prices in prices_by_item.items():
        for price in prices:
            ledger.order(item_id, price=price)
    return "price median_price median_deviation", [
        (20.000001, 10, 2),
        (4.999999, 10, 0),
    ]


@case
def spend_rollup(ledger):
    """The first order spans two product families, so it is counted in each but only once in the grand total."""
    ledger.lines.append(make_line(ledger.order(), "B", 1, 7, pod_id=2))
    ledger.order(on=29, price=2)
    ledger.descriptions["B"] = ""
    apple_rows = [
        (3, "APPLE", 100, 1, 1),
        (3, "APPLE", 200, 1, 1),
        (2, "APPLE", 300, 2, 1),
        (1, "APPLE", 300, 2, 1),
    ]
    rows = [
        *apple_rows,
        *[(depth, None, 7, 1, 1) for depth in (1, 2, 3)],
        (0, None, 307, 2, 2),
    ]
    return "depth family spend order_count item_count", rows


@case
def item_spend_classes(ledger):
    for item_id, price in {
        "A": 0.00008,
        "B": 0.000014,
        "C": 0.000003,
        "D": 0.000003,
    }.items():
        ledger.order(item_id, ordered=0.00001, price=price)
    return "item_id cumulative_share spend_class", [
        ("A", 0.8, "A"),
        ("B", 0.94, "B"),
        ("C", 0.97, "B"),
        ("D", 1, "C"),
    ]


@case
def sourcing_clusters(ledger):
    for supl_id, items in {
        "b": "W",
        "a": "WX",
        "C": "XY",
        "c": "Z",
        None: "YZ",
    }.items():
        for item_id in items:
            ledger.order(item_id, supl_id)
    ledger.order("Z", "a", price=0)
    rows = [*[(supl_id, "C", 3, 3) for supl_id in "abC"], ("c", "c", 1, 1)]
    return "supl_id cluster_id cluster_suppliers cluster_items", rows


@pytest.fixture(scope="module")
def prepared(request, results, tmp_path_factory) -> dict[str, tuple]:
    cases = {}
    for job in (
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    ):
        ledger = LedgerBuilder()
        cases[job] = (*CASES[job](ledger), ledger.write(tmp_path_factory.mktemp(job)))
    results.start((job, folder) for job, (_, _, folder) in cases.items())
    return cases


def normalize_rows(rows) -> list[tuple]:
    def normalize_value(value):
        return (
            round(float(value), 9) + 0.0
            if isinstance(value, int | float | Decimal)
            else value
        )

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.mark.parametrize("job", CASES)
def test_job_output_matches_expected_rows(prepared, results, job):
    columns, expected, folder = prepared[job]
    actual = records(results(job, folder).select(columns.split()))
    assert normalize_rows(row.values() for row in actual) == normalize_rows(expected)
