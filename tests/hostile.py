"""Generate random source tables that are far dirtier than real ones. All data, including corrupt lines, is synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from random import Random

from dockscore.sources.exports import HEADER_LINE
from dockscore.sources.schemas import INVENTORY_LOG
from tests.builders import (
    make_pass_move,
    make_change,
    make_header,
    make_inspection_move,
    make_item,
    make_line,
    make_receipt,
)

ITEMS = ["HOT"] * 6 + [f"I{number}" for number in range(12)]
SUPPLIERS = ["S0"] * 3 + [f"S{number}" for number in range(1, 7)]
DESCRIPTIONS = ["CASE APPLE"] * 7 + [
    "PINEAPPLE",
    "LID Apple",
    "LID APPLE ",
    "A/B=%",
    "苹果😀",
    "",
    None,
]

# Edge cases that randomly replace ordinary values.
EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    "2024-02-03",
    "20240231",
    "240203",
    "20240203\n",
    "２０２４０２０３",
    "17521231",
    "20280229",
]
EDGE_CASE_DATES += [
    "17530101",
    "99991231",
    "20240101",
    "20240102",
    "20240401",
    " 20240203",
    "+2024020",
]
EDGE_CASE_QUANTITIES = [None, 0, "-0.5", "0.5", "-3", "0.00001", "7.99999", "2000000.5"]
EDGE_CASE_ITEMS = [None, "", "hot", "HOT ", "UNKNOWN", "I" * 21]
EDGE_CASE_SUPPLIERS = [None, "", "s0", "S0 ", " S0", "S1-OLDEST", "Ａ", "😀"]
EDGE_CASES_BY_COLUMN = {
    "ord_date": EDGE_CASE_DATES,
    "tran_date": EDGE_CASE_DATES,
    "ordered": EDGE_CASE_QUANTITIES,
    "received": EDGE_CASE_QUANTITIES,
    "qty": [*EDGE_CASE_QUANTITIES, "9999999999999.99999"],
    "price": [
        None,
        0,
        "-2.5",
        "-40",
        "0.0005",
        "0.000001",
        "999999999.9995",
        "12345678901.234567",
        "400",
    ],
    "item_id": EDGE_CASE_ITEMS,
    "supl_id": EDGE_CASE_SUPPLIERS,
    "xvar_supl_id": EDGE_CASE_SUPPLIERS,
    "xvar_po_id": [None, "PMS-NONE", "pms1", "PMS1", "PMS1 "],
    "lot_comment": [
        None,
        "",
        "RCV",
        "RCV|a",
        "RCV |a",
        "rcv",
        "|RCV",
        'note, "quoted"',
    ],
    "loc_id": [None, "rcv", "RCV ", "IQC", "STK1"],
    "xvar_to_loc": [None, "iqc", "IQC", "IQC_P ", "STK1"],
    "tran_type": [None, 12, 24, 31],
    "po_status": [None, 0, 2, 3],
    "d_type": [None, 1],
    "d_status": [None, 0, 2, 3],
}
MICROSECOND = timedelta(microseconds=1)
# Gaps between entries fall exactly on, or just above, the jobs' time thresholds.
GAPS = [
    timedelta(minutes=minutes, microseconds=extra)
    for minutes in (0, 10, 30, 72 * 60)
    for extra in (0, 1)
]


def generate_adversarial_tables(seed: int, orders: int = 420) -> dict[str, list[dict]]:
    rng = Random(seed)
    headers, lines, log = [], [], []
    for order_number in range(orders):
        _add_order(rng, order_number, headers, lines, log)
    for entry_id, row in zip(
        rng.sample(range(-50, 10 * len(log)), len(log)), log, strict=True
    ):
        row["entry_id"] = entry_id
    log += rng.choices(log, k=len(log) // 20) + [log[0]] * 40
    rng.shuffle(log)
    descriptions = dict(zip(dict.fromkeys([*ITEMS, "hot"]), DESCRIPTIONS, strict=True))
    items = [make_item(item_id, xdesc) for item_id, xdesc in descriptions.items()]
    return {
        "item_master": [
            *items,
            make_item(""),
            make_item("HOT ", item_type=None),
            make_item("I" * 21, item_status=1),
        ],
        "po_headers": headers,
        "po_lines": lines,
        "inventory_log": log,
        "po_line_changes": _generate_changes(rng, lines),
        "log_export_lines": _generate_export_lines(rng, log),
    }


def _inject_edge_cases(rng: Random, row: dict, probability: float = 0.04) -> dict:
    return row | {
        name: rng.choice(EDGE_CASES_BY_COLUMN[name])
        for name in row
        if name in EDGE_CASES_BY_COLUMN and rng.random() < probability
    }


def _add_order(
    rng: Random, order_number: int, headers: list, lines: list, log: list
) -> None:
    poh_id = rng.choice(
        [f"PMS{order_number}"] * 12 + [f"SLV{order_number}", f"pms{order_number - 1}"]
    )
    supplier = rng.choice(SUPPLIERS)
    age_days = rng.randrange(rng.choice([100, 100, 360]))
    ordered_at = datetime(2024, 3, 31, tzinfo=UTC) - timedelta(days=age_days)
    line_items = [
        (rng.choice(ITEMS), rng.choice([10, 10, 20, 30]))
        for _ in range(rng.randint(1, 4))
    ]
    for revision in rng.choice([["0"]] * 5 + [["0", "1"], ["2", "10", ""]]):
        revision_date = ordered_at - timedelta(days=rng.choice([0, 0, 0, 2]))
        if rng.random() < 0.98:
            headers.append(
                _inject_edge_cases(
                    rng,
                    make_header(
                        poh_id, supplier, f"{revision_date:%Y%m%d}", poh_rev=revision
                    ),
                )
            )
        for pod_id, (item_id, qty) in enumerate(line_items):
            price = rng.choice(["2", "2", "2.5", "2.0625", "3.0004"])
            row = make_line(
                poh_id,
                item_id,
                qty,
                price,
                received=qty,
                poh_rev=revision,
                pod_id=pod_id,
            )
            lines.append(
                _inject_edge_cases(rng, row)
                | _inject_edge_cases(rng, {"price": price}, 0.1)
            )
    for item_id, _ in line_items:
        for _ in range(rng.choice([0, 1, 1, 2])):
            received_at = ordered_at + timedelta(
                days=rng.choice([-1, 0, 8, 9, 17, 18, 18, 19, 38, 39])
            )
            _add_lot(
                rng, log, received_at + rng.choice(GAPS), item_id, supplier, poh_id
            )


def _add_lot(
    rng: Random,
    log: list,
    posted_at: datetime,
    item_id: str,
    supplier: str,
    poh_id: str,
) -> None:
    label = rng.choice([f"RCV-{poh_id}"] * 8 + ["RCV"])
    qty = rng.choice([5, 10, 10, 20])
    tran_date = f"{posted_at:%Y%m%d}"
    entries = [
        make_receipt(tran_date, item_id, qty, label, supplier, poh_id)
    ] * rng.choice([1, 1, 1, 2, 3])
    entries += [
        make_inspection_move(
            tran_date, item_id, qty, label + rng.choice(["", "|1", "|2|x"])
        )
    ] * rng.choice([0, 1, 1, 1, 2])
    rejected = rng.choice([0, 0, 1, qty])
    entries += (
        [make_pass_move(tran_date, item_id, qty - rejected, label)]
        * (rejected < qty)
        * rng.choice([0, 1, 1, 1, 2])
    )
    entries += [
        make_pass_move(tran_date, item_id, rejected, label, xvar_to_loc="IQC_F")
    ] * (rejected > 0)
    for entry in entries:
        log.append(_inject_edge_cases(rng, entry, 0.02) | {"posted_at": posted_at})
        posted_at += rng.choice([*GAPS, -MICROSECOND])


def _generate_changes(rng: Random, lines: list[dict]) -> list[dict]:
    targets = rng.sample(lines, len(lines) // 4)
    targets += [row | {"pod_id": 99} for row in targets[:20]]
    changes = [
        make_change(
            change_id,
            rng.choice("UUUID"),
            _inject_edge_cases(rng, rng.choice(targets), 0.15),
        )
        for change_id in range(2 * len(targets))
    ]
    changes += rng.choices(changes, k=20)
    rng.shuffle(changes)
    return changes


def _generate_export_lines(rng: Random, log: list[dict]) -> list[dict]:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if {",", '"'} & set(text) or rng.random() < 0.05
            else text
        )

    raw_lines = [HEADER_LINE, "", "-- end of export --"]
    for row in rng.sample(log, len(log) // 8):
        metadata = {
            "entry_id": row["entry_id"] + rng.choice([0, 10**6]),
            "posted_at": f"{row['posted_at']:%F %T}",
        }
        line = ",".join(
            format_csv_field((row | metadata).get(name)) for name in INVENTORY_LOG.names
        )
        position = rng.randrange(len(line))
        noise_char = rng.choice(['"', ",", " ", "9", "-", ".", "\r", ""])
        corrupt_line = (
            line[:position] + noise_char + line[position + rng.randint(0, 1) :]
        )
        raw_lines += rng.choice(
            [[line], [line], [line, line], [corrupt_line], [line, corrupt_line]]
        )
    file_names = ["log_1.csv", "log 2/ü.csv", "_hidden.csv"]
    return [
        {"line_id": line_id, "file_name": rng.choice(file_names), "raw_line": line}
        for line_id, line in enumerate(raw_lines)
    ]
