"""Build source rows with sensible defaults and write them as Parquet tables. All values are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockscore.sources.schemas import SCHEMAS

_numbers = count(1)
_DECIMAL_COLUMNS = ("qty", "ordered", "received", "price")


def make_item(item_id, xdesc="CASE APPLE", **other) -> dict:
    return {
        "item_id": item_id,
        "item_type": 0,
        "item_status": 0,
        "xdesc": xdesc,
    } | other


def make_header(poh_id, supl_id, ord_date, **other) -> dict:
    return {
        "poh_id": poh_id,
        "poh_rev": "0",
        "po_status": 1,
        "supl_id": supl_id,
        "ord_date": ord_date,
    } | other


def make_line(poh_id, item_id, ordered=100, price=1, **other) -> dict:
    key = {"poh_id": poh_id, "poh_rev": "0", "pod_id": 1}
    return (
        key
        | {
            "d_type": 0,
            "d_status": 1,
            "item_id": item_id,
            "ordered": ordered,
            "price": price,
        }
        | other
    )


def make_change(change_id, change_op, row) -> dict:
    return {
        "change_id": change_id,
        "changed_at": datetime(2024, 4, 2, tzinfo=UTC),
        "change_op": change_op,
    } | row


def make_entry(tran_type, tran_date, item_id, qty, **other) -> dict:
    metadata = {
        "entry_id": next(_numbers),
        "posted_at": datetime(2024, 2, 1, tzinfo=UTC),
    }
    return (
        metadata
        | {
            "tran_type": tran_type,
            "tran_date": tran_date,
            "item_id": item_id,
            "qty": qty,
        }
        | other
    )


def make_receipt(tran_date, item_id, qty, lot, supl_id, poh_id, **other) -> dict:
    order_fields = {"xvar_supl_id": supl_id, "xvar_po_id": poh_id}
    return (
        make_entry(
            12, tran_date, item_id, qty, loc_id="RCV", lot_comment=lot, **order_fields
        )
        | other
    )


def make_inspection_move(tran_date, item_id, qty, lot, **other) -> dict:
    return (
        make_entry(
            24,
            tran_date,
            item_id,
            qty,
            loc_id="RCV",
            xvar_to_loc="IQC",
            lot_comment=lot,
        )
        | other
    )


def make_pass_move(tran_date, item_id, qty, lot, **other) -> dict:
    return (
        make_entry(
            24,
            tran_date,
            item_id,
            qty,
            loc_id="IQC",
            xvar_to_loc="IQC_P",
            lot_comment=lot,
        )
        | other
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    decimal_rows = [
        row
        | {
            column: Decimal(str(row[column]))
            for column in _DECIMAL_COLUMNS
            if row.get(column) is not None
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(decimal_rows, to_arrow_schema(SCHEMAS[name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder``; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
