"""Build small sets of synthetic orders and lots for tests with hand-calculated expected results."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    make_pass_move,
    make_header,
    make_inspection_move,
    make_item,
    make_line,
    make_receipt,
    write_tables,
)

ORDER_DATE = date(2024, 2, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``ORDER_DATE``."""
    return ORDER_DATE + timedelta(days=offset)


def utc_datetime(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


class LedgerBuilder:
    def __init__(self):
        self.headers = []
        self.lines = []
        self.log = []
        self.descriptions = {}

    def order(
        self,
        item_id="A",
        supl_id="S",
        on=0,
        ordered=100,
        price=1,
        arrivals=(),
        **overrides,
    ) -> str:
        """Add a single-line order placed on day ``on``, with a receipt for each (lead time, quantity) in ``arrivals``."""
        poh_id = f"PMS{len(self.headers) + 1:02}"
        self.headers.append(make_header(poh_id, supl_id, f"{day(on):%Y%m%d}"))
        self.lines.append(make_line(poh_id, item_id, ordered, price, **overrides))
        self.log += [
            make_receipt(
                f"{day(on + lead):%Y%m%d}", item_id, qty, None, supl_id, poh_id
            )
            for lead, qty in arrivals
        ]
        return poh_id

    def lot(
        self,
        item_id="A",
        supl_id="S",
        on=0,
        size=100,
        passed=None,
        rejected=None,
        label=None,
    ) -> None:
        """Add a lot's receipt, inspection move and any pass or reject moves, all on day ``on``."""
        tran_date = f"{day(on):%Y%m%d}"
        label = label or f"RCV{len(self.log)}"
        self.log += [
            make_receipt(tran_date, item_id, size, label, supl_id, None),
            make_inspection_move(tran_date, item_id, size, label),
        ]
        for qty, to_location in ((passed, "IQC_P"), (rejected, "IQC_F")):
            if qty is not None:
                self.log.append(
                    make_pass_move(
                        tran_date, item_id, qty, label, xvar_to_loc=to_location
                    )
                )

    def scored(self, item_id="A", supl_id="S", price=1, lead=18, passed=100) -> None:
        """Add the order and lot that an item-supplier pair needs to appear on the full scorecard."""
        self.order(item_id, supl_id, price=price, arrivals=[(lead, 100)])
        self.lot(item_id, supl_id, passed=passed)

    def write(self, folder: Path) -> str:
        item_ids = sorted(
            {
                row["item_id"].upper().strip()
                for row in self.lines + self.log
                if row["item_id"]
            }
        )
        items = [
            make_item(item_id, self.descriptions.get(item_id, "CASE APPLE"))
            for item_id in item_ids
        ]
        tables = {
            "po_headers": self.headers,
            "po_lines": self.lines,
            "inventory_log": self.log,
            "item_master": items,
        }
        return write_tables(folder, **tables)
