"""Run configuration: as-of time, scoring standards and ERP codes."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime, time, timedelta


@dataclass(frozen=True)
class Settings:
    """Configuration shared by every stage of a run, so that all stages use the same lookback window.

    ``as_of`` is normalized to UTC; a naive datetime is assumed to be UTC. ``family`` is the required suffix
    of an item's description, or None for all families. With ``ignore_case``, IDs and codes are matched
    ignoring case and trailing spaces.
    """

    as_of: datetime = datetime(2024, 4, 1, tzinfo=UTC)
    lookback_days: int = 90
    lead_standard_days: int = 18
    family: str | None = "APPLE"
    ignore_case: bool = False

    # ERP codes for regular open or closed orders, inventory lines and active purchased items.
    order_prefixes: tuple[str, ...] = ("PMS",)
    order_statuses: tuple[int, ...] = (1, 2)
    line_types: tuple[int, ...] = (0,)
    line_statuses: tuple[int, ...] = (1, 2)
    item_types: tuple[int, ...] = (0, 2)
    item_statuses: tuple[int, ...] = (0,)

    # ERP codes for transaction types, stock locations and lot labels.
    receipt_type: int = 12
    move_type: int = 24
    dock_location: str = "RCV"
    inspection_location: str = "IQC"
    passed_location: str = "IQC_P"
    rejected_location: str = "IQC_F"
    lot_prefix: str = "RCV"
    lot_delimiter: str = "|"

    def __post_init__(self) -> None:
        if self.lookback_days < 1 or self.lead_standard_days < 1:
            raise ValueError("lookback_days and lead_standard_days must be at least 1")
        if not self.order_prefixes or not self.lot_delimiter:
            raise ValueError("order_prefixes and lot_delimiter must not be empty")
        as_of = (
            self.as_of.astimezone(UTC)
            if self.as_of.tzinfo
            else self.as_of.replace(tzinfo=UTC)
        )
        object.__setattr__(self, "as_of", as_of)
        codes = [
            value
            for value in (*vars(self).values(), *self.order_prefixes)
            if isinstance(value, str)
        ]
        if self.ignore_case and re.search("[a-z]", "".join(codes)):
            raise ValueError(
                "ignore_case turns the tables to upper case, so family and codes must be given that way"
            )

    @property
    def as_of_day(self) -> date:
        return self.as_of.date()

    @property
    def first_day(self) -> date:
        """First business date in the lookback window. Dates compare as midnight, so a partial first day is excluded."""
        start = self.as_of - timedelta(days=self.lookback_days)
        return (
            start.date()
            if start.time() == time.min
            else start.date() + timedelta(days=1)
        )

    def but(self, **overrides: object) -> Settings:
        """Return a copy of the settings with the given fields overridden."""
        return replace(self, **overrides)

    def days_earlier(self, days: int) -> Settings:
        return self.but(as_of=self.as_of - timedelta(days=days))

    @property
    def for_all_families(self) -> Settings:
        return self.but(family=None)

    def describe(self) -> dict:
        """Return the settings as a JSON-serializable dict, to be stored as metadata with a run's output."""
        serialized = {
            name: list(value) if isinstance(value, tuple) else value
            for name, value in asdict(self).items()
        }
        return serialized | {"as_of": self.as_of.isoformat()}


DEFAULTS = Settings()
