"""Reference implementations of the price and quality scores for a single item, using exact fractions."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from statistics import mean


def round_half_up(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def expected_standard(values: list[Decimal | None]) -> Fraction | None:
    non_null = sorted(Fraction(value) for value in values if value is not None)
    nulls_first = [None] * (len(values) - len(non_null)) + non_null
    middle = [
        value
        for value in nulls_first[
            (len(nulls_first) - 1) // 2 : len(nulls_first) // 2 + 1
        ]
        if value is not None
    ]
    return mean([non_null[0], non_null[-1], mean(middle)]) if middle else None


def price_score(price: Decimal | None, prices: list[Decimal | None]) -> Decimal | None:
    standard = expected_standard(prices)
    if not standard:
        return Decimal(0)
    return (
        None
        if price is None
        else round_half_up(min(max(15 - 10 * Fraction(price) / standard, 0), 10), 3)
    )


def expected_quality_score(
    rate: Decimal | None, rates: list[Decimal | None]
) -> Decimal | None:
    standard = expected_standard(rates)
    if rate is None or standard is None:
        return None
    exact_rate = Fraction(rate)
    if exact_rate == standard:
        return Decimal(5)
    if standard == (1 if exact_rate > standard else 0):
        return None
    score = round_half_up(
        (
            min(10, 5 + 5 * (exact_rate - standard) / (1 - standard))
            if exact_rate > standard
            else max(0, 5 * exact_rate / standard)
        ),
        5,
    )
    return score if abs(score) < 10**5 else None
