"""The arithmetic of a pair's or an item's replays, on arrays within a task.

Decimals are held as whole numbers of their last place and null as NaN, so each step rounds as the cards do.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql.types import DecimalType

from dockscore.functions.scores import (
    LEAD_SCORE_TYPE,
    PAR_SCORE,
    PASS_RATE_TYPE,
    PRICE_SCORE_TYPE,
    QUALITY_SCORE_TYPE,
    THREE_SCORE_TOTAL_TYPE,
)

# Up to this quantity, a sum of drawn lots and its rounded ratio fit into 64 bits.
MAX_QUANTITY = 400_000_000

_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_5 = 0x27D4EB2F165667C5


def _xxhash64_int(hashed: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Continue an XXH64 hash with a four-byte number, so that a pair gets the same draws here as from ``redraw``."""
    mixed = (hashed + (_PRIME_5 + 4)) ^ (numbers.astype(np.uint64) * _PRIME_1)
    mixed = (mixed << 23 | mixed >> 41) * _PRIME_2 + _PRIME_3
    mixed = (mixed ^ mixed >> 33) * _PRIME_2
    mixed = (mixed ^ mixed >> 29) * _PRIME_3
    return mixed ^ mixed >> 32


def _sample_indices(urn: int, size: int, replays: int) -> np.ndarray:
    """A column per replay, with the places of its ``size`` draws."""
    if size == 1:
        return np.zeros((1, replays), np.int64)
    by_replay = _xxhash64_int(
        np.array([urn], np.int64).view(np.uint64), np.arange(1, replays + 1)
    )
    return (
        _xxhash64_int(by_replay, np.arange(1, size + 1)[:, None]).view(np.int64) % size
    )


def _rounded_ratio(
    numerator: np.ndarray, denominator: np.ndarray, result: DecimalType
) -> np.ndarray:
    defined = ~np.isnan(numerator) & (abs(denominator) > 0)
    above, below = (
        np.where(defined, abs(side), 1).astype(np.int64)
        for side in (numerator, denominator)
    )
    units = (above * (2 * 10**result.scale) + below) // (2 * below)
    return np.where(
        defined & (units < 10**result.precision),
        units * np.sign(numerator * denominator),
        np.nan,
    )


def lead_scores(urn: int, orders: np.ndarray, replays: int) -> np.ndarray:
    """A pair's stored lead-time score in each replay, from its order scores."""
    drawn = orders[_sample_indices(urn, len(orders), replays)]
    known = (~np.isnan(drawn)).sum(0)
    mean = np.nansum(drawn, 0) / np.where(known, known, np.nan)
    fraction, whole = np.modf(abs(mean))
    settled = np.floor(fraction * 1e9 + 0.5)
    units = whole * 10**LEAD_SCORE_TYPE.scale + np.floor(
        settled / 10 ** (9 - LEAD_SCORE_TYPE.scale) + 0.5
    )
    return np.where(
        units < 10**LEAD_SCORE_TYPE.precision, units * np.sign(mean), np.nan
    )


def pass_rates(urn: int, lots: np.ndarray, replays: int) -> np.ndarray:
    """A pair's pass rate in each replay, from each lot's inspected and then its passed quantity."""
    draws = _sample_indices(urn, len(lots) // 2, replays)
    inspected = lots[0::2][draws]
    passed = lots[1::2][draws]
    passed = np.where(np.isnan(passed).all(0), np.nan, np.nansum(passed, 0))
    return _rounded_ratio(passed, np.nansum(inspected, 0), PASS_RATE_TYPE)


def quality_scores(rates: np.ndarray) -> np.ndarray:
    """The stored quality scores for an item's rates, which have a row per supplier and a column per replay."""
    # Counting in half units keeps the median whole.
    rate = 2 * rates
    one = 2 * 10**PASS_RATE_TYPE.scale
    nulls_first = -np.sort(-rate, 0)[::-1]
    lower = nulls_first[(len(rate) - 1) // 2]
    upper = nulls_first[len(rate) // 2]
    standard_sum = (
        np.fmin.reduce(rate) + nulls_first[-1] + (np.fmin(lower, upper) + upper) / 2
    )
    excess = 3 * rate - standard_sum
    headroom = 3 * one - standard_sum
    gain = np.where(headroom > 0, np.minimum(excess, headroom), excess)
    attained = np.where(standard_sum > 0, np.maximum(rate, 0), rate)
    cases = [excess > 0, excess < 0, excess == 0]
    numerator = PAR_SCORE * np.select(cases, [headroom + gain, 3 * attained, 1], np.nan)
    return _rounded_ratio(
        numerator,
        np.select(cases, [headroom, standard_sum, 1], np.nan),
        QUALITY_SCORE_TYPE,
    )


def compute_total_scores(
    price: np.ndarray, lead: np.ndarray, quality: np.ndarray, otherwise: np.ndarray
) -> np.ndarray:
    """The mean of the three scores; ``otherwise`` where one of them is null."""
    parts = (
        (price, PRICE_SCORE_TYPE),
        (lead, LEAD_SCORE_TYPE),
        (quality, QUALITY_SCORE_TYPE),
    )
    added = sum(
        np.nan_to_num(it).astype(np.int64)
        * 10 ** (THREE_SCORE_TOTAL_TYPE.scale - kind.scale)
        for it, kind in parts
    )
    return np.where(
        np.isnan(price + lead + quality),
        otherwise,
        np.sign(added) * ((abs(added) + 1) // 3),
    )
