"""Price, lead-time and quality score formulas and their storage types.

An item's standard is (minimum + maximum + median) / 3. Dividing by three is inexact in decimal, so the formulas
take the sum, ``standard_sum``, and are rearranged into a single fraction of exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from dockscore.functions.numbers import clamp, rounded_ratio

PRICE_TYPE = DecimalType(12, 3)
PASS_RATE_TYPE = DecimalType(10, 5)
PRICE_SCORE_TYPE = DecimalType(12, 3)
LEAD_SCORE_TYPE = DecimalType(12, 3)
QUALITY_SCORE_TYPE = DecimalType(10, 5)
THREE_SCORE_TOTAL_TYPE = DecimalType(18, 7)
TWO_SCORE_TOTAL_TYPE = DecimalType(16, 6)

# The score scale, and the sentinel shown in the quality report when a rate or its standard is undefined.
PAR_SCORE = 5
MAX_SCORE = 10
UNDEFINED_RATE_MARKER = 9999999


def clamp_score(score: Column | str) -> Column:
    """Clamp a score to 0..10. Over-delivery and rates above one can push it out of range."""
    return clamp(col(score) if isinstance(score, str) else score, 0, MAX_SCORE)


def price_score(price: Column, standard_sum: Column) -> Column:
    """Score a price: 5 at the standard, plus 1 per 10% below it, clamped to 0..10. Return 0 without a standard."""
    abs_sum = F.abs(standard_sum)
    numerator = (15 * standard_sum - 30 * price) * signum(standard_sum).cast(
        DecimalType(1)
    )
    score = rounded_ratio(
        clamp(numerator, 0, MAX_SCORE * abs_sum), abs_sum, PRICE_SCORE_TYPE
    )
    return when(abs_sum > 0, score).otherwise(0).cast(PRICE_SCORE_TYPE)


def receipt_score(
    lead_days: Column, received: Column, ordered: Column, standard_days: Column
) -> Column:
    """Score a receipt's timeliness, weighted by the fraction of the order it delivers.

    Matching the standard lead time scores 10. Each step early or late (10% of the standard, rounded up to whole days)
    deducts 1, with a floor of 5 for early deliveries. Over ten steps late scores 0, even if the fraction is unknown.
    """
    steps_late = (lead_days - standard_days) / ceil(standard_days / 10)
    points = MAX_SCORE - F.abs(clamp(steps_late, -PAR_SCORE, MAX_SCORE))
    return when(steps_late > MAX_SCORE, 0.0).otherwise(
        try_divide(points * received, ordered)
    )


def round_score(score: Column) -> Column:
    """Round a floating-point score to nine decimal places to remove differences caused by summation order."""
    return score.try_cast(DecimalType(38, 9))


def stored_lead_score(score: Column) -> Column:
    """Cast the lead-time score to its scorecard storage type, returning null on overflow."""
    return round_score(score).try_cast(LEAD_SCORE_TYPE)


def _quality_fraction(rate: Column, standard_sum: Column) -> tuple[Column, Column]:
    """Return numerator and denominator of the clamped linear interpolation through (0, 0), (standard, 5), (1, 10)."""
    excess = 3 * rate - standard_sum
    headroom = 3 - standard_sum
    capped_excess = when(headroom > 0, least(excess, headroom)).otherwise(excess)
    clamped_rate = when(standard_sum > 0, greatest(rate, lit(0))).otherwise(rate)
    numerator = (
        when(excess > 0, headroom + capped_excess)
        .when(excess < 0, 3 * clamped_rate)
        .when(excess == 0, 1)
    )
    return PAR_SCORE * numerator, when(excess > 0, headroom).when(
        excess < 0, standard_sum
    ).otherwise(1)


def quality_score(rate: Column, standard_sum: Column) -> Column:
    """Compute the report's pass-rate score. Return the sentinel if an input is null, or null on division by zero."""
    numerator, denominator = _quality_fraction(rate, standard_sum)
    score = try_divide(numerator.cast("double"), denominator.cast("double"))
    return when(
        rate.isNull() | standard_sum.isNull(), float(UNDEFINED_RATE_MARKER)
    ).otherwise(score)


def stored_quality_score(rate: Column, standard_sum: Column) -> Column:
    """Compute the pass-rate score in its scorecard storage type. Return null if it is undefined or overflows."""
    return rounded_ratio(*_quality_fraction(rate, standard_sum), QUALITY_SCORE_TYPE)


def mean_score(scores: list[Column], dtype: DecimalType) -> Column:
    """Average two or three stored scores, returning null if any of them is null."""
    return (sum(scores[1:], scores[0]).cast(THREE_SCORE_TOTAL_TYPE) / len(scores)).cast(
        dtype
    )
