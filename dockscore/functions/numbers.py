"""Exact, null-preserving arithmetic that is independent of the session's ANSI mode."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

QUANTITY_TYPE = DecimalType(18, 5)
QUANTITY_SUM_TYPE = DecimalType(28, 5)
QUANTITY_TOTAL_TYPE = DecimalType(38, 5)


def rounded_ratio(numerator: Column, denominator: Column, dtype: DecimalType) -> Column:
    """Divide two decimals exactly and round half-up once. Return null if the quotient is undefined or overflows.

    Plain division of high-precision decimals already rounds to six places, and double rounding is wrong just
    below a tie. Subtracting the remainder first makes the division exact.
    """
    divisor = F.abs(denominator) * 2
    dividend = F.abs(numerator) * (2 * 10**dtype.scale) + F.abs(denominator)
    unscaled = try_divide(dividend - try_mod(dividend, divisor), divisor).try_cast(
        DecimalType(dtype.precision)
    )
    unit = Decimal(1).scaleb(-dtype.scale)
    return (
        unscaled * when((numerator < 0) == (denominator < 0), unit).otherwise(-unit)
    ).cast(dtype)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(when(condition, value)))


def midpoint(low: Column, high: Column) -> Column:
    """Return the exact mean of two decimals. If one is null, return the other."""
    return (coalesce(low, high) + coalesce(high, low)) * Decimal("0.5")


def line_value(quantity: Column, price: Column) -> Column:
    """Multiply quantity by unit price, preserving all eleven decimal places.

    The product of the declared types needs precision 39, so Spark would reduce the scale by one. To avoid this,
    one operand's precision is narrowed by a digit, unless both need their full precision.
    """
    narrowed = (
        quantity * price.try_cast(DecimalType(19, 6)),
        quantity.try_cast(DecimalType(17, 5)) * price,
    )
    return coalesce(*narrowed, (quantity * price).cast(DecimalType(38, 11)))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
