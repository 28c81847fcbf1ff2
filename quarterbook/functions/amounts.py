"""Monetary amounts, parsed once from an explicit number format and kept as exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName, as_column, is_blank
from quarterbook.schemas import MONEY, MONEY_TOTAL

_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)?+ *+\z"


def plain_amount(text: ColumnOrName) -> Column:
    """Parse an amount like ``-1234.56``, rounding to cents half away from zero.

    Returns null for blank text, other formats (``NaN``, ``1e3``) and out-of-range values.
    """
    return F.regexp_substr(text, F.lit(_DECIMAL_PATTERN)).try_cast(MONEY)


def brazilian_amount(text: ColumnOrName) -> Column:
    """Parse an amount like ``-1.234,56``, with dots as thousands separators and a decimal comma."""
    ungrouped = F.replace(text, F.lit("."), F.lit(""))
    return plain_amount(F.replace(ungrouped, F.lit(","), F.lit(".")))


def is_malformed(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return whether non-blank text failed to parse. Blank text is missing, not malformed."""
    return ~is_blank(text) & as_column(parsed).isNull()


def sum_or_null(amount: ColumnOrName) -> Column:
    """Sum amounts exactly, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum amounts exactly, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def float_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round to two decimals, half away from zero. Null if the denominator is 0.

    Spark reduces a high-precision decimal quotient to scale 6, so double rounding would turn
    0.0049996 into 0.01. Subtracting the remainder first makes the division exact.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    divisor = F.abs(denominator) * 2
    dividend = F.abs(numerator) * 200 + F.abs(denominator)
    hundredths = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    signed_unit = F.when(
        (numerator < 0) == (denominator < 0), Decimal("0.01")
    ).otherwise(Decimal("-0.01"))
    return (hundredths * signed_unit).cast(MONEY_TOTAL)


def growth_pct(base: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return the percent change from ``base``, to two decimals. A negative base flips the sign."""
    return rounded_ratio((as_column(amount) - as_column(base)) * 100, base)


def plain_text(number: ColumnOrName) -> Column:
    """Format a double in fixed-point notation so that ``plain_amount`` can parse it."""
    number = as_column(number)
    formatted = F.regexp_replace(
        F.format_string("%.15f", number), r"(\.[0-9]+?)0*\z", "$1"
    )
    return F.when(number.isNotNull(), formatted)
