"""Parse and validate company tax ids (CNPJ): twelve digits plus two modulo-11 check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.text import (
    ColumnOrName,
    as_column,
    first_matching_label,
    is_blank,
)

TAX_ID_LENGTH = 14
VALID = "valid"

# Weights applied to the digits that precede each check digit.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def has_tax_id_length(digits: ColumnOrName) -> Column:
    """Return whether a digit string has the length of a tax id. Never null."""
    return F.length(digits).eqNullSafe(TAX_ID_LENGTH)


def parse_tax_id(digits: ColumnOrName) -> Column:
    """Parse a tax id's digit string as a bigint. Null if it has the wrong length."""
    return F.when(has_tax_id_length(digits), as_column(digits).try_cast("bigint"))


def validate_tax_id(digits: ColumnOrName, number_column: str) -> Column:
    """Classify a tax id as missing, wrong_length, same_digits, bad_check_digit or valid.

    ``number_column`` names the column holding the ``parse_tax_id`` result. Extracting digits by
    integer division is several times faster than taking substrings.
    """
    number = F.col(number_column)
    is_first_valid = _is_check_digit_valid(number_column, FIRST_CHECK_WEIGHTS)
    is_second_valid = _is_check_digit_valid(number_column, SECOND_CHECK_WEIGHTS)
    return first_matching_label(
        {
            "missing": is_blank(digits),
            "wrong_length": number.isNull(),
            "same_digits": number % int("1" * TAX_ID_LENGTH) == 0,
            "bad_check_digit": ~(is_first_valid & is_second_valid),
        },
        otherwise=VALID,
    )


def _is_check_digit_valid(number_column: str, weights: tuple[int, ...]) -> Column:
    """Return whether the check digit is ``11 - weighted_sum % 11``, with 10 and 11 mapped to 0."""
    digit_exprs = [
        f"(`{number_column}` div {10**power} % 10)" for power in range(TAX_ID_LENGTH)
    ][::-1]
    weighted_sum = " + ".join(
        f"{weight} * {digit}" for weight, digit in zip(weights, digit_exprs)
    )
    return F.expr(f"{digit_exprs[len(weights)]} = pmod(-({weighted_sum}), 11) % 10")
