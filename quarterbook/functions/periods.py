"""Parse fiscal periods from file names and text, and build keys for sorting and arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName, as_column

# Matches the quarter and year in a file name, e.g. 4T2024.
FILE_PERIOD_PATTERN = "[0-9]T[0-9]{4}"


def parse_file_period(path: ColumnOrName) -> dict[str, Column]:
    """Parse a path's file name into period columns for ``withColumns``. Null if nothing matches.

    Any digit is accepted as a quarter. Its range is validated and reported before publishing.
    """
    period_text = F.regexp_substr(
        F.substring_index(path, "/", -1), F.lit(FILE_PERIOD_PATTERN)
    )
    return {
        "fiscal_year": period_text.substr(3, 4).cast("smallint"),
        "fiscal_quarter": period_text.substr(1, 1).cast("smallint"),
    }


def parse_period_number(text: ColumnOrName) -> Column:
    """Parse a digits-only year or quarter as a smallint. Null if malformed or too large."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("smallint"))


def is_calendar_quarter(quarter: ColumnOrName = "fiscal_quarter") -> Column:
    """Return whether the quarter is between 1 and 4. Never null."""
    return F.coalesce(as_column(quarter).between(1, 4), F.lit(False))


def period_key() -> Column:
    """Return the row's period as a readable, sortable integer, e.g. 20253 for 2025 Q3."""
    return F.col("fiscal_year").cast("int") * 10 + F.col("fiscal_quarter")


def quarter_index() -> Column:
    """Return a sequential period index. Consecutive quarters differ by 1, even across years."""
    return F.col("fiscal_year").cast("int") * 4 + F.col("fiscal_quarter") - 1


def period_key_from_index(index: ColumnOrName) -> Column:
    """Convert a ``quarter_index`` to a ``period_key``."""
    index = as_column(index)
    return (F.floor(index / 4) * 10 + F.pmod(index, 4) + 1).cast("int")


def last_day_of_quarter() -> Column:
    """Return the end date of the row's period, or null if the quarter is not 1 to 4."""
    last_month_start = F.make_date("fiscal_year", F.col("fiscal_quarter") * 3, F.lit(1))
    return F.when(is_calendar_quarter(), F.last_day(last_month_start))


def in_periods(periods: Iterable[tuple[int, int]]) -> Column:
    """Build a filter for the given ``(year, quarter)`` pairs that supports partition pruning."""
    periods = list(periods)
    in_years = F.col("fiscal_year").isin(sorted({year for year, _ in periods}))
    return in_years & period_key().isin(
        [year * 10 + quarter for year, quarter in periods]
    )
