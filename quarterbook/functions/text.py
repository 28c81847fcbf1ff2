"""Column expressions for cleaning identifiers and free text."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.errors import InvalidArgumentError

ColumnOrName = Column | str

LATIN_1 = "ISO-8859-1"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LATIN_1_WITH_ACCENTS = r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim spaces and convert empty strings to null. Tabs are not trimmed."""
    return F.nullif(F.trim(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces. Never null."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def digits_only(text: ColumnOrName) -> Column:
    """Remove all characters except 0-9. Leading zeros are preserved and no padding is added."""
    return F.regexp_replace(text, "[^0-9]+", "")


def repair_encoding(text: ColumnOrName) -> Column:
    """Fix mojibake caused by decoding UTF-8 as Latin-1. Other text is unchanged."""
    text = as_column(text)
    repaired = F.try_validate_utf8(F.encode(text, LATIN_1).cast("string"))
    return F.coalesce(F.when(text.rlike(_LATIN_1_WITH_ACCENTS), repaired), text)


def repair_and_trim(text: ColumnOrName) -> Column:
    """Repair the encoding, then trim spaces and convert empty strings to null."""
    return blank_to_null(repair_encoding(text))


def two_letter_state(text: ColumnOrName) -> Column:
    """Return the first two ASCII letters in uppercase (``r.j.`` becomes RJ), or null if fewer."""
    letters = F.regexp_replace(text, "[^A-Za-z]+", "")
    first_two = F.regexp_substr(letters, F.lit(r"\A.."))
    return F.translate(first_two, string.ascii_lowercase, string.ascii_uppercase)


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return whether the text contains any keyword. ASCII case-insensitive, accent-sensitive."""
    if not all(keywords) or not keywords:
        raise InvalidArgumentError("Give at least one keyword, and no empty one.")
    # A leading character class is twice as fast as trying every keyword at every position.
    first_chars = "".join(re.escape(keyword[0]) for keyword in keywords)
    suffixes = "|".join(
        f"{re.escape(keyword[1:])}(?<={re.escape(keyword)})" for keyword in keywords
    )
    pattern = f"(?i)[{first_chars}](?:{suffixes})"
    return F.coalesce(as_column(text).rlike(pattern), F.lit(False))


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))
