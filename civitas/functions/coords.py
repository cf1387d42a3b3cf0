"""Cleaning of the free-text latitude and longitude fields.

A coordinate is the text before the first double quote (so a trailing quote is dropped and
a leading quote leaves nothing), trimmed of spaces.  It is usable only when it is a finite
decimal number: an optional minus, digits, and an optional point followed by digits.  Text
such as ``nan``, ``inf``, ``3F``, ``37.7.1``, blanks or two words is rejected, which a plain
cast to double would not do for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a last line break.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def coordinate_text(raw: Column) -> Column:
    """Text before the first double quote, trimmed of spaces."""
    return F.trim(F.substring_index(raw, '"', 1))


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a finite decimal number; NULL input gives NULL."""
    return text.rlike(DECIMAL_PATTERN)


def parse_coordinate(raw: Column) -> Column:
    """The coordinate as a double, or NULL when the field is missing or not a decimal."""
    text = coordinate_text(raw)
    return F.when(is_decimal(text), text.try_cast("double"))


def is_digit_code(code: Column) -> Column:
    """True for one or more ASCII digits ('07' passes; 'n.a.', '', ' 8', '2x' fail)."""
    return code.rlike(r"^[0-9]+\z")
