"""Positional field access on delimiter-split text lines.

The registry, lookup and corpus files are read by position after splitting on a single
delimiter character, with no quoting rules.  ``split`` with limit -1 keeps trailing empty
pieces, and ``get`` yields NULL for a missing position instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registry field positions, counted from 0 after splitting on every comma.
LOCATION_ID = 0
ACCOUNT = 1
OWNER = 2
STREET = 4
CITY = 5
LOCATION_START = 10
LOCATION_END = 11
CLASS_CODE = 12
LATITUDE = 17
LONGITUDE = 18
# A line needs this many pieces before its coordinates can be read.
GEO_MIN_FIELDS = 19


def pieces(line: Column | str, delimiter_regex: str) -> Column:
    """All pieces of ``line`` split on ``delimiter_regex``, trailing empty pieces kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, delimiter_regex, -1)


def piece(parts: Column, index: int) -> Column:
    """Piece ``index`` (from 0) of a split array, NULL when the line is too short."""
    return F.get(parts, index)


def comma_pieces(line: Column | str = "line") -> Column:
    return pieces(line, ",")
