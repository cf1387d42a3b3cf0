"""Size-checked broadcast of the small side of a join.

A broadcast hint copies a table to every executor, so it is only safe for a table whose
size is known to be small.  ``small_side`` measures at most ``max_rows + 1`` rows of the
candidate (a bounded job that stops early on a large input) and returns it hinted for
broadcast only when both its rows and its bytes fit; otherwise the planner keeps a shuffle
join, and AQE may still switch to a broadcast at run time if the shuffled side turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Dimension-sized tables (class lookups, keyword lists) stay far below this many rows.
MAX_BROADCAST_ROWS = 200_000


# Bytes that a broadcast table may take on every executor.
MAX_BROADCAST_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About the size of a row: the bytes of its texts, and eight for any other value."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, (StringType, BinaryType))]
    fixed = F.lit(8 * len(df.columns)).cast("bigint")
    return sum((F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name in texts), fixed)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes."""
    rows, size = df.limit(max_rows + 1).select(_row_bytes(df).alias("size")).agg(F.count(F.lit(1)), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is small enough, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
