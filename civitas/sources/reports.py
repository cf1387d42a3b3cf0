"""Text report sink: one formatted line per result row, replaced on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_report(lines: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write a one-column (``value``) DataFrame as a text file at ``path``.

    When ``order_by`` is given the report is range-partitioned and sorted so that reading
    the part files in name order gives the report order; the sort is distributed.
    """
    out = lines
    if order_by:
        out = out.orderBy(*order_by)
    out.select("value").write.mode("overwrite").text(path)
    return path
