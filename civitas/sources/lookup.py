"""Reading the dot-delimited business class lookup.

Each line is ``<code>. <name>``.  The line is split on every '.', the code is the first
piece and the name the second piece exactly as written: its leading space is kept and any
text after a second dot is dropped ('16. Misc. Nonprofit' gives ' Misc').  The code stays
a string and is never cast, so it joins to registry class codes by exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions import fields as fld


def scan_class_lookup(lines: DataFrame) -> DataFrame:
    parts = fld.pieces("line", r"[.]")
    return lines.select(parts.alias("parts")).select(
        fld.piece(F.col("parts"), 0).alias("class_code"),
        fld.piece(F.col("parts"), 1).alias("class_name"),
    )


def class_names(lookup: DataFrame) -> DataFrame:
    """One (class_code, class_name) per code of a scanned lookup.

    A code listed twice keeps its smallest name, so the label never depends on how the
    lookup was split into tasks.
    """
    return lookup.groupBy("class_code").agg(F.min("class_name").alias("class_name"))


def first_class_names(lines: DataFrame) -> DataFrame:
    """One (class_code, class_name) per code of the lookup lines, from the code's first line."""
    parts = fld.pieces("line", r"[.]")
    named = lines.select("line_no", fld.piece(parts, 0).alias("class_code"), fld.piece(parts, 1).alias("class_name"))
    return named.groupBy("class_code").agg(F.min_by("class_name", "line_no").alias("class_name"))
