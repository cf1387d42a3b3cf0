"""Reading the tab-separated corpus.

One document per line: ``<doc_id> TAB <source> TAB <text>``.  The id is kept as text
(ids compare as strings), the text is the third piece exactly as written, NULL when the
line has fewer than three pieces, and pieces after a stray fourth tab are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions import fields as fld


def scan_corpus(lines: DataFrame) -> DataFrame:
    parts = fld.pieces("line", "\t")
    return lines.select(F.col("line_no").cast("bigint").alias("line_no"), parts.alias("parts")).select(
        "line_no",
        fld.piece(F.col("parts"), 0).alias("doc_id"),
        fld.piece(F.col("parts"), 2).alias("text"),
    )


def corpus_doc_ids(lines: DataFrame) -> DataFrame:
    """(line_no, doc_id, line) without parsing the text, for removal and rewrite jobs."""
    return lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.substring_index(F.col("line"), "\t", 1).alias("doc_id"),
        F.col("line"),
    )
