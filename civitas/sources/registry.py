"""Reading the registry export into named columns by field position.

The export is comma-separated text without a declared schema.  The default reader splits
on every comma and ignores quotes, so a quoted owner such as ``"Name, Inc"`` shifts every
later field by one; field positions are defined on that split.  The opt-in quote-aware
reader keeps such fields together.  Both keep every line, including the header, copies and
short or empty lines, with NULL for positions the line does not have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions import fields as fld

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("class_code", T.StringType()),
        T.StructField("lat_raw", T.StringType()),
        T.StructField("lon_raw", T.StringType()),
        T.StructField("n_fields", T.IntegerType()),
    ]
)

# One field of a quote-aware line that got a comma in front, so that every field starts after
# one: a quoted field closed by a quote before a comma or the line end, an unclosed quoted
# field that runs to the line end, or plain text up to the next comma.
_QUOTED_FIELD = r'(?s),("(?:.*?)"(?=,|\z)|".*\z|[^,]*)'


def _project(lines: DataFrame, parts: Column, fields: dict[str, int] | None = None) -> DataFrame:
    with_parts = lines.select(F.col("line_no"), parts.alias("parts"))
    return with_parts.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        fld.piece(F.col("parts"), fld.OWNER).alias("owner"),
        fld.piece(F.col("parts"), fld.STREET).alias("street"),
        fld.piece(F.col("parts"), fld.CITY).alias("city"),
        fld.piece(F.col("parts"), fld.CLASS_CODE).alias("class_code"),
        fld.piece(F.col("parts"), fld.LATITUDE).alias("lat_raw"),
        fld.piece(F.col("parts"), fld.LONGITUDE).alias("lon_raw"),
        F.size(F.col("parts")).cast("int").alias("n_fields"),
        *[fld.piece(F.col("parts"), position).alias(name) for name, position in (fields or {}).items()],
    )


def scan_registry(lines: DataFrame, fields: dict[str, int] | None = None) -> DataFrame:
    """Registry lines (line_no, line) to named fields, splitting on every comma.

    ``fields`` adds columns for further fields, by name and position.
    """
    return _project(lines, fld.comma_pieces("line"), fields)


def quoted_pieces(line: Column) -> Column:
    """Fields of a line under the quote-aware rules, enclosing quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_QUOTED_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(
                F.when(
                    (F.length(f) >= 2) & f.endswith('"'),
                    F.substring(f, 2, 2**31 - 1).substr(F.lit(1), F.length(f) - 2),
                ).otherwise(F.substring(f, 2, 2**31 - 1)),
                F.lit('""'),
                F.lit('"'),
            ),
        ).otherwise(f),
    )


def scan_registry_quoted(lines: DataFrame, fields: dict[str, int] | None = None) -> DataFrame:
    """Registry lines to named fields, keeping quoted fields that contain commas together."""
    return _project(lines, quoted_pieces(F.col("line")), fields)
