"""The ownership export: headerless five-column CSV of owner, tax, location and cluster.

One dialect is used for both directions: every field quoted, a quote inside a field
doubled, no whitespace trimming.  Owners with quotes, commas, edge spaces, non-ASCII
letters or the empty string therefore read back unchanged, and numbers keep their exact
text.  Rewriting replaces the export; it is never appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OWNERSHIP_SCHEMA = T.StructType(
    [
        T.StructField("owner", T.StringType()),
        T.StructField("tax", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("cluster_id", T.IntegerType()),
    ]
)

# NULL never occurs in an export.  The marker keeps an empty owner distinct from NULL; a line
# break cannot be an owner, as owners come from single lines.
_NULL_MARKER = "\n"

_DIALECT = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "encoding": "UTF-8",
}


def write_ownership_csv(rows: DataFrame, path: str) -> str:
    """Write owner, tax, lat, lon, cluster_id as the headerless export at ``path``."""
    (
        rows.select(*[f.name for f in OWNERSHIP_SCHEMA.fields])
        .write.mode("overwrite")
        .options(**_DIALECT)
        .csv(path)
    )
    return path


def read_ownership_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``write_ownership_csv`` with the declared schema."""
    return (
        spark.read.schema(OWNERSHIP_SCHEMA)
        .options(**_DIALECT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
