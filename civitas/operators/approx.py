"""Sketch-based estimates that run in one bounded-memory pass over the full tables.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), relative error ~1%;
* heavy hitters use a frequent-items sketch (``approx_top_k``) merged across tasks;
* quantiles use ``percentile_approx`` with a rank error of 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions.text import terms

DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, column: str, out: str) -> DataFrame:
    return df.agg(F.approx_count_distinct(column, DISTINCT_RSD).cast("bigint").alias(out))


def approx_distinct_terms(docs: DataFrame) -> DataFrame:
    tokens = docs.select(F.explode(terms(F.col("text"))).alias("term"))
    return approx_distinct(tokens, "term", "n_terms")


def heavy_hitters(df: DataFrame, column: str, share: float = 0.005, tracked: int = 20_000) -> DataFrame:
    """(value, n_businesses) for values holding at least ``share`` of the rows.

    The sketch keeps ``tracked`` counters, so an estimate is off by at most about
    3.5 / tracked of the rows.  Values are reported when their estimate reaches 80% of
    the threshold, which keeps every true heavy hitter and no value below half of it.
    """
    k = int(2.0 / share) + 1
    summary = df.agg(
        F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("m"),
    )
    items = summary.select("m", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(0.8 * share) * F.col("m")).select(
        F.col("t.item").alias(column), F.col("t.count").cast("bigint").alias("n_businesses")
    )


def portfolio_quantiles(counts: DataFrame, value_col: str = "n_businesses", qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """(q, size) for each q in ``qs`` plus q = 1.0, which is the exact maximum."""
    summary = counts.agg(
        F.percentile_approx(value_col, list(qs), accuracy).alias("sizes"),
        F.max(value_col).alias("largest"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("sizes").alias("size"))
    rows = summary.select(F.explode(pairs).alias("p"), "largest").select(
        F.col("p.q").alias("q"), F.col("p.size").cast("bigint").alias("size")
    )
    top = summary.select(F.lit(1.0).alias("q"), F.col("largest").cast("bigint").alias("size"))
    return rows.unionByName(top).where(F.col("size").isNotNull())
