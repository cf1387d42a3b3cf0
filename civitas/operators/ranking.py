"""Ranking building blocks that stay distributed.

* ``ties_for_max``: rows whose value equals the column maximum, via a semi-join to the
  one-row global aggregate (always exactly one row, so broadcasting it is safe).
* ``mark_ties_for_max``: the same test kept as a boolean column.
* ``top_k_per_group``: ``row_number() <= k`` per group; Spark inserts a partial
  group limit before the shuffle, so a hot group ships at most k rows per map task.
* ``global_positions``: 1-based positions in a total order without a single-partition
  window: range-partition and sort, number rows inside each partition, then add the sizes
  of all earlier partitions (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.session import materialize


def ties_for_max(df: DataFrame, value_col: str) -> DataFrame:
    """Rows of ``df`` whose ``value_col`` equals its maximum; empty input gives no rows."""
    best = df.agg(F.max(value_col).alias(value_col))
    return df.join(F.broadcast(best), on=value_col, how="left_semi")


def mark_ties_for_max(df: DataFrame, value_col: str, flag: str = "is_top") -> DataFrame:
    """``df`` plus a boolean ``flag`` that is true for rows holding the maximum value."""
    best = df.agg(F.max(value_col).alias("_best"))
    joined = df.join(F.broadcast(best), on=F.col(value_col) == F.col("_best"), how="left")
    return joined.select(*[F.col(c) for c in df.columns], F.col("_best").isNotNull().alias(flag))


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: list[Column], position_col: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` plus 1-based ``position_col`` following ``order``, computed without one task.

    The range-partitioned, sorted rows are checkpointed first: range boundaries come from
    sampling, so the numbering must be taken from one materialized copy.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    numbered = ordered.select(
        *df.columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    numbered = materialize(numbered)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return numbered.join(F.broadcast(offsets), on="_part", how="inner").select(
        *df.columns, (F.col("_offset") + local + F.lit(1)).alias(position_col)
    )
