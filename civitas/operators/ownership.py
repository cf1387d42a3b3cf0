"""Ownership across clusters: the export rows and the profiles computed from them.

The ownership export pairs each usable in-city business (a geo point whose class code is
all ASCII digits) with its owner, its "tax" and its nearest saved center.  As in the
original jobs, "tax" is the class code field read as an integer; ``tax_col`` lets a caller
name a real measure instead.  Owners are compared as exact text.

Every profile is a keyed partial + final aggregate; nothing is gathered per owner on the
driver, and no owner placeholder is inserted, so every owner counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions import coords
from civitas.operators import ranking
from civitas.operators.geo import assign_points
from civitas.operators.joins import small_side
from civitas.sources.lookup import class_names


def ownership_rows(
    geo: DataFrame, centers: list[tuple[int, float, float]], keep_class_code: bool = False, tax_col: str = "class_code"
) -> DataFrame:
    """(line_no, owner, tax, lat, lon, cluster_id[, class_code]) from ``geo_rows`` output.

    Rows whose ``tax_col`` is not all digits are left out.
    """
    kept = geo.where(coords.is_digit_code(F.col(tax_col)))
    typed = kept.select(
        "line_no",
        "owner",
        F.col(tax_col).try_cast("bigint").alias("tax"),
        "lat",
        "lon",
        "class_code",
    )
    assigned = assign_points(typed, centers)
    cols = ["line_no", "owner", "tax", "lat", "lon", "cluster_id"] + (["class_code"] if keep_class_code else [])
    return assigned.select(*cols)


def _tax_summary(own: DataFrame, key: str) -> DataFrame:
    return own.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("tax").cast("bigint").alias("total_tax"),
    ).withColumn("mean_tax", F.col("total_tax") / F.col("n_businesses"))


def cluster_tax_stats(own: DataFrame) -> DataFrame:
    """(cluster_id, n_businesses, total_tax, mean_tax) per cluster with rows."""
    return _tax_summary(own, "cluster_id").select("cluster_id", "n_businesses", "total_tax", "mean_tax")


def owner_tax_profile(own: DataFrame) -> DataFrame:
    """(owner, n_businesses, total_tax, mean_tax) per owner."""
    return _tax_summary(own, "owner").select("owner", "n_businesses", "total_tax", "mean_tax")


def owner_cluster_pivot(own: DataFrame, k: int) -> DataFrame:
    """One row per owner with a count column cluster_j for every j in 0..k-1 (0, not NULL)."""
    cells = [F.count_if(F.col("cluster_id") == F.lit(j)).cast("bigint").alias(f"cluster_{j}") for j in range(k)]
    return own.groupBy("owner").agg(*cells)


def distributed_owner_count(own: DataFrame) -> DataFrame:
    """(n_distributed, n_owners): owners present in two or more clusters, and all owners."""
    spread = own.groupBy("owner").agg(F.min("cluster_id").alias("lo"), F.max("cluster_id").alias("hi"))
    return spread.agg(
        F.count_if(F.col("lo") < F.col("hi")).cast("bigint").alias("n_distributed"),
        F.count(F.lit(1)).cast("bigint").alias("n_owners"),
    )


def ownership_totals(own: DataFrame) -> DataFrame:
    """(n_businesses, max_per_owner); zeros for an empty export."""
    per_owner = own.groupBy("owner").agg(F.count(F.lit(1)).alias("n"))
    return per_owner.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_businesses"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_per_owner"),
    )


def portfolio_size_histogram(own: DataFrame) -> DataFrame:
    """(n_businesses, n_owners, mean_tax): owners grouped by portfolio size.

    mean_tax is the average of the owners' mean tax; because every owner in a group holds
    the same number of rows it equals sum(total_tax) / (n_owners * size), which is
    computed from exact integer sums.
    """
    profile = owner_tax_profile(own)
    grouped = profile.groupBy("n_businesses").agg(
        F.count(F.lit(1)).alias("n_owners"), F.sum("total_tax").alias("group_tax")
    )
    return grouped.select(
        "n_businesses",
        "n_owners",
        (F.col("group_tax") / (F.col("n_owners") * F.col("n_businesses"))).alias("mean_tax"),
    )


def owner_first_seen_ids(own: DataFrame, order_col: str = "line_no") -> DataFrame:
    """(owner, owner_id): owners numbered from 1 by their first ``order_col``, no gaps."""
    first = own.groupBy("owner").agg(F.min(order_col).alias("first_seen"))
    numbered = ranking.global_positions(first, [F.col("first_seen").asc(), F.col("owner").asc()], "owner_id")
    return numbered.select("owner", "owner_id")


def cluster_class_mix(own_with_class: DataFrame, lookup: DataFrame) -> DataFrame:
    """(cluster_id, class_code, class_name, n_businesses) for labeled class codes."""
    names = class_names(lookup)
    counted = own_with_class.groupBy("cluster_id", "class_code").agg(F.count(F.lit(1)).alias("n_businesses"))
    return counted.join(small_side(names), on="class_code", how="inner").select(
        "cluster_id", "class_code", "class_name", "n_businesses"
    )
