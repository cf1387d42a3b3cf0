"""Access to the stored input tables of a data folder.

Each input is one Parquet table named after its content:

* ``registry_lines``      (line_no, line)          raw registry export, one text line per row
* ``class_lookup_lines``  (line_no, line)          dot-delimited business class lookup
* ``corpus_lines``        (line_no, line)          tab-separated corpus, one document per line
* ``search_terms``        (term_id, keyword)       stored search keywords
* ``doc_removals``        (request_id, doc_id, requested_at)   document removal requests
* ``center_models``       (model_id, k, cluster_id, lat, lon, trained_at)  saved k-means centers
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables whose rows carry heavy per-row work above the scan (tokenizing and hashing whole
# documents).  Registry filters are pushed into the scan itself, so spreading the
# registry afterwards would add a shuffle without moving that work.
SPREAD_TABLES = frozenset({"corpus_lines"})


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread_partitions(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster when its scan yields too few partitions.

    A table stored as a few large row groups is read by a few tasks only, which leaves
    the rest of the cluster idle during per-line work.  A large, well-split table already
    has at least as many partitions as the cluster runs at once and is returned unchanged,
    so no shuffle is added there.  Filters and column pruning still reach the scan.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_partitions(df) if name in SPREAD_TABLES else df
