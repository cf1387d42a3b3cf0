"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest, one row per distinct
text ever accepted.  A batch of documents is first reduced to one row per digest (partial
sums run before the shuffle, so a text copied millions of times is one row per task), then
anti-joined with the index: the index side is read bucket by bucket in sorted order and is
never shuffled.  Only digests that the index lacks are appended.

Running the same batch twice gives the same answer, because a document stays when the index
names it as the keeper of its text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import saved_copy

BUCKETS = 64
# A text with more than one in so many of all rows is a large group; so there are fewer of them.
LARGE_GROUPS = 1000


class DigestIndex:
    """The digests of all accepted texts, stored at ``path`` and kept between sessions."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, keepers: DataFrame) -> None:
        """Append the ``(digest, keep_id)`` rows whose digest the index lacks."""
        fresh = keepers.join(self.read(), "digest", "left_anti")
        # Each task writes one bucket, so an append adds one file per bucket at most.
        fresh.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8; null counts as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def deduplicate(documents: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of ``documents`` whether it stays, and add new texts to ``index``.

    Returns one row per input row: the id, ``text_sha256``, ``group_size`` (rows of this
    batch with the same text), ``keep_id`` (the document that holds the text: the one in the
    index, else the largest id of the batch) and ``kept``.  Null and empty texts are copies
    of each other.  A row repeated with the same id gets the same decision each time.  A
    null id is kept only where the whole group has no id.  Other columns are ignored, and an
    empty table gives no rows.
    """
    rows = saved_copy(documents.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("digest")), "exact_dedup", "digests")
    groups = saved_copy(rows.groupBy("digest").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "exact_dedup", "groups")
    index.add(groups)
    keepers = groups.drop("keep_id").join(index.read(), "digest")
    # Rows of large groups stay where they are; all others meet their group by digest.
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_GROUPS > rows.count()).select("digest"))
    decided = rows.join(large, "digest", "left_anti").join(keepers, "digest")
    decided = decided.unionByName(rows.join(F.broadcast(keepers.join(large, "digest", "left_semi")), "digest"))
    return decided.select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
