"""A stored keyword index: how often each term occurs in each corpus line.

Occurrences lie in folders by a hash of their term, so a search reads the folders of its keywords
and never the corpus.  New lines add folders; lines that are known already are passed over without
reading their texts again.  Removed documents are left out of every answer from then on, and
``compact`` takes their occurrences out of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import smoothed_idf, terms
from civitas.operators.joins import small_side
from civitas.session import saved_copy
from civitas.sources.corpus import scan_corpus
from civitas.sources.table_store import TableStore

BUCKETS = 64
# Tasks that write one bucket, so that the folder of a very common term is shared work.
WRITERS_PER_BUCKET = 4

SCHEMAS = {
    "lines": "line_no bigint, doc_id string",
    "occurrences": "term string, line_no bigint, doc_id string, tf bigint, bucket int",
    "removed": "doc_id string",
}


class SearchIndex:
    """The index stored at ``path``; the number of buckets is fixed when it is made."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.buckets = buckets
        self.store = TableStore(spark, path, SCHEMAS, {"occurrences": "bucket"})

    def _bucket(self, term: Column) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(self.buckets)).cast("int")

    def _without_removed(self, rows: DataFrame) -> DataFrame:
        return rows.join(small_side(self.store.read("removed")), "doc_id", "left_anti")

    def _placed(self, occurrences: DataFrame) -> DataFrame:
        columns = occurrences.select("term", "line_no", "doc_id", "tf", self._bucket(F.col("term")).alias("bucket"))
        return columns.repartition(self.buckets * WRITERS_PER_BUCKET, "bucket", F.pmod("line_no", F.lit(WRITERS_PER_BUCKET))).sortWithinPartitions("bucket", "term")

    def add(self, corpus_lines: DataFrame) -> None:
        """Index the ``(line_no, line)`` rows whose number the index does not know yet."""
        fresh = corpus_lines.join(self.store.read("lines").select("line_no"), "line_no", "left_anti")
        fresh = saved_copy(scan_corpus(fresh.dropDuplicates(["line_no"])), "search_index", "fresh")
        if fresh.isEmpty():
            return
        words = self._without_removed(fresh).select("line_no", "doc_id", F.explode(terms(F.col("text"))).alias("term"))
        counted = words.groupBy("line_no", "doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
        self.store.change(add={"lines": fresh.select("line_no", "doc_id"), "occurrences": self._placed(counted)})

    def remove(self, requests: DataFrame) -> None:
        """Leave out the documents named by ``doc_id``, those of lines yet to come included."""
        ids = requests.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
        new = saved_copy(ids.join(self.store.read("removed"), "doc_id", "left_anti"), "search_index", "removed")
        if not new.isEmpty():
            self.store.change(add={"removed": new})

    def compact(self) -> None:
        """Write the occurrences anew, one folder per bucket and without removed documents."""
        self.store.change(replace={"occurrences": self._placed(self._without_removed(self.store.read("occurrences")))})

    def matches(self, keywords: DataFrame) -> DataFrame:
        """``(term_id, line_no, doc_id, score)`` of every line that scores above 0 for a keyword.

        ``keywords`` has ``term_id`` and ``keyword``, which is put in lower case and otherwise taken
        as it is; null ones match nothing.
        """
        asked = keywords.where(F.col("keyword").isNotNull()).select(F.col("term_id").cast("bigint").alias("term_id"), F.lower("keyword").alias("term"))
        wanted = [r["bucket"] for r in asked.select(self._bucket(F.col("term")).alias("bucket")).distinct().collect()]
        held = self._without_removed(self.store.read("occurrences").where(F.col("bucket").isin(wanted)))
        hits = saved_copy(held.join(small_side(asked), "term").select("term_id", "line_no", "doc_id", "tf"), "search_index", "hits")
        n_lines = self._without_removed(self.store.read("lines")).agg(F.count(F.lit(1)).alias("n_lines"))
        scored = hits.join(small_side(hits.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))), "term_id").join(F.broadcast(n_lines))
        score = (F.col("tf") * smoothed_idf(F.col("n_lines"), F.col("df"))).cast("double")
        return scored.select("term_id", "line_no", "doc_id", score.alias("score")).where("score > 0")
